"""Which urls to keep: written rules first, then the reputation of the host.

A host's reputation comes from its own pages that have been labelled as poor or
not.  Few labels say little, so each host's share of poor pages is shrunk towards
that of its registered domain, the domain's towards that of its suffix, and the
suffix's towards the share of all pages.  How strongly is learnt from the data:
the more the members of a level differ from what is above them, the less they
are shrunk.  A host is blocked only if its share of poor pages is surely too high.

Everything is a column expression or a small aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.joins import broadcast_if_small
from kestrel.session import run_dir

LEAST_WORDS = 50  # of a page that isn't poor
MOST_POOR = 0.5  # share of poor pages that a host may have
SURELY = 1.645  # standard deviations between the mean and the bound: 95 %
SHARED_SUFFIXES = ("ac.uk", "co.jp", "co.uk", "com.au", "com.br", "gov.uk", "org.uk")  # under which others register
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    found = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``name`` and ``verdict`` of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def shown_words(html: Column) -> Column:
    """Number of words that a page shows: without scripts, styles and tags."""
    first = F.split(html, r"(?i)<(?=(?:script|style)\b)")
    kept = F.transform(first, lambda part: F.regexp_replace(part, r"^(?is:(?:script|style)\b.*?</(?:script|style)[^<>]*+>)", " "))
    return F.regexp_count(F.regexp_replace(F.array_join(kept, " "), r"<[^<>]*+>", " "), F.lit(r"\S++"))


def _domain(host: Column) -> Column:
    """The name somebody registered: one label more than the suffix."""
    shared = "|".join(s.replace(".", r"\.") for s in SHARED_SUFFIXES)
    return F.regexp_extract(host, rf"([^.]*\.(?:{shared})|[^.]*\.[^.]*|[^.]*)$", 1)


def _shrunk(table: DataFrame) -> DataFrame:
    """Adds the posterior of a beta prior around ``prior`` whose weight is fitted to all rows: ``mean`` and ``weight``."""
    noise = F.col("prior") * (1 - F.col("prior"))
    apart = F.col("n") * (F.col("poor") / F.col("n") - F.col("prior")) ** 2
    # Members of a level that differ by chance alone have a correlation of 0, and an endless weight.
    alike = table.where("n > 0").agg(F.sum(apart - noise), F.sum(noise * (F.col("n") - 1))).first()
    correlation = min(max(alike[0] / alike[1], 0.001), 0.999) if alike[1] else 0.5
    weight = 1 / correlation - 1
    total = F.col("n") + weight
    return table.withColumns({"mean": (F.col("poor") + weight * F.col("prior")) / total, "weight": total})


def host_reputation(pages: DataFrame) -> DataFrame:
    """Posterior share of poor pages of every host in ``pages`` (``host``, ``poor``: true, false or null).

    Returns ``host``, ``n`` (labelled pages), ``mean`` and ``bound``, which the
    share surely exceeds.  A host without labelled pages has what its domain suggests.
    """
    spark, folder = pages.sparkSession, run_dir(pages.sparkSession, "hosts")
    counts = pages.groupBy("host").agg(F.count("poor").alias("n"), F.count_if("poor").alias("poor"))
    domain = _domain(F.col("host"))
    counts.select("host", domain.alias("domain"), F.regexp_replace(domain, r"^[^.]*\.", "").alias("suffix"), "n", "poor").write.parquet(
        f"{folder}/counts"
    )
    hosts = spark.read.parquet(f"{folder}/counts")
    sums = (F.sum("n").alias("n"), F.sum("poor").alias("poor"))
    n, poor = hosts.agg(*sums).first()
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*sums).withColumn("prior", F.lit(((poor or 0) + 1) / ((n or 0) + 2))))
    above = suffixes.select("suffix", F.col("mean").alias("prior"))
    domains = _shrunk(hosts.groupBy("suffix", "domain").agg(*sums).join(above, "suffix"))
    found = _shrunk(hosts.join(domains.select("domain", F.col("mean").alias("prior")), "domain"))
    spread = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return found.select("host", "n", "mean", (F.col("mean") - SURELY * spread).alias("bound"))


def judge_urls(
    df: DataFrame, rules: Sequence[Rule], poor: Column, id_col: str = "page_id", url_col: str = "url", most_poor: float = MOST_POOR
) -> DataFrame:
    """``id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row.

    The longest fitting rule decides, and ``rule`` names it.  Where none fits, a
    host is blocked if its share of pages with ``poor`` surely exceeds
    ``most_poor``; pages for which it is null are judged, but don't count.  A url
    that is null or has no ``://`` has an empty host, judged like any other.
    Repeated rows count each time; other columns are ignored, and an empty table
    gives no rows.  ``rules`` is a short list: every row is held against all.
    """
    host, path = host_of(df[url_col]), path_of(df[url_col])
    pages = df.select(df[id_col].alias("id"), host.alias("host"), path.alias("path"))
    bad = host_reputation(df.select(host.alias("host"), poor.cast("boolean").alias("poor"))).where(F.col("bound") > most_poor)
    # Only blocked hosts are joined; the pages of one large host stay where they are as long as these are few.
    bad = broadcast_if_small(bad.select("host", F.lit("block").alias("reputation")))
    found = pages.join(bad, "host", "left").withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    return found.select(
        "id", "host", "path", F.col("found.name").alias("rule"), F.coalesce("found.verdict", "reputation", F.lit("allow")).alias("verdict")
    )
