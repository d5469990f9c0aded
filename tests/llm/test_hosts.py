"""Url verdicts against plain Python, on made-up urls."""

from __future__ import annotations

from pyspark.sql import functions as F

from kestrel.llm.hosts import Rule, host_reputation, judge_urls, shown_words

RULES = [Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"), Rule("a.org", "", "block")]
URLS = [
    None, "", "no scheme", "http://", "HTTP://X.Example.NET/en/1?a=/b#c", "http://example.net/en", "http://example.net?/en/", "http://notexample.net/en/",
    "http://b.A.org", "http://aa.org/x", "x://y://z/", "http://ü.de/Ä#?", "line\nbreak://h\n.org/p\nq", "http://net/", "://e/f",
]


def expected(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
        path = rest[cut:].split("?")[0].split("#")[0]
    fits = [r for r in RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    rule = max(fits, key=lambda r: len(r.name), default=None)
    return host, path, rule and rule.name, rule.verdict if rule else "allow"


def test_rules_and_parts_equal_plain_python(spark):
    rows = [(i, u, "x", "y") for i, u in enumerate([*URLS, *URLS])]
    df = spark.createDataFrame(rows, "page_id long, url string, host string, n string")  # the last columns clash
    found = {r["id"]: tuple(r)[1:] for r in judge_urls(df, RULES, F.lit(None)).collect()}
    assert found == {i: expected(u) for i, u, *_ in rows}
    assert judge_urls(df.where("false"), RULES, F.lit(None)).count() == 0


def test_hosts_of_poor_pages_are_blocked_once_that_is_sure(spark):
    # host: poor and other pages
    pages = {"bad.one.com": (40, 2), "new.one.com": (1, 0), "good.two.com": (1, 60), "www.two.com": (0, 30), "a.co.uk": (30, 0), "b.co.uk": (0, 30)}
    rows = [(f"http://{h}/{i}", i < n) for h, (n, m) in pages.items() for i in range(n + m)] + [("http://c.two.com/", None)]
    df = spark.createDataFrame(rows, "url string, poor boolean").withColumn("page_id", F.lit(1))
    verdicts = {(r["host"], r["verdict"]) for r in judge_urls(df, [], F.col("poor")).collect()}
    assert {h for h, v in verdicts if v == "block"} >= {"bad.one.com", "a.co.uk"}
    assert {h for h, v in verdicts if v == "allow"} >= {"good.two.com", "www.two.com", "b.co.uk", "c.two.com"}
    means = {r["host"]: r for r in host_reputation(df.select(F.expr("split(url, '/')[2]").alias("host"), "poor")).collect()}
    # One page says little: the domain's other pages pull its host towards them, and the bound stays wide.
    assert means["c.two.com"]["mean"] < 0.3 < means["new.one.com"]["mean"] < 1
    assert means["new.one.com"]["mean"] - means["new.one.com"]["bound"] > means["bad.one.com"]["mean"] - means["bad.one.com"]["bound"]


def test_only_shown_words_count(spark):
    html = [
        "<p>one two</p><SCRIPT src=x>var a = '</p> three';</SCRIPT ><style>p {}</style>four<br>five", "", None, "<" * 200_000, "<script>" * 20_000,
    ]
    found = spark.createDataFrame(list(enumerate(html)), "i int, html string").orderBy("i").select(shown_words(F.col("html"))).collect()
    assert [r[0] for r in found[:3]] == [4, 0, None]
