"""Near-duplicate texts through hashed bands of MinHash signatures.

Each text's signature is cut into bands, one per tree.  Texts that share the first
values of a band lie in one region of that tree and are candidates.  There are two
depths: a crowded region is split once, by one more value.

Not all pairs of a region are compared.  First every text is checked against
the region leader that it shares most trees with, which joins most copies to
their group.  After that only pairs from different groups remain, and those are
all checked: one by one in most regions, and in blocks of texts where very many
groups meet.  Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.batches import bound_batches
from kestrel.llm.words import hash_words, mix, shingles, slices
from kestrel.operators.graph import contract_to_stars
from kestrel.session import run_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 26
DEPTH = 4  # signature values that texts of a crowded region share; one less elsewhere
CROWD = 100  # texts in a region, or groups that meet there, from which on it is crowded
BLOCK = 256  # texts of a block
MEETINGS = 2  # regions that a pair shares; of pairs with a similarity of 0.8 at most one in 46,000 shares fewer
VALUES = TREES * DEPTH
_FACTORS = mix(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)


def signatures(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts that have shingles, and their MinHash signatures (32-bit values, one row each)."""
    first = np.flatnonzero(np.r_[True, text[1:] != text[:-1]]) if len(text) else np.zeros(0, dtype=np.int64)
    found = np.zeros((len(first), VALUES), dtype="<u4")
    if len(first):
        for i, factor in enumerate(_FACTORS):
            found[:, i] = np.minimum.reduceat(hashes * factor, first) >> np.uint64(32)
    return text[first], found


def region_keys(signature: np.ndarray, depth: int) -> np.ndarray:
    """The region of every text (rows) in every tree (columns) at ``depth``."""
    keys = np.tile(np.arange(1, TREES + 1, dtype=np.uint64), (len(signature), 1))
    for i in range(depth):
        keys = mix(keys + signature[:, i::DEPTH].astype(np.uint64)) + np.uint64(depth)
    return keys


def linked_to(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """For each set the first of ``sets`` that it is linked with, over any number of links."""
    sizes = np.array([len(x) for x in sets])
    _, value, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.cumsum(times > 1) - 1  # shingles of one set alone don't count
    common = times[value] > 1
    member = np.zeros((len(sets), int(column[-1]) + 1), dtype=np.float32)
    member[np.repeat(np.arange(len(sets)), sizes)[common], column[value[common]]] = 1
    shared = (member @ member.T).astype(np.float64)
    near = shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-9
    np.fill_diagonal(near, True)
    first = np.arange(len(sets))
    while True:
        lower = np.where(near, first, len(sets)).min(axis=1)
        if (lower == first).all():
            return first
        first = lower


def _set_hash(own: np.ndarray) -> tuple[int, int]:
    """A 128-bit hash of a sorted set of shingle hashes."""
    place = mix(np.arange(1, len(own) + 1, dtype=np.uint64))
    return int((mix(own) * (place | np.uint64(1))).sum().view(np.int64)), int((mix(own + place)).sum().view(np.int64))


def link_near_duplicates(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
) -> DataFrame:
    """Groups of texts whose sets of ``size``-word shingles are linked by a Jaccard similarity of ``similarity``.

    Returns ``id``, ``n_shingles`` and ``component_id``, the smallest id that is
    reachable over links, a text's own included.  A-Z count as a-z.  A text of
    fewer words is one shingle; null texts and texts without words are linked
    with nothing.  Equal sets are always linked.  Ids are unique whole numbers; a
    row without one gets the ``component_id`` of an equal text that has an id, or
    none.  Other columns are ignored.
    """
    spark = df.sparkSession
    bound_batches(spark)
    folder = run_dir(spark, "near")
    texts = df.select(df[id_col].cast("long").alias("id"), df[text_col].alias("text"))

    def keep(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                text, hashes = shingles(hash_words(part.column(1).to_pylist(), fold_case=True), size)
                n, s1, s2 = (np.zeros(part.num_rows, dtype=np.int64) for _ in range(3))
                edges = np.searchsorted(text, np.arange(part.num_rows + 1))
                for i in np.flatnonzero(np.diff(edges)).tolist():
                    own = np.unique(hashes[edges[i] : edges[i + 1]])
                    n[i], (s1[i], s2[i]) = len(own), _set_hash(own)
                signed = [None] * part.num_rows
                for i, row in zip(*signatures(text, hashes)):
                    signed[i] = row.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n), pa.array(s1), pa.array(s2), pa.array(signed, pa.binary())],
                    ["id", "n", "s1", "s2", "signature"],
                )

    signed = keep(texts.mapInArrow(sign, "id long, n long, s1 long, s2 long, signature binary"), "signed")
    # Equal sets are one node, named by its smallest id.
    same = ["s1", "s2"]
    nodes = keep(
        signed.where("n > 0 and id is not null").groupBy(*same).agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("signature").alias("signature")),
        "nodes",
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signature = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype="<u4").reshape(-1, VALUES)
            keys = [pa.array(region_keys(signature, d).ravel().view(np.int64)) for d in (DEPTH - 1, DEPTH)]
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(signature)), TREES)))
            yield pa.RecordBatch.from_arrays([ids, *keys], ["id", "wide", "narrow"])

    wide = nodes.select("id", "signature").mapInArrow(place, "id long, wide long, narrow long")
    sizes = wide.groupBy("wide").agg(F.count("*").alias("texts")).where("texts > 1")
    region = F.when(F.col("texts") > CROWD, F.col("narrow")).otherwise(F.col("wide"))
    placed = keep(wide.join(sizes, "wide").select("id", region.alias("region")), "placed")

    def likely(pairs: DataFrame) -> DataFrame:
        """Keeps pairs (a, b) whose signatures don't rule the similarity out."""

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Five standard deviations below the limit: no link is lost here in practice.
            least = similarity - 5 * (similarity * (1 - similarity) / VALUES) ** 0.5
            for batch in batches:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype="<u4").reshape(-1, VALUES) for c in (2, 3))
                near = pa.array((a == b).mean(axis=1) >= least)
                yield batch.select(["a", "b"]).filter(near)

        size_of = nodes.select("id", "n", "signature")
        both = (
            pairs.join(size_of.toDF("a", "na", "sa"), "a")
            .join(size_of.toDF("b", "nb", "sb"), "b")
            .where(F.least("na", "nb") >= F.greatest("na", "nb") * F.lit(similarity) - 1e-6)
        )
        return both.select("a", "b", "sa", "sb").mapInArrow(compare, "a long, b long")

    def shingle_sets(ids: DataFrame) -> DataFrame:
        def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, 1):
                    text, hashes = shingles(hash_words(part.column(1).to_pylist(), fold_case=True), size)
                    edges = np.searchsorted(text, np.arange(part.num_rows + 1))
                    own = [np.unique(hashes[a:b]).tobytes() for a, b in zip(edges[:-1], edges[1:])]
                    yield pa.RecordBatch.from_arrays([part.column(0), pa.array(own, pa.binary())], ["id", "own"])

        return texts.join(ids.hint("shuffle_hash"), "id", "left_semi").mapInArrow(collect, "id long, own binary")

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        """Keeps the pairs that are linked by their full shingle sets."""
        pairs = keep(likely(pairs), f"{name}-likely")
        sets = keep(shingle_sets(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()), f"{name}-sets")

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                linked = []
                for a, b in zip(batch.column(2), batch.column(3)):
                    x, y = (np.frombuffer(s.as_py(), dtype=np.uint64) for s in (a, b))
                    shared = len(x) + len(y) - len(np.union1d(x, y))
                    linked.append(shared >= similarity * (len(x) + len(y) - shared) - 1e-9)
                yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

        both = pairs.join(sets.toDF("a", "xa"), "a").join(sets.toDF("b", "xb"), "b")
        return keep(both.select("a", "b", "xa", "xb").mapInArrow(compare, "a long, b long"), f"{name}-links")

    def compare_crowds(crowded: DataFrame) -> DataFrame:
        """Links within sets of overlapping crowded regions, every block of texts against every other."""
        anchors = crowded.groupBy("region").agg(F.min("id").alias("b"))
        cluster = contract_to_stars(crowded.join(anchors, "region").select(F.col("id").alias("a"), "b"))
        texts_in = crowded.select("id").distinct().join(cluster, F.col("id") == F.col("vertex_id"), "left")
        texts_in = texts_in.select("id", F.coalesce("component_id", "id").alias("cluster"))
        blocks = texts_in.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
        own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
        other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        dealt = (
            texts_in.join(blocks, "cluster")
            .join(shingle_sets(crowded.select("id").distinct()), "id")
            .select("id", "own", "cluster", own.alias("mine"), other.alias("other"))
            .select("id", "own", "cluster", F.least("mine", "other").alias("x"), F.greatest("mine", "other").alias("y"))
        )

        def compare(rows: pa.Table) -> pa.Table:
            ids = rows["id"].to_numpy()
            first = linked_to([np.frombuffer(x.as_py(), dtype=np.uint64) for x in rows["own"]], similarity)
            linked = first != np.arange(len(ids))
            return pa.table({"a": ids[first[linked]], "b": ids[linked]})

        return dealt.groupBy("cluster", "x", "y").applyInArrow(compare, "a long, b long")

    # A region's leader is the text that meets most others over all trees: the likeliest origin of copies.
    shared = placed.groupBy("region").agg(F.count("*").alias("n")).where("n > 1")
    placed = placed.join(shared, "region")
    met = placed.groupBy("id").agg(F.sum("n").alias("met"))
    rank = F.struct("met", -F.col("id"))
    leaders = placed.join(met, "id").groupBy("region").agg(F.max_by("id", rank).alias("leader"))
    nearest = (
        placed.join(leaders, "region")
        .where("id != leader")
        .groupBy("id", "leader")
        .agg(F.count("*").alias("trees"))
        .groupBy("id")
        .agg(F.max_by("leader", F.struct("trees", -F.col("leader"))).alias("leader"))
    )
    links = confirmed(nearest.select(F.col("leader").alias("a"), F.col("id").alias("b")), "first")
    groups = contract_to_stars(links)

    # What is left: pairs that share a region but not yet a group.
    grouped = placed.join(groups, F.col("id") == F.col("vertex_id"), "left")
    members = grouped.select("region", "id", F.coalesce("component_id", "id").alias("grp"))
    meeting = members.groupBy("region").agg(F.approx_count_distinct("grp").alias("groups"), F.min("grp").alias("low"), F.max("grp").alias("high"))
    meeting = meeting.where("low < high").select("region", "low", (F.col("groups") > CROWD).alias("crowded"))
    members = keep(members.join(meeting, "region"), "members")
    crowded, quiet = members.where("crowded"), members.where("not crowded").select("region", "id", "grp")

    present = quiet.select("region", "grp").distinct()
    meets = keep(present.toDF("region", "ga").join(present.toDF("region", "gb"), "region").where("ga < gb"), "meets")
    # Two texts that share enough regions are in groups that do, so most groups part before their texts are listed.
    often = meets.groupBy("ga", "gb").agg(F.count("*").alias("met")).where(F.col("met") >= MEETINGS).drop("met")
    pairs = (
        meets.join(often, ["ga", "gb"])
        .join(quiet.toDF("region", "a", "ga"), ["region", "ga"])
        .join(quiet.toDF("region", "b", "gb"), ["region", "gb"])
        .groupBy("a", "b")
        .agg(F.count("*").alias("met"))
        .where(F.col("met") >= MEETINGS)
        .select("a", "b")
    )
    links = links.union(confirmed(pairs, "rest"))
    if not crowded.isEmpty():
        links = links.union(keep(compare_crowds(crowded), "crowd-links"))
    groups = contract_to_stars(links)

    named = nodes.select(*same, F.col("id").alias("vertex_id")).join(groups, "vertex_id", "left")
    return (
        signed.select("id", "n", *same)
        .join(named, same, "left")
        .select("id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "vertex_id", "id").alias("component_id"))
    )
