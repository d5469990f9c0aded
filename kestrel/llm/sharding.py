"""Sharding by best-fit-decreasing bin packing of indivisible groups.

Rows with equal texts form a group that stays together.  Groups large enough to
matter are placed one by one; the many small ones are first gathered into
bundles by a hash, and each bundle is placed like a group.  Both kinds are
bounded in number by the shard count, not by the data, so the packing itself is
a small local step between two distributed ones.
"""

from __future__ import annotations

from random import Random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import run_dir

ROW_BYTES = 16  # what a row takes besides its text
BUNDLES_PER_SHARD = 256
NUMBERED_PARTS = 256


class BestFitTree:
    """Bins in a balanced search tree ordered by room, for finding the tightest that fits.

    A treap: random priorities keep its depth logarithmic in expectation.
    Nodes are (key, priority, left, right) with key = (room, bin).
    """

    def __init__(self):
        self.root, self.random = None, Random(0)

    def add(self, room: int, bin_no: int) -> None:
        low, high = self._split(self.root, (room, bin_no))
        self.root = self._join(self._join(low, ((room, bin_no), self.random.random(), None, None)), high)

    def take(self, size: int) -> tuple[int, int] | None:
        """Removes and returns (room, bin) with the least room that is at least ``size``."""
        low, high = self._split(self.root, (size, -1))
        if high is None:
            return None
        best = high
        while best[2]:
            best = best[2]
        _, rest = self._split(high, (best[0][0], best[0][1] + 1))
        self.root = self._join(low, rest)
        return best[0]

    def _split(self, node, key):
        if node is None:
            return None, None
        own, priority, left, right = node
        if own < key:
            low, high = self._split(right, key)
            return (own, priority, left, low), high
        low, high = self._split(left, key)
        return low, (own, priority, high, right)

    def _join(self, low, high):
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            return low[0], low[1], low[2], self._join(low[3], high)
        return high[0], high[1], self._join(low, high[2]), high[3]


def best_fit(sizes: list[int], capacity: int, shards: int) -> list[int] | None:
    """Shard of each of ``sizes`` (listed in falling order), or None if they don't fit."""
    tree = BestFitTree()
    for i in range(shards):
        tree.add(capacity, i)
    placed = []
    for size in sizes:
        found = tree.take(size)
        if found is None:
            return None
        tree.add(found[0] - size, found[1])
        placed.append(found[1])
    return placed


def pack_evenly(sizes: list[int], shards: int) -> list[int]:
    """Shard of each of ``sizes`` (in falling order) under the smallest capacity at which all fit."""
    low = max(-(-sum(sizes) // shards), max(sizes, default=0))
    high = low + max(sizes, default=0)
    while (placed := best_fit(sizes, high, shards)) is None:
        high *= 2
    while low < high:
        middle = (low + high) // 2
        if (found := best_fit(sizes, middle, shards)) is None:
            low = middle + 1
        else:
            high, placed = middle, found
    return placed


def shard_by_bytes(
    df: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Deals rows to ``shards`` shards of nearly equal bytes, keeping equal texts together.

    Returns ``id``, ``size`` (UTF-8 bytes and 16 for the row), ``text_crc32``,
    ``shard`` and ``slot``, the row's number in its shard from 0 without gaps.
    A null text counts as no bytes and forms one group with the empty ones.
    Only a group larger than a whole fair share is cut into parts, since no
    equal shards could hold it.  Repeated rows count each time, an empty table
    gives no rows, and other columns are ignored.
    """
    spark = df.sparkSession
    content = F.coalesce(df[text_col], F.lit(""))
    rows = df.select(
        df[id_col].alias("id"),
        (F.octet_length(content).cast("long") + ROW_BYTES).alias("size"),
        F.crc32(F.encode(content, "UTF-8")).alias("text_crc32"),
        F.xxhash64(content).alias("group"),
    )
    # The texts are read once; everything after works on these few bytes a row.
    folder = run_dir(spark, "sharding")
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    groups = rows.groupBy("group").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    total = groups.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    bundles = shards * BUNDLES_PER_SHARD
    small = -(-total // bundles)  # fewer than ``bundles`` groups can be larger
    bundle = F.pmod("group", F.lit(bundles)).cast("int")
    large = groups.where(F.col("bytes") > small).collect()
    rest = groups.where(F.col("bytes") <= small).groupBy(bundle).agg(F.sum("bytes")).collect()

    items = [(b[1], 0, b[0], 0, 1) for b in rest]  # bytes, kind, bundle or group, part, parts
    for g in large:
        parts = 1 if g["bytes"] * shards <= total else min(g["rows"], -(-4 * g["bytes"] * shards // total))
        items += [(g["bytes"] // parts, 1, g["group"], part, parts) for part in range(parts)]
    items.sort(key=lambda x: (-x[0], *x[1:]))
    homes: dict[tuple[int, int], list[int]] = {}
    for (_, kind, name, part, parts), shard in zip(items, pack_evenly([x[0] for x in items], shards)):
        homes.setdefault((kind, name), [0] * parts)[part] = shard

    def lookup(kind: int, key: str) -> DataFrame:
        named = [(name, to) for (k, name), to in homes.items() if k == kind]
        return F.broadcast(spark.createDataFrame(named, f"{key} long, {key}_homes array<int>"))

    own = F.get("group_homes", F.pmod(F.xxhash64("id"), F.size("group_homes")).cast("int"))
    (
        rows.withColumn("bundle", bundle.cast("long"))
        .join(lookup(1, "group"), "group", "left")
        .join(lookup(0, "bundle"), "bundle", "left")
        .select("id", "size", "text_crc32", F.coalesce(own, F.get("bundle_homes", F.lit(0))).alias("shard"))
        .write.parquet(f"{folder}/placed")
    )
    return number_within(spark.read.parquet(f"{folder}/placed"), "shard", "slot")


def number_within(df: DataFrame, group: str, out: str) -> DataFrame:
    """Adds ``out``: 0, 1, 2, ... within each ``group``, however many rows that has.

    The rows of a group are dealt to parts by their id; each part is numbered by
    itself and shifted by the rows of the parts before it.
    """
    dealt = df.withColumn("_part", F.pmod(F.xxhash64("id", F.lit(7)), F.lit(NUMBERED_PARTS)))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        dealt.groupBy(group, "_part")
        .agg(F.count("*").alias("_rows"))
        .select(group, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_shift"))
    )
    nth = F.row_number().over(Window.partitionBy(group, "_part").orderBy("id")) - 1
    return (
        dealt.withColumn("_nth", nth)
        .join(shifts, [group, "_part"])
        .withColumn(out, F.col("_shift") + F.col("_nth"))
        .drop("_part", "_nth", "_shift")
    )
