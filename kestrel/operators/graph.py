"""Graph operators over an adjacency list ``(vertex_id, neighbors array<bigint>)``.

A vertex may have several lines; its out-edges are the entries of all of them,
repeats and self-loops included, directed as listed.

Breadth-first search runs one join per level: the frontier (vertices first
reached at the previous level) joins the edge table on its source, new targets
are kept with an anti-join against the visited set.  The edge table is
checkpointed once and each new level once, which keeps plans and lineage short
and lets a lost executor recompute one level, not the search.  The edge table
is deliberately not partitioned by source: a hub vertex would put all of its
edges into one task at every level.  Adaptive execution instead measures each
frontier: a small one is broadcast and the edge files are scanned in even
splits; a large one is joined by sort-merge, with skewed partitions split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import shared_dir


def vertex_degree(adjacency: DataFrame) -> DataFrame:
    """Listed neighbours summed over each vertex's lines (a bare line adds 0)."""
    return adjacency.groupBy("vertex_id").agg(F.sum(F.size("neighbors")).cast("long").alias("degree"))


def most_connected(adjacency: DataFrame, names: DataFrame) -> DataFrame:
    """The vertex of greatest degree (larger id on a tie) with its name."""
    best = vertex_degree(adjacency).agg(F.max(F.struct("degree", "vertex_id")).alias("best"))
    best = best.select(F.col("best.vertex_id").alias("vertex_id"), F.col("best.degree").alias("degree"))
    return (
        best.join(names.select("vertex_id", "name"), "vertex_id", "left")
        .where(F.col("vertex_id").isNotNull())
        .select("vertex_id", "name", "degree")
    )


def least_connected(adjacency: DataFrame, names: DataFrame) -> DataFrame:
    """Every vertex whose degree equals the smallest degree in the graph, with its name.

    The smallest degree is a one-row aggregate, so joining it back is a
    broadcast of exactly one row; no sort or single-task step is needed however
    many vertices share it.
    """
    degrees = vertex_degree(adjacency)
    smallest = degrees.agg(F.min("degree").alias("min_degree"))
    lowest = degrees.join(F.broadcast(smallest), F.col("degree") == F.col("min_degree")).select("vertex_id", "degree")
    return lowest.join(names.select("vertex_id", "name"), "vertex_id", "left").select("vertex_id", "name", "degree")


def lookup_vertex(names: DataFrame, vertex_id: int) -> DataFrame:
    """The row of one vertex id in the names table (none when unknown)."""
    return names.where(F.col("vertex_id") == F.lit(vertex_id)).select("vertex_id", "name")


def edge_table(adjacency: DataFrame) -> DataFrame:
    """One row per distinct directed edge with ``n_listed``, how often it is listed."""
    pairs = adjacency.select(F.col("vertex_id").alias("src"), F.explode("neighbors").alias("dst"))
    return pairs.where(F.col("dst").isNotNull()).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n_listed"))


def _prepare_edges(edges: DataFrame) -> DataFrame:
    shared_dir(edges.sparkSession)
    return edges.select("src", "dst", "n_listed").checkpoint(eager=True)


def bfs_levels(edges: DataFrame, source: int, max_depth: int = 10, stop_at=None):
    """Runs the search level by level.

    Returns ``(visited, edges, reached_at)``: ``visited`` holds
    ``(vertex_id, distance)`` for every vertex within ``max_depth`` hops (or up
    to the level where ``stop_at`` is first reached), the prepared edge table,
    and the level that reached ``stop_at`` (None when it was not reached).
    """
    spark = edges.sparkSession
    prepared = _prepare_edges(edges)
    start = spark.createDataFrame([(int(source), 0)], "vertex_id bigint, distance int")
    if stop_at is not None and int(stop_at) == int(source):
        return start, prepared, 0
    # Each level is checkpointed once; the visited set is the union of the levels.
    levels = [start]
    frontier = start.select("vertex_id")
    reached_at = None
    for depth in range(1, max_depth + 1):
        seen = levels[0].select("vertex_id")
        for level in levels[1:]:
            seen = seen.unionByName(level.select("vertex_id"))
        nxt = (
            frontier.join(prepared, F.col("vertex_id") == F.col("src"))
            .select(F.col("dst").alias("vertex_id"))
            .distinct()
            .join(seen, "vertex_id", "left_anti")
            .select("vertex_id", F.lit(depth).alias("distance"))
            .checkpoint(eager=True)
        )
        # One small job over the checkpointed level: is it empty, does it hold the target?
        target_hit = F.lit(0) if stop_at is None else (F.col("vertex_id") == F.lit(stop_at)).cast("int")
        size, hit = nxt.agg(F.count(F.lit(1)), F.coalesce(F.max(target_hit), F.lit(0))).first()
        if size == 0:
            break
        levels.append(nxt)
        frontier = nxt.select("vertex_id")
        if hit:
            reached_at = depth
            break
    visited = levels[0]
    for level in levels[1:]:
        visited = visited.unionByName(level)
    return visited, prepared, reached_at


def bfs_distances(edges: DataFrame, source: int, max_depth: int = 10) -> DataFrame:
    """Fewest hops from ``source`` to every vertex reachable within ``max_depth``; unreached are absent."""
    visited, _, _ = bfs_levels(edges, source, max_depth)
    return visited


def degrees_of_separation(edges: DataFrame, source: int, target: int, max_depth: int = 10) -> DataFrame:
    """``(distance, hits)`` from ``source`` to ``target``.

    ``hits`` counts listed edges (repeats included) into the target from
    vertices at distance - 1.  No path within ``max_depth`` gives (null, 0);
    source equal to target gives (0, 0).
    """
    spark = edges.sparkSession
    schema = "distance int, hits bigint"
    visited, prepared, reached_at = bfs_levels(edges, source, max_depth, stop_at=target)
    if reached_at is None:
        return spark.createDataFrame([(None, 0)], schema)
    if reached_at == 0:
        return spark.createDataFrame([(0, 0)], schema)
    previous = visited.where(F.col("distance") == reached_at - 1).select("vertex_id")
    hits = (
        prepared.where(F.col("dst") == F.lit(target))
        .join(previous, F.col("src") == F.col("vertex_id"), "left_semi")
        .agg(F.coalesce(F.sum("n_listed"), F.lit(0)).cast("long").alias("hits"))
    )
    return hits.select(F.lit(reached_at).cast("int").alias("distance"), "hits")


def contract_to_stars(pairs: DataFrame) -> DataFrame:
    """``(vertex_id, component_id)`` for every vertex of ``pairs (a, b)`` but the smallest of each component.

    Edges are taken both ways.  Each round rewires the graph towards stars: first
    every vertex links its larger neighbours to the smallest one it knows, then
    each vertex links its smaller neighbours to the smallest of them.  Paths
    shrink by a constant factor, so long chains need about log(n) rounds, not one
    per step.  Both steps are a partially aggregated minimum and a join, which
    adaptive execution splits at a hub; each round is checkpointed.
    """
    shared_dir(pairs.sparkSession)

    def lowest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("low"))

    def tidy(edges: DataFrame) -> DataFrame:
        return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    edges, before = tidy(pairs.select("a", "b")).checkpoint(), None
    while True:
        size = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if size == before:
            return edges.select(F.col("a").alias("vertex_id"), F.col("b").alias("component_id"))
        before = size
        both = edges.union(edges.select("b", "a"))
        low = lowest(both).select("a", F.least("a", "low").alias("low"))
        larger = tidy(both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        low = lowest(larger)
        smaller = larger.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = tidy(smaller.union(low)).checkpoint()


def connected_components(adjacency: DataFrame) -> DataFrame:
    """``(vertex_id, component_id)``: the smallest vertex id connected to each vertex, edges taken both ways.

    Every vertex that appears (as a line's vertex or as a neighbour) is
    listed; a vertex without edges is its own component.
    """
    vertices = (
        adjacency.select("vertex_id")
        .unionByName(adjacency.select(F.explode("neighbors").alias("vertex_id")))
        .where(F.col("vertex_id").isNotNull())
        .distinct()
    )
    found = contract_to_stars(edge_table(adjacency).select(F.col("src").alias("a"), F.col("dst").alias("b")))
    return vertices.join(found, "vertex_id", "left").select(
        "vertex_id", F.coalesce("component_id", "vertex_id").alias("component_id")
    )
