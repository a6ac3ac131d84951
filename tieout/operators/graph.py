"""Reachability and connected components."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    struct,
    when,
)

from tieout.frames import run_concurrently, union_by_name
from tieout.functions.columns import total
from tieout.operators.skew import balanced_join, count_rows_per_key, lookup_join
from tieout.sources.staging import materialize

# Double the stride only if the self-join produces at most this many rows per edge.
_MAX_JUMPS_PER_EDGE = 2

_BANDS_BEFORE_MERGING = 16


def shortest_hops(
    edges: DataFrame, targets: DataFrame, *, nearest_only: bool = False
) -> DataFrame:
    """Return the shortest path length, in ``hops``, from each ``node`` to every reachable ``target``.

    ``edges`` has the columns ``node`` and ``next``, and ``targets`` has the column ``node``. A target reaches itself in
    0 hops. With ``nearest_only``, each node keeps only its nearest target, breaking ties by the smallest target.

    Runs a breadth-first search backwards from the targets. Each iteration joins only the frontier (results from the
    last ``stride`` hops) with the jumps (paths of exactly ``stride`` hops). When fanout is low the stride doubles, so
    long chains need few iterations. Shortest distances are contiguous, so the search terminates, even with cycles,
    once an iteration finds no paths at its maximum distance.
    """
    spark = edges.sparkSession
    inputs = edges.select("node", "next"), targets.selectExpr(
        "node", "node AS target", "0 AS hops"
    )
    jumps, frontier = run_concurrently(
        spark, [partial(materialize, df.dropna().distinct()) for df in inputs]
    )
    key_cols = ["node"] if nearest_only else ["node", "target"]
    levels, depth, stride, max_jump_rows = (
        [frontier],
        1,
        1,
        _MAX_JUMPS_PER_EDGE * jumps.count(),
    )

    def expand_frontier() -> tuple[DataFrame, bool]:
        visited = union_by_name(levels)
        frontier = visited.where(col("hops") >= depth - stride).withColumnRenamed(
            "node", "next"
        )
        candidates = balanced_join(jumps, frontier, ["next"]).withColumn(
            "hops", col("hops") + stride
        )
        shortest = (
            candidates.groupBy(*key_cols)
            .agg(F.min(struct("hops", "target")).alias("best"))
            .select("node", "best.*")
        )
        level = materialize(shortest.join(visited, key_cols, "left_anti"))
        return level, level.where(col("hops") == depth + stride - 1).isEmpty()

    while True:
        (level, is_last), doubled = run_concurrently(
            spark, [expand_frontier, partial(_double_jumps, jumps, max_jump_rows)]
        )
        levels, depth = [*levels, level], depth + stride
        if is_last:
            return union_by_name(levels).select("node", "target", "hops")
        jumps, stride, max_jump_rows = (
            (jumps, stride, 0)
            if doubled is None
            else (doubled, 2 * stride, max_jump_rows)
        )
        if len(levels) > _BANDS_BEFORE_MERGING:
            levels = [materialize(union_by_name(levels))]


def _double_jumps(jumps: DataFrame, allowed_rows: int) -> DataFrame | None:
    """Self-join ``jumps`` to double their length, or return None if node degrees show the join would be too large."""
    incoming = jumps.toDF("node", "via")
    outgoing = jumps.toDF("via", "next")
    join_size = count_rows_per_key(["via"], incoming, outgoing).agg(
        total(col("_left_rows") * col("_right_rows"))
    )
    if not allowed_rows or join_size.first()[0] > allowed_rows:
        return None
    return materialize(
        balanced_join(incoming, outgoing, ["via"]).select("node", "next").distinct()
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its ``component``, the smallest node connected to it.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Neither step increases the edge count or collects a node's neighbours in a single task.
    """
    src, dst = input_edges.columns
    edges = input_edges.where(col(src) != col(dst))
    edges = materialize(
        edges.select(
            greatest(src, dst).alias("high"), least(src, dst).alias("low")
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    roots = edges.select(col("low").alias("high"), "low").distinct()
    return edges.unionByName(roots).select(
        col("high").alias("node"), col("low").alias("component")
    )


def _min_neighbours(edges: DataFrame, name: str) -> DataFrame:
    return edges.groupBy(col("high").alias(name)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(
        edges, _min_neighbours(edges, "via").withColumnRenamed("via", "low"), ["low"]
    )
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges, "high"), ["high"])
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), bool_or("is_high").alias("has_lower")
    )
    return degrees.where("has_lower AND degree > 1").isEmpty()
