"""Shortest-path distances and reachability estimates on the link graph."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    hll_sketch_agg,
    hll_union,
    hll_union_agg,
    lit,
)

from linkrank.functions.numerals import is_positive_finite
from linkrank.graph import Graph, open_link_graph
from linkrank.operators.sketches import distinct_estimate
from linkrank.plans.lineage import (
    checkpoint,
    checkpoint_counting,
    checkpoint_with_size_stats,
)
from linkrank.plans.partitioning import co_partitioned
from linkrank.plans.skew import join_skewed, join_broadcast_or_salted

# 2^9 registers per page give a standard error of 4.6%.
SUPPORTER_REGISTER_BITS = 9

# After this many hops, a search has left the well-connected part of the graph and switches to shortcut edges.
TAIL_SEARCH_START_HOPS = 12


def compute_anchor_distances(
    triples: DataFrame, predicate: str, anchors: DataFrame
) -> DataFrame:
    """Return ``(topic, node, hops)``, the shortest distance from any of a topic's anchors to each reachable page."""
    with open_link_graph(triples, predicate) as graph:
        distances = breadth_first_search(
            graph, get_valid_anchors(graph, anchors).select("topic", "id"), "topic"
        )
        return graph.labelled(distances).select("topic", "node", "hops")


def get_valid_anchors(graph: Graph, anchors: DataFrame) -> DataFrame:
    """Return ``(topic, id, weight)`` for anchors in the graph, each with its maximum positive finite weight."""
    valid_anchors = anchors.filter(is_positive_finite(col("weight")))
    return graph.identified(
        valid_anchors.groupBy("topic", "node").agg(F.max("weight").alias("weight"))
    )


def breadth_first_search(
    graph: Graph, sources: DataFrame, search_col: str
) -> DataFrame:
    """Run one BFS per value of ``search_col``, all at once, starting from the distinct ids in ``sources``.

    The result adds a ``hops`` column. Each iteration expands only the frontier and writes only newly visited pages.
    The visited set stays partitioned and sorted in a few tables of doubling sizes, so it is rarely rewritten.
    """
    keys = ["id", search_col]

    def checkpoint_sorted(df: DataFrame) -> tuple[DataFrame, int]:
        return checkpoint_counting(df.repartition(*keys).sortWithinPartitions(*keys))

    frontier, n_new = checkpoint_sorted(sources.select(*keys, lit(0).alias("hops")))
    visited_dfs, row_counts = [frontier], [n_new]
    for hops in range(1, TAIL_SEARCH_START_HOPS + 1):
        candidates = (
            graph.edges.send(frontier)
            .groupBy(expr("dst AS id"), search_col)
            .agg(expr("min(hops) + 1 AS hops"))
        )
        for visited_df in visited_dfs:
            candidates = candidates.join(visited_df, keys, "left_anti")
        frontier, n_new = checkpoint_counting(candidates, iteration=hops)
        if n_new == 0:
            return reduce(DataFrame.union, visited_dfs)
        to_merge, n_merged = [frontier], n_new
        while row_counts and row_counts[-1] < 2 * n_merged:
            to_merge.append(visited_dfs.pop())
            n_merged += row_counts.pop()
        visited_dfs.append(
            checkpoint_sorted(reduce(DataFrame.union, to_merge))[0]
            if len(to_merge) > 1
            else frontier
        )
        row_counts.append(n_merged)
    visited = checkpoint_with_size_stats(reduce(DataFrame.union, visited_dfs))
    return visited.union(
        _search_tail(graph, visited, checkpoint_with_size_stats(frontier), search_col)
    )


def _search_tail(
    graph: Graph, visited: DataFrame, frontier: DataFrame, search_col: str
) -> DataFrame:
    """Finish the searches using only edges whose destination is still unvisited in at least one search.

    Each iteration extends edges into shortcuts, so a chain takes a logarithmic number of iterations. A page may
    therefore be reached by a longer path first, and re-enters the frontier when a shorter one is found.
    """
    keys = ["id", search_col]
    active_searches, n_searches = checkpoint_counting(
        frontier.select(search_col).distinct()
    )
    visit_counts = (
        join_broadcast_or_salted(visited, active_searches, search_col, "left_semi")
        .groupBy("id")
        .count()
    )
    settled = visit_counts.filter(col("count") == n_searches)
    remaining_edges = graph.edges.rows.filter("src != dst").join(
        settled.selectExpr("id AS dst"), "dst", "left_anti"
    )
    edges, n_edges = checkpoint_counting(remaining_edges.withColumn("length", lit(1)))
    distances = checkpoint(
        visited.join(edges.selectExpr("dst AS id").distinct(), "id", "left_semi")
    )
    with co_partitioned(edges.sparkSession, n_edges * n_searches):
        for iteration in count(1):
            messages = join_skewed(
                edges, frontier.withColumnRenamed("id", "src"), "src", at_most=n_edges
            )
            candidates = messages.groupBy(expr("dst AS id"), search_col).agg(
                expr("min(hops + length) AS offer")
            )
            joined = distances.select(*keys, "hops").join(candidates, keys, "full")
            updated = joined.selectExpr(
                *keys,
                "least(hops, offer) AS hops",
                "hops IS NULL OR offer < hops AS is_new",
            )
            distances, n_updated = checkpoint_counting(
                updated, col("is_new"), iteration
            )
            if n_updated == 0:
                return distances.filter(col("hops") > TAIL_SEARCH_START_HOPS).drop(
                    "is_new"
                )
            frontier = distances.filter("is_new").drop("is_new")
            edges = checkpoint_with_size_stats(
                _add_shortcut_edges(edges, frontier, n_edges).filter(
                    col("length") <= graph.n_pages
                )
            )


def _add_shortcut_edges(
    edges: DataFrame, frontier: DataFrame, n_edges: int
) -> DataFrame:
    """Move the outgoing edges of each non-frontier page with in-degree 1 to its predecessor, summing the lengths."""
    predecessors = (
        edges.groupBy(expr("dst AS id"))
        .agg(
            F.count("*").alias("n_ways"),
            F.min("src").alias("origin"),
            F.min("length").alias("lead"),
        )
        .filter("n_ways = 1")
        .join(frontier, "id", "left_anti")
    )
    joined = join_skewed(
        edges,
        predecessors.withColumnRenamed("id", "src"),
        "src",
        "left",
        at_most=n_edges,
    )
    return joined.selectExpr(
        "coalesce(origin, src) AS src", "dst", "length + coalesce(lead, 0) AS length"
    )


def estimate_supporters(triples: DataFrame, predicate: str, distance: int) -> DataFrame:
    """Estimate ``n_supporters``, the number of other pages that reach each ``node`` within ``distance`` hops.

    Each page holds a fixed-size HyperLogLog sketch of the pages that reach it, and merges in its in-neighbours'
    sketches once per hop (HyperANF: Boldi, Rosa and Vigna, 2011). Exact sets would grow to the size of the graph.
    """
    if distance < 1:
        raise ValueError(f"The distance must be at least 1, got {distance}.")
    with open_link_graph(triples, predicate) as graph:
        one_hop = (
            graph.edges.rows.select("dst", "src")
            .union(graph.vertices.select("id", "id"))
            .toDF("id", "supporter")
        )
        sketches = one_hop.groupBy("id").agg(
            hll_sketch_agg("supporter", SUPPORTER_REGISTER_BITS).alias("sketch")
        )
        for iteration in range(1, distance):
            sketches = checkpoint(sketches, iteration)
            incoming_sketches = graph.edges.gather(
                sketches, hll_union_agg("sketch").alias("further")
            )
            merged_sketch = coalesce(hll_union("sketch", "further"), "sketch").alias(
                "sketch"
            )
            sketches = sketches.join(incoming_sketches, "id", "left").select(
                "id", merged_sketch
            )
        return graph.labelled(
            sketches.select(
                "id", (distinct_estimate(col("sketch")) - 1).alias("n_supporters")
            )
        )
