"""Weakly and strongly connected components, computed in far fewer iterations than the longest path length."""

from dataclasses import replace
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from linkrank.graph import Edges, Graph, open_link_graph
from linkrank.operators.links import count_degrees
from linkrank.plans.lineage import (
    checkpoint_counting,
    checkpoint_with_metrics,
    checkpoint_with_size_stats,
)
from linkrank.plans.partitioning import co_partitioned
from linkrank.plans.skew import HotKeys, get_hot_key_threshold, join_skewed
from linkrank.structure.groups import (
    assign_pages_to_groups,
    flatten_levels,
    label_endpoints,
    assign_group_names,
)

_LEVELS_PER_ORDERING = 4
_MIN_SHARD_EDGES = 64
_MIN_VERTEX_ID = -(1 << 63)


def find_weakly_connected_components(triples: DataFrame, predicate: str) -> DataFrame:
    """Return weakly connected components as ``(node, component, n_pages)``, each named after its smallest term."""
    with open_link_graph(triples, predicate) as graph:
        labels = label_connected_components(
            graph.edges.rows.filter("src != dst"), graph.n_links, graph.n_pages
        )
        return assign_group_names(
            graph, assign_pages_to_groups(graph, labels), "component"
        )


def find_rank_traps(triples: DataFrame, predicate: str) -> DataFrame:
    """Return strongly connected components as ``(node, component, n_pages, is_trap)``.

    A rank trap is a component with internal links but no outgoing ones, so it retains all the rank it receives.
    """
    with open_link_graph(triples, predicate) as graph:
        members = assign_pages_to_groups(
            graph, label_strongly_connected_components(graph)
        )
        trap_flags = (
            label_endpoints(
                graph.edges.rows,
                members,
                max(graph.max_in_degree, graph.max_out_degree),
            )
            .groupBy(col("src_label").alias("label"))
            .agg(expr("bool_and(src_label = dst_label) AS is_trap"))
        )
        return assign_group_names(graph, members, "component", trap_flags).fillna(
            False, ["is_trap"]
        )


def label_connected_components(
    edges: DataFrame, n_edges: int, n_vertices: int
) -> DataFrame:
    """Return ``(id, label)`` for the endpoints of ``(src, dst)`` edges, with one label per connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each vertex merges into the minimum of itself and
    its neighbours under a pseudo-random ordering. A new ordering shrinks any graph by a constant factor in
    expectation, so few iterations are needed and each is cheaper than the last. Each ordering is reused for a few
    levels, so that a hub takes the minimum label of its neighbourhood and then absorbs all its neighbours at once.

    ``n_edges`` and ``n_vertices`` are upper bounds.
    """
    levels = []
    for level in count():
        hash_seed = f"'{level // _LEVELS_PER_ORDERING}'"
        min_endpoint_expr = f"if(xxhash64({hash_seed}, src) < xxhash64({hash_seed}, dst), src, dst) AS first"
        with co_partitioned(edges.sparkSession, n_edges):
            labels = checkpoint_with_size_stats(
                edges.selectExpr("explode(array(src, dst)) AS id", min_endpoint_expr)
                .groupBy("id")
                .agg(
                    expr(f"min_by(first, xxhash64({hash_seed}, first)) AS label"),
                    F.count("*").alias("degree"),
                )
            )
            edges, n_edges = checkpoint_counting(
                _label_endpoints_with_skew_handling(edges, labels, n_edges)
                .filter("src_label != dst_label")
                .selectExpr(
                    "least(src_label, dst_label) AS src",
                    "greatest(src_label, dst_label) AS dst",
                )
                .distinct()
            )
        levels.append(labels.drop("degree"))
        if n_edges == 0:
            return flatten_levels(levels, n_vertices)


def _label_endpoints_with_skew_handling(
    edges: DataFrame, labels: DataFrame, n_edges: int
) -> DataFrame:
    """Label edges like ``label_endpoints``, using precomputed degrees to detect hot keys.

    Contraction creates high-degree vertices, so any vertex with more edges than an average partition is salted.
    """
    spark = edges.sparkSession
    edges_per_partition = max(
        n_edges // int(spark.conf.get("spark.sql.shuffle.partitions")), _MIN_SHARD_EDGES
    )
    shard_rows = min(edges_per_partition, get_hot_key_threshold(spark))
    hot_keys = HotKeys.from_counts(
        labels, "id", "degree", at_most=n_edges, shard_rows=shard_rows
    )
    for key in ("src", "dst"):
        edges = replace(hot_keys, on=(key,)).join(
            edges, labels.selectExpr(f"id AS {key}", f"label AS {key}_label")
        )
    return edges


def label_strongly_connected_components(graph: Graph) -> DataFrame:
    """Label pages by strongly connected component. Most pages that are not on a cycle get no label.

    Each phase finds the minimum ancestor and minimum descendant of every vertex. If they are the same vertex, it
    becomes the component label. A remaining edge is kept for the next phase only if its endpoints agree on both
    values, since no other edge can be on a cycle. The best-connected vertex is the pivot and is ordered first, which
    resolves the giant component of a web graph in one phase.
    """
    edges = graph.edges.rows.filter("src != dst")
    resolved = [graph.vertices.selectExpr("id", "id AS label").limit(0)]
    while True:
        candidates, metrics = checkpoint_with_metrics(
            count_degrees(edges).filter("in_degree > 0 AND out_degree > 0"),
            {
                "n_vertices": F.count("*"),
                "n_ends": expr("sum(in_degree + out_degree)"),
                "pivot": expr(
                    "max_by(node, struct(double(in_degree) * out_degree, node))"
                ),
            },
        )
        if metrics["n_vertices"] == 0:
            return reduce(DataFrame.union, resolved)
        with co_partitioned(edges.sparkSession, metrics["n_ends"]):
            mask = metrics["pivot"] ^ _MIN_VERTEX_ID
            state = _propagate_min_labels(
                edges, candidates.selectExpr("node AS id"), metrics["n_vertices"], mask
            )
            resolved.append(
                state.filter("ancestor = descendant").selectExpr(
                    "id", f"ancestor ^ {mask}L AS label"
                )
            )
            unresolved = state.filter("ancestor != descendant").selectExpr(
                "id", "struct(ancestor, descendant) AS label"
            )
            remaining_edges = label_endpoints(edges, unresolved, graph.n_pages).filter(
                "src_label = dst_label"
            )
            edges = checkpoint_with_size_stats(remaining_edges.select("src", "dst"))


def _propagate_min_labels(
    edges: DataFrame, vertices: DataFrame, n_vertices: int, mask: int
) -> DataFrame:
    """Compute the minimum ``id ^ mask`` over each vertex's ancestors and over its descendants, including itself.

    A vertex receives messages from neighbours whose labels changed. It also looks up the labels of its current
    minimum ancestor and descendant, skipping the pivot, which is already the global minimum. This pointer jumping
    propagates a label along a long chain or cycle in a roughly logarithmic number of iterations.
    """
    bidirectional_edges = edges.selectExpr(
        "inline(array(struct(src, dst, true AS forward), struct(dst AS src, src AS dst, false AS forward)))"
    )
    shortcut_expr = f"stack(2, ancestor ^ {mask}L, true, descendant ^ {mask}L, false) AS (src, forward)"
    up = expr("min(if(forward, ancestor, NULL)) AS up")
    down = expr("min(if(forward, NULL, descendant)) AS down")
    changed = col("changed")
    pivot_id = mask ^ _MIN_VERTEX_ID
    state = vertices.selectExpr(
        "id",
        f"id ^ {mask}L AS ancestor",
        f"id ^ {mask}L AS descendant",
        "true AS changed",
    )
    with Edges.lay_out(bidirectional_edges).cached() as cached_edges:
        for iteration in count(1):
            shortcuts = state.selectExpr("id AS dst", shortcut_expr).filter(
                f"src NOT IN (dst, {pivot_id}L)"
            )
            shortcut_messages = join_skewed(
                shortcuts,
                state.withColumnRenamed("id", "src"),
                "src",
                at_most=n_vertices,
            )
            messages = cached_edges.send(state.filter(changed)).unionByName(
                shortcut_messages
            )
            next_state = state.join(
                messages.groupBy(expr("dst AS id")).agg(up, down), "id", "left"
            ).selectExpr(
                "id",
                "least(ancestor, up) AS ancestor",
                "least(descendant, down) AS descendant",
                "up < ancestor OR down < descendant AS changed",
            )
            state, n_changed = checkpoint_counting(next_state, changed, iteration)
            if n_changed == 0:
                return state
