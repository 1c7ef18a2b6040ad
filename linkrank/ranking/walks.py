"""Monte Carlo PageRank from complete random walks (Avrachenkov et al., 2007).

Walks are aggregated into groups. A row ``(id, port, n)`` represents ``n`` walks on page ``id`` that will follow the
outgoing link at index ``port``, or ``n`` completed visits if ``port`` is ``_NO_LINK_INDEX``. A step therefore shuffles
at most one row per link and task, regardless of the number of walks. Sampling is hash-based, so task retries are
deterministic.

Most steps advance only the few longest walks. These look up their links in hash buckets instead of scanning every link.
"""

from contextlib import ExitStack
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, struct, when

from linkrank.graph import Graph, open_link_graph
from linkrank.operators.ranks import DAMPING, teleport_probability
from linkrank.plans.lineage import cached, checkpoint, checkpoint_with_metrics
from linkrank.plans.ordering import add_row_number_per_group
from linkrank.plans.partitioning import partitions_for
from linkrank.plans.skew import get_hot_key_threshold

STEPS_PER_CHECKPOINT = 8
LINKS_PER_BUCKET = 64

# Advancing a walk is far cheaper than shuffling a row, so a task can handle this multiple of the hot key threshold.
_WALK_GROUP_FACTOR = 100
_NO_LINK_INDEX = -1
_DRAW_RANGE = 1 << 30


def pagerank_by_walks(
    triples: DataFrame,
    predicate: str,
    walks_per_page: int,
    *,
    damping: float = DAMPING,
    seed: int = 0,
) -> DataFrame:
    """Estimate the converged classic ranks, as ``(node, visits, rank)``. Higher ranks have a lower relative error.

    A walk continues with probability ``damping``, along a uniformly sampled link. Every walk runs to completion.
    """
    if walks_per_page < 1:
        raise ValueError(
            f"At least one walk must start at each page, got {walks_per_page}."
        )
    rank = teleport_probability(damping) * col("visits") / walks_per_page
    max_group_size = _WALK_GROUP_FACTOR * get_hot_key_threshold(triples.sparkSession)
    is_active = col("port") != _NO_LINK_INDEX
    with open_link_graph(triples, predicate) as graph, ExitStack() as cache_stack:
        links, buckets = cache_stack.enter_context(cached(_index_links(graph))), None
        bucket = expr(
            f"coalesce(pmod(xxhash64(id, port), {graph.n_links // LINKS_PER_BUCKET + 1}L), 0) AS bucket"
        )
        # Walks are shuffled to buckets without pre-aggregation, so they must be few enough to fit in a single task.
        lookup_threshold = graph.n_links // partitions_for(
            triples.sparkSession, graph.n_links
        )
        initial_walks = graph.vertices.selectExpr(
            "id", "out_degree", f"explode(sequence(1, {walks_per_page})) AS walk"
        )
        first_link_index = _sample_link_index(
            f"'{seed}/0', id, walk", "out_degree", damping
        )
        groups = _group_walks(
            initial_walks.selectExpr("id", f"{first_link_index} AS port", "1L AS n")
        )
        n_active, visit_counts = graph.n_pages * walks_per_page, None
        for step in count(1):
            joined = (
                groups.join(links, ["id", "port"], "left")
                if buckets is None
                else _lookup_destinations(groups, buckets)
            )
            walks = _step(
                joined,
                f"{seed}/{step}",
                damping,
                max_group_size if n_active > max_group_size else None,
            )
            groups = _group_walks(
                walks
                if buckets is None
                else walks.select("*", bucket).repartition("bucket")
            )
            if step % STEPS_PER_CHECKPOINT:
                continue
            groups, metrics = checkpoint_with_metrics(
                groups, {"n_moving": F.sum(when(is_active, col("n")))}
            )
            completed_visits = groups.filter(~is_active).select("id", "n")
            visit_counts = (
                completed_visits
                if visit_counts is None
                else visit_counts.union(completed_visits)
            )
            groups, n_active = groups.filter(is_active), metrics["n_moving"]
            if not n_active:
                return graph.labelled(
                    visit_counts.groupBy("id").agg(F.sum("n").alias("visits"))
                ).withColumn("rank", rank)
            if buckets is None and n_active <= lookup_threshold:
                groups, buckets = groups.select("*", bucket), _bucket_links(
                    links, bucket
                )
                cache_stack.close()
                cache_stack.enter_context(cached(buckets))


def _step(
    groups: DataFrame, salt: str, damping: float, max_group_size: int | None
) -> DataFrame:
    """Advance every walk along its link. Walk 0 of each group is a sentinel holding the current page's visit count."""
    size = "if(dst IS NULL, 0, n)"
    if max_group_size is None:
        walks = groups.selectExpr("*", f"explode(sequence(0L, {size})) AS walk")
    else:
        walks = (
            groups.selectExpr(
                "*", f"explode(sequence(0L, {size}, {max_group_size}L)) AS head"
            )
            .repartition("id", "port", "head")
            .selectExpr(
                "*",
                f"explode(sequence(head, least({size}, head + {max_group_size - 1}))) AS walk",
            )
        )
    # Spark codegen inlines numeric literals but not strings, so a string salt lets all steps reuse one generated class.
    next_link_index = _sample_link_index(
        f"'{salt}', id, port, walk", "dst_degree", damping
    )
    return walks.selectExpr(
        "if(walk = 0, id, dst) AS id",
        f"if(walk = 0, {_NO_LINK_INDEX}, {next_link_index}) AS port",
        "if(walk = 0, n, 1) AS n",
    )


def _group_walks(walks: DataFrame) -> DataFrame:
    return walks.groupBy(*(name for name in walks.columns if name != "n")).agg(
        expr("sum(n) AS n")
    )


def _bucket_links(links: DataFrame, bucket: Column) -> DataFrame:
    """Group ``links`` into one row per ``bucket``, with a parallel array for each column."""
    return checkpoint(
        links.select(bucket, struct("*").alias("link"))
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .groupBy("bucket")
        .agg(collect_list("link").alias("links"))
        .selectExpr("bucket", *(f"links.{name} AS {name}s" for name in links.columns))
    )


def _lookup_destinations(groups: DataFrame, buckets: DataFrame) -> DataFrame:
    """Look up ``dst`` and ``dst_degree`` for each walk group's link. Both are null for groups without a link."""
    index_expr = "int(array_position(arrays_zip(ids, ports), struct(id AS ids, port AS ports))) - 1"
    return (
        groups.join(buckets, "bucket", "left")
        .selectExpr("*", f"if(port = {_NO_LINK_INDEX}, NULL, {index_expr}) AS place")
        .selectExpr(
            "id",
            "port",
            "n",
            "get(dsts, place) AS dst",
            "get(dst_degrees, place) AS dst_degree",
        )
    )


def _sample_link_index(walk_key: str, degree: str, damping: float) -> str:
    should_continue = f"{degree} > 0 AND pmod(xxhash64({walk_key}, 0), {_DRAW_RANGE}) < {round(damping * _DRAW_RANGE)}"
    return f"if({should_continue}, pmod(xxhash64({walk_key}, 1), {degree}), {_NO_LINK_INDEX})"


def _index_links(graph: Graph) -> DataFrame:
    """Return ``(id, port, dst, dst_degree)`` for every link, partitioned by the unique key ``(id, port)``."""
    degrees = graph.vertices.selectExpr("id AS dst", "out_degree AS dst_degree")
    links = add_row_number_per_group(
        graph.edges.rows, "src", ["dst"], at_most=graph.max_out_degree
    )
    links = links.selectExpr("src AS id", "position - 1 AS port", "dst")
    links = graph.popular_targets().join(links, degrees)
    return checkpoint(
        links.repartition("id", "port").sortWithinPartitions("id", "port")
    )
