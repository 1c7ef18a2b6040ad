"""Build the link graph defined by a single predicate.

``predicate`` is always a bare IRI. Links are the distinct ``(s, o)`` pairs of its triples, including self-links. Pages
are the subjects of all triples plus the link targets, regardless of term type.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    expr,
    flatten,
    lit,
    pmod,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from linkrank.functions.terms import format_iri
from linkrank.operators.triples import drop_incomplete_triples, find_triples
from linkrank.plans.lineage import checkpoint
from linkrank.plans.skew import HotKeys, join_skewed


def link_pairs(triples: DataFrame, predicate: str, distinct: bool = True) -> DataFrame:
    """Return links as ``(src, dst)``, deduplicated if ``distinct`` is true and one row per triple otherwise."""
    pairs = find_triples(triples, p=format_iri(predicate)).selectExpr(
        "s AS src", "o AS dst"
    )
    return pairs.distinct() if distinct else pairs


def count_triples_per_link(triples: DataFrame, predicate: str) -> DataFrame:
    """Return each distinct link with its number of occurrences as ``n_triples``."""
    return (
        link_pairs(triples, predicate, distinct=False)
        .groupBy("src", "dst")
        .agg(count("*").alias("n_triples"))
    )


def link_endpoints(triples: DataFrame, predicate: str) -> DataFrame:
    """Return the distinct link sources and targets as ``node``."""
    return (
        link_pairs(triples, predicate, distinct=False)
        .selectExpr("explode(array(src, dst)) AS node")
        .distinct()
    )


def links_and_subjects(triples: DataFrame, predicate: str) -> DataFrame:
    """Return one ``(src, dst)`` per triple. Non-link triples get a null ``dst``, so their subjects count as pages."""
    target = when(col("p") == format_iri(predicate), col("o"))
    return drop_incomplete_triples(triples).select(
        col("s").alias("src"), target.alias("dst")
    )


def explode_link_endpoints(links: DataFrame) -> DataFrame:
    """Explode each ``(src, dst)`` into one ``(node, is_source, is_link)`` row per non-null endpoint."""
    return links.selectExpr(
        "inline(array(struct(src AS node, true AS is_source), struct(dst AS node, false AS is_source)))",
        "dst IS NOT NULL AS is_link",
    ).filter("node IS NOT NULL")


def count_degrees(links: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count the incoming (``in_degree``) and outgoing (``out_degree``) rows of ``links`` for each ``node``.

    ``extra_aggs`` are additional aggregates over the output of ``explode_link_endpoints``.
    """
    degrees = expr("count_if(NOT is_source) AS in_degree"), expr(
        "count_if(is_source AND is_link) AS out_degree"
    )
    return explode_link_endpoints(links).groupBy("node").agg(*degrees, *extra_aggs)


def all_pages(triples: DataFrame, predicate: str) -> DataFrame:
    """Return every page as ``(node, is_subject, is_target)``."""
    return (
        explode_link_endpoints(links_and_subjects(triples, predicate))
        .groupBy("node")
        .agg(
            bool_or("is_source").alias("is_subject"),
            bool_or(~col("is_source")).alias("is_target"),
        )
    )


def graph_counts(triples: DataFrame, predicate: str) -> DataFrame:
    """Return one row with the counts of pages, subjects and link triples (including duplicate triples)."""
    pages = (
        explode_link_endpoints(links_and_subjects(triples, predicate))
        .groupBy("node")
        .agg(
            bool_or("is_source").alias("is_subject"),
            count_if(~col("is_source")).alias("n_incoming"),
        )
    )
    return pages.agg(
        count("*").alias("n_pages"),
        count_if("is_subject").alias("n_subjects"),
        coalesce(F.sum("n_incoming"), lit(0)).alias("n_link_triples"),
    )


def page_degrees(triples: DataFrame, predicate: str) -> DataFrame:
    """Return every page as ``(node, in_degree, out_degree)``. A self-link counts toward both degrees."""
    return count_degrees(links_and_subjects(triples, predicate).distinct())


def pages_without_outlinks(triples: DataFrame, predicate: str) -> DataFrame:
    """Return dangling pages, which leak rank mass, as ``(node, in_degree)``."""
    return (
        page_degrees(triples, predicate)
        .filter("out_degree = 0")
        .select("node", "in_degree")
    )


def pages_without_inlinks(triples: DataFrame, predicate: str) -> DataFrame:
    """Return orphan pages, which receive only the teleport term, as ``(node, out_degree)``."""
    return (
        page_degrees(triples, predicate)
        .filter("in_degree = 0")
        .select("node", "out_degree")
    )


def degree_distribution(triples: DataFrame, predicate: str) -> DataFrame:
    """Count pages per degree as ``(direction, degree, n_pages)``, where ``direction`` is ``in`` or ``out``."""
    return (
        page_degrees(triples, predicate)
        .selectExpr(
            "stack(2, 'in', in_degree, 'out', out_degree) AS (direction, degree)"
        )
        .groupBy("direction", "degree")
        .agg(count("*").alias("n_pages"))
    )


def out_degrees(links: DataFrame) -> DataFrame:
    """Return ``(src, out_degree)`` for each source. ``links`` must already be deduplicated."""
    return links.groupBy("src").agg(count("*").alias("out_degree"))


def adjacency(links: DataFrame) -> DataFrame:
    """Build one adjacency list per source as ``(src, dsts, out_degree)``, with sorted, deduplicated targets.

    The targets of a hot key are range-partitioned and sorted in parallel, so the final task only concatenates them.
    Each list must still fit in one row, and Spark limits a single value to 2 GB. Use ``adjacency_blocks`` if a page
    can have tens of millions of links. The ranking algorithms use neither function.
    """
    hot_keys = HotKeys.find(links, "src")
    regular_links, hot_links = hot_keys.split(links)
    adj_lists = regular_links.groupBy("src").agg(
        sort_array(collect_set("dst")).alias("dsts")
    )
    if hot_keys:
        ranges = hot_links.distinct().repartitionByRange("src", "dst")
        ranges = checkpoint(ranges.withColumn("range", spark_partition_id()))
        all_dsts = flatten(sort_array(collect_list(struct("range", "dsts")))["dsts"])
        adj_lists = adj_lists.union(
            ranges.groupBy("src", "range")
            .agg(_sorted_targets())
            .groupBy("src")
            .agg(all_dsts)
        )
    return adj_lists.withColumn("out_degree", size("dsts").cast("long"))


def adjacency_blocks(links: DataFrame, block_size: int) -> DataFrame:
    """Group distinct links into ``(src, block, dsts, out_degree)`` blocks of about ``block_size`` targets each."""
    block = pmod(xxhash64("dst"), ceil(col("out_degree") / block_size))
    return (
        join_skewed(links, out_degrees(links), "src")
        .groupBy("src", block.alias("block"), "out_degree")
        .agg(_sorted_targets())
        .select("src", "block", "dsts", "out_degree")
    )


def _sorted_targets() -> Column:
    return sort_array(collect_list("dst")).alias("dsts")
