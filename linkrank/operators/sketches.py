"""Estimate graph statistics in a single scan, shuffling only small sketches."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    spark_partition_id,
    xxhash64,
)

from linkrank.functions.terms import format_iri
from linkrank.operators.triples import drop_incomplete_triples, find_triples

# 2^14 registers give a standard error of 0.8%.
REGISTER_BITS = 14

# Map task sketches are first merged into this many groups, so that no single task has to read them all.
MERGE_GROUPS = 256


def distinct_estimate(sketch: Column) -> Column:
    """Return a HyperLogLog sketch's distinct count estimate, independent of insertion order.

    An unmerged sketch uses an order-dependent running estimate. Merging it with itself forces an estimate from its
    registers.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))


def approx_graph_counts(triples: DataFrame) -> DataFrame:
    """Return exact ``n_triples`` and approximate distinct source, target, vertex and link counts per predicate."""
    keys = {
        "sources": xxhash64("s"),
        "targets": xxhash64("o"),
        "links": xxhash64("s", "o"),
    }
    return (
        _assign_merge_groups(drop_incomplete_triples(triples))
        .groupBy("p", "merge_group")
        .agg(
            count("*").alias("n_triples"),
            *(
                hll_sketch_agg(key, REGISTER_BITS).alias(name)
                for name, key in keys.items()
            ),
        )
        .groupBy("p")
        .agg(
            F.sum("n_triples").alias("n_triples"),
            *(hll_union_agg(name).alias(name) for name in keys),
        )
        .select(
            "p",
            "n_triples",
            distinct_estimate(col("sources")).alias("n_sources"),
            distinct_estimate(col("targets")).alias("n_targets"),
            distinct_estimate(hll_union("sources", "targets")).alias("n_vertices"),
            distinct_estimate(col("links")).alias("n_links"),
        )
    )


def approx_heavy_targets(
    triples: DataFrame, predicate: str, min_share: float
) -> DataFrame:
    """Return the targets of at least ``min_share`` of all link triples as ``(node, n_links)``.

    Uses a frequent-items sketch with no false negatives. Counts are never underestimated, and are overestimated by
    less than ``min_share / 2`` of the link triples, so targets slightly below the threshold may also be returned.
    """
    if not 1e-5 <= min_share <= 1:
        raise ValueError(f"The share must lie between 0.00001 and 1, got {min_share}.")
    n_counters = math.ceil(10 / min_share)
    top_k = math.ceil(2 / min_share)
    return (
        _assign_merge_groups(find_triples(triples, p=format_iri(predicate)))
        .groupBy("p", "merge_group")
        .agg(
            count("*").alias("total"),
            expr(f"approx_top_k_accumulate(o, {n_counters}) AS sketch"),
        )
        .groupBy("p")
        .agg(
            F.sum("total").alias("total"),
            expr(f"approx_top_k_combine(sketch, {n_counters}) AS sketch"),
        )
        .selectExpr("total", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .filter(col("count") / col("total") >= min_share)
        .selectExpr("item AS node", "count AS n_links")
    )


def _assign_merge_groups(df: DataFrame) -> DataFrame:
    return df.withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
