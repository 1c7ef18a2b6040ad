"""Find co-cited pages with an exact set-similarity join on their link sources, using prefix and positional filtering.

A naive self-join on source does not scale when an index page links to a million targets. Instead, each target's sources
are sorted by ascending out-degree. Two similar targets must share a source early enough in both lists to still reach
the required overlap (Xiao et al., 2008). Index pages sort last and so generate very few candidate pairs, but they are
still fully counted during verification.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least

from linkrank.graph import Graph, open_graph
from linkrank.operators.links import link_pairs
from linkrank.plans.lineage import checkpoint, checkpoint_counting
from linkrank.plans.ordering import add_row_number_per_group
from linkrank.plans.partitioning import co_partitioned, estimate_join_rows
from linkrank.plans.skew import HotKeys, get_hot_key_threshold, join_skewed
from linkrank.structure.groups import label_endpoints

# Relax the filters slightly so that floating-point error never drops a pair exactly at the threshold.
_JACCARD_TOLERANCE_FACTOR = 1 - 1e-9


def find_cocited_pages(
    triples: DataFrame, predicate: str, min_shared: int, min_jaccard: float
) -> DataFrame:
    """Return ``(page_a, page_b, n_shared, jaccard)`` for page pairs whose source overlap meets both thresholds."""
    if min_shared < 1 or not 0 < min_jaccard <= 1:
        raise ValueError(
            "Related pages must share at least one source, and a positive share of their sources."
        )
    with open_graph(link_pairs(triples, predicate, distinct=False)) as graph:
        sources = rank_sources_per_target(graph, min_shared)
        candidates = generate_candidate_pairs(sources, min_shared, min_jaccard)
        n_candidates, n_probes = candidates.agg(
            count("*"), F.sum("smaller_size")
        ).first()
        links = sources.select("dst", "src")
        with co_partitioned(triples.sparkSession, graph.n_links + (n_probes or 0)):
            probes = join_skewed(
                links.toDF("smaller", "src"),
                candidates,
                "smaller",
                at_most=graph.max_in_degree,
            )
            shared_sources = join_skewed(
                probes, links, ["dst", "src"], "left_semi", at_most=n_candidates
            )
            similar_pairs, n_similar_pairs = checkpoint_counting(
                shared_sources.groupBy(col("smaller").alias("src"), "dst", "both_sizes")
                .agg(count("*").alias("n_shared"))
                .withColumn("jaccard", expr("n_shared / (both_sizes - n_shared)"))
                .filter(
                    (col("n_shared") >= min_shared) & (col("jaccard") >= min_jaccard)
                )
            )
        labeled_pairs = label_endpoints(
            similar_pairs,
            graph.vertices.selectExpr("id", "node AS label"),
            n_similar_pairs,
        )
        pair_exprs = [
            "least(src_label, dst_label) AS page_a",
            "greatest(src_label, dst_label) AS page_b",
        ]
        return checkpoint(labeled_pairs.selectExpr(*pair_exprs, "n_shared", "jaccard"))


def rank_sources_per_target(graph: Graph, min_shared: int) -> DataFrame:
    """Rank each target's sources by ascending out-degree and return ``(dst, src, size, remaining)``.

    ``size`` is the target's in-degree, and ``remaining`` is the number of its sources ranked at or after ``src``.
    """
    in_degrees = (
        graph.edges.rows.groupBy("dst")
        .agg(count("*").alias("size"))
        .filter(col("size") >= min_shared)
    )
    links = graph.popular_targets().join(
        graph.edges.send(graph.vertices.select("id", "out_degree")), in_degrees
    )
    ranked_links = add_row_number_per_group(
        links, "dst", ["out_degree", "src"], at_most=graph.max_in_degree
    )
    cociting_links = ranked_links.filter("out_degree > 1")
    return checkpoint(
        cociting_links.selectExpr(
            "dst", "src", "size", "size - position + 1 AS remaining"
        )
    )


def generate_candidate_pairs(
    sources: DataFrame, min_shared: int, min_jaccard: float
) -> DataFrame:
    """Return ``(dst, smaller, smaller_size, both_sizes)`` for a superset of the pairs that meet both thresholds."""
    min_overlap_ratio = _JACCARD_TOLERANCE_FACTOR * min_jaccard / (1 + min_jaccard)
    remaining = col("remaining")
    size = col("size")
    larger_prefixes = sources.filter(
        (remaining >= min_shared)
        & (remaining >= _JACCARD_TOLERANCE_FACTOR * min_jaccard * size)
    )
    smaller_prefixes = larger_prefixes.filter(
        remaining >= 2 * min_overlap_ratio * size
    ).selectExpr(
        "src",
        "dst AS smaller",
        "size AS smaller_size",
        "remaining AS smaller_remaining",
    )
    # The self-join is quadratic in the rows per source, so shard hot keys at a much lower threshold than usual.
    hot_keys = HotKeys.find(
        larger_prefixes,
        "src",
        shard_rows=math.isqrt(get_hot_key_threshold(sources.sparkSession)),
    )
    candidates = (
        hot_keys.join(larger_prefixes, smaller_prefixes)
        .filter("smaller_size < size OR (smaller_size = size AND smaller < dst)")
        .withColumn("both_sizes", size + col("smaller_size"))
        .filter(
            least("remaining", "smaller_remaining")
            >= min_overlap_ratio * col("both_sizes")
        )
    )
    with co_partitioned(
        sources.sparkSession,
        estimate_join_rows(larger_prefixes, smaller_prefixes, "src"),
    ):
        return checkpoint(
            candidates.select("dst", "smaller", "smaller_size", "both_sizes").distinct()
        )
