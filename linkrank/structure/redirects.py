"""Resolve redirect chains so that links are attributed to their final targets."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from linkrank.operators.links import link_pairs
from linkrank.operators.triples import POSITIONS, drop_incomplete_triples
from linkrank.plans.lineage import checkpoint_counting
from linkrank.plans.partitioning import co_partitioned
from linkrank.plans.skew import join_skewed, join_broadcast_or_salted


def resolve_redirects(triples: DataFrame, redirect_predicate: str) -> DataFrame:
    """Return ``(node, final_target, hops, is_circular)`` for every node that redirects.

    A node with several redirects uses the smallest target. A chain that forms or enters a cycle has a null target and
    null hops. Pointer jumping resolves a chain of n redirects in log2(n) iterations. If an iteration resolves no
    chains, only circular ones remain.
    """
    redirect_edges = link_pairs(triples, redirect_predicate, distinct=False)
    first_hops = redirect_edges.groupBy("src").agg(F.min("dst").alias("target"))
    chains, n_unresolved = checkpoint_counting(
        first_hops.selectExpr("src AS node", "target", "1L AS hops", "false AS done")
    )
    with co_partitioned(triples.sparkSession, n_unresolved):
        for iteration in count(1):
            lookup = chains.toDF("target", "next_target", "next_hops", "next_done")
            extended = join_skewed(
                chains.filter("NOT done"),
                lookup,
                "target",
                "left",
                at_most=n_unresolved,
            ).selectExpr(
                "node",
                "coalesce(next_target, target) AS target",
                "hops + coalesce(next_hops, 0) AS hops",
                "coalesce(next_done, true) AS done",
            )
            updated_chains = extended.union(chains.filter("done")).repartition("node")
            chains, n_remaining = checkpoint_counting(
                updated_chains, ~col("done"), iteration
            )
            if n_remaining in (0, n_unresolved):
                break
            n_unresolved = n_remaining
    return chains.selectExpr(
        "node",
        "if(done, target, NULL) AS final_target",
        "int(if(done, hops, NULL)) AS hops",
        "NOT done AS is_circular",
    )


def apply_redirects(triples: DataFrame, redirects: DataFrame) -> DataFrame:
    """Drop triples whose subject redirects, and replace redirecting objects with their final targets.

    ``redirects`` is the output of ``resolve_redirects``; circular redirects are ignored. Triples are deduplicated
    first, but replacing objects may introduce new duplicates.
    """
    triples = drop_incomplete_triples(triples)
    resolved = redirects.filter("NOT is_circular")
    filtered = join_broadcast_or_salted(
        triples.distinct(),
        resolved.selectExpr("node AS s"),
        "s",
        "left_anti",
        keys_from=triples,
    )
    joined = join_broadcast_or_salted(
        filtered,
        resolved.selectExpr("node AS o", "final_target"),
        "o",
        "left",
        keys_from=triples,
    )
    return joined.withColumn("o", coalesce("final_target", "o")).select(*POSITIONS)
