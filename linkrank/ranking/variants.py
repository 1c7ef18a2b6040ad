"""PageRank variants with different teleport rules, edge weights or vertex granularity."""

from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, pmod

from linkrank.functions.iris import host_of
from linkrank.functions.numerals import is_positive_finite
from linkrank.graph import Graph, open_graph, open_link_graph
from linkrank.operators.links import link_pairs, all_pages
from linkrank.operators.ranks import DAMPING, teleport_probability
from linkrank.operators.spellings import canonicalize_iris
from linkrank.operators.triples import drop_incomplete_triples, distinct_subjects
from linkrank.plans.lineage import (
    checkpoint,
    checkpoint_counting,
    checkpoint_with_metrics,
    staged,
)
from linkrank.plans.ordering import top_n
from linkrank.plans.partitioning import shuffle_partitions_for_files
from linkrank.plans.skew import join_broadcast_or_salted
from linkrank.ranking.iteration import MAX_ITERATIONS, NotSettledError, rank_graph
from linkrank.ranking.methods import PowerIteration, classic
from linkrank.ranking.pagerank import pagerank
from linkrank.structure.distances import get_valid_anchors
from linkrank.structure.redirects import apply_redirects, resolve_redirects

TOPICS_PER_PASS = 32
_SUBJECT_BUCKETS = 64
_MAX_PUSHDOWN_PREDICATES = 1_000


def pagerank_probability(
    triples: DataFrame,
    predicate: str,
    tolerance: float,
    *,
    damping: float = DAMPING,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Compute random-surfer probabilities that sum to 1, redistributing the rank of dangling pages to all pages.

    Stops once the L1 norm of the rank changes is below ``tolerance``. The ``rounds`` column holds the iteration count.
    """
    if not tolerance > 0:
        raise ValueError(f"The tolerance must be positive, got {tolerance}.")
    teleport = teleport_probability(damping)
    outflow = expr("try_divide(rank, out_degree) AS outflow")
    inflow = expr("sum(outflow) AS inflow")
    previous = expr("rank AS previous")
    damped_inflow = damping * coalesce("inflow", lit(0.0))
    metrics = {
        "dangling": expr("sum(if(out_degree = 0, rank, 0))"),
        "change": expr("sum(abs(rank - previous))"),
    }
    with open_link_graph(triples, predicate) as graph:
        n_pages = max(graph.n_pages, 1)
        initial_state = graph.vertices.selectExpr(
            "id", "out_degree", "0d AS previous", f"1 / {n_pages}L AS rank"
        )
        state, totals = checkpoint_with_metrics(initial_state, metrics)
        for iteration in range(1, max_iterations + 1):
            base_rank = (teleport + damping * (totals["dangling"] or 0)) / n_pages
            with_inflows = state.join(
                graph.edges.gather(state.select("id", outflow), inflow), "id", "left"
            )
            updated = with_inflows.select(
                "id", "out_degree", previous, (base_rank + damped_inflow).alias("rank")
            )
            state, totals = checkpoint_with_metrics(updated, metrics, iteration)
            if (totals["change"] or 0) < tolerance:
                return graph.labelled(state.select("id", "rank")).withColumn(
                    "rounds", lit(iteration)
                )
    raise NotSettledError(
        f"The ranks have not settled after {max_iterations} iterations."
    )


def pagerank_personalized(
    triples: DataFrame,
    predicate: str,
    anchors: DataFrame,
    iterations: int,
    *,
    damping: float = DAMPING,
) -> DataFrame:
    """Compute personalized PageRank per topic as ``(topic, node, rank)``, teleporting only to the topic's anchors.

    ``anchors`` has ``(topic, node, weight)``. Pages with zero rank for a topic are omitted. Topics are batched, with
    ``TOPICS_PER_PASS`` rank columns per pass over the edges.
    """
    n_rankings = anchors.select("topic").distinct().limit(TOPICS_PER_PASS).count()
    with open_link_graph(triples, predicate, n_rankings=n_rankings) as graph:
        valid_anchors = checkpoint(get_valid_anchors(graph, anchors))
        # Divide by each topic's maximum weight first so that the sums cannot overflow.
        max_weights = valid_anchors.groupBy("topic").agg(
            F.max("weight").alias("heaviest")
        )
        max_weights, n_topics = checkpoint_counting(max_weights)
        topics = checkpoint(top_n(max_weights, ["topic"], n_topics))
        weights = join_broadcast_or_salted(valid_anchors, topics, "topic").selectExpr(
            "id", "position", "weight / heaviest AS weight"
        )
        positions = range(1, max(n_topics, 1) + 1)
        batch_results = [
            _rank_topics(
                graph,
                weights,
                positions[offset : offset + TOPICS_PER_PASS],
                iterations,
                damping,
            )
            for offset in range(0, len(positions), TOPICS_PER_PASS)
        ]
    ranks = reduce(DataFrame.unionByName, batch_results).filter("rank > 0")
    return join_broadcast_or_salted(
        ranks, topics.select("position", "topic"), "position"
    ).select("topic", "node", "rank")


def _rank_topics(
    graph: Graph, weights: DataFrame, positions: range, iterations: int, damping: float
) -> DataFrame:
    topic_weights = {
        f"share_{position}": expr(f"if(position = {position}, weight, NULL)")
        for position in positions
    }
    page_weights, totals = checkpoint_with_metrics(
        weights.groupBy("id").agg(
            *(F.max(weight).alias(name) for name, weight in topic_weights.items())
        ),
        {name: F.sum(name) for name in topic_weights},
    )
    restart_weights = page_weights.withColumns(
        {name: col(name) / total for name, total in totals.items()}
    )
    methods = {
        f"topic_{position}": PowerIteration(
            iterations=iterations, damping=damping, restart=f"share_{position}"
        )
        for position in positions
    }
    with graph.with_attributes(restart_weights) as personalized_graph:
        table = rank_graph(personalized_graph, methods).table
    stack_args = ", ".join(f"{position}, topic_{position}" for position in positions)
    return table.selectExpr(
        "node", f"stack({len(positions)}, {stack_args}) AS (position, rank)"
    )


def trust_rank(
    triples: DataFrame, predicate: str, trusted: DataFrame, iterations: int
) -> DataFrame:
    """Compute each page's classic ``rank``, plus the ``trusted_rank`` and ``trusted_share`` from ``trusted`` nodes.

    A high rank with a low trusted share means that the rank originates mostly from untrusted pages.
    """
    methods = {
        "rank": classic(iterations),
        "trusted_rank": PowerIteration(iterations=iterations, restart="trust"),
    }
    with open_link_graph(triples, predicate) as graph:
        trust = graph.identified(
            trusted.select("node").distinct().withColumn("trust", lit(1.0))
        )
        # Fixed-iteration methods read this table only at the start and end, so it is not worth materializing.
        trust_graph = replace(
            graph, table=graph.join_pages(checkpoint(trust.repartition("id")))
        )
        table = rank_graph(trust_graph, methods).table
    return table.selectExpr(
        "node", "rank", "trusted_rank", "least(trusted_rank / rank, 1) AS trusted_share"
    )


def pagerank_damping_sweep(
    triples: DataFrame, predicate: str, dampings: Mapping[str, float], iterations: int
) -> DataFrame:
    """Compute classic ranks for several damping factors in one run, as ``node`` and a column per ``dampings`` key."""
    methods = {
        name: classic(iterations, damping=damping) for name, damping in dampings.items()
    }
    with open_link_graph(triples, predicate, n_rankings=len(methods)) as graph:
        return rank_graph(graph, methods).table.drop("id")


def pagerank_weighted(
    triples: DataFrame, vocabulary: DataFrame, iterations: int
) -> DataFrame:
    """Compute PageRank over every vocabulary ``predicate`` that has a ``link_weight``, using it as the edge weight."""
    weights = _link_weights(vocabulary)
    max_weight = weights.agg(F.max("weight")).first()[0]
    edges = join_declared_predicates(triples, weights).distinct()
    # Only the ratios matter, and scaling the weights to at most 1 keeps their sums from overflowing.
    links = edges.select(
        col("s").alias("src"),
        col("o").alias("dst"),
        (col("weight") / max_weight).alias("weight"),
    )
    subjects = distinct_subjects(triples).toDF("src")
    method = PowerIteration(iterations=iterations, weighted=True)
    with (
        shuffle_partitions_for_files(triples),
        staged(links.unionByName(subjects, allowMissingColumns=True)) as rows,
        open_graph(rows) as graph,
    ):
        return rank_graph(graph, {"rank": method}).ranks("rank")


def pagerank_per_predicate(
    triples: DataFrame, vocabulary: DataFrame, iterations: int
) -> DataFrame:
    """Compute classic PageRank for each ``predicate`` that has a ``link_weight``, as ``(predicate, node, rank)``.

    The graphs are combined into one whose vertices are (predicate, term) pairs. Subjects with no links for a predicate
    are excluded from the iterations and assigned the teleport term afterwards.
    """
    method = classic(iterations)
    predicates = _link_weights(vocabulary).select("p").distinct()
    links = join_declared_predicates(triples, predicates).selectExpr(
        "struct(p AS predicate, s AS node) AS src",
        "struct(p AS predicate, o AS node) AS dst",
    )
    with staged(links) as rows, open_graph(rows) as graph:
        linked_ranks = rank_graph(graph, {"rank": method}).table.select(
            "node.*", "rank"
        )
    subjects = distinct_subjects(triples).withColumn(
        "bucket", pmod(F.hash("node"), lit(_SUBJECT_BUCKETS))
    )
    salted_predicates = predicates.selectExpr(
        "p AS predicate", f"explode(sequence(0, {_SUBJECT_BUCKETS - 1})) AS bucket"
    )
    pages = join_broadcast_or_salted(subjects, salted_predicates, "bucket").select(
        "predicate", "node"
    )
    unlinked_rank = teleport_probability(DAMPING) if iterations else 1.0
    return pages.join(linked_ranks, ["predicate", "node"], "full").fillna(
        unlinked_rank, ["rank"]
    )


def pagerank_redirects_resolved(
    triples: DataFrame, predicate: str, redirect_predicate: str, iterations: int
) -> DataFrame:
    """Compute classic PageRank with redirects resolved to their final targets and redirect pages excluded."""
    with staged(
        apply_redirects(triples, resolve_redirects(triples, redirect_predicate))
    ) as resolved:
        return pagerank(resolved, predicate, iterations)


def pagerank_spellings_merged(
    triples: DataFrame, predicate: str, base: str, iterations: int
) -> DataFrame:
    """Compute classic PageRank with equivalent IRIs merged into one page under their canonical IRI."""
    return pagerank(
        canonicalize_iris(triples, predicate, base, fold_repeats=False),
        predicate,
        iterations,
    )


def host_rank(triples: DataFrame, predicate: str, iterations: int) -> DataFrame:
    """Rank hosts by the links between their pages, as ``(host, n_pages, rank)``. Links within a host are ignored."""
    method = PowerIteration(iterations=iterations, weighted=True)
    hosts = checkpoint(
        all_pages(triples, predicate)
        .groupBy(host_of(col("node")).alias("host"))
        .agg(count("*").alias("n_pages"))
    ).filter("host IS NOT NULL")
    host_links = checkpoint(
        link_pairs(triples, predicate)
        .groupBy(host_of(col("src")).alias("src"), host_of(col("dst")).alias("dst"))
        .agg(count("*").alias("weight"))
    ).filter("src != dst")
    with open_graph(
        host_links.unionByName(
            hosts.selectExpr("host AS src"), allowMissingColumns=True
        )
    ) as graph:
        ranks = rank_graph(graph, {"rank": method}).ranks("rank")
    return hosts.join(ranks.withColumnRenamed("node", "host"), "host")


def join_declared_predicates(triples: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Join the triples with ``vocabulary`` on ``p``. A small vocabulary is also pushed down as a scan filter."""
    predicates = [
        row.p for row in vocabulary.select("p").take(_MAX_PUSHDOWN_PREDICATES + 1)
    ]
    if len(predicates) <= _MAX_PUSHDOWN_PREDICATES:
        triples = triples.filter(col("p").isin(predicates))
    return join_broadcast_or_salted(drop_incomplete_triples(triples), vocabulary, "p")


def _link_weights(vocabulary: DataFrame) -> DataFrame:
    weighted_predicates = vocabulary.filter(is_positive_finite(col("link_weight")))
    return weighted_predicates.selectExpr("predicate AS p", "link_weight AS weight")
