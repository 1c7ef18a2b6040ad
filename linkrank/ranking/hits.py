"""HITS: hubs and authorities (Kleinberg, 1999)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from linkrank.graph import Edges, open_link_graph
from linkrank.plans.lineage import (
    checkpoint,
    checkpoint_with_metrics,
    eager_shuffle_cleanup,
)
from linkrank.ranking.iteration import ITERATIONS_PER_CHECKPOINT


def hubs_and_authorities(
    triples: DataFrame, predicate: str, iterations: int
) -> DataFrame:
    """Compute the HITS ``hub`` and ``authority`` scores of every page.

    Good hubs link to good authorities, and good authorities are linked from good hubs. Each score sums to 1 over all
    pages, or is 0 for every page if there are no links.
    """
    if iterations < 1:
        raise ValueError(
            f"Hubs and authorities need at least one iteration, got {iterations}."
        )
    with (
        eager_shuffle_cleanup(triples.sparkSession),
        open_link_graph(triples, predicate) as graph,
        graph.reversed_edges().cached() as reversed_edges,
    ):
        authorities = _propagate_scores(
            graph.edges, graph.vertices.selectExpr("id", "1d AS score")
        )
        for iteration in range(1, iterations):
            if iteration % ITERATIONS_PER_CHECKPOINT == 0:
                authorities = _normalize_scores(authorities)
            authorities = _propagate_scores(
                graph.edges, _propagate_scores(reversed_edges, authorities)
            )
        authorities = _normalize_scores(authorities)
        hubs = _normalize_scores(_propagate_scores(reversed_edges, authorities))
        scores = (
            graph.vertices.join(hubs.toDF("id", "hub"), "id", "left")
            .join(authorities.toDF("id", "authority"), "id", "left")
            .select("node", "hub", "authority")
        )
        return checkpoint(scores.fillna(0.0))


def _propagate_scores(edges: Edges, scores: DataFrame) -> DataFrame:
    """Sum the scores that each vertex receives along ``edges``.

    Sharded edges read the scores twice, so without a checkpoint the query plan would double with every step.
    """
    return edges.gather(
        checkpoint(scores) if edges.hubs else scores, F.sum("score").alias("score")
    )


def _normalize_scores(scores: DataFrame) -> DataFrame:
    """Checkpoint the scores and normalize them to sum to 1.

    The updates are linear, so normalization is only needed periodically, to prevent overflow.
    """
    scores, metrics = checkpoint_with_metrics(scores, {"total": F.sum("score")})
    return scores.withColumn("score", col("score") / metrics["total"])
