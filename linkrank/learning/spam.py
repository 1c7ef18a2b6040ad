"""Score pages for link spam based on their rank, neighbourhood structure and neighbours' labels.

Labels are a DataFrame of ``(node, is_spam)`` with one row per node. A null ``is_spam`` means the node is unlabelled.
"""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from linkrank.graph import open_link_graph
from linkrank.learning.logistic import fit_logistic
from linkrank.plans.lineage import checkpoint, checkpoint_with_metrics
from linkrank.ranking.iteration import rank_graph
from linkrank.ranking.methods import classic
from linkrank.structure.farms import compute_neighbourhood_metrics

RANK_ITERATIONS = 10
REG_PARAM = 0.01

# To avoid label leakage, no feature uses the page's own label.
FEATURES = {
    "log_rank": "round(ln(rank), 6)",
    "log_out_degree": "log1p(out_degree)",
    "log_in_degree": "log1p(greatest(n_neighbours + n_mutual - out_degree, 0))",
    "mutual_share": "n_mutual / greatest(n_neighbours, 1)",
    "clustering_share": "clustering",
    "log_triangles": "log1p(n_triangles)",
    "log_spam_neighbours": "log1p(n_spam)",
    "log_honest_neighbours": "log1p(n_honest)",
    "spam_neighbour_share": "n_spam / greatest(n_neighbours, 1)",
}


def score_spam(triples: DataFrame, predicate: str, labels: DataFrame) -> DataFrame:
    """Fit a logistic regression on ``labels`` and return a ``spam_score`` between 0 and 1 for every page."""
    features = page_features(triples, predicate, labels)
    train_df = features.filter("is_spam IS NOT NULL").withColumns(
        {"label": col("is_spam"), "weight": lit(1.0)}
    )
    model = fit_logistic(train_df, list(FEATURES), REG_PARAM)
    return features.select("node", model.probability().alias("spam_score"))


def page_features(triples: DataFrame, predicate: str, labels: DataFrame) -> DataFrame:
    """Return ``node``, ``is_spam`` (null if unlabelled) and the ``FEATURES`` columns for every page."""
    with open_link_graph(triples, predicate) as graph:
        neighbours = graph.neighbours()
        labels_by_id = checkpoint(
            graph.identified(labels.select("node", "is_spam")).repartition("id")
        )
        neighbour_label_counts = neighbours.gather(
            labels_by_id,
            F.expr("count_if(is_spam) AS n_spam"),
            F.expr("count_if(NOT is_spam) AS n_honest"),
        )
        return checkpoint(
            rank_graph(graph, {"rank": classic(RANK_ITERATIONS)})
            .table.join(
                compute_neighbourhood_metrics(graph, neighbours, "out_degree"), "id"
            )
            .join(neighbour_label_counts, "id", "left")
            .join(labels_by_id, "id", "left")
            .fillna(0, ["n_spam", "n_honest"])
            .selectExpr(
                "node",
                "is_spam",
                *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
            )
        )


def area_under_roc(scores: DataFrame, labels: DataFrame) -> float | None:
    """Return the ROC AUC of the spam scores, or None if either class has no scored pages."""
    labelled_scores, class_counts = checkpoint_with_metrics(
        scores.join(labels.filter("is_spam IS NOT NULL"), "node").selectExpr(
            "spam_score", "double(is_spam) AS label"
        ),
        {
            "spam": F.expr("count_if(label = 1)"),
            "honest": F.expr("count_if(label = 0)"),
        },
    )
    if not all(class_counts.values()):
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol="spam_score", numBins=0
    ).evaluate(labelled_scores)
