"""Page embeddings in which pages with similar neighbourhoods have high cosine similarity.

Each resource is initialized with a pseudo-random vector, which is iteratively averaged with its neighbours' vectors
(Cleora: Rychalska et al., 2021). Triples with any predicate count as edges, so shared classes and places contribute to
similarity just as links do. The model is a distributed DataFrame, so it need not fit in one machine's memory.
"""

from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, pmod, when, xxhash64

from linkrank.functions.terms import format_iri
from linkrank.graph import Edges, open_graph
from linkrank.operators.links import all_pages
from linkrank.operators.triples import drop_incomplete_triples
from linkrank.plans.lineage import (
    checkpoint,
    checkpoint_counting,
    eager_shuffle_cleanup,
    checkpoint_with_size_stats,
)
from linkrank.plans.ordering import top_n
from linkrank.plans.sieve import sift
from linkrank.plans.skew import join_skewed

# A full vector per edge is many times the size of the graph, so limit the number of dimensions shuffled at once.
AXES_PER_PASS = 8


def page_embeddings(
    triples: DataFrame,
    predicate: str,
    dimensions: int = 32,
    iterations: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return ``(node, embedding)`` for every page of ``predicate``.

    Vectors are L2-normalized, so their dot product equals their cosine similarity.
    """
    if dimensions < 2 or iterations < 1:
        raise ValueError(
            "An embedding needs at least two dimensions and one iteration."
        )
    axes = [f"x{axis}" for axis in range(dimensions)]
    is_context = (col("p") == format_iri(predicate)) | ~col("o").startswith('"')
    edges = drop_incomplete_triples(triples).select(
        col("s").alias("src"), when(is_context, col("o")).alias("dst")
    )
    with (
        eager_shuffle_cleanup(triples.sparkSession),
        open_graph(edges) as graph,
        graph.neighbours().cached() as neighbours,
    ):
        # Down-weight high-degree resources, which carry little information about any single page.
        degrees = neighbours.rows.groupBy(col("src").alias("id")).count()
        weights = graph.vertices.join(degrees, "id", "left").selectExpr(
            "id", "1 / sqrt(1 + coalesce(count, 0)) AS pull"
        )
        weights = checkpoint(weights)
        sums = [_compute_initial_sums(neighbours, weights, axes, seed)]
        for _ in range(1, iterations):
            scales = checkpoint_with_size_stats(
                _join_on_id([weights, *sums]).selectExpr(
                    "id", "pull", _l2_norm_expr(axes)
                )
            )
            sums = [
                propagated
                for part in sums
                for propagated in _propagate_sums(neighbours, part, scales)
            ]
        vectors = _normalize_vectors(_join_on_id(sums), axes)
        centroid = vectors.agg(*(avg(axis).alias(axis) for axis in axes)).first()
        # Averaging biases all vectors in a common direction. Subtract most of the centroid to keep pages separable.
        shrinkage = 1 - 1 / max(graph.n_pages, 1)
        centred = vectors.selectExpr(
            "id",
            *(
                f"{axis} - {shrinkage * (centroid[axis] or 0.0)!r}d AS {axis}"
                for axis in axes
            ),
        )
        embedding_expr = f"array({', '.join(f'float(round({axis}, 5))' for axis in axes)}) AS embedding"
        pages = graph.identified(all_pages(triples, predicate).select("node"))
        return graph.labelled(
            _normalize_vectors(centred, axes)
            .selectExpr("id", embedding_expr)
            .join(pages, "id", "left_semi")
        )


def link_affinity(embeddings: DataFrame, links: DataFrame) -> float | None:
    """Return the fraction of ``links`` whose source is more similar to its target than to a random page.

    Ties count as half. Return None if there are no links.
    """
    pages, n_pages = checkpoint_counting(
        top_n(embeddings.selectExpr("node AS drawn"), ["drawn"])
    )
    samples = checkpoint(
        links.withColumn(
            "position", pmod(xxhash64("src", "dst"), lit(max(n_pages, 1))) + 1
        )
    )
    samples = checkpoint(join_skewed(samples, pages, "position"))
    for join_key, embedding_col in {
        "src": "source",
        "dst": "target",
        "drawn": "other",
    }.items():
        lookup, _ = sift(
            embeddings.select("node", "embedding").toDF(join_key, embedding_col),
            samples,
            join_key,
        )
        samples = checkpoint(join_skewed(samples, lookup, join_key).drop(join_key))
    margin = "aggregate(zip_with(source, zip_with(target, other, (a, b) -> a - b), (a, b) -> a * b), 0d, (a, b) -> a + b)"
    return samples.agg(expr(f"avg((1 + sign({margin})) / 2)")).first()[0]


def _compute_initial_sums(
    neighbours: Edges, weights: DataFrame, axes: list[str], seed: int
) -> DataFrame:
    """Compute the weighted sum of each vertex's initial vector and those of its neighbours.

    Initial vectors are hashed from vertex ids, so ids are shuffled instead of vectors. Messages to hubs are partially
    aggregated before the shuffle.
    """
    messages = (
        neighbours.send(weights)
        .selectExpr("dst AS id", "src", "pull")
        .union(weights.select("id", "id", "pull"))
    )
    non_hub_messages, hub_messages = neighbours.hubs.split(messages)
    parts = [
        non_hub_messages.repartition("id"),
        *([hub_messages] if neighbours.hubs else []),
    ]
    init_exprs = [
        f"xxhash64({seed}, '{axis}', src) / pow(2, 63) * pull AS {axis}"
        for axis in axes
    ]
    return checkpoint(
        reduce(
            DataFrame.union,
            (_sum_vectors(part.selectExpr("id", *init_exprs)) for part in parts),
        )
    )


def _propagate_sums(
    neighbours: Edges, sums: DataFrame, scales: DataFrame
) -> list[DataFrame]:
    """Propagate ``sums`` for one iteration and return one DataFrame per batch of dimensions.

    ``scales`` holds each vertex's weight and the L2 norm of its full vector.
    """
    propagated = []
    for axes in batched(sums.columns[1:], AXES_PER_PASS):
        weighted = sums.join(scales, "id").selectExpr(
            "id", *(f"{axis} / length * pull AS {axis}" for axis in axes)
        )
        propagated.append(
            checkpoint(
                _sum_vectors(
                    neighbours.send(weighted)
                    .selectExpr("dst AS id", *axes)
                    .union(weighted)
                )
            )
        )
    return propagated


def _sum_vectors(vectors: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(axis).alias(axis) for axis in vectors.columns[1:])
    return vectors.groupBy("id").agg(*sum_exprs).sortWithinPartitions("id")


def _join_on_id(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.join(right, "id"), dfs)


def _l2_norm_expr(axes: list[str]) -> str:
    return f"greatest(sqrt({' + '.join(f'{axis} * {axis}' for axis in axes)}), 1e-300d) AS length"


def _normalize_vectors(vectors: DataFrame, axes: list[str]) -> DataFrame:
    return vectors.selectExpr("*", _l2_norm_expr(axes)).selectExpr(
        "id", *(f"{axis} / length AS {axis}" for axis in axes)
    )
