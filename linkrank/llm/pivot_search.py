"""Exact top-k inner product search using a pivot-distance index (Jagadish et al., 2005).

An extra coordinate lifts all vectors onto a sphere, reducing maximum inner product search to nearest neighbour search.
Each vector is keyed by its nearest pivot and its distance to that pivot. A key range forms an annulus, and the triangle
inequality gives a lower bound on the distance from a query to any vector in it. The keys are range-partitioned into
cells, and each task searches one cell.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    min_by,
    pmod,
    row_number,
    size,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from linkrank.llm.batches import expand_runs, make_batch_udf, probe_groups
from linkrank.plans.lineage import stage, staged

_MAX_PIVOTS = 256
_SAMPLE_PER_PIVOT = 32
_PIVOT_ITERATIONS = 5
_ANNULUS_SIZE = 256
_MAX_BATCH_ELEMENTS = 1 << 21

# Capping the cell count limits the broadcast cell directory to 34 MB.
_MAX_CELLS = 1 << 20
_MIN_CELL_SIZE, _CELL_COMPONENTS = 1_000, 1 << 22

# Distances are computed from squared norms, so they are accurate to about 1e-8 of the radius.
# Bounds are widened by this relative tolerance to compensate.
_BOUND_TOLERANCE = 1e-6
_NO_SCORE = np.iinfo(np.int64).min + 1


@dataclass(frozen=True)
class PivotSpace:
    """The radius of the sphere that vectors are lifted onto, and the pivots used to index them."""

    radius: float
    pivots: np.ndarray

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        """Convert integer lists to matrix rows, zero-padded up to and including the lifted coordinate."""
        rows = np.zeros((len(vectors), self.pivots.shape[1]), np.int64)
        rows[expand_runs(vectors.value_lengths().to_numpy())] = (
            vectors.flatten().to_numpy()
        )
        return rows

    def lift(self, rows: np.ndarray) -> np.ndarray:
        points = rows.astype(float)
        points[:, -1] = np.sqrt(
            np.maximum(self.radius**2 - np.square(points).sum(axis=1), 0)
        )
        return points

    def distances(self, points: np.ndarray) -> np.ndarray:
        squared_norms = np.square(points).sum(axis=1)[:, None] + np.square(
            self.pivots
        ).sum(axis=1)
        return np.sqrt(np.maximum(squared_norms - 2 * points @ self.pivots.T, 0))

    def score_bounds(
        self,
        queries: np.ndarray,
        pivot: np.ndarray,
        inner: np.ndarray,
        outer: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound on the score for each query and annulus."""
        scale = np.linalg.norm(queries, axis=1, keepdims=True) / self.radius
        distance = self.distances(queries / np.where(scale > 0, scale, 1))[:, pivot]
        gap = np.maximum(np.maximum(distance - outer, inner - distance), 0)
        return scale * (self.radius**2 * (1 + _BOUND_TOLERANCE) - gap**2 / 2)


def top_k_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    block_size: int = 100_000,
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``(query_id, rank, vec_id, score)``, breaking ties by smallest id.

    Both inputs need a ``vec_id`` and an integer array ``vector``. Shorter vectors are zero-padded. Rows are
    deduplicated by id, keeping the first vector in sort order. Rows with a null id, vector or element are dropped, as
    are vectors whose norm is large enough for a score to overflow 64 bits.

    Each query first searches the cell with the highest upper bound, then only cells whose bound is at least its k-th
    score from that pass. Each task handles one cell and a block of about ``block_size`` queries. The pivots are fitted
    on at most 8,192 vectors.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}.")
    with staged(_filter_valid_vectors(vectors)) as vectors, staged(
        _filter_valid_vectors(queries)
    ) as queries:
        agg_exprs = count("*"), coalesce(F.max(size("vector")), lit(0)), F.max("square")
        n_vectors, n_dims, max_squared_norm = vectors.agg(*agg_exprs).first()
        n_queries, n_query_dims, _ = queries.agg(*agg_exprs).first()
        space = _fit_pivots(
            vectors,
            n_vectors,
            max(n_dims, n_query_dims),
            math.sqrt(max_squared_norm or 1),
        )
        parallelism = min(
            2 * vectors.sparkSession.sparkContext.defaultParallelism,
            n_vectors // _MIN_CELL_SIZE,
        )
        n_cells = min(
            max(1, parallelism, n_vectors * n_dims // _CELL_COMPONENTS), _MAX_CELLS
        )
        n_blocks = n_queries // block_size + 1
        queries = queries.select(
            "vec_id", "vector", pmod(xxhash64("vec_id"), lit(n_blocks)).alias("block")
        )
        with staged(_assign_cells(vectors, space, n_cells)) as cells:
            index = _CellIndex(
                cells, space, partial(_search_cell, space, k, skip_own_id), n_blocks
            )
            with staged(index.search(queries, _best_cell_mask)) as initial:
                threshold = when(count("*") == k, F.min("score")).alias("threshold")
                visited = initial.groupBy(col("query_id").alias("vec_id")).agg(
                    threshold, F.min("cell").alias("seen")
                )
                additional = index.search(
                    queries.join(visited, "vec_id", "left"), _candidate_cell_mask
                )
                rank = row_number().over(
                    Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
                )
                ranked = initial.union(additional).select(
                    "query_id", rank.alias("rank"), "vec_id", "score"
                )
                return stage(ranked.filter(col("rank") <= k))


class _CellIndex:
    """Vectors partitioned into cells, with a broadcast directory of the distance range per cell and pivot."""

    def __init__(
        self, cells: DataFrame, space: PivotSpace, search_cell: Callable, n_blocks: int
    ):
        annuli = (
            cells.groupBy("cell", "pivot")
            .agg(F.min("distance"), F.max("distance"))
            .toArrow()
        )
        directory = [column.to_numpy() for column in annuli.sort_by("cell").columns]
        self._route = partial(
            _route,
            space,
            cells.sparkSession.sparkContext.broadcast(directory),
            n_blocks,
        )
        self._search_cell = search_cell
        self._n_tasks = n_blocks * max(1, len(set(directory[0])))
        group_expr = f"explode(sequence(cell * {n_blocks}, (cell + 1) * {n_blocks} - 1)) AS group"
        self._members = cells.selectExpr("*", group_expr, "bigint(NULL) AS threshold")

    def search(self, queries: DataFrame, choose_cells: Callable) -> DataFrame:
        """Return ``(query_id, vec_id, score, cell)`` for the top matches in each cell selected for a query."""
        probe_schema = StructType([*queries.schema, StructField("group", LongType())])
        probes = queries.mapInArrow(partial(self._route, choose_cells), probe_schema)
        result_schema = "query_id bigint, vec_id bigint, score bigint, cell bigint"
        return probe_groups(
            self._members, probes, self._search_cell, result_schema, self._n_tasks
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.selectExpr("bigint(vec_id)", "cast(vector AS array<bigint>)")
        .withColumn(
            "square", expr("aggregate(vector, 0d, (total, x) -> total + double(x) * x)")
        )
        .filter(
            col("vec_id").isNotNull()
            & (col("square") < 2.0**63 * (1 - _BOUND_TOLERANCE))
        )
        .groupBy("vec_id")
        .agg(
            F.min("vector").alias("vector"), min_by("square", "vector").alias("square")
        )
    )


def _fit_pivots(
    vectors: DataFrame, n_vectors: int, n_dims: int, radius: float
) -> PivotSpace:
    """Fit the pivots with a few k-means iterations on a sample."""
    n_pivots = min(math.isqrt(n_vectors) // 4 + 1, _MAX_PIVOTS)
    sample_size = n_pivots * _SAMPLE_PER_PIVOT
    id_hash = xxhash64("vec_id")
    downsampled = vectors.filter(id_hash % max(n_vectors // (2 * sample_size), 1) == 0)
    sample = downsampled.orderBy(id_hash).limit(sample_size).toArrow()["vector"]
    space = PivotSpace(radius, np.zeros((n_pivots, n_dims + 1)))
    points = space.lift(space.matrix(sample.combine_chunks()))
    space.pivots[: len(points)] = points[:n_pivots]
    for _ in range(_PIVOT_ITERATIONS):
        nearest = space.distances(points).argmin(axis=1)
        for pivot in np.unique(nearest):
            space.pivots[pivot] = points[nearest == pivot].mean(axis=0)
    return space


def _assign_cells(vectors: DataFrame, space: PivotSpace, n_cells: int) -> DataFrame:
    """Range-partition vectors into cells. The key includes the id so that duplicate vectors do not cause skew."""

    def compute_key(batch: pa.Array) -> pa.Array:
        distances = space.distances(space.lift(space.matrix(batch)))
        return pa.StructArray.from_arrays(
            [distances.argmin(axis=1), distances.min(axis=1)], ["pivot", "distance"]
        )

    return (
        vectors.withColumn(
            "key",
            make_batch_udf(compute_key, "struct<pivot: bigint, distance: double>")(
                "vector"
            ),
        )
        .select("vec_id", "vector", "key.*")
        .repartitionByRange(n_cells, "pivot", "distance", "vec_id")
        .withColumn("cell", spark_partition_id().cast("long"))
    )


def _route(
    space: PivotSpace,
    directory: Broadcast,
    n_blocks: int,
    choose_cells: Callable,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    annulus_cells, *annuli = directory.value
    cells, starts = np.unique(annulus_cells, return_index=True)
    for batch in (
        _split_batches(batches, len(annulus_cells) * space.pivots.shape[1])
        if len(cells)
        else ()
    ):
        bounds = np.maximum.reduceat(
            space.score_bounds(space.matrix(batch["vector"]), *annuli), starts, axis=1
        )
        query_idx, cell_idx = np.nonzero(choose_cells(batch, cells, bounds))
        groups = cells[cell_idx] * n_blocks + batch["block"].to_numpy()[query_idx]
        yield batch.take(query_idx).append_column("group", pa.array(groups))


def _best_cell_mask(
    queries: pa.RecordBatch, cells: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    return cells == cells[bounds.argmax(axis=1), None]


def _candidate_cell_mask(
    queries: pa.RecordBatch, cells: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    return (bounds >= _get_thresholds(queries)[:, None]) & (
        cells != queries["seen"].fill_null(-1).to_numpy()[:, None]
    )


def _get_thresholds(queries: pa.RecordBatch) -> np.ndarray:
    return queries["threshold"].fill_null(_NO_SCORE).to_numpy()


def _split_batches(
    batches: Iterable[pa.RecordBatch], elements_per_row: int
) -> Iterator[pa.RecordBatch]:
    n_rows = _MAX_BATCH_ELEMENTS // elements_per_row + 1
    return (
        batch.slice(start, n_rows)
        for batch in batches
        for start in range(0, len(batch), n_rows)
    )


def _search_cell(
    space: PivotSpace,
    k: int,
    skip_own_id: bool,
    cell: pa.Table,
    probes: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top-k matches within one cell.

    Annuli are scanned in descending order of score bound, doubling the number per step, until the rest can be pruned.
    """
    cell = cell.sort_by([("pivot", "ascending"), ("distance", "ascending")])
    ids, pivot, distance = (
        cell[name].to_numpy() for name in ("vec_id", "pivot", "distance")
    )
    vectors = space.matrix(cell["vector"].combine_chunks())
    starts = np.flatnonzero(
        (np.diff(pivot, prepend=-1) != 0) | (np.arange(len(ids)) % _ANNULUS_SIZE == 0)
    )
    stops = np.append(starts[1:], len(ids))
    for batch in _split_batches(probes, len(starts) + _ANNULUS_SIZE + k):
        query_ids = batch["vec_id"].to_numpy()
        queries = space.matrix(batch["vector"])
        cutoffs = _get_thresholds(batch)
        bounds = space.score_bounds(
            queries, pivot[starts], distance[starts], distance[stops - 1]
        )
        scan_steps = np.log2(np.argsort(np.argsort(-bounds)) + 1).astype(int)
        top_scores = np.full((len(batch), k), _NO_SCORE)
        top_ids = np.zeros((len(batch), k), np.int64)
        for step in range(scan_steps.max() + 1):
            scan_mask = (scan_steps == step) & (
                bounds >= np.maximum(cutoffs, top_scores[:, -1])[:, None]
            )
            if not scan_mask.any():
                break
            for annulus in np.flatnonzero(scan_mask.any(axis=0)):
                query_idx = np.flatnonzero(scan_mask[:, annulus])
                members = slice(starts[annulus], stops[annulus])
                scores = _inner_products(
                    queries[query_idx], vectors[members], space.radius
                )
                scores[(query_ids[query_idx, None] == ids[members]) & skip_own_id] = (
                    _NO_SCORE
                )
                update_mask = scores.max(axis=1) >= np.maximum(
                    cutoffs[query_idx], top_scores[query_idx, -1]
                )
                _update_top_k(
                    top_scores,
                    top_ids,
                    query_idx[update_mask],
                    scores[update_mask],
                    ids[members],
                )
        rows, ranks = np.nonzero(
            (top_scores > _NO_SCORE) & (top_scores >= cutoffs[:, None])
        )
        columns = [
            query_ids[rows],
            top_ids[rows, ranks],
            top_scores[rows, ranks],
            pa.repeat(cell["cell"][0], len(rows)),
        ]
        yield pa.record_batch(columns, ["query_id", "vec_id", "score", "cell"])


def _inner_products(
    queries: np.ndarray, vectors: np.ndarray, radius: float
) -> np.ndarray:
    """Compute exact inner products, using much faster floating point when no partial sum can reach 2^53."""
    if np.linalg.norm(queries, axis=1).max() * radius < 2.0**52:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    return queries @ vectors.T


def _update_top_k(
    top_scores: np.ndarray,
    top_ids: np.ndarray,
    rows: np.ndarray,
    scores: np.ndarray,
    ids: np.ndarray,
) -> None:
    all_scores = np.hstack([top_scores[rows], scores])
    all_ids = np.hstack([top_ids[rows], np.broadcast_to(ids, scores.shape)])
    order = np.lexsort((all_ids, -all_scores))[:, : top_scores.shape[1]]
    top_scores[rows], top_ids[rows] = np.take_along_axis(
        all_scores, order, 1
    ), np.take_along_axis(all_ids, order, 1)
