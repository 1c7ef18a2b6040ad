"""Utilities for processing Arrow batches in Python workers with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 20


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args: Any
) -> Callable[[], T]:
    """Broadcast ``args`` and return a getter that lazily evaluates ``factory(*args)`` once per worker process."""
    broadcast = spark.sparkContext.broadcast({"data": args})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["data"])
        return cache["built"]

    return get_or_create


def make_row_udf(
    function: Callable[..., Any], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``function`` row by row. The first input must be a text column."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [
            pa.array(
                list(
                    map(
                        function, *(column[row_slice].to_pylist() for column in columns)
                    )
                ),
                arrow_type,
            )
            for row_slice in slice_by_bytes(columns[0])
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return make_batch_udf(process_batch, result_type)


def make_batch_udf(
    function: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF, marked nondeterministic so that filtering on its result does not evaluate it twice."""
    return arrow_udf(function, result_type).asNondeterministic()


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split an array without nulls into slices of at most ``max_bytes``. An oversized text gets its own slice."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs with the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into two arrays: each element's run index and its offset within that run."""
    run_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        run_indices,
        np.arange(len(run_indices)) - sizes_to_offsets(sizes)[run_indices],
    )


def probe_groups(
    build_df: DataFrame,
    probe_df: DataFrame,
    search: Callable[[pa.Table, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    n_partitions: int,
) -> DataFrame:
    """Cogroup both inputs by the integer ``group`` column and call ``search`` on each group's build and probe rows.

    Each group's build side is held in memory and must be bounded. The probe side is streamed and can be any size.
    """

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        build_side = {}
        for (group, is_probe), runs in groupby(
            _iter_group_runs(batches), key=lambda run: run[0]
        ):
            group_batches = (batch for _, batch in runs)
            if not is_probe:
                build_side = {group: pa.Table.from_batches(list(group_batches))}
            elif group in build_side:
                yield from search(build_side[group], group_batches)

    combined = build_df.withColumn("is_probe", lit(0)).unionByName(
        probe_df.withColumn("is_probe", lit(1)), allowMissingColumns=True
    )
    return (
        combined.repartition(n_partitions, "group")
        .sortWithinPartitions("group", "is_probe")
        .mapInArrow(search_partition, schema)
    )


def _iter_group_runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    for batch in batches:
        keys = 2 * batch["group"].to_numpy() + batch["is_probe"].to_numpy()
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(keys, prepend=-1)), len(keys)]
        ):
            yield divmod(int(keys[start]), 2), batch.slice(start, stop - start)


class WordCache:
    """Memoizes an expensive per-word function, limiting the cache to ``max_bytes``.

    The newest entries are evicted first, because frequent words tend to be seen early.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        value_type: pa.DataType,
        max_bytes: int = 48 << 20,
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._values = pa.array([], value_type)

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.cast(pa.string()).dictionary_encode()
        # Build the hash table on the smaller side (this batch's distinct words) and probe it with the cached words.
        codes = pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[codes[codes >= 0]] = np.flatnonzero(codes >= 0)
        misses = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, misses])
        self._values = pa.concat_arrays(
            [
                self._values,
                *(
                    self._compute(misses[row_slice])
                    for row_slice in slice_by_bytes(misses, 1 << 15)
                ),
            ]
        )
        values = self._values.take(cache_indices).take(encoded.indices)
        while (
            len(self._words)
            and self._words.nbytes + self._values.nbytes > self._max_bytes
        ):
            n_retained = len(self._words) * 3 // 4
            self._words, self._values = (
                self._words[:n_retained],
                self._values[:n_retained],
            )
        return values
