"""Truncate lineage with reliable checkpoints and Parquet staging, both of which survive executor loss."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from linkrank.files import HadoopFileSystem
from linkrank.plans.partitioning import overridden
from linkrank.plans.workspace import borrowed_folder, scratch_folder, get_shared_folder

SIZE_STATS_INTERVAL = 8


def checkpoint(frame: DataFrame, iteration: int | None = None) -> DataFrame:
    """Checkpoint ``frame`` to the shared folder and return it with its lineage truncated.

    Loops pass their 1-based ``iteration`` to use ``checkpoint_with_size_stats`` every ``SIZE_STATS_INTERVAL``
    iterations.
    """
    if _should_measure_size(iteration):
        return checkpoint_with_size_stats(frame)
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_with_size_stats(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` with accurate size statistics.

    A regular checkpoint inherits its plan's size estimate, and joins multiply estimates. In a loop that self-joins its
    state, the estimate's digit count doubles each iteration, and computing it soon costs more than processing the data.
    """
    frame.persist()
    try:
        frame.count()
        return checkpoint(frame.select("*"))
    finally:
        frame.unpersist()


def checkpoint_with_metrics(
    frame: DataFrame, metrics: dict[str, Column], iteration: int | None = None
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``frame`` and evaluate the aggregates in ``metrics``, usually in the same pass."""
    if not metrics:
        return checkpoint(frame, iteration), {}
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    if _should_measure_size(iteration):
        checkpointed = checkpoint_with_size_stats(frame)
        return checkpointed, checkpointed.agg(*aggregates).first().asDict()
    observation = Observation()
    return checkpoint(frame.observe(observation, *aggregates)), observation.get


def checkpoint_counting(
    frame: DataFrame, condition: Column | None = None, iteration: int | None = None
) -> tuple[DataFrame, int]:
    """Checkpoint ``frame`` and count its rows, or only those matching ``condition`` if given."""
    count_expr = count("*") if condition is None else count_if(condition)
    checkpointed, metrics = checkpoint_with_metrics(
        frame, {"n_rows": count_expr}, iteration
    )
    return checkpointed, metrics["n_rows"]


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Configure Spark to delete a query's shuffle files on completion instead of waiting for garbage collection.

    A DataFrame built in the ``with`` block that includes a shuffle must be executed only once, e.g. by a checkpoint.
    """
    return overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def stage(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to the shared folder as Parquet and read it back.

    This suits large tables that are read several times, because later reads get column pruning and predicate pushdown.
    """
    return write_and_read(frame, scratch_folder(frame.sparkSession, "stage"))


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Stage ``frame`` as Parquet for the duration of a ``with`` block, then delete the staging folder."""
    with borrowed_folder(frame.sparkSession, "stage") as folder:
        yield write_and_read(frame, folder)


class StageChain:
    """Stages a sequence of DataFrames, each derived from the previous one, and keeps only the latest on disk."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def advance(self, frame: DataFrame) -> DataFrame:
        previous_folder, self._folder = self._folder, scratch_folder(
            frame.sparkSession, "stage"
        )
        staged_df = write_and_read(frame, self._folder)
        if previous_folder is not None:
            HadoopFileSystem(frame.sparkSession, previous_folder).remove(
                previous_folder
            )
        return staged_df


def write_and_read(frame: DataFrame, folder: str) -> DataFrame:
    """Write ``frame`` to a new ``folder`` as Parquet and read it back."""
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


@contextmanager
def cached(saved: DataFrame) -> Iterator[DataFrame]:
    """Persist the RDD behind a ``checkpoint`` result in executor memory or on disk for a ``with`` block.

    ``DataFrame.persist`` would apply only to its first reference in a plan. The others would reread the shared folder.
    """
    rdd = saved._jdf.logicalPlan().rdd()
    rdd.persist(
        saved.sparkSession._jvm.org.apache.spark.storage.StorageLevel.MEMORY_AND_DISK()
    )
    try:
        yield saved
    finally:
        rdd.unpersist(False)


def _should_measure_size(iteration: int | None) -> bool:
    return iteration is not None and iteration % SIZE_STATS_INTERVAL == 0
