"""Size shuffle partitions and keep the partitioning fixed for the duration of an iterative job."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

TASK_ROWS_SETTING = "spark.linkrank.taskRows"
DEFAULT_TASK_ROWS = 2_000_000
MIN_TASK_ROWS = 50_000
MIN_PARTITIONS = 2

# Below this many task waves, a partial last wave leaves cores idle for much of the stage, so the partition count is
# rounded up to a multiple of the core count.
_TASK_WAVE_THRESHOLD = 8

# Used to estimate row counts from file sizes. This is roughly the size of one triple in Parquet.
_FILE_BYTES_PER_ROW = 16
# With adaptive query execution (AQE), the second setting overrides the first if it is set.
_PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)

# Per (session, setting): the original value under the key None, then the values of the active ``overridden`` blocks.
_conf_overrides: dict[tuple[str, str], dict[object, str | None]] = {}
_conf_overrides_lock = threading.Lock()


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the configured upper limit on the average number of rows per partition."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def partitions_for(spark: SparkSession, n_rows: int) -> int:
    """Choose a partition count that keeps every core busy and every partition small enough to fit in memory."""
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = -(-n_rows // get_rows_per_task(spark))
    if n_cores < n_partitions < _TASK_WAVE_THRESHOLD * n_cores:
        return -(-n_partitions // n_cores) * n_cores
    return max(MIN_PARTITIONS, min(n_cores, n_rows // MIN_TASK_ROWS), n_partitions)


def estimate_join_rows(left: DataFrame, right: DataFrame, on: str) -> int:
    """Estimate a join's combined input and output row count from the per-key counts of each side."""
    join_keys = left.selectExpr(on, "true AS is_left").union(
        right.selectExpr(on, "false")
    )
    key_counts = join_keys.groupBy(on).agg(
        expr("count_if(is_left) * count_if(NOT is_left) + count(*) AS n_rows")
    )
    return key_counts.agg(F.sum("n_rows")).first()[0] or 0


def shuffle_partitions_for_files(df: DataFrame) -> AbstractContextManager[None]:
    """Set the shuffle partition count for a ``with`` block from the size of ``df``'s input files, without a scan.

    The session's partition count is left unchanged if it is already higher or if ``df`` is not backed by files.
    """
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(i) for i in range(leaves.size()))
    relations = (
        source.relation()
        for source in sources
        if source.nodeName() == "LogicalRelation"
    )
    n_bytes = sum(
        rel.sizeInBytes()
        for rel in relations
        if rel.getClass().getSimpleName() == "HadoopFsRelation"
    )
    n_partitions = (
        partitions_for(spark, n_bytes // _FILE_BYTES_PER_ROW) if n_bytes else 0
    )
    to_increase = [
        name
        for name in _PARTITION_SETTINGS
        if int(spark.conf.get(name) or n_partitions) < n_partitions
    ]
    return overridden(spark, dict.fromkeys(to_increase, str(n_partitions)))


def co_partitioned(spark: SparkSession, n_rows: int) -> AbstractContextManager[None]:
    """Configure a ``with`` block so that tables hash-partitioned on the same key join without a shuffle.

    AQE picks a new partition count for every shuffle, and a checkpoint taken under AQE loses its partitioning metadata,
    so a loop would reshuffle its edges in every iteration. Inside the block, all shuffles use one partition count,
    sized for ``n_rows``, and automatic broadcast joins are disabled.
    """
    return overridden(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(partitions_for(spark, n_rows)),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            # Nearly every id in the loop state is in the graph, so a Bloom filter adds a job without pruning rows.
            "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
            # Collect lists directly from already sorted rows, avoiding two extra sorts.
            "spark.sql.execution.replaceHashWithSortAgg": "true",
            # Let identical stages reuse the same compiled class across iterations.
            "spark.sql.codegen.useIdInClassName": "false",
        },
    )


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for a ``with`` block. The original values are restored even if blocks overlap."""
    token = object()
    session_id = spark._jsparkSession.sessionUUID()
    try:
        with _conf_overrides_lock:
            for name, value in settings.items():
                _conf_overrides.setdefault(
                    (session_id, name), {None: spark.conf.get(name, None)}
                )[token] = value
                spark.conf.set(name, value)
        yield
    finally:
        with _conf_overrides_lock:
            for name in settings:
                if token in (overrides := _conf_overrides.get((session_id, name), {})):
                    del overrides[token]
                    _set_or_unset(spark, name, list(overrides.values())[-1])
                    if len(overrides) == 1:
                        del _conf_overrides[session_id, name]


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same settings, so a job can change them without affecting concurrent jobs."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name) or name.startswith(
            ("spark.linkrank.", "spark.checkpoint.")
        ):
            if session.conf.get(name, None) != value:
                session.conf.set(name, value)
    return session


def _set_or_unset(spark: SparkSession, name: str, value: str | None) -> None:
    if value is None:
        spark.conf.unset(name)
    else:
        spark.conf.set(name, value)
