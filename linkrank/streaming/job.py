"""Base classes and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from linkrank.operators.changes import valid_changes
from linkrank.plans.partitioning import overridden
from linkrank.sources.versions import UpsertTable

ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for streaming jobs that store their output tables and checkpoint under ``root``.

    Spark may replay a micro-batch after a restart. Batch n is committed to each table as version n + 1, and tables
    accept each version only once, which gives exactly-once semantics.
    """

    output_mode = "append"

    def __init__(self, root: str):
        self._progress = f"{root}/progress"

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query or resume it from its checkpoint. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self._progress)
            .foreachBatch(lambda batch_df, batch_id: self.write(batch_df, batch_id + 1))
        )
        # The query copies the session configuration at startup, so a temporary override is enough.
        with overridden(stream.sparkSession, ROCKSDB_STATE_SETTINGS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, before ``foreachBatch``."""
        return stream

    @abstractmethod
    def write(self, batch_df: DataFrame, version: int) -> None:
        """Commit one micro-batch. Must be idempotent for a given ``version``."""


class ChangeAggregation(StreamJob):
    """Base class for jobs that aggregate valid, deduplicated changes and upsert each micro-batch into a table.

    No watermark is set, because arbitrarily late changes must still be counted. The state store therefore retains every
    change, and uses RocksDB to keep that state off the executor heap.
    """

    output_mode = "update"
    key: tuple[str, ...]
    schema: str

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(root)
        self._table = UpsertTable(
            spark, f"{root}/table", self.schema, self.key, self.merge
        )

    @abstractmethod
    def measure(self, changes: DataFrame) -> DataFrame:
        """Map each relevant change to an aggregation input row with ``change_id`` and the ``schema`` columns."""

    @abstractmethod
    def merge(self, df: DataFrame) -> DataFrame:
        """Aggregate rows matching ``schema`` into one row per ``key``."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(self.measure(valid_changes(stream)))

    def write(self, batch_df: DataFrame, version: int) -> None:
        if not self._table.upsert(self.merge(batch_df), version):
            # The table already has this batch, but Spark only commits the state store if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()

    def table(self) -> DataFrame:
        """Return the aggregate table as of the latest committed micro-batch."""
        return self._table.read()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would shuffle every copy of a row to one task. Partial aggregation combines them map-side.
    """
    return (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg(expr("min(batch_time) = max(batch_time) AS is_new"))
        .filter("is_new")
        .drop("is_new")
    )
