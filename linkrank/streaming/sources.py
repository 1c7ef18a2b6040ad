"""File-based streaming sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_seconds, width_bucket
from pyspark.sql.streaming import DataStreamReader

from linkrank.sources.lines import (
    TEXT_OPTIONS,
    lines_by_uri,
    list_files,
    with_file_names,
    write_lines,
)
from linkrank.sources.tables import SCHEMAS

# By default, Spark ignores files over a week older than the newest one, which can skip moved or copied files.
_UNLIMITED_FILE_AGE = "365000d"


def read_change_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the change feed from Parquet files arriving in ``input_dir``."""
    reader = _create_stream_reader(spark, files_per_batch).option(
        "recursiveFileLookup", True
    )
    return reader.schema(SCHEMAS["triple_changes"]).parquet(input_dir)


def read_line_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``(file_name, line_text)`` from text files arriving in ``input_dir`` or its subdirectories."""
    list_files(spark, input_dir)
    return with_file_names(
        lines_by_uri(
            _create_stream_reader(spark, files_per_batch).text(
                input_dir, **TEXT_OPTIONS
            )
        )
    )


def replay_changes(changes: DataFrame, staging_dir: str, n_batches: int) -> DataFrame:
    """Replay stored changes in roughly ``n_batches`` micro-batches via a new ``staging_dir``, e.g. for a backfill."""
    publish_time = unix_seconds("published_at")
    min_time, max_time = changes.agg(F.min(publish_time), F.max(publish_time)).first()
    period = width_bucket(
        publish_time, lit(min_time or 0), lit((max_time or 0) + 1), n_batches
    )
    changes.withColumn("period", period).write.partitionBy("period").parquet(
        staging_dir
    )
    return read_change_stream(
        changes.sparkSession,
        staging_dir,
        _files_per_batch(changes.sparkSession, staging_dir, n_batches),
    )


def replay_lines(lines: DataFrame, staging_dir: str, n_batches: int) -> DataFrame:
    """Replay a dump's lines in roughly ``n_batches`` micro-batches via a new ``staging_dir``."""
    write_lines(lines, staging_dir)
    return read_line_stream(
        lines.sparkSession,
        staging_dir,
        _files_per_batch(lines.sparkSession, staging_dir, n_batches),
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE)
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )


def _files_per_batch(spark: SparkSession, input_dir: str, n_batches: int) -> int:
    return max(1, -(-len(spark.read.text(input_dir).inputFiles()) // n_batches))
