"""Read and write UTF-8 text files as DataFrames with one row per line.

An input path can be a file, a glob, a directory (read recursively) or a ``VersionedFolder`` (read at its latest
version). Part files in a ``file_name=NAME`` partition directory are treated as one logical file called ``NAME``. LF is
the only line separator.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    regexp_replace,
    replace,
    row_number,
    substr,
    substring_index,
    url_decode,
    when,
)

from linkrank.files import FileEntry, HadoopFileSystem
from linkrank.plans.lineage import checkpoint
from linkrank.plans.skew import join_broadcast_or_salted
from linkrank.sources.versions import VersionedFolder

TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
BYTE_ORDER_MARK = "\ufeff"

# Auxiliary tables stored alongside the N-Triples files in a versioned output.
_SIDE_TABLES = ("counts", "malformed", "rejected")
_DUMP_FILE = re.compile(r"\.nt(\.(gz|bz2|zst|lz4|snappy|deflate))?$")
_FILE_PARTITION_PREFIX = "file_name="


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or compressed text files as ``(file_name, line_text)``."""
    return with_file_names(read_lines_by_uri(spark, path))


def read_lines_by_uri(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(uri, line_text)``, avoiding the per-row file name parsing of ``read_lines``."""
    return lines_by_uri(_read_text(spark, path))


def read_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the given files as ``(uri, line_text)``, without glob expansion."""
    return lines_by_uri(spark.read.text(list(map(_escape_glob, paths)), **TEXT_OPTIONS))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(file_name, line_no, line_text)``, with 1-based line numbers per file.

    Large files are still split into blocks and read in parallel. The first pass counts the lines in each block to
    compute line offsets for the second pass. It also sums their bytes: if the total falls short of an uncompressed
    file's size, Spark has stripped a leading byte order mark (BOM), which is then restored.
    """
    block_keys = ["uri", "block"]
    lines = _read_text(spark, path).selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS block",
        "_metadata.file_size AS size",
        "monotonically_increasing_id() AS serial",
        "value",
    )
    file_window = Window.partitionBy(
        regexp_replace("uri", f"(/{_FILE_PARTITION_PREFIX}[^/]*)/[^/]*$", "$1")
    ).orderBy(*block_keys)
    n_missing_bytes = col("size") - F.sum("n_bytes").over(Window.partitionBy("uri"))
    is_bom_stripped = (
        col("uri").rlike(r"\.(nt|txt)$")
        & n_missing_bytes.isin(2, 3)
        & (col("block") == 0)
    )
    block_offsets = checkpoint(
        lines.groupBy(*block_keys, "size")
        .agg(
            *map(
                expr,
                (
                    "count(*) AS n_lines",
                    "sum(octet_length(value) + 1) AS n_bytes",
                    "min(serial) AS first",
                ),
            )
        )
        .select(
            *block_keys,
            (F.sum("n_lines").over(file_window) - expr("n_lines + first - 1")).alias(
                "offset"
            ),
            when(is_bom_stripped, col("first")).alias("marked"),
        )
    )
    line_text = concat(
        when(expr("serial = marked"), BYTE_ORDER_MARK).otherwise(""), "value"
    ).alias("line_text")
    return with_file_names(
        join_broadcast_or_salted(lines, block_offsets, block_keys).select(
            "uri", expr("serial + offset AS line_no"), line_text
        )
    )


def list_files(spark: SparkSession, path: str) -> list[FileEntry]:
    """List the input files for ``path``. Raise ``ValueError`` for hidden N-Triples files, which Spark silently skips."""
    entries = [
        entry
        for root in _resolve_input_paths(spark, path)
        for entry in HadoopFileSystem(spark, root).walk(root)
    ]
    if hidden_paths := [
        entry.path
        for entry in entries
        if entry.is_hidden and _DUMP_FILE.search(entry.path)
    ]:
        raise ValueError(
            f"Spark cannot read names that start with '_' or '.'. Rename {', '.join(hidden_paths)}."
        )
    return [entry for entry in entries if not entry.is_hidden]


def lines_by_uri(text_df: DataFrame) -> DataFrame:
    """Select ``(uri, line_text)`` from a batch or streaming text source."""
    return text_df.selectExpr("_metadata.file_path AS uri", "value AS line_text")


def with_file_names(df: DataFrame) -> DataFrame:
    """Replace the ``uri`` column with ``file_name``."""
    return df.withColumn("uri", file_name(col("uri"))).withColumnRenamed(
        "uri", "file_name"
    )


def file_name(uri: Column) -> Column:
    parent_dir = substring_index(substring_index(uri, "/", -2), "/", 1)
    partition_value = _percent_decode(
        _percent_decode(substr(parent_dir, lit(len(_FILE_PARTITION_PREFIX) + 1)))
    )
    return when(
        parent_dir.startswith(_FILE_PARTITION_PREFIX), partition_value
    ).otherwise(_percent_decode(substring_index(uri, "/", -1)))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write ``(file_name, line_text)`` rows as text files that round-trip through ``read_lines``.

    Each logical file is written as part files, so no single task has to handle a whole large file. Spark strips a
    leading byte order mark (BOM) from each part file on read. Lines that start with a BOM are therefore written to a
    separate part file, which is prefixed with an extra BOM.
    """
    lines = lines.select("file_name", "line_text")
    has_bom = col("line_text").startswith(BYTE_ORDER_MARK)
    is_first = (
        row_number().over(Window.partitionBy("file_name").orderBy("line_text")) == 1
    )
    prefixed_text = concat(when(is_first, BYTE_ORDER_MARK).otherwise(""), "line_text")
    bom_lines = lines.filter(has_bom).select("file_name", prefixed_text, ~is_first)
    output_lines = (
        lines.filter(~has_bom).withColumn("is_later", lit(True)).union(bom_lines)
    )
    output_lines.sortWithinPartitions("file_name", "is_later").drop(
        "is_later"
    ).write.partitionBy("file_name").text(path)


def write_numbered_lines(lines: DataFrame, path: str) -> None:
    """Write ``(file_name, line_no, line_text)`` rows as text, preserving line order across part files sorted by name."""
    sorted_lines = lines.repartitionByRange(
        "file_name", "line_no"
    ).sortWithinPartitions("file_name", "line_no")
    sorted_lines.select("file_name", "line_text").write.partitionBy("file_name").text(
        path
    )


def _read_text(spark: SparkSession, path: str) -> DataFrame:
    list_files(spark, path)
    return spark.read.text(_resolve_input_paths(spark, path), **TEXT_OPTIONS)


def _resolve_input_paths(spark: SparkSession, path: str) -> list[str]:
    if not path or not HadoopFileSystem(spark, path).matches(path):
        raise FileNotFoundError(f"There is no input at {path!r}.")
    versioned_folder = VersionedFolder(spark, path)
    if not versioned_folder.versions():
        return [path]
    latest_path = versioned_folder.latest()
    return [
        f"{latest_path}/{name}"
        for name in HadoopFileSystem(spark, path).names(latest_path)
        if name not in _SIDE_TABLES
    ]


def _escape_glob(path: str) -> str:
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
