"""Ingest dumps into Parquet once, so that later rankings read one predicate instead of reparsing all the text."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, pmod, regexp_replace

from linkrank.functions.terms import format_iri
from linkrank.sources.lines import file_name, list_files, read_files, with_file_names
from linkrank.sources.ntriples import (
    MALFORMED,
    SKIPPED,
    STATEMENT,
    extract_malformed_lines,
    parse_lines,
    clear_valid_line_text,
)
from linkrank.sources.versions import VersionedFolder

# Predicates are too numerous and too long to use as partition values, so they are hashed into buckets.
PREDICATE_BUCKETS = 8

_LINES_SCHEMA = "uri string, line_text string, s string, p string, o string, kind string, bucket int"
_COUNT_COLUMNS = ["n_lines", "n_triples", "n_links", "n_skipped", "n_malformed"]
_LEDGER_SCHEMA = f"uri string, size bigint, {' bigint, '.join(_COUNT_COLUMNS)} bigint"
_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "uri": pa.string(), "size": pa.int64()}
)


class DumpStore:
    """A store of parsed statements, malformed lines and a ledger of ingested files.

    All three are committed atomically, and files are identified by full path and size. Loads are therefore
    idempotent: repeating a load or retrying an interrupted one never stores a line twice.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._loads = VersionedFolder(spark, root)

    def load(self, path: str, link_predicate: str) -> None:
        """Ingest the files at ``path`` that are not yet in the ledger. The text is scanned once and never shuffled."""
        listing = pa.Table.from_pylist(
            [entry._asdict() for entry in list_files(self._spark, path)],
            _LISTING_SCHEMA,
        )
        new_files = self._spark.createDataFrame(listing).join(
            self.files(), ["uri", "size"], "left_anti"
        )
        if not (paths := [row.path for row in new_files.collect()]):
            return
        lines = read_files(self._spark, paths)
        parsed_df = clear_valid_line_text(parse_lines(lines)).withColumn(
            "bucket", _bucket(col("p"))
        )
        with self._loads.commit() as version_dir:
            sorted_df = parsed_df.sortWithinPartitions("kind", "bucket", "p")
            sorted_df.write.partitionBy("kind", "bucket").parquet(
                f"{version_dir}/lines"
            )
            _build_ledger_entries(
                new_files, self._lines([version_dir]), link_predicate
            ).write.parquet(f"{version_dir}/ledger")

    def triples(self, predicate: str | None = None) -> DataFrame:
        """Return ``(s, p, o, file_name)``, including duplicates. Filtering by ``predicate`` prunes other buckets."""
        statements = self._lines().filter(col("kind") == STATEMENT)
        if predicate is not None:
            term = lit(format_iri(predicate))
            statements = statements.filter(
                (col("bucket") == _bucket(term)) & (col("p") == term)
            )
        return with_file_names(statements.select("s", "p", "o", "uri"))

    def quarantine(self) -> DataFrame:
        """Return ``(file_name, line_text, reason)`` for each malformed line."""
        return with_file_names(extract_malformed_lines(self._lines()).drop("bucket"))

    def ledger(self) -> DataFrame:
        """Return line counts per ``file_name``, where ``n_lines = n_triples + n_skipped + n_malformed``."""
        by_file_name = self.files().groupBy(file_name(col("uri")).alias("file_name"))
        return by_file_name.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))

    def files(self) -> DataFrame:
        """Return the ledger counts for each file, keyed by ``uri`` and ``size``."""
        paths = [
            f"{version_dir}/ledger" for version_dir in self._loads.versions().values()
        ]
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(*paths)

    def _lines(self, version_dirs: list[str] | None = None) -> DataFrame:
        paths = [
            f"{version_dir}/lines"
            for version_dir in version_dirs or self._loads.versions().values()
        ]
        return (
            self._spark.read.schema(_LINES_SCHEMA)
            .option("ignoreInvalidPartitionPaths", True)
            .parquet(*paths)
        )


def _bucket(predicate: Column) -> Column:
    return pmod(F.hash(predicate), lit(PREDICATE_BUCKETS))


def _build_ledger_entries(
    files: DataFrame, lines: DataFrame, link_predicate: str
) -> DataFrame:
    """Count lines per file, left joining from the listing so that empty files get a row.

    The join key is the URI path, because the listing and Spark's reader format the host differently.
    """
    kind = col("kind")
    uri_path = regexp_replace("uri", "^[^/]*(//[^/]*)?", "")
    counts = lines.groupBy("uri").agg(
        count("*").alias("n_lines"),
        count_if(kind == STATEMENT).alias("n_triples"),
        count_if(col("p") == format_iri(link_predicate)).alias("n_links"),
        count_if(kind == SKIPPED).alias("n_skipped"),
        count_if(kind == MALFORMED).alias("n_malformed"),
    )
    joined_df = files.withColumn("place", uri_path).join(
        counts.withColumn("place", uri_path).drop("uri"), "place", "left"
    )
    return joined_df.select("uri", "size", *_COUNT_COLUMNS).fillna(0)
