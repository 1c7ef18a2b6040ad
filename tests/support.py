"""Shared test data builders and assertion helpers."""

import json
import math
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkrank.files import HadoopFileSystem
from linkrank.plans.partitioning import co_partitioned
from linkrank.sources.tables import SCHEMAS

LINK = "link"
BASE_TIME = datetime(2024, 4, 1, 12)


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame. ``schema`` is a DDL string or the name of a knowledge base table."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def write_tables(
    spark: SparkSession, data_dir: Path, tables: dict[str, list[tuple]]
) -> str:
    """Write knowledge base tables as Parquet files and return the directory path."""
    data_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_df(spark, rows, name).toArrow(), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def page_iri(name: object) -> str:
    return f"<{name}>"


def link_rows(
    edges: Iterable[tuple], predicate: str = LINK
) -> list[tuple[str, str, str]]:
    return [(page_iri(src), page_iri(predicate), page_iri(dst)) for src, dst in edges]


def make_triples_df(
    spark: SparkSession, edges: Iterable[tuple], extra_triples: Iterable[tuple] = ()
) -> DataFrame:
    """Create a DataFrame with one ``LINK`` triple per pair of page names, plus ``extra_triples``."""
    return make_df(spark, [*link_rows(edges), *extra_triples], "triples")


def make_change_row(
    change_id: int,
    op: str | None,
    src: object,
    dst: object,
    minute: float = 0,
    delay: float = 0,
) -> tuple:
    """Build a change feed row for a link changed ``minute`` minutes after ``BASE_TIME`` and published ``delay`` minutes later."""
    return (
        change_id,
        op,
        page_iri(src),
        page_iri(LINK),
        page_iri(dst),
        timestamp_at_minute(minute),
        timestamp_at_minute(minute + delay),
    )


def timestamp_at_minute(minutes: float) -> datetime:
    return BASE_TIME + timedelta(minutes=minutes)


class Stop(Exception):
    """Raised to simulate a job failure."""


def fail_before_commit(table_name: str, version: int) -> AbstractContextManager:
    """Simulate a job failure after ``version`` is written to the ``table_name`` directory but before it is committed."""
    original_touch = HadoopFileSystem.touch

    def touch_or_fail(fs: HadoopFileSystem, path: str) -> None:
        if f"/{table_name}/_committed/{version:012d}-" in path:
            raise Stop
        original_touch(fs, path)

    return patch.object(HadoopFileSystem, "touch", touch_or_fail)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order, with timestamps as naive UTC."""
    return sort_rows(
        zip(
            *(
                map(_strip_timezone, column.to_pylist())
                for column in df.toArrow().columns
            )
        )
    )


def collect_by_key(df: DataFrame) -> dict:
    """Map the first column to the second, or to a tuple if there are several value columns. Fails on duplicate keys."""
    rows = collect_sorted_rows(df)
    mapping = {row[0]: row[1] if len(row) == 2 else row[1:] for row in rows}
    assert len(mapping) == len(rows)
    return mapping


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort by non-float values first, so floating-point error cannot change which rows are compared."""

    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``df`` contains exactly the expected rows in any order, comparing floats to nine significant digits."""
    actual = collect_sorted_rows(df)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(*values)
            for values in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_rdd_lineage(df: DataFrame) -> str:
    return df._jdf.queryExecution().toRdd().toDebugString()


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute ``df`` and return the row count written by each shuffle, largest first. Requires a non-adaptive plan."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    row_counts = []
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            row_counts.append(node.metrics().apply("shuffleRecordsWritten").value())
    return sorted(row_counts, reverse=True)


@dataclass
class CheckpointMetrics:
    """A checkpoint's output ``columns``, plus the columns and row count of each shuffle and scan in its plan."""

    columns: list[str]
    shuffles: list[tuple[list[str], int]] = field(default_factory=list)
    scans: list[tuple[list[str], int]] = field(default_factory=list)


@contextmanager
def recorded_traffic(spark: SparkSession) -> Iterator[list[CheckpointMetrics]]:
    """Record metrics for each checkpoint in a ``with`` block, with AQE and automatic broadcast joins disabled."""
    df_class = type(spark.range(0))
    recorded_metrics = []
    original_checkpoint = df_class.checkpoint

    def checkpoint_and_record(df: DataFrame) -> DataFrame:
        checkpointed_df = original_checkpoint(df)
        metrics = CheckpointMetrics(df.columns)
        stack = [df._jdf.queryExecution().executedPlan()]
        while stack:
            node = stack.pop()
            name, children = node.nodeName(), node.children()
            stack += [children.apply(i) for i in range(children.size())]
            if name == "InMemoryTableScan":
                stack.append(node.relation().cachedPlan())
            elif name == "Exchange":
                metrics.shuffles.append(
                    _get_columns_and_row_count(node, "shuffleRecordsWritten")
                )
            elif name == "Scan ExistingRDD":
                metrics.scans.append(_get_columns_and_row_count(node, "numOutputRows"))
        recorded_metrics.append(metrics)
        return checkpointed_df

    with co_partitioned(spark, 0), patch.object(
        df_class, "checkpoint", checkpoint_and_record
    ):
        yield recorded_metrics


def get_max_shuffle_rows(recorded_metrics: Iterable[CheckpointMetrics]) -> int:
    return max(n_rows for metrics in recorded_metrics for _, n_rows in metrics.shuffles)


def _get_columns_and_row_count(node: JavaObject, metric: str) -> tuple[list[str], int]:
    return (
        StructType.fromJson(json.loads(node.schema().json())).names,
        node.metrics().apply(metric).value(),
    )


def _strip_timezone(value: object) -> object:
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-14)
    return actual == expected
