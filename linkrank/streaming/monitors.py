"""Streaming aggregations that monitor change feed activity."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lag,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

from linkrank.functions.terms import format_iri
from linkrank.streaming.job import ChangeAggregation

_MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_HOUR = 3_600


class LinkActivity(ChangeAggregation):
    """Count adds and deletes per UTC hour and predicate, to help decide when to recompute ranks.

    Late changes update their event-time hour. ``n_late`` counts changes whose publish delay exceeds ``late_seconds``.
    """

    key = ("hour_start", "p")
    schema = (
        "hour_start timestamp, p string, n_adds bigint, n_deletes bigint, n_late bigint"
    )

    def __init__(self, spark: SparkSession, root: str, late_seconds: int):
        super().__init__(spark, root)
        self._late_seconds = late_seconds

    def measure(self, changes: DataFrame) -> DataFrame:
        delay_micros = unix_micros("published_at") - unix_micros("changed_at")
        return changes.select(
            "change_id",
            _window_start(_SECONDS_PER_HOUR).alias("hour_start"),
            "p",
            (col("op") == "add").cast("long").alias("n_adds"),
            (col("op") == "delete").cast("long").alias("n_deletes"),
            (delay_micros > self._late_seconds * _MICROS_PER_SECOND)
            .cast("long")
            .alias("n_late"),
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.key).agg(
            *(F.sum(name).alias(name) for name in ("n_adds", "n_deletes", "n_late"))
        )


class LinkBursts(ChangeAggregation):
    """Sessionize each page's new inbound links into bursts, which can indicate rank manipulation.

    Consecutive adds in a burst are at most ``gap_seconds`` apart. Adds are pre-aggregated into tumbling windows of that
    length, so all adds in a window belong to the same burst. This keeps one row per page and window regardless of link
    volume, and a late add that bridges two bursts only updates its own window.
    """

    key = ("node", "slot")
    schema = "node string, slot timestamp, first_at timestamp, last_at timestamp, n_adds bigint"

    def __init__(
        self, spark: SparkSession, root: str, predicate: str, gap_seconds: int
    ):
        super().__init__(spark, root)
        self._predicate = predicate
        self._gap_seconds = gap_seconds

    def measure(self, changes: DataFrame) -> DataFrame:
        return (
            changes.filter(
                (col("op") == "add") & (col("p") == format_iri(self._predicate))
            )
            .withColumns({"node": col("o"), "slot": _window_start(self._gap_seconds)})
            .selectExpr(
                "change_id",
                *self.key,
                "changed_at AS first_at",
                "changed_at AS last_at",
                "1L AS n_adds",
            )
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return _aggregate_spans(df, *self.key)

    def bursts(self, min_adds: int) -> DataFrame:
        """Return ``(node, first_at, last_at, n_adds)`` for bursts with at least ``min_adds`` added links."""
        node_window = Window.partitionBy("node").orderBy("slot")
        gap_micros = unix_micros("first_at") - unix_micros(
            lag("last_at").over(node_window)
        )
        sessionized = (
            self.table()
            .withColumn(
                "starts_burst", gap_micros > self._gap_seconds * _MICROS_PER_SECOND
            )
            .withColumn("burst", count_if("starts_burst").over(node_window))
        )
        return (
            _aggregate_spans(sessionized, "node", "burst")
            .filter(col("n_adds") >= min_adds)
            .drop("burst")
        )


def _window_start(window_seconds: int) -> Column:
    """Floor ``changed_at`` to the start of its epoch-aligned tumbling window, regardless of session time zone."""
    event_micros = unix_micros("changed_at")
    return timestamp_micros(
        event_micros - pmod(event_micros, lit(window_seconds * _MICROS_PER_SECOND))
    )


def _aggregate_spans(df: DataFrame, *group_cols: str) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("n_adds").alias("n_adds"),
    )
