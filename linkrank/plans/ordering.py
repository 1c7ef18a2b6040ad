"""Compute row numbers and running totals without sorting an entire table or large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, spark_partition_id

from linkrank.plans.lineage import checkpoint
from linkrank.plans.skew import HotKeys, join_broadcast_or_salted

# Largest top-N result that is merged in a single task. Larger results are numbered with a distributed sort.
SHORT_LIST_ROWS = 10_000

# Maximum total number of rows across the partial top-N results of all tasks.
_MAX_MERGE_ROWS = 20_000_000

Order = Sequence[Column | str]


def top_n(df: DataFrame, order: Order, limit: int | None = None) -> DataFrame:
    """Return the first ``limit`` rows (all if None) by ``order``, with a 1-based row number as ``position``."""
    if limit is not None and limit < 0:
        raise ValueError(f"The limit must not be negative, got {limit}.")
    if limit is not None and limit <= SHORT_LIST_ROWS:
        return take_ordered(df, order, limit).withColumn(
            "position", row_number().over(Window.orderBy(*order))
        )
    numbered = (
        add_running_total(df, [], order, lit(1))
        .drop("total")
        .withColumnRenamed("running", "position")
    )
    return numbered if limit is None else numbered.filter(col("position") <= limit)


def take_ordered(df: DataFrame, order: Order, limit: int) -> DataFrame:
    """Return the first ``limit`` rows by ``order``, for limits up to ``SHORT_LIST_ROWS``.

    Each task computes a local top-N and a single task merges them. Inputs with very many partitions are coalesced
    first to bound the size of that merge.
    """
    return df.coalesce(_MAX_MERGE_ROWS // max(limit, 1)).orderBy(*order).limit(limit)


def top_n_per_group(df: DataFrame, group: str, order: Order, limit: int) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number as ``position``.

    Spark pushes limits of up to 1,000 down into the map tasks, so large groups are pruned before the shuffle.
    """
    position = row_number().over(Window.partitionBy(group).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= limit)


def add_row_number_per_group(
    df: DataFrame, group: str, order: Order, *, at_most: int | None = None
) -> DataFrame:
    """Add a 1-based row number per group as ``position``. Groups too large for one task use a distributed sort.

    Passing a known upper bound on group size as ``at_most`` may allow hot key detection to be skipped.
    """
    hot_keys = HotKeys.find(df, group, at_most=at_most)
    position = row_number().over(Window.partitionBy(group).orderBy(*order)).cast("long")
    regular_df, hot_df = hot_keys.split(df)
    regular_df = regular_df.withColumn("position", position)
    if not hot_keys:
        return regular_df
    hot_df = add_running_total(hot_df, [group], order, lit(1))
    return regular_df.unionByName(
        hot_df.drop("total").withColumnRenamed("running", "position")
    )


def add_running_total(
    df: DataFrame, group_cols: Sequence[str], order: Order, amount: Column
) -> DataFrame:
    """Add ``running``, the inclusive cumulative sum of ``amount`` within each group, and the group's ``total``.

    Rows are range-partitioned. Each partition computes a local cumulative sum, offset by the sums of the preceding
    partitions. The checkpoint pins the range boundaries, which Spark resamples on every execution. ``group_cols`` must
    not contain null values.
    """
    ranges = checkpoint(
        df.repartitionByRange(*group_cols, *order).withColumns(
            {"_range": spark_partition_id(), "_amount": amount}
        )
    )
    keys = [*group_cols, "_range"]
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        ranges.groupBy(*keys)
        .agg(F.sum("_amount").alias("_sum"))
        .select(
            *keys,
            (F.sum("_sum").over(group_window.orderBy("_range")) - col("_sum")).alias(
                "_before"
            ),
            F.sum("_sum").over(group_window).alias("total"),
        )
    )
    local_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        join_broadcast_or_salted(ranges, offsets, keys)
        .withColumn("running", col("_before") + F.sum("_amount").over(local_window))
        .drop("_range", "_amount", "_before")
    )
