"""Queries over the ``(node, run_date, score)`` rank history, which may contain duplicate rows and null scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    desc,
    inline,
    isnotnull,
    lag,
    lit,
    percentile_approx,
    when,
)

from linkrank.plans.lineage import checkpoint, checkpoint_with_metrics
from linkrank.plans.ordering import add_running_total
from linkrank.plans.skew import join_skewed, join_broadcast_or_salted

# The rank error of an approximate quantile is at most the number of pages divided by this value.
QUANTILE_ACCURACY = 10_000


def clean_rank_history(history: DataFrame) -> DataFrame:
    """Return ``(run_date, node, rank)`` for all runs, dropping duplicates and null scores."""
    return (
        history.filter("score IS NOT NULL")
        .selectExpr("run_date", "node", "score AS rank")
        .distinct()
    )


def latest_ranks(history: DataFrame) -> DataFrame:
    """Return the rank vector of the latest run."""
    latest = history.filter(
        (col("run_date") == _latest_run_date(history)) & isnotnull("score")
    )
    return latest.groupBy("node").agg(F.max("score").alias("rank"))


def previous_ranks(history: DataFrame) -> DataFrame:
    """Return the rank vector of the second most recent run, or an empty DataFrame if there is none."""
    return latest_ranks(history.filter(col("run_date") < _latest_run_date(history)))


def rank_positions(history: DataFrame) -> DataFrame:
    """Compute each page's ``position`` and ``percentile`` per run, and its ``places_gained`` since the previous run.

    Tied scores share a position. Only the distinct scores of a run are sorted, so the many pages whose score is just
    the teleport term collapse into one row.
    """
    ranks = checkpoint(clean_rank_history(history))
    rank_counts, metrics = checkpoint_with_metrics(
        ranks.groupBy("run_date", "rank").count(), {"largest_tie": F.max("count")}
    )
    run_dates = (
        rank_counts.select("run_date")
        .distinct()
        .withColumn("preceding_run", lag("run_date").over(Window.orderBy("run_date")))
    )
    positions = join_broadcast_or_salted(
        add_running_total(rank_counts, ["run_date"], [desc("rank")], col("count")),
        run_dates,
        "run_date",
    )
    positions = positions.selectExpr(
        "run_date",
        "rank",
        "preceding_run",
        "running - count + 1 AS position",
        "(total - running + count) / total AS percentile",
    )
    node_window = Window.partitionBy("node").orderBy("run_date")
    was_in_preceding_run = lag("run_date").over(node_window) == col("preceding_run")
    places_gained = when(
        was_in_preceding_run, lag("position").over(node_window) - col("position")
    )
    node_positions = join_skewed(
        ranks, positions, ["run_date", "rank"], at_most=metrics["largest_tie"]
    )
    return node_positions.select(
        "run_date",
        "node",
        "position",
        "percentile",
        places_gained.alias("places_gained"),
    )


def rank_quantiles(history: DataFrame, permilles: Sequence[int]) -> DataFrame:
    """Compute each run's approximate ``score`` quantile at every ``permille``, without a sort."""
    fractions = [permille / 1000 for permille in permilles]
    return (
        clean_rank_history(history)
        .groupBy("run_date")
        .agg(
            count("*").alias("n_pages"),
            percentile_approx("rank", fractions, QUANTILE_ACCURACY).alias("score"),
        )
        .withColumn("permille", lit(list(permilles)))
        .select("run_date", "n_pages", inline(arrays_zip("permille", "score")))
        .select("run_date", "permille", "n_pages", "score")
    )


def _latest_run_date(history: DataFrame) -> Column:
    return history.agg(F.max("run_date")).scalar()
