"""Salted joins and related utilities for handling skewed join keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from linkrank.plans.lineage import checkpoint, checkpoint_counting

HOT_KEY_ROWS_SETTING = "spark.linkrank.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
BROADCAST_BYTES_SETTING = "spark.linkrank.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 << 20

# Maximum number of hot keys to broadcast (12 bytes each).
BROADCAST_KEYS = 500_000
SHARD = "_shard"


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is salted across multiple tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


@dataclass(frozen=True)
class HotKeys:
    """A table's skewed keys and the number of shards to salt each one into.

    Keys are stored as hashes in ``(_key, _n_shards)`` DataFrames. A hash collision is harmless: both keys get salted.
    ``heaviest`` is capped to fit in a broadcast. Any remaining keys are in ``others`` and use a shuffle join, which
    none of them is frequent enough to skew. With no hot keys the instance is falsy and every method skips salting.
    """

    on: tuple[str, ...]
    heaviest: DataFrame | None = None
    others: DataFrame | None = None

    @classmethod
    def find(
        cls,
        df: DataFrame,
        on: str | Sequence[str],
        *,
        at_most: int | None = None,
        shard_rows: int | None = None,
    ) -> "HotKeys":
        """Detect hot keys in ``df`` by counting rows per key.

        The scan is skipped if ``at_most``, a known upper bound on rows per key, does not exceed the threshold.
        """
        on = (on,) if isinstance(on, str) else tuple(on)
        shard_rows = shard_rows or get_hot_key_threshold(df.sparkSession)
        if at_most is not None and at_most <= shard_rows:
            return cls(on)
        return cls._among(
            df.groupBy(xxhash64(*on).alias("key")).count(), on, shard_rows
        )

    @classmethod
    def from_counts(
        cls,
        counts_df: DataFrame,
        on: str,
        count: str,
        *,
        at_most: int,
        shard_rows: int | None = None,
    ) -> "HotKeys":
        """Like ``find``, but use precomputed counts: one row per key, with its row count in the ``count`` column."""
        shard_rows = shard_rows or get_hot_key_threshold(counts_df.sparkSession)
        if at_most <= shard_rows:
            return cls((on,))
        return cls._among(
            counts_df.select(xxhash64(on), count).toDF("key", "count"),
            (on,),
            shard_rows,
        )

    @classmethod
    def _among(
        cls, counts: DataFrame, on: tuple[str, ...], shard_rows: int
    ) -> "HotKeys":
        n_shards = f"shiftleft(1, int(ceil(log2(count / {shard_rows})))) AS _n_shards"
        hot, n_hot = checkpoint_counting(
            counts.filter(col("count") > shard_rows).selectExpr("key AS _key", n_shards)
        )
        if n_hot <= BROADCAST_KEYS:
            return cls(on, hot if n_hot else None)
        top_keys = checkpoint(
            hot.orderBy(desc("_n_shards"), "_key").limit(BROADCAST_KEYS)
        )
        return cls(
            on, top_keys, checkpoint(hot.join(broadcast(top_keys), "_key", "left_anti"))
        )

    def __bool__(self) -> bool:
        return self.heaviest is not None

    @property
    def join_keys(self) -> list[str]:
        return [*self.on, SHARD] if self else list(self.on)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with non-hot keys and rows with hot keys, in that order."""
        if not self:
            return df, df.limit(0)
        tagged_df = self._with_shard_count(df)
        return tagged_df.filter("_n_shards = 1").drop("_n_shards"), tagged_df.filter(
            "_n_shards > 1"
        ).drop("_n_shards")

    def spread(self, df: DataFrame) -> DataFrame:
        """Salt hot-key rows with a content hash, so shard assignment is deterministic across task retries.

        Floating-point, array and map columns are not hashed, because a retry may sum or collect them in another order.
        """
        if not self:
            return df
        stable_cols = [
            name
            for name, dtype in df.dtypes
            if not dtype.startswith(("float", "double", "array", "map"))
        ]
        shard = pmod(F.hash(xxhash64(lit(SHARD), *stable_cols)), col("_n_shards"))
        # A nullable join key gets a null check pushed down to the scan, which would hash every row twice.
        return (
            self._with_shard_count(df)
            .withColumn(SHARD, coalesce(shard, lit(0)))
            .drop("_n_shards")
        )

    def replicate(self, lookup_df: DataFrame, *, only_hot: bool = False) -> DataFrame:
        """Replicate each hot key's lookup rows across all of its shards."""
        if not self:
            return lookup_df
        tagged_df = self._with_shard_count(lookup_df).filter(
            col("_n_shards") > int(only_hot)
        )
        return tagged_df.withColumn(
            SHARD, expr("explode(sequence(0, _n_shards - 1))")
        ).drop("_n_shards")

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Run a salted join between the skewed ``df`` and ``lookup_df``, which has few rows per key.

        Exact duplicates in ``df`` hash to the same shard, so apply ``collapse_duplicates`` first.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"A salted join cannot keep unmatched lookup rows, as {how!r} would."
            )
        return (
            self.spread(df)
            .join(self.replicate(lookup_df), self.join_keys, how)
            .drop(SHARD)
        )

    def _with_shard_count(self, df: DataFrame) -> DataFrame:
        tagged_df = df.withColumn("_key", xxhash64(*self.on)).join(
            broadcast(self.heaviest), "_key", "left"
        )
        if self.others is not None:
            remaining_df = (
                tagged_df.filter("_n_shards IS NULL")
                .drop("_n_shards")
                .join(self.others, "_key", "left")
            )
            tagged_df = tagged_df.filter("_n_shards IS NOT NULL").unionByName(
                remaining_df
            )
        return tagged_df.drop("_key").fillna(1, ["_n_shards"])


def join_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    at_most: int | None = None,
) -> DataFrame:
    """Detect hot keys in ``df`` and run a salted join with ``lookup_df``."""
    return HotKeys.find(df, on, at_most=at_most).join(df, lookup_df, how)


def fits_broadcast(table: DataFrame) -> bool:
    """Scan ``table`` and return whether its estimated size is within the broadcast threshold."""
    max_bytes = int(
        table.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )
    row_text = concat_ws("", *(col(name).cast("string") for name in table.columns))
    row_bytes = octet_length(row_text) + 16 * len(table.columns)
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def join_broadcast_or_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Use a broadcast join if ``lookup_df`` is small enough, and a salted shuffle join otherwise.

    Pass ``keys_from`` to detect hot keys in a DataFrame that is cheaper to scan than ``df`` and contains all its keys.
    """
    if fits_broadcast(lookup_df):
        return df.join(
            broadcast(lookup_df), on if isinstance(on, str) else list(on), how
        )
    return HotKeys.find(df if keys_from is None else keys_from, on).join(
        df, lookup_df, how
    )


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Run-length encode exact duplicates, splitting long runs into several rows that a salted join can distribute."""
    max_run_length = get_hot_key_threshold(df.sparkSession)
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_last"))
        .withColumn(
            "_first", explode(sequence(lit(1), col("_last"), lit(max_run_length)))
        )
        .withColumn("_last", least("_last", col("_first") + (max_run_length - 1)))
    )


def expand_duplicates(collapsed_df: DataFrame) -> DataFrame:
    """Reverse ``collapse_duplicates``, preserving any columns added by later joins."""
    return collapsed_df.withColumn("_copy", explode(sequence("_first", "_last"))).drop(
        "_first", "_last", "_copy"
    )
