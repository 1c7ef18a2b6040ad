"""Versioned outputs with atomic commits.

Spark's overwrite mode deletes the old files before writing new ones, so a failed job loses data and concurrent readers
see partial output. Instead, each write here goes to its own directory and is committed with an empty marker file::

    root/000000000007-5f0c.../part-00000.parquet
    root/_committed/000000000007-5f0c...

This requires no atomic rename, so it also works on object stores. Each root supports only one writer at a time.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from linkrank.files import HadoopFileSystem
from linkrank.plans.sieve import sift
from linkrank.plans.skew import join_broadcast_or_salted


class VersionedFolder:
    """A directory of numbered, atomically committed versions."""

    def __init__(self, spark: SparkSession, root: str):
        self._root = root.rstrip("/")
        self._markers = f"{self._root}/_committed"
        self._files = HadoopFileSystem(spark, root)
        self._written: dict[int, str] = {}

    def versions(self) -> dict[int, str]:
        """Return a mapping of committed version numbers to paths, oldest first."""
        return {
            int(name.split("-")[0]): f"{self._root}/{name}"
            for name in self._files.names(self._markers)
        }

    def latest(self) -> str:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"Nothing has been committed under {self._root}.")
        return versions[max(versions)]

    @contextmanager
    def commit(self, version: int | None = None) -> Iterator[str]:
        """Yield a new output path and commit it as ``version`` (default: the next version) if the block succeeds."""
        if version is None:
            version = max(self.versions(), default=-1) + 1
        name = f"{version:012d}-{uuid.uuid4().hex}"
        yield f"{self._root}/{name}"
        self._files.touch(f"{self._markers}/{name}")
        self._written[version] = name

    def discard_own(self, before: int) -> None:
        """Delete versions older than ``before`` written by this instance. Versions from other runs are retained."""
        for version in [version for version in self._written if version < before]:
            name = self._written.pop(version)
            self._files.remove(f"{self._markers}/{name}")
            self._files.remove(f"{self._root}/{name}")


class SnapshotTable:
    """A Parquet table that is overwritten atomically, so readers always see a consistent snapshot."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self._spark = spark
        self._schema = schema
        self._folder = VersionedFolder(spark, root)

    def version(self) -> int | None:
        """Return the current snapshot version, or None if nothing has been published."""
        return max(self._folder.versions(), default=None)

    def initialize(self, df: DataFrame) -> None:
        """Publish ``df`` if the table has no snapshot yet."""
        if self.version() is None:
            self.publish(df)

    def publish(self, df: DataFrame, version: int | None = None) -> None:
        """Commit ``df`` as a new snapshot, retaining the previous one for in-flight readers."""
        previous_version = self.version()
        with self._folder.commit(version) as path:
            df.write.parquet(path)
        if previous_version is not None:
            self._folder.discard_own(before=previous_version)

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._folder.latest())


class UpsertTable:
    """A keyed, merge-on-read Parquet table whose upsert cost scales with batch size rather than table size.

    Batches are stored as-is and merged at read time. ``merge`` must reduce its input to one row per key and give the
    same result regardless of batching. Batches are compacted into a new base snapshot every ``compact_every`` versions.
    If ``n_buckets`` is set, the base is partitioned by a hash of the key so that ``look_up`` can prune partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        key: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        compact_every: int = 16,
        n_buckets: int | None = None,
    ):
        self._spark = spark
        self._schema = schema
        self._key = list(key)
        self._merge = merge
        self._compact_every = compact_every
        self._n_buckets = n_buckets
        self._bases = VersionedFolder(spark, f"{root}/base")
        self._batches = VersionedFolder(spark, f"{root}/batches")

    def version(self) -> int | None:
        """Return the latest batch version, 0 if the table has only been initialized, or None if it has no commits."""
        return max([*self._bases.versions(), *self._batches.versions()], default=None)

    def initialize(self, df: DataFrame) -> None:
        """Write ``df``, which must have one row per key, as version 0. No-op if the table already has a version."""
        if self.version() is None:
            self._write_base(df, 0)

    def upsert(self, df: DataFrame, version: int | None = None) -> bool:
        """Upsert ``df`` as batch ``version`` (1-based). Return False if the table has already reached that version."""
        current_version = self.version() or 0
        version = current_version + 1 if version is None else version
        if version <= current_version:
            return False
        if version - max(self._bases.versions(), default=0) > self._compact_every:
            self.compact()
        with self._batches.commit(version) as path:
            df.write.parquet(path)
        return True

    def compact(self) -> None:
        """Compact all pending batches into a new base snapshot."""
        base_version = max(self._bases.versions(), default=0)
        current_version = self.version() or 0
        if current_version == base_version:
            return
        self._write_base(self.read(), current_version)
        self._bases.discard_own(before=base_version)
        self._batches.discard_own(before=base_version + 1)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of a recent ``version`` (default: latest), merging only base rows that may have updates."""
        base, batch_paths = self._folders(version)
        if base is None:
            return self._merge(self._scan(batch_paths))
        base = self._scan([base]).drop("n_buckets", "bucket")
        if not batch_paths:
            return base
        updates = self._scan(batch_paths)
        candidates, unchanged = sift(
            _drop_null_keys(base, self._key), updates, self._key
        )
        return self._merge(candidates.unionByName(updates)).unionByName(unchanged)

    def look_up(self, keys: DataFrame, version: int | None = None) -> DataFrame:
        """Return the rows of ``read`` that match ``keys``, which must be distinct. Rows are filtered before merging."""
        base_path, batch_paths = self._folders(version)
        df = self._scan(batch_paths)
        if base_path is not None:
            df = df.unionByName(
                self._scan([base_path])
                .filter(self._may_hold(base_path, keys))
                .select(df.columns)
            )
        candidates, _ = sift(df, keys, self._key)
        return self._merge(
            join_broadcast_or_salted(candidates, keys, self._key, "left_semi")
        )

    def _folders(self, version: int | None) -> tuple[str | None, list[str]]:
        """Return the base snapshot path (or None) and the subsequent batch paths needed to read ``version``."""
        bases = self._bases.versions()
        batches = self._batches.versions()
        target_version = (
            max([*bases, *batches], default=0) if version is None else version
        )
        base_version = max((v for v in bases if v <= target_version), default=-1)
        return bases.get(base_version), [
            path for v, path in batches.items() if base_version < v <= target_version
        ]

    def _write_base(self, df: DataFrame, version: int) -> None:
        with self._bases.commit(version) as path:
            if self._n_buckets is None:
                df.write.parquet(path)
            else:
                bucketed_df = df.withColumn(
                    "bucket", self._bucket(self._n_buckets)
                ).hint("rebalance", "bucket")
                bucketed_df.write.partitionBy("bucket").parquet(
                    f"{path}/n_buckets={self._n_buckets}"
                )

    def _may_hold(self, base_path: str, keys: DataFrame) -> Column:
        """Build a partition filter for ``keys`` using the base's stored bucket count, which can differ between runs."""
        for name in HadoopFileSystem(self._spark, base_path).names(base_path):
            if (
                name.startswith("n_buckets=")
                and "bucket" in self._scan([base_path]).columns
            ):
                key_buckets = (
                    keys.select(self._bucket(int(name.removeprefix("n_buckets="))))
                    .distinct()
                    .collect()
                )
                return col("bucket").isin([bucket for (bucket,) in key_buckets])
        return lit(True)

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(xxhash64(*self._key), lit(n_buckets))

    def _scan(self, paths: list[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*paths)


def _drop_null_keys(df: DataFrame, key: list[str]) -> DataFrame:
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in key))
