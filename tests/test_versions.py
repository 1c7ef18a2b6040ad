from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from linkrank.sources.versions import SnapshotTable, UpsertTable, VersionedFolder
from tests.support import collect_by_key, make_df

SCHEMA = "key string, n bigint"


def counts(spark, **values):
    return make_df(spark, values.items(), SCHEMA)


def make_sum_upsert_table(spark, root, **options):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    return UpsertTable(spark, str(root), SCHEMA, ["key"], sum_by_key, **options)


def test_version_is_visible_only_after_successful_commit(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(KeyError), folder.commit() as path:
        Path(path).mkdir()
        raise KeyError
    with pytest.raises(FileNotFoundError):
        folder.latest()
    with folder.commit() as path:
        assert folder.versions() == {}
    assert folder.versions() == {0: path}


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    table.publish(counts(spark, a=1))
    with pytest.raises(PySparkException):
        table.publish(
            spark.range(4).selectExpr("'b' AS key", "bigint(1 / (id - 3)) AS n")
        )
    assert collect_by_key(table.read()) == {"a": 1}


def test_cleanup_deletes_only_snapshots_from_current_run(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), SCHEMA).publish(counts(spark, a=0))
    reopened_table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    for n in (1, 2, 3):
        reopened_table.publish(counts(spark, a=n))
    assert list(VersionedFolder(spark, str(tmp_path)).versions()) == [0, 2, 3]
    assert collect_by_key(reopened_table.read()) == {"a": 3}


def test_upsert_is_idempotent_per_batch(spark, tmp_path):
    table = make_sum_upsert_table(spark, tmp_path)
    assert table.read().count() == 0
    assert table.upsert(counts(spark, a=1), 1)
    assert not make_sum_upsert_table(spark, tmp_path).upsert(counts(spark, a=1), 1)
    table.initialize(counts(spark, a=100))
    assert collect_by_key(table.read()) == {"a": 1}


def test_compaction_preserves_current_and_previous_versions(spark, tmp_path):
    table = make_sum_upsert_table(spark, tmp_path, compact_every=2)
    table.initialize(counts(spark, a=10, untouched=1))
    for version in range(1, 6):
        table.upsert(counts(spark, a=1, b=version))
    assert list(VersionedFolder(spark, f"{tmp_path}/base").versions()) == [2, 4]
    assert collect_by_key(table.read()) == {"a": 15, "b": 15, "untouched": 1}
    assert collect_by_key(table.read(4)) == {"a": 14, "b": 10, "untouched": 1}


def test_lookup_reads_only_buckets_for_requested_keys(spark, tmp_path):
    make_sum_upsert_table(spark, tmp_path, n_buckets=8).initialize(
        counts(spark, **{f"k{n}": n for n in range(50)})
    )
    table = make_sum_upsert_table(spark, tmp_path, n_buckets=3)
    table.upsert(counts(spark, k7=100, k8=100))
    assert table.read().columns == ["key", "n"] and table.read().count() == 50
    for file in tmp_path.glob("base/**/*.parquet"):
        if "k7" not in pq.ParquetFile(file).read()["key"].to_pylist():
            file.write_bytes(b"made-up bytes that are no Parquet")
    assert collect_by_key(table.look_up(make_df(spark, [("k7",)], "key string"))) == {
        "k7": 107
    }
