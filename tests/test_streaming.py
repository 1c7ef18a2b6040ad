"""Streaming recovery tests: each job fails mid-batch, then a new instance resumes using only the state on disk."""

import os
import time
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from linkrank.plans.partitioning import overridden
from linkrank.streaming.monitors import LinkActivity, LinkBursts
from linkrank.streaming.sources import read_change_stream, read_line_stream
from linkrank.streaming.tables import LinkDegrees, RankRefresh, TripleLoader
from tests.support import (
    LINK,
    Stop,
    timestamp_at_minute,
    assert_rows_equal,
    make_change_row,
    make_df,
    make_triples_df,
    fail_before_commit,
)


def backdate_file_one_month(path):
    os.utime(path, (time.time() - 30 * 86_400,) * 2)


class ChangeFeedHarness:
    def __init__(self, spark, folder):
        self.spark, self.folder = spark, str(folder)

    def send(self, *changes):
        """Append the changes as one Parquet file, backdating the modification time of every file after the first."""
        existing_files = set(Path(self.folder).glob("part-*"))
        make_df(self.spark, changes, "triple_changes").coalesce(1).write.mode(
            "append"
        ).parquet(self.folder)
        if existing_files:
            backdate_file_one_month(
                *set(Path(self.folder).glob("part-*")) - existing_files
            )

    def stream(self):
        return read_change_stream(self.spark, self.folder, files_per_batch=1)


@pytest.fixture
def feed(spark, tmp_path):
    return ChangeFeedHarness(spark, tmp_path / "feed")


def expect_injected_failure():
    return pytest.raises(StreamingQueryException, match="Stop")


def fail_after_batch_write(job):
    """Inject a failure after a batch is written but before Spark commits it, so the batch is replayed on restart."""
    original_write = job.write

    def write_then_fail(batch_df, version):
        original_write(batch_df, version)
        raise Stop

    return patch.object(job, "write", write_then_fail)


def test_triple_loader_ingests_files_incrementally(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job_dir = f"{tmp_path}/job"
    input_dir.mkdir()
    (input_dir / "1.nt").write_text("<a> <p> <b> .\n<a>\t<p>\t<\\u0062>.\n")
    TripleLoader(spark, job_dir).catch_up(read_line_stream(spark, str(input_dir)))
    (input_dir / "2.nt").write_text("<a> <p> <b> .\nmade-up junk\n<a> <p> <c> .\n")
    backdate_file_one_month(input_dir / "2.nt")
    with expect_injected_failure(), fail_before_commit("batches", version=2):
        TripleLoader(spark, job_dir).catch_up(read_line_stream(spark, str(input_dir)))

    job = TripleLoader(spark, job_dir)
    assert_rows_equal(job.triples(), [("<a>", "<p>", "<b>", 2)])
    job.catch_up(read_line_stream(spark, str(input_dir)))
    assert_rows_equal(
        job.triples(), [("<a>", "<p>", "<b>", 3), ("<a>", "<p>", "<c>", 1)]
    )
    assert_rows_equal(job.quarantine().drop("reason"), [("2.nt", "made-up junk")])


def test_degrees_change_only_when_link_is_created_or_removed(spark, feed, tmp_path):
    job = LinkDegrees(spark, f"{tmp_path}/job", LINK)
    job.initialize(make_triples_df(spark, [(1, 2), (1, 2), (1, 3)]))
    feed.send(
        make_change_row(1, "delete", 1, 2, minute=9),
        make_change_row(2, "add", 1, 3),
        make_change_row(3, "delete", 7, 8),
    )
    job.catch_up(feed.stream())
    assert_rows_equal(job.degrees(), [("<1>", 0, 1), ("<3>", 1, 0)])

    feed.send(
        make_change_row(4, "add", 1, 2, minute=1),
        *[make_change_row(5, "add", 3, 3)] * 2,
        make_change_row(6, None, 4, 5),
    )
    with expect_injected_failure(), fail_before_commit("triples/batches", version=2):
        job.catch_up(feed.stream())
    job = LinkDegrees(spark, f"{tmp_path}/job", LINK)
    job.catch_up(feed.stream())
    assert_rows_equal(job.degrees(), [("<1>", 0, 1), ("<3>", 2, 1)])


def test_late_changes_update_their_utc_hour_and_duplicates_count_once(
    spark, feed, tmp_path
):
    duplicated_change = make_change_row(1, "add", 1, 2, minute=10, delay=60)
    feed.send(
        duplicated_change,
        duplicated_change,
        make_change_row(2, "delete", 1, 2, minute=60),
        make_change_row(3, "touch", 1, 2),
    )
    with overridden(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        job = LinkActivity(spark, f"{tmp_path}/job", late_seconds=3_600)
        with expect_injected_failure(), fail_after_batch_write(job):
            job.catch_up(feed.stream())
        assert_rows_equal(
            job.table(),
            [
                (timestamp_at_minute(0), "<link>", 1, 0, 0),
                (timestamp_at_minute(60), "<link>", 0, 1, 0),
            ],
        )

        feed.send(
            duplicated_change, make_change_row(4, "add", 1, 3, minute=59, delay=9_000)
        )
        job = LinkActivity(spark, f"{tmp_path}/job", late_seconds=3_600)
        job.catch_up(feed.stream())
    assert_rows_equal(
        job.table(),
        [
            (timestamp_at_minute(0), "<link>", 2, 0, 1),
            (timestamp_at_minute(60), "<link>", 0, 1, 0),
        ],
    )


def test_late_add_merges_two_bursts(spark, feed, tmp_path):
    def make_burst_row(first_minute, last_minute, n_adds):
        return (
            "<hot>",
            timestamp_at_minute(first_minute),
            timestamp_at_minute(last_minute),
            n_adds,
        )

    adds = [
        make_change_row(n, "add", n, "hot", minute)
        for n, minute in enumerate([0, 10, 30, 30, 40.01])
    ]
    feed.send(*adds, make_change_row(8, "delete", 1, "hot", 20))
    job = LinkBursts(spark, f"{tmp_path}/job", LINK, gap_seconds=600)
    job.catch_up(feed.stream())
    assert_rows_equal(
        job.bursts(2), [make_burst_row(0, 10, 2), make_burst_row(30, 30, 2)]
    )

    feed.send(
        make_change_row(9, "add", 9, "hot", minute=20, delay=9_000),
        make_change_row(0, "add", 0, "hot"),
    )
    with expect_injected_failure(), fail_before_commit("batches", version=2):
        job.catch_up(feed.stream())
    job = LinkBursts(spark, f"{tmp_path}/job", LINK, gap_seconds=600)
    job.catch_up(feed.stream())
    assert_rows_equal(job.bursts(2), [make_burst_row(0, 30, 5)])
    assert list(
        tmp_path.glob("job/progress/state/**/*.changelog")
    ), "the state should be kept by RocksDB"


def test_rank_refresh_publishes_atomically_and_drops_removed_pages(
    spark, feed, tmp_path
):
    job = RankRefresh(spark, f"{tmp_path}/job", LINK, iterations=1)
    job.initialize(make_triples_df(spark, [(1, 2)]))
    feed.send(make_change_row(1, "add", 1, 3))
    job.catch_up(feed.stream())
    feed.send(make_change_row(2, "delete", 1, 2))
    with expect_injected_failure(), fail_before_commit("ranks", version=2):
        job.catch_up(feed.stream())

    job = RankRefresh(spark, f"{tmp_path}/job", LINK, iterations=1)
    assert_rows_equal(job.ranks(), [("<1>", 0.15), ("<2>", 0.575), ("<3>", 0.575)])
    job.catch_up(feed.stream())
    assert_rows_equal(job.ranks(), [("<1>", 0.15), ("<3>", 1.0)])
    assert (
        len(list(tmp_path.glob("job/graph/triples/base/0*"))) == 1
    ), "no batch should rewrite the graph"
