"""The streaming jobs as backfills: each replays the stored feed or dump in batches, and returns its final table."""

from pyspark.sql import DataFrame, SparkSession

from linkrank.plans.partitioning import co_partitioned
from linkrank.plans.workspace import new_folder_path, scratch_folder
from linkrank.queries import sql
from linkrank.queries.inputs import read_latest_ranks
from linkrank.queries.settings import ITERATIONS, LINKS_TO
from linkrank.sources.tables import read_table
from linkrank.streaming.job import ChangeAggregation
from linkrank.streaming.monitors import LinkActivity, LinkBursts
from linkrank.streaming.sources import replay_changes, replay_lines
from linkrank.streaming.tables import LinkDegrees, RankRefresh, TripleLoader

BATCHES = 3
MIN_BUCKETS, TRIPLES_PER_BUCKET = 8, 8_000_000
LATE_SECONDS = 3_600
BURST_GAP_SECONDS = 600
BURST_MIN_ADDS = 10


def _replay_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_changes(
        read_table(spark, data_dir, "triple_changes"),
        scratch_folder(spark, "feed"),
        BATCHES,
    )


def _aggregate_feed(spark: SparkSession, data_dir: str, job: ChangeAggregation) -> None:
    """Run ``job`` on the change feed, sizing partitions up front because Spark cannot repartition streaming state."""
    change_feed = _replay_change_feed(spark, data_dir)
    with co_partitioned(spark, read_table(spark, data_dir, "triple_changes").count()):
        job.catch_up(change_feed)


def stream_ntriples_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the dump files as a stream and return the distinct triples with their occurrence counts."""
    job = TripleLoader(spark, new_folder_path(spark, "loader"))
    job.catch_up(
        replay_lines(
            read_table(spark, data_dir, "nt_lines"),
            scratch_folder(spark, "dump"),
            BATCHES,
        )
    )
    return job.triples()


STREAM_NTRIPLES_LOAD_SQL = (
    f"WITH {sql.DUMP} SELECT s, p, o, count(*) AS n_seen FROM dump GROUP BY s, p, o"
)


def stream_link_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each linked page's in-degree and out-degree, updated incrementally from the change feed."""
    triples = read_table(spark, data_dir, "triples")
    n_buckets = max(MIN_BUCKETS, triples.count() // TRIPLES_PER_BUCKET)
    job = LinkDegrees(spark, new_folder_path(spark, "degrees"), LINKS_TO, n_buckets)
    job.initialize(triples)
    job.catch_up(_replay_change_feed(spark, data_dir))
    return job.degrees()


STREAM_LINK_DEGREES_SQL = f"""
WITH {sql.UPDATED_TRIPLES}, {sql.graph("updated")}
SELECT node, (SELECT count(*) FROM links WHERE dst = node) AS in_degree,
       (SELECT count(*) FROM links WHERE src = node) AS out_degree
FROM endpoints"""


def stream_link_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count added and deleted triples per predicate and hour."""
    job = LinkActivity(spark, new_folder_path(spark, "activity"), LATE_SECONDS)
    _aggregate_feed(spark, data_dir, job)
    return job.table()


STREAM_LINK_ACTIVITY_SQL = f"""
WITH {sql.VALID_CHANGES}
SELECT date_trunc('hour', make_timestamp(epoch_us(changed_at))) AS hour_start, p,
       count(*) FILTER (op = 'add') AS n_adds, count(*) FILTER (op = 'delete') AS n_deletes,
       count(*) FILTER (epoch_us(published_at) - epoch_us(changed_at) > {LATE_SECONDS * 1_000_000}) AS n_late
FROM valid_changes GROUP BY ALL"""


def stream_link_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that gained at least ten in-links within a session window, with their stored rank."""
    job = LinkBursts(
        spark, new_folder_path(spark, "bursts"), LINKS_TO, BURST_GAP_SECONDS
    )
    _aggregate_feed(spark, data_dir, job)
    ranks = read_latest_ranks(spark, data_dir).withColumnRenamed("rank", "stored_rank")
    return job.bursts(BURST_MIN_ADDS).join(ranks, "node", "left")


STREAM_LINK_BURSTS_SQL = f"""
WITH {sql.VALID_CHANGES}, {sql.STORED_RANKS},
adds AS (
    SELECT o AS node, epoch_us(changed_at) AS instant,
           instant - lag(instant) OVER (PARTITION BY o ORDER BY instant) AS pause
    FROM valid_changes WHERE op = 'add' AND p = '<{LINKS_TO}>'),
runs AS (
    SELECT *, count(*) FILTER (pause > {BURST_GAP_SECONDS * 1_000_000}) OVER (PARTITION BY node ORDER BY instant) AS run
    FROM adds),
bursts AS (
    SELECT node, make_timestamp(min(instant)) AS first_at, make_timestamp(max(instant)) AS last_at, count(*) AS n_adds
    FROM runs GROUP BY node, run HAVING n_adds >= {BURST_MIN_ADDS})
SELECT bursts.*, rank AS stored_rank FROM bursts LEFT JOIN stored USING (node)"""


def stream_rank_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and publish classic PageRank after each micro-batch of the change feed."""
    job = RankRefresh(spark, new_folder_path(spark, "ranks"), LINKS_TO, ITERATIONS)
    job.initialize(read_table(spark, data_dir, "triples"))
    job.catch_up(_replay_change_feed(spark, data_dir))
    return job.ranks()


STREAM_RANK_REFRESH_SQL = f"WITH {sql.UPDATED_TRIPLES}, {sql.graph('updated')} SELECT node, rank FROM {sql.CLASSIC}"
