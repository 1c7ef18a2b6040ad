import random
from itertools import count
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from linkrank.files import HadoopFileSystem
from linkrank.plans import ordering, skew
from linkrank.plans.lineage import (
    SIZE_STATS_INTERVAL,
    StageChain,
    checkpoint,
    checkpoint_counting,
)
from linkrank.plans.partitioning import (
    DEFAULT_TASK_ROWS,
    co_partitioned,
    estimate_join_rows,
    overridden,
    partitions_for,
)
from linkrank.plans.skew import (
    SHARD,
    HotKeys,
    fits_broadcast,
    collapse_duplicates,
    join_skewed,
    join_broadcast_or_salted,
    expand_duplicates,
)
from linkrank.plans.workspace import (
    CHECKPOINT_SETTING,
    release_scratch,
    get_shared_folder,
)
from tests.support import (
    assert_rows_equal,
    collect_by_key,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)


class StubSparkContext:
    """SparkContext stub with no checkpoint directory set initially."""

    def __init__(self, master):
        self.master = master
        self.folder = None
        self.numbers = count(1)

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = f"{folder}/application-{next(self.numbers)}"


@pytest.fixture
def skewed(spark):
    keys = ["hot"] * 30 + ["warm"] * 3 + ["cold", "unmatched", None]
    return make_df(
        spark, [(key, value) for value, key in enumerate(keys)], "key string, value int"
    )


def test_shared_folder_uses_session_config():
    cluster_session = SimpleNamespace(
        sparkContext=StubSparkContext("yarn"),
        conf={CHECKPOINT_SETTING: "hdfs:///shared"},
    )
    assert get_shared_folder(cluster_session) == "hdfs:///shared/application-1"
    assert get_shared_folder(cluster_session) == "hdfs:///shared/application-1"
    cluster_session.conf[CHECKPOINT_SETTING] = "hdfs:///other"
    assert get_shared_folder(cluster_session) == "hdfs:///other/application-2"


def test_shared_folder_falls_back_to_temp_dir_only_in_local_mode():
    assert get_shared_folder(
        SimpleNamespace(sparkContext=StubSparkContext("local[2]"), conf={})
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(
            SimpleNamespace(sparkContext=StubSparkContext("yarn"), conf={})
        )


def test_size_estimates_stay_bounded_across_iterative_self_joins(spark):
    with co_partitioned(spark, 10):
        state = checkpoint(spark.range(10).repartition("id"))
        for iteration in range(1, SIZE_STATS_INTERVAL + 1):
            state, n_rows = checkpoint_counting(
                state.join(state, "id"), iteration=iteration
            )
            assert n_rows == 10
    assert state._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10_000


def test_session_config_is_restored_after_exception(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), co_partitioned(spark, 10):
        assert spark.conf.get("spark.sql.adaptive.enabled") == "false"
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_session_config_is_restored_after_overlapping_overrides(spark):
    conf_key = "spark.sql.shuffle.partitions"
    original_conf = spark.conf.getAll
    first = overridden(spark, {conf_key: "3"})
    second = overridden(spark, {conf_key: "5"})
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(conf_key) == "5"
    assert spark.conf.getAll == original_conf


def test_scratch_tables_are_deleted_when_superseded_or_released(spark):
    chain = StageChain()
    fs = HadoopFileSystem(spark, get_shared_folder(spark))
    first = chain.advance(spark.range(3))
    second = chain.advance(first.filter("id > 0"))
    assert not fs.exists(first.inputFiles()[0]) and second.count() == 2
    release_scratch()
    assert not fs.exists(second.inputFiles()[0])


def test_join_size_estimate_uses_products_of_key_counts(skewed):
    df = skewed.filter("key IN ('hot', 'warm')")
    assert estimate_join_rows(df, df, "key") == 30 * 30 + 3 * 3 + 2 * 33


def test_partition_count_scales_with_row_count(spark):
    assert partitions_for(spark, 50_000 * DEFAULT_TASK_ROWS) == 50_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, salted, how):
    lookup = make_df(
        spark,
        [("hot", 1), ("hot", 2), ("cold", 3), ("unused", 4), (None, 5)],
        "key string, fact int",
    )
    assert_rows_equal(
        join_skewed(skewed, lookup, "key", how),
        collect_sorted_rows(skewed.join(lookup, "key", how)),
    )


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full"):
        join_skewed(skewed, skewed, "key", "full")


def test_hot_key_is_distributed_evenly_across_shards(spark):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, if(id < 2000, -2, id)) AS key", "id"
    )
    hot_keys = HotKeys.find(df, "key", shard_rows=1_000)
    assert sorted(collect_by_key(hot_keys.heaviest).values()) == [2, 16]
    assert (
        hot_keys.spread(df).groupBy("key", SHARD).count().agg(F.max("count")).first()[0]
        < 1_000
    )


def test_hot_keys_beyond_broadcast_limit_are_sharded(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_KEYS", 10)
    df = spark.range(4_000).selectExpr("id % 100 AS key", "id")
    hot_keys = HotKeys.find(df, "key", shard_rows=5)
    assert (
        hot_keys.spread(df).groupBy("key", SHARD).count().agg(F.max("count")).first()[0]
        < 20
    )
    assert hot_keys.join(df, spark.range(50, 200).toDF("key")).count() == 2_000


def test_lookup_is_broadcast_only_within_size_threshold(spark, skewed, either_plan):
    lookup = make_df(spark, [("hot", 1)], "key string, fact int")
    with co_partitioned(spark, 10):
        plan = get_physical_plan(join_broadcast_or_salted(skewed, lookup, "key"))
    assert ("BroadcastHashJoin [key" in plan) == fits_broadcast(lookup)


def test_duplicates_collapse_into_bounded_groups_and_round_trip(spark, salted):
    rows = [(key,) for key in "abbccccccc"]
    collapsed_df = collapse_duplicates(make_df(spark, rows, "key string"))
    assert collect_by_key(collapsed_df.groupBy("key").count()) == {
        "a": 1,
        "b": 1,
        "c": 4,
    }
    assert_rows_equal(expand_duplicates(collapsed_df), rows)


def test_range_partitioned_running_total_matches_window_sum(spark, either_plan):
    rng = random.Random(1)
    rows = [(rng.choice("aaab"), n, rng.randrange(9)) for n in range(200)]
    df = make_df(spark, rows, "g string, n int, amount int")
    window = Window.partitionBy("g")
    expected = df.select(
        "*",
        F.sum("amount").over(window),
        F.sum("amount").over(window.orderBy(desc("n"))),
    )
    with co_partitioned(spark, 5 * DEFAULT_TASK_ROWS):
        assert_rows_equal(
            ordering.add_running_total(df, ["g"], [desc("n")], col("amount")),
            collect_sorted_rows(expected),
        )


def test_row_numbers_for_skewed_groups_match_window_function(skewed, salted):
    expected = skewed.withColumn(
        "position", row_number().over(Window.partitionBy("key").orderBy(desc("value")))
    )
    assert_rows_equal(
        ordering.add_row_number_per_group(skewed, "key", [desc("value")]),
        collect_sorted_rows(expected),
    )


@pytest.mark.parametrize("limit", [0, 3, 20, None])
def test_top_n_is_consistent_for_small_and_large_limits(skewed, monkeypatch, limit):
    monkeypatch.setattr(ordering, "SHORT_LIST_ROWS", 5)
    top_df = ordering.top_n(skewed, ["value"], limit).select("value", "position")
    assert_rows_equal(top_df, [(value, value + 1) for value in range(36)[:limit]])


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 2 AS key", "id")
    plan = get_physical_plan(ordering.top_n_per_group(df, "key", ["id"], 3))
    after_shuffle, before_shuffle = plan.split("Exchange")
    assert "WindowGroupLimit" in before_shuffle and "Window " in after_shuffle
