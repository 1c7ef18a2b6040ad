from unittest.mock import patch
from linkrank.plans import lineage
from linkrank.plans.partitioning import (
    TASK_ROWS_SETTING,
    overridden,
    shuffle_partitions_for_files,
)
from linkrank.ranking.variants import pagerank_weighted
from linkrank.sources.tables import read_table
from tests.support import (
    LINK,
    assert_rows_equal,
    make_df,
    link_rows,
    page_iri,
    write_tables,
)

N_PAGES = 1_000
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
AQE_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
UNDERPARTITIONED_CONF = {
    SHUFFLE_PARTITIONS_SETTING: "1",
    TASK_ROWS_SETTING: "250",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def write_and_read_ring_graph(spark, data_dir):
    rows = link_rows((n, (n + 1) % N_PAGES) for n in range(N_PAGES))
    return read_table(
        spark, write_tables(spark, data_dir, {"triples": rows}), "triples"
    )


def test_partition_count_increases_only_for_file_inputs_and_never_decreases(
    spark, tmp_path
):
    ring_df = write_and_read_ring_graph(spark, tmp_path)
    with overridden(
        spark,
        {
            **UNDERPARTITIONED_CONF,
            SHUFFLE_PARTITIONS_SETTING: "5000",
            AQE_INITIAL_PARTITIONS_SETTING: "1",
        },
    ):
        with shuffle_partitions_for_files(ring_df):
            assert (
                spark.conf.get(SHUFFLE_PARTITIONS_SETTING) == "5000"
                and int(spark.conf.get(AQE_INITIAL_PARTITIONS_SETTING)) > 2
            )
        with shuffle_partitions_for_files(spark.range(10**9)):
            assert spark.conf.get(AQE_INITIAL_PARTITIONS_SETTING) == "1"


def test_each_task_deduplicates_less_than_half_of_weighted_links(spark, tmp_path):
    ring_df = write_and_read_ring_graph(spark, tmp_path)
    original_write_and_read = lineage.write_and_read
    max_file_row_counts = []

    def write_and_record_max_rows(df, path):
        written_df = original_write_and_read(df, path)
        max_file_row_counts.append(
            written_df.groupBy("_metadata.file_path")
            .count()
            .agg({"count": "max"})
            .first()[0]
        )
        return written_df

    with overridden(spark, UNDERPARTITIONED_CONF), patch.object(
        lineage, "write_and_read", write_and_record_max_rows
    ):
        ranks = pagerank_weighted(
            ring_df,
            make_df(spark, [(page_iri(LINK), "iri", False, 2.0)], "predicates"),
            1,
        )
    assert_rows_equal(ranks, [(page_iri(n), 1.0) for n in range(N_PAGES)])
    assert max(max_file_row_counts) < N_PAGES / 2
