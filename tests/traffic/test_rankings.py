from linkrank.plans.partitioning import partitions_for


def test_rows_per_partition_stay_bounded_as_graph_grows(spark):
    for n_rows in (30_000_000, 180_000_000, 10**10):
        assert n_rows / partitions_for(spark, n_rows) <= 2_000_000
