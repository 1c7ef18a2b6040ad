from linkrank.plans.partitioning import TASK_ROWS_SETTING, overridden
from linkrank.ranking.variants import pagerank_damping_sweep
from tests.support import LINK, assert_rows_equal, make_triples_df, page_iri


def test_partition_count_scales_with_number_of_damping_factors(spark):
    ring_df = make_triples_df(spark, [(n, (n + 1) % 40) for n in range(40)])
    with overridden(spark, {TASK_ROWS_SETTING: "40"}):
        ranks = pagerank_damping_sweep(
            ring_df, LINK, {f"rank_{n}": n / 100 for n in range(50, 74)}, 1
        )
    assert_rows_equal(ranks, [(page_iri(n), *[1.0] * 24) for n in range(40)])
    assert ranks.rdd.getNumPartitions() >= 3
