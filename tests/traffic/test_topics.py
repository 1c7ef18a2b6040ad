from linkrank.plans.partitioning import TASK_ROWS_SETTING, overridden
from linkrank.ranking.variants import pagerank_personalized
from tests.support import LINK, assert_rows_equal, make_df, make_triples_df, page_iri


def test_partition_count_scales_with_number_of_topics(spark):
    ring_df = make_triples_df(spark, [(n, (n + 1) % 40) for n in range(40)])
    anchors = make_df(
        spark, [(str(n), page_iri(n), 1.0) for n in range(24)], "topic_anchors"
    )
    with overridden(spark, {TASK_ROWS_SETTING: "40"}):
        ranks = pagerank_personalized(ring_df, LINK, anchors, 1)
    assert_rows_equal(
        ranks,
        [
            (str(n), page_iri(n + hop), rank)
            for n in range(24)
            for hop, rank in enumerate([0.15, 0.85])
        ],
    )
    assert ranks.rdd.getNumPartitions() >= 3
