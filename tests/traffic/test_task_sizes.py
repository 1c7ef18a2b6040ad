from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from linkrank.plans.partitioning import TASK_ROWS_SETTING, overridden
from linkrank.ranking.variants import pagerank_weighted, trust_rank
from tests.support import LINK, assert_rows_equal, make_df, make_triples_df, page_iri

LONG_PAGE_NAMES = [f"{n:0126d}" for n in range(100)]


def assert_partitioned_by_byte_size(spark, rank_fn, *expected_values):
    """Assert that ``rank_fn`` sizes partitions by bytes and returns ``expected_values`` for every page.

    The input is a ring graph with 128-byte IRIs, which needs two tasks by row count but four by byte size.
    """
    with overridden(spark, {TASK_ROWS_SETTING: "100"}):
        ranks = rank_fn(
            make_triples_df(
                spark, zip(LONG_PAGE_NAMES, LONG_PAGE_NAMES[1:] + LONG_PAGE_NAMES[:1])
            )
        )
    assert_rows_equal(
        ranks, [(page_iri(name), *expected_values) for name in LONG_PAGE_NAMES]
    )
    assert (
        ranks.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0] < 40
    )


def test_trust_rank_uses_smaller_partitions_for_long_iris(spark):
    trusted_pages = make_df(
        spark, [(page_iri(name),) for name in LONG_PAGE_NAMES], "node string"
    )
    assert_partitioned_by_byte_size(
        spark,
        lambda triples: trust_rank(triples, LINK, trusted_pages, 1),
        1.0,
        1.0,
        1.0,
    )


def test_weighted_pagerank_uses_smaller_partitions_for_long_iris(spark):
    vocabulary = make_df(spark, [(page_iri(LINK), "iri", False, 2.0)], "predicates")
    assert_partitioned_by_byte_size(
        spark, lambda triples: pagerank_weighted(triples, vocabulary, 1), 1.0
    )
