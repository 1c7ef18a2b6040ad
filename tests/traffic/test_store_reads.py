from linkrank.jobs.maintenance import TripleStore
from linkrank.plans.partitioning import co_partitioned
from tests.support import (
    assert_rows_equal,
    make_change_row,
    make_df,
    make_triples_df,
    link_rows,
    get_shuffle_row_counts,
)


def test_unchanged_triples_are_read_without_shuffle(spark, tmp_path):
    store = TripleStore(spark, str(tmp_path))
    store.initialize(make_triples_df(spark, [(n, n + 1) for n in range(1_000)]))
    store.apply(
        make_df(
            spark,
            [
                make_change_row(1, "delete", 0, 1),
                make_change_row(2, "add", 1_000, 1_001),
            ],
            "triple_changes",
        )
    )
    with co_partitioned(spark, 0):
        assert max(get_shuffle_row_counts(store.triples())) < 10
    assert_rows_equal(
        store.triples().drop("last_change_id"),
        link_rows((n, n + 1) for n in range(1, 1_001)),
    )
