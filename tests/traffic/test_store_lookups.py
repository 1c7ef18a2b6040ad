from linkrank.jobs.maintenance import TripleStore
from linkrank.plans.partitioning import co_partitioned, overridden
from linkrank.plans.skew import BROADCAST_BYTES_SETTING
from tests.support import (
    assert_rows_equal,
    make_triples_df,
    link_rows,
    get_shuffle_row_counts,
)


def test_lookup_above_broadcast_threshold_does_not_shuffle_store(spark, tmp_path):
    links = [(n, n + 1) for n in range(2_000)]
    store = TripleStore(spark, str(tmp_path), n_buckets=2)
    store.initialize(make_triples_df(spark, links))
    with co_partitioned(spark, 0), overridden(spark, {BROADCAST_BYTES_SETTING: "3200"}):
        states = store.states_of(make_triples_df(spark, links[:100]))
        assert max(get_shuffle_row_counts(states)) < 1_000
    assert_rows_equal(states.select("s", "p", "o"), link_rows(links[:100]))
