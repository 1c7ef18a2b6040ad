from linkrank.ranking.hits import hubs_and_authorities
from tests.brute_force import make_random_triples
from tests.support import LINK, make_df, recorded_traffic


def test_sharded_links_do_not_cause_exponential_plan_growth(spark, salted):
    with recorded_traffic(spark) as recorded:
        hubs_and_authorities(
            make_df(spark, make_random_triples(10, 40), "triples"), LINK, 2
        )
    assert (
        max(
            sum("dst" in columns for columns, _ in metrics.scans)
            for metrics in recorded
        )
        <= 2
    )
