import math

from linkrank.learning.spam import page_features
from tests.support import (
    LINK,
    assert_rows_equal,
    make_df,
    make_triples_df,
    recorded_traffic,
)


def test_page_features_are_assembled_in_single_graph_scan(spark):
    spam_labels = make_df(spark, [("<1>", True)], "node string, is_spam boolean")
    with recorded_traffic(spark) as recorded:
        features = page_features(
            make_triples_df(spark, [(1, 2), (1, 3), (2, 3)]), LINK, spam_labels
        )
    assert_rows_equal(
        features.select("node", "log_out_degree"),
        [("<1>", math.log(3)), ("<2>", math.log(2)), ("<3>", 0.0)],
    )
    assert (
        sum("dst" in columns and "node" in columns for columns, _ in recorded[-1].scans)
        == 1
    )
