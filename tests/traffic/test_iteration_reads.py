from linkrank import graph
from linkrank.ranking.variants import trust_rank
from tests.brute_force import ReferenceGraph, make_random_triples
from tests.support import LINK, assert_rows_equal, make_df, recorded_traffic

TRIPLES = make_random_triples(30, 60)
GRAPH = ReferenceGraph(TRIPLES)


def get_adjacency_scan_columns(recorded):
    """Return the columns read by each scan of the adjacency table."""
    return [
        columns
        for metrics in recorded
        for columns, _ in metrics.scans
        if {"dst", "out_degree"} <= {*columns}
    ]


def test_iteration_with_hubs_scans_links_once_without_shuffling_them_or_reading_terms(
    spark, salted
):
    trusted_pages = make_df(spark, [(node,) for node in GRAPH.pages], "node string")
    with recorded_traffic(spark) as recorded:
        ranks = trust_rank(make_df(spark, TRIPLES, "triples"), LINK, trusted_pages, 3)
    assert_rows_equal(
        ranks, [(node, rank, rank, 1.0) for node, rank in GRAPH.classic(3).items()]
    )
    # RDF terms (the node column) are read to look up trusted pages, extract the links, and label the output. The five
    # scans in between skip them: one detects hubs, three emit rank contributions, and one applies the final contributions.
    assert ["node" in columns for columns in get_adjacency_scan_columns(recorded)] == [
        True,
        True,
        *[False] * 5,
        True,
    ]
    shuffled_columns = [
        columns for metrics in recorded for columns, _ in metrics.shuffles
    ]
    assert not any(
        {"dst", "out_degree"} <= {*columns} or "rank_inflow" in columns
        for columns in shuffled_columns
    )
