import math

import pytest

from linkrank.graph import open_link_graph
from linkrank.plans.lineage import checkpoint
from linkrank.plans.partitioning import overridden
from linkrank.plans.skew import HOT_KEY_ROWS_SETTING
from linkrank.ranking.iteration import (
    initialize_ranks,
    update_ranks_with_deltas,
    rank_graph,
    drop_link_columns,
)
from linkrank.ranking.methods import (
    classic,
    make_converged_method,
    incremental,
    normalized,
)
from linkrank.ranking.propagation import propagate_step
from tests.brute_force import ReferenceGraph, make_random_triples
from tests.support import (
    LINK,
    assert_rows_equal,
    collect_by_key,
    make_df,
    make_triples_df,
    get_rdd_lineage,
    page_iri,
    get_physical_plan,
    get_shuffle_row_counts,
)

TRIANGLE_LINKS = [(1, 2), (1, 3), (2, 3), (3, 1)]

# Covers a duplicate link, a self-loop, a sink (4), a page with no inbound links (5) and an isolated page (6).
EDGE_CASE_LINKS = [(1, 2), (1, 2), (1, 3), (2, 2), (2, 3), (3, 1), (3, 4), (5, 1)]
ISOLATED_PAGE_TRIPLES = [(page_iri(6), page_iri("title"), '"Six"')]


def assert_expected_ranks(triples, cases):
    """Check each ``(method, iterations, ranks)`` case, with ranks listed in page order starting at page 1."""
    with open_link_graph(triples, LINK) as graph:
        rankings = rank_graph(
            graph, {f"case_{index}": case[0] for index, case in enumerate(cases)}
        )
    for index, (method, iterations, ranks) in enumerate(cases):
        expected = {page_iri(page): rank for page, rank in enumerate(ranks, start=1)}
        assert collect_by_key(rankings.ranks(f"case_{index}")) == pytest.approx(
            expected, abs=1e-6
        ), method
        assert iterations in (None, rankings.iterations[f"case_{index}"]), method


def test_triangle_graph_matches_known_ranks(spark):
    """Page 1's rank is unchanged after one iteration, so a convergence check on that page alone would stop too early."""
    cases = [
        (classic(0), 0, [1, 1, 1]),
        (classic(1), 1, [1, 0.575, 1.425]),
        (classic(10), 10, [1.166739, 0.643249, 1.190011]),
        (classic(10, scale_teleport=True), 10, [0.548874, 0.292346, 0.552529]),
        (make_converged_method(0.01), 9, [1.160587, 0.643249, 1.196164]),
        (
            make_converged_method(0.01, scale_teleport=True),
            17,
            [0.438232, 0.240033, 0.447962],
        ),
        (normalized(10), 10, [1.166739, 0.643249, 1.190011]),
        (incremental(0.01), 16, [1.158142, 0.653920, 1.187938]),
        (incremental(0.2), None, [1, 1, 1]),
    ]
    assert_expected_ranks(make_triples_df(spark, TRIANGLE_LINKS), cases)


def test_edge_case_graph_matches_known_ranks(spark, salted):
    cases = [
        (classic(1), 1, [1.425, 1, 1, 0.575, 0.15, 0.15]),
        (classic(10), 10, [0.579333, 0.700583, 0.700583, 0.451833, 0.15, 0.15]),
        (
            classic(10, scale_teleport=True),
            10,
            [0.117544, 0.150730, 0.150730, 0.096294, 0.025, 0.025],
        ),
        (
            make_converged_method(0.01),
            10,
            [0.579333, 0.700583, 0.700583, 0.451833, 0.15, 0.15],
        ),
        (
            make_converged_method(0.01, scale_teleport=True),
            12,
            [0.105332, 0.130964, 0.130964, 0.084082, 0.025, 0.025],
        ),
        (normalized(1), 1, [1.716867, 1.375502, 1.034137, 0.692771, 0.180723]),
        (normalized(10), 10, [1.064810, 1.566471, 1.261673, 0.825471, 0.281576]),
        (incremental(0.01), 9, [1.079596, 1.546815, 1.248995, 0.824601, 0.299994]),
        (incremental(0.001), 15, [1.071524, 1.557970, 1.255300, 0.823997, 0.291209]),
    ]
    assert_expected_ranks(
        make_triples_df(spark, EDGE_CASE_LINKS, ISOLATED_PAGE_TRIPLES), cases
    )


def test_tolerance_based_methods_match_brute_force(spark):
    triples = make_random_triples(40, 80)
    reference = ReferenceGraph(triples)
    with open_link_graph(
        make_df(spark, triples, "triples").repartition(5), LINK
    ) as graph:
        rankings = rank_graph(
            graph, {"settled": make_converged_method(0.05), "sent": incremental(0.05)}
        )
    assert_rows_equal(
        rankings.ranks("settled"), reference.classic(tolerance=0.05).items()
    )
    assert_rows_equal(rankings.ranks("sent"), reference.incremental(0.05).items())


@pytest.mark.parametrize("links", [[], TRIANGLE_LINKS], ids=["no triples", "no links"])
def test_edgeless_graph_assigns_teleport_term_without_normalization(spark, links):
    methods = {
        "a": classic(2, scale_teleport=True),
        "b": make_converged_method(0.1),
        "c": normalized(2),
        "d": incremental(0.0),
    }
    with open_link_graph(make_triples_df(spark, links), "") as graph:
        ranks = rank_graph(graph, methods).table.drop("id")
    assert_rows_equal(
        ranks, {(page_iri(src), 0.05, 0.15, None, None) for src, _ in links}
    )


def test_iteration_shuffles_once_without_python_udf(spark):
    methods = {"rank": make_converged_method(0.01)}
    with open_link_graph(make_triples_df(spark, TRIANGLE_LINKS), LINK) as graph:
        ranks, plans = drop_link_columns(initialize_ranks(graph, methods)), []
        for _ in range(3):
            ranks = update_ranks_with_deltas(graph, methods, ranks)
            plans.append(get_physical_plan(ranks))
            ranks_before_checkpoint, ranks = ranks, checkpoint(ranks)
            assert "CachedPartitions" in get_rdd_lineage(ranks_before_checkpoint)
    assert [plan.count("Exchange") for plan in plans] == [1, 1, 1]
    assert len(plans[1].splitlines()) == len(plans[2].splitlines())
    assert "partial_sum" in plans[2] and "Python" not in plans[2]


def test_hub_adds_one_shuffle_row_per_shard(spark):
    links = [*((n, n + 1) for n in range(400)), *(("hub", n) for n in range(400))]
    methods = {"rank": make_converged_method(0.01)}
    with overridden(spark, {HOT_KEY_ROWS_SETTING: "100"}), open_link_graph(
        make_triples_df(spark, links), LINK
    ) as graph:
        ranks = checkpoint(drop_link_columns(initialize_ranks(graph, methods)))
        aggregation_row_count, *other_row_counts = get_shuffle_row_counts(
            update_ranks_with_deltas(graph, methods, ranks)
        )
    assert aggregation_row_count > 400 and other_row_counts == [4]


def test_incremental_shuffle_size_scales_with_active_vertices(spark):
    links = [*TRIANGLE_LINKS, *((f"from {n}", f"to {n}") for n in range(300))]
    method = incremental(0.001)
    with open_link_graph(make_triples_df(spark, links), LINK) as graph:
        first_deltas = propagate_step(
            graph, method, graph.vertices.selectExpr("id", "0.15d AS change")
        )
        assert sum(get_shuffle_row_counts(first_deltas)) > 300
        assert sum(
            get_shuffle_row_counts(
                propagate_step(graph, method, checkpoint(first_deltas))
            )
        ) <= len(TRIANGLE_LINKS)
