import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

import pytest

from linkrank.operators.history import rank_quantiles
from linkrank.operators.sketches import approx_graph_counts, approx_heavy_targets
from linkrank.plans.partitioning import overridden
from linkrank.plans.skew import HOT_KEY_ROWS_SETTING
from linkrank.queries import estimates
from linkrank.queries.settings import LINKS_TO
from linkrank.ranking.walks import pagerank_by_walks
from linkrank.sources.tables import read_table
from linkrank.structure.distances import estimate_supporters
from tests.brute_force import (
    EDGE_CASE_TRIPLES,
    ReferenceGraph,
    distances,
    make_random_triples,
)
from tests.support import (
    LINK,
    collect_by_key,
    make_df,
    make_triples_df,
    link_rows,
    collect_sorted_rows,
)


def test_approx_graph_counts_are_within_tolerance_and_ignore_duplicates_and_order(
    spark,
):
    rows = make_random_triples(20_000, 30_000)
    triples_df = make_df(spark, rows, "triples")
    actual = collect_by_key(approx_graph_counts(triples_df.coalesce(1)))
    assert actual.keys() == {"<link>", "<LINK>", "<title>"}
    for predicate, (n_triples, *counts) in actual.items():
        reference = ReferenceGraph(rows, predicate.strip("<>"))
        assert n_triples == len(reference.link_rows)
        exact = [
            len(reference.targets),
            len(reference.sources),
            len(reference.endpoints),
            len(reference.links),
        ]
        assert counts == pytest.approx(exact, rel=0.05)
    with_duplicates = collect_by_key(
        approx_graph_counts(triples_df.union(triples_df).repartition(7)).drop(
            "n_triples"
        )
    )
    assert with_duplicates == {
        predicate: counts[1:] for predicate, counts in actual.items()
    }


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    rng = random.Random(1)
    rows = make_random_triples(20_000, 20_000) + link_rows(
        (0, int(rng.paretovariate(0.7))) for _ in range(20_000)
    )
    counts = Counter(dst for _, dst in ReferenceGraph(rows).link_rows)
    threshold = 0.01 * counts.total()
    actual = collect_by_key(
        approx_heavy_targets(make_df(spark, rows, "triples").repartition(5), LINK, 0.01)
    )
    assert (
        actual.keys()
        >= {node for node, count in counts.items() if count >= threshold}
        != set()
    )
    assert all(
        0 <= estimate - counts[node] < threshold / 2 < counts[node]
        for node, estimate in actual.items()
    )


def test_heavy_hitters_are_empty_without_matching_links(spark):
    assert (
        collect_sorted_rows(
            approx_heavy_targets(
                make_df(spark, EDGE_CASE_TRIPLES, "triples").repartition(2),
                "other",
                0.01,
            )
        )
        == []
    )


def test_quantiles_are_within_rank_error_tolerance(spark):
    rng = random.Random(1)
    runs = {
        date(2024, 1, 1): [max(0.15, rng.lognormvariate(-2, 1)) for _ in range(60_000)],
        date(2024, 2, 1): [1.0],
    }
    rows = [
        (f"<{n}>", day, score)
        for day, scores in runs.items()
        for n, score in enumerate(scores)
    ]
    history_df = make_df(
        spark, [*rows, *rows[:9_000], ("<0>", date(2024, 3, 1), None)], "rank_history"
    )
    quantiles = collect_sorted_rows(rank_quantiles(history_df, (500, 999)))
    assert [row[:3] for row in quantiles] == [
        (day, permille, len(runs[day])) for day in runs for permille in (500, 999)
    ]
    for day, permille, n_pages, score in quantiles:
        sorted_scores = sorted(runs[day])
        tolerance = 0.0005 * n_pages + 1
        min_rank = bisect_left(sorted_scores, score) + 1
        max_rank = bisect_right(sorted_scores, score)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= n_pages * permille / 1000 <= max_rank + tolerance


def test_supporter_estimates_are_within_tolerance(spark, salted):
    rows = make_random_triples(800, 1_600)
    reference = ReferenceGraph(rows)
    exact = {
        node: sum(
            0 < hops <= 3 for hops in distances([node], reference.sources).values()
        )
        for node in reference.pages
    }
    actual = collect_by_key(
        estimate_supporters(make_df(spark, rows, "triples"), LINK, 3)
    )
    assert {node for node in actual if actual[node] == 0} == {
        node for node in exact if exact[node] == 0
    }
    assert all(
        abs(actual[node] - count) <= max(1, 0.2 * count)
        for node, count in exact.items()
    )


def test_random_walks_approximate_converged_pagerank(spark):
    rows = make_random_triples(600, 700)
    reference = ReferenceGraph(rows)
    exact = reference.classic(tolerance=1e-9)
    actual = collect_by_key(
        pagerank_by_walks(make_df(spark, rows, "triples"), LINK, 20)
    )
    assert actual.keys() == exact.keys()
    assert all(
        actual[node] == (20, pytest.approx(0.15))
        for node in exact
        if not reference.sources[node]
    )
    assert sum(abs(actual[node][1] - rank) for node, rank in exact.items()) < 0.1 * sum(
        exact.values()
    )
    assert actual["<1>"][1] == pytest.approx(exact["<1>"], rel=0.1)


def test_random_walks_are_independent_of_partitioning_and_salting(spark):
    hub_edges = [(n, "hub") for n in range(30)] + [("hub", f"end{n}") for n in range(3)]
    triples_df = make_triples_df(spark, hub_edges, EDGE_CASE_TRIPLES[:3])
    baseline = collect_sorted_rows(pagerank_by_walks(triples_df, LINK, 50))
    with overridden(spark, {HOT_KEY_ROWS_SETTING: "1"}):
        assert (
            collect_sorted_rows(pagerank_by_walks(triples_df.repartition(3), LINK, 50))
            == baseline
        )


def test_approximate_queries_are_within_tolerance_on_sample_data(spark, small_data):
    reference = ReferenceGraph(
        collect_sorted_rows(read_table(spark, small_data, "triples")), LINKS_TO
    )
    n_links = collect_by_key(estimates.approx_graph_counts(spark, small_data))[
        f"<{LINKS_TO}>"
    ][-1]
    assert n_links == pytest.approx(len(reference.links), rel=0.05)

    counts = Counter(dst for _, dst in reference.link_rows)
    heavy_hitters = {
        node for node, count in counts.items() if 1_000 * count >= counts.total()
    }
    assert (
        collect_by_key(estimates.approx_heavy_hitters(spark, small_data)).keys()
        >= heavy_hitters
    )

    exact = reference.classic(tolerance=1e-6)
    estimated = collect_by_key(estimates.approx_pagerank_walks(spark, small_data))
    assert sum(
        abs(estimated[node][1] - rank) for node, rank in exact.items()
    ) < 0.1 * sum(exact.values())

    for node, estimate in collect_by_key(
        estimates.approx_supporters(spark, small_data)
    ).items():
        count = sum(
            0 < hops <= 3 for hops in distances([node], reference.sources).values()
        )
        assert abs(estimate - count) <= max(1, 0.2 * count)

    history = set(
        collect_sorted_rows(read_table(spark, small_data, "rank_history").dropna())
    )
    quantiles = collect_sorted_rows(estimates.approx_rank_quantiles(spark, small_data))
    assert {permille for _, permille, _, _ in quantiles} == {500, 900, 990, 999}
    for day, permille, n_pages, score in quantiles:
        sorted_scores = sorted(
            stored_score for _, run_date, stored_score in history if run_date == day
        )
        assert (
            bisect_left(sorted_scores, score) - 1
            <= n_pages * permille / 1000
            <= bisect_right(sorted_scores, score) + 2
        )
