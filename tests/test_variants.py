import math

import pytest

from linkrank.ranking import variants
from linkrank.ranking.hits import hubs_and_authorities
from linkrank.ranking.methods import classic, normalized
from linkrank.sources.tables import read_table
from tests.brute_force import ReferenceGraph, make_random_triples
from tests.support import (
    LINK,
    assert_rows_equal,
    collect_by_key,
    make_df,
    make_triples_df,
    link_rows,
    page_iri,
    get_physical_plan,
)

TRIPLES = make_random_triples(20, 30)


def vocabulary(spark, **weights):
    return make_df(
        spark,
        [(page_iri(name), None, None, weight) for name, weight in weights.items()],
        "predicates",
    )


def test_declared_predicate_filter_is_pushed_down(spark, small_data):
    declared_predicates = make_df(spark, [("<a>",), ("<b>",)], "p string")
    links = variants.join_declared_predicates(
        read_table(spark, small_data, "triples"), declared_predicates
    )
    assert "In(p, [<a>,<b>])" in get_physical_plan(links).partition("PushedFilters")[2]


def test_probabilities_sum_to_one_and_match_rescaled_converged_ranks(spark, salted):
    ranks = collect_by_key(
        variants.pagerank_probability(
            make_df(spark, TRIPLES, "triples"), LINK, 0.01
        ).drop("rounds")
    )
    converged_ranks = ReferenceGraph(TRIPLES).classic(tolerance=1e-9)
    assert sum(ranks.values()) == pytest.approx(1)
    assert ranks == pytest.approx(
        {
            node: rank / sum(converged_ranks.values())
            for node, rank in converged_ranks.items()
        },
        abs=0.02,
    )


def test_personalized_pagerank_ignores_invalid_anchors_across_multiple_passes(
    spark, salted, monkeypatch
):
    monkeypatch.setattr(variants, "TOPICS_PER_PASS", 1)
    anchors = [
        ("a", page_iri(1), 1e308),
        ("a", page_iri(1), 5.0),
        ("a", page_iri(3), 1e308),
        ("a", page_iri("gone"), 1.0),
    ]
    anchors += [
        ("b", page_iri(2), 2.0),
        *(
            ("c", page_iri(1), weight)
            for weight in (0.0, -1.0, None, math.nan, math.inf)
        ),
    ]
    triples = make_triples_df(spark, [(1, 2), (3, 3), (4, 1)])
    ranks = variants.pagerank_personalized(
        triples, LINK, make_df(spark, anchors, "topic_anchors"), 1
    )
    assert_rows_equal(
        ranks,
        [
            ("a", "<1>", 0.075),
            ("a", "<2>", 0.425),
            ("a", "<3>", 0.5),
            ("b", "<2>", 0.15),
        ],
    )


@pytest.mark.parametrize("unit", [1.0, 5e307])
def test_weighted_pagerank_is_scale_invariant(spark, salted, unit):
    rows = (
        link_rows([(1, 2), (1, 2), (1, 3)], "weak")
        + link_rows([(1, 2)], "strong")
        + link_rows([(4, 5)], "unsound")
    )
    weights = vocabulary(spark, weak=unit, strong=2 * unit, unsound=math.nan)
    ranks = variants.pagerank_weighted(make_df(spark, rows, "triples"), weights, 1)
    assert_rows_equal(
        ranks,
        [
            ("<1>", 0.15),
            ("<2>", 0.15 + 0.85 * 3 / 4),
            ("<3>", 0.15 + 0.85 / 4),
            ("<4>", 0.15),
        ],
    )


def test_unused_predicate_gives_every_subject_the_teleport_term(spark, salted):
    triples = make_df(
        spark,
        link_rows([(1, 2)], "used") + link_rows([(3, 4)], "undeclared"),
        "triples",
    )
    ranks = variants.pagerank_per_predicate(
        triples, vocabulary(spark, used=1.0, unused=2.0, none=0.0), 1
    )
    teleport_only_rows = [
        (page_iri(predicate), page_iri(node), 0.15)
        for predicate in ("used", "unused")
        for node in (1, 3)
    ]
    assert_rows_equal(ranks, [*teleport_only_rows, ("<used>", "<2>", 1.0)])


def test_equivalent_iris_are_merged_into_one_page(spark, salted):
    links = [("a", "%62"), ("a", "HTTP://X/b#top"), ("a", "b"), ("http://x/a", "c")]
    ranks = variants.pagerank_spellings_merged(
        make_triples_df(spark, links), LINK, "http://x/", 1
    )
    assert_rows_equal(
        ranks,
        [("<http://x/a>", 0.15), ("<http://x/b>", 0.575), ("<http://x/c>", 0.575)],
    )


def test_trust_propagates_only_from_trusted_pages(spark):
    trusted_pages = make_df(spark, [("<1>",), ("<1>",), ("<gone>",)], "node string")
    ranks = variants.trust_rank(
        make_triples_df(spark, [(1, 3), (2, 3)]), LINK, trusted_pages, 1
    )
    assert_rows_equal(
        ranks,
        [
            ("<1>", 0.15, 0.15, 1.0),
            ("<2>", 0.15, 0.0, 0.0),
            ("<3>", 1.85, 0.85, 0.85 / 1.85),
        ],
    )


def test_hubs_and_authorities_on_star_graph(spark, salted):
    scores = hubs_and_authorities(
        make_triples_df(spark, [(0, n) for n in (1, 1, 2, 3, 4)]), LINK, 2
    )
    assert_rows_equal(
        scores, [("<0>", 1.0, 0.0), *((page_iri(n), 0.0, 0.25) for n in (1, 2, 3, 4))]
    )


def test_hubs_and_authorities_are_zero_without_links(spark):
    assert_rows_equal(
        hubs_and_authorities(make_triples_df(spark, [(1, 2)]), "other", 1),
        [("<1>", 0.0, 0.0)],
    )
