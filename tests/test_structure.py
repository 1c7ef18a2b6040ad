from itertools import combinations, pairwise
from unittest.mock import Mock

import pytest

from linkrank.graph import open_link_graph
from linkrank.structure import cocitation, components
from linkrank.structure.components import (
    find_rank_traps,
    find_weakly_connected_components,
)
from linkrank.structure.distances import compute_anchor_distances
from linkrank.structure.farms import compute_link_farm_metrics
from linkrank.structure.redirects import apply_redirects, resolve_redirects
from tests.brute_force import ReferenceGraph, distances, make_random_triples
from tests.support import (
    LINK,
    assert_rows_equal,
    make_df,
    make_triples_df,
    link_rows,
    page_iri,
)


def make_chain_edges(prefix, length):
    return list(pairwise(f"{prefix}{i}" for i in range(length + 1)))


def test_weakly_connected_components_with_long_path(spark, salted):
    triples = make_random_triples(60, 25) + link_rows(make_chain_edges("path", 300))
    reference = ReferenceGraph(triples)
    component_by_node = {
        node: distances([node], reference.neighbours) for node in reference.pages
    }
    expected = [
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    ]
    assert_rows_equal(
        find_weakly_connected_components(make_df(spark, triples, "triples"), LINK),
        expected,
    )


def test_strongly_connected_components_with_long_cycle(spark, salted, monkeypatch):
    trap_edges = [
        *make_chain_edges("ring", 200),
        ("ring200", "ring0"),
        (5, "ring7"),
        ("self", "self"),
    ]
    non_trap_edges = [("a", "b"), ("b", "a"), ("b", 0)]
    triples = make_random_triples(30, 40) + link_rows(trap_edges + non_trap_edges)
    reference = ReferenceGraph(triples)
    expected = []
    for node in reference.pages:
        reachable = distances([node], reference.targets).keys()
        component = reachable & distances([node], reference.sources).keys()
        expected.append(
            (
                node,
                min(component),
                len(component),
                bool(reference.targets[node]) and reachable == component,
            )
        )
    checkpoint_spy = Mock(wraps=components.checkpoint_counting)
    monkeypatch.setattr(components, "checkpoint_counting", checkpoint_spy)
    assert_rows_equal(
        find_rank_traps(make_df(spark, triples, "triples"), LINK), expected
    )
    assert checkpoint_spy.call_count < 60


def test_anchor_distances_use_nearest_valid_anchor(spark, salted):
    triples = make_random_triples(30, 40) + link_rows(make_chain_edges("path", 9))
    anchors = [
        ("a", page_iri(0), 1.0),
        ("a", page_iri(0), None),
        ("a", page_iri(7), 2.0),
        ("b", page_iri("path0"), 1.0),
    ]
    anchors += [("b", page_iri(0), 0.0), ("c", page_iri("gone"), 1.0)]
    valid_anchors = {"a": [page_iri(0), page_iri(7)], "b": [page_iri("path0")]}
    targets = ReferenceGraph(triples).targets
    expected = [
        (topic, *node_distance)
        for topic, nodes in valid_anchors.items()
        for node_distance in distances(nodes, targets).items()
    ]
    distances_df = compute_anchor_distances(
        make_df(spark, triples, "triples"),
        LINK,
        make_df(spark, anchors, "topic_anchors"),
    )
    assert_rows_equal(distances_df, expected)


def test_anchor_distances_on_long_chain_with_alternate_paths_and_cycle(spark):
    extra_edges = [
        ("a20", "b0"),
        ("b300", "a700"),
        ("a100", "c0"),
        ("c90", "a110"),
        ("a1000", "a500"),
        ("b7", "b7"),
    ]
    triples = link_rows(
        [
            *make_chain_edges("a", 1_000),
            *make_chain_edges("b", 300),
            *make_chain_edges("c", 90),
            *extra_edges,
        ]
    )
    anchor_by_topic = {
        "x": page_iri("a0"),
        "y": page_iri("a495"),
        "z": page_iri("b290"),
    }
    targets = ReferenceGraph(triples).targets
    expected = [
        (topic, *node_distance)
        for topic, node in anchor_by_topic.items()
        for node_distance in distances([node], targets).items()
    ]
    anchors = make_df(
        spark,
        [(*topic_anchor, 1.0) for topic_anchor in anchor_by_topic.items()],
        "topic_anchors",
    )
    assert_rows_equal(
        compute_anchor_distances(make_df(spark, triples, "triples"), LINK, anchors),
        expected,
    )


def test_link_farm_metrics_count_mutual_links_and_triangles(spark, salted):
    triples = make_random_triples(25, 120)
    reference = ReferenceGraph(triples)
    expected = []
    for node in reference.pages:
        neighbours = reference.neighbours[node]
        triangle_flags = [
            b in reference.neighbours[a] for a, b in combinations(neighbours, 2)
        ]
        n_mutual = len(neighbours & reference.targets[node] & reference.sources[node])
        expected.append(
            (
                node,
                len(neighbours),
                n_mutual,
                sum(triangle_flags),
                sum(triangle_flags) / max(len(triangle_flags), 1),
            )
        )
    assert_rows_equal(
        compute_link_farm_metrics(make_df(spark, triples, "triples"), LINK), expected
    )


@pytest.mark.parametrize(("min_shared", "min_jaccard"), [(3, 0.5), (1, 0.3)])
def test_cocited_pages_match_brute_force(spark, salted, min_shared, min_jaccard):
    triples = make_random_triples(14, 150) + make_random_triples(60, 40, seed=2)
    sources = ReferenceGraph(triples).sources
    expected = []
    for a, b in combinations(sorted(sources), 2):
        n_shared = len(sources[a] & sources[b])
        n_union = len(sources[a] | sources[b])
        if n_shared >= min_shared and n_shared / n_union >= min_jaccard:
            expected.append((a, b, n_shared, n_shared / n_union))
    assert any(jaccard == min_jaccard for *_, jaccard in expected)
    assert_rows_equal(
        cocitation.find_cocited_pages(
            make_df(spark, triples, "triples"), LINK, min_shared, min_jaccard
        ),
        expected,
    )


def test_index_pages_generate_no_candidate_pairs(spark):
    links = [
        (source, n)
        for n in range(300)
        for source in ("index", "sitemap", f"a{n // 2}", f"b{n}")
    ]
    with open_link_graph(make_triples_df(spark, links), LINK) as graph:
        assert (
            cocitation.generate_candidate_pairs(
                cocitation.rank_sources_per_target(graph, 3), 3, 0.5
            ).count()
            == 150
        )


def test_resolve_redirects_handles_long_chains_and_cycles(spark, salted):
    cyclic_redirects = [
        ("x", "y"),
        ("y", "z"),
        ("z", "x"),
        ("into", "x"),
        ("self", "self"),
    ]
    triples = make_triples_df(
        spark,
        [
            *make_chain_edges("r", 70),
            ("r0", "s"),
            *((f"alias{n}", "r69") for n in range(5)),
            *cyclic_redirects,
        ],
    )
    expected = [(page_iri(f"r{n}"), "<r70>", 70 - n, False) for n in range(70)]
    expected += [(page_iri(f"alias{n}"), "<r70>", 2, False) for n in range(5)]
    expected += [(page_iri(node), None, None, True) for node, _ in cyclic_redirects]
    assert_rows_equal(resolve_redirects(triples, LINK), expected)


def test_apply_redirects_rewrites_inbound_links_and_drops_outbound_links(spark):
    redirects = link_rows([("old", "new"), ("loop", "loop")], "redirect")
    triples = make_triples_df(spark, [(1, "old"), ("old", 2), (1, "loop")], redirects)
    resolved = apply_redirects(triples, resolve_redirects(triples, "redirect"))
    assert_rows_equal(resolved, [*link_rows([(1, "new"), (1, "loop")]), redirects[1]])
