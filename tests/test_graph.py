from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit, pmod, spark_partition_id

from linkrank.graph import open_graph, open_link_graph
from linkrank.jobs.maintenance import export_property_graph, upsert_vertex_ids
from linkrank.operators import ids
from linkrank.operators.links import adjacency_blocks, link_pairs
from linkrank.operators.property_graph import label_ranks, build_property_graph
from linkrank.operators.triples import find_triples
from linkrank.sources.tables import SCHEMAS, read_table
from linkrank.sources.versions import SnapshotTable
from tests.brute_force import ReferenceGraph, make_random_triples
from tests.support import (
    LINK,
    assert_rows_equal,
    collect_by_key,
    make_df,
    get_rdd_lineage,
    get_physical_plan,
    collect_sorted_rows,
)

TRIPLES = make_random_triples(30, 60)
GRAPH = ReferenceGraph(TRIPLES)


@pytest.fixture
def triples(spark):
    return make_df(spark, TRIPLES, "triples")


@pytest.fixture
def colliding_hashes(monkeypatch):
    """Restrict the hash range to force the ID collisions that would occur with billions of terms."""
    original_hash = ids.term_hash
    monkeypatch.setattr(
        ids,
        "term_hash",
        lambda term, attempt=0: pmod(original_hash(term, attempt), lit(128)),
    )


def test_find_triples_treats_omitted_terms_as_wildcards(triples):
    assert_rows_equal(find_triples(triples, s="<1>", o=""), [("<1>", "<link>", "")])
    assert_rows_equal(
        find_triples(triples), [triple for triple in TRIPLES if None not in triple]
    )


def test_predicate_filter_is_pushed_down(spark, small_data):
    plan = get_physical_plan(link_pairs(read_table(spark, small_data, "triples"), "p"))
    assert "EqualTo(p,<p>)" in plan


def test_graph_has_unique_edges_and_correct_degrees(triples, either_plan):
    row_counts = Counter(src for src, _ in GRAPH.link_rows)
    with open_link_graph(triples, LINK) as graph:
        node_by_id = collect_by_key(graph.vertices.select("id", "node"))
        degrees = collect_by_key(
            graph.vertices.select("node", "out_degree", "out_weight")
        )
        links = [
            (node_by_id[src], node_by_id[dst])
            for src, dst in collect_sorted_rows(graph.edges.rows)
        ]
    assert sorted(links) == sorted(GRAPH.links)
    assert degrees == {
        node: (len(GRAPH.targets[node]), row_counts[node]) for node in GRAPH.pages
    }


def test_hub_is_sharded_across_rows_and_partitions(triples, salted):
    with open_link_graph(triples, LINK) as graph:
        shards = collect_sorted_rows(
            graph.hub_table.filter("id = xxhash64('<0>')").select(
                F.size("dst"), spark_partition_id()
            )
        )
    assert max(size for size, _ in shards) < len(GRAPH.targets["<0>"]) / 2
    assert len({partition for _, partition in shards}) > 1


def test_thousands_of_hubs_are_all_sharded(spark, salted):
    links = spark.range(2_100 * 32).selectExpr(
        "string(id div 32) AS src", "string(id % 32) AS dst"
    )
    with open_graph(links) as graph:
        assert graph.hub_table.agg(
            count_distinct("id"), F.max(F.size("dst")) < 16
        ).first() == (2_100, True)
        assert graph.table.agg(F.max(F.size("dst")), F.min("out_degree")).first() == (
            0,
            32,
        )


def test_graph_cache_is_reused_in_self_join_and_unpersisted_on_exit(spark, triples):
    with open_link_graph(triples, LINK) as graph:
        assert graph.table.count() == graph.n_pages
        assert (
            get_rdd_lineage(graph.table.join(graph.table, "id")).count(
                "CachedPartitions"
            )
            == 2
        )
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_adjacency_blocks_cover_full_adjacency_list(triples, salted):
    blocks = collect_sorted_rows(
        adjacency_blocks(link_pairs(triples, LINK), block_size=3)
    )
    assert sorted((src, dst) for src, _, dsts, _ in blocks for dst in dsts) == sorted(
        GRAPH.links
    )
    assert sum(src == "<0>" for src, *_ in blocks) > 1
    assert all(
        len(dsts) <= 3 * 3 and degree == len(GRAPH.targets[src])
        for src, _, dsts, degree in blocks
    )


def test_label_ranks_joins_nodes_by_vertex_id(spark, triples):
    vertices = build_property_graph(triples, LINK).vertices
    node_by_id = collect_by_key(vertices)
    ranks = make_df(
        spark,
        [(vertex_id, float(len(node))) for vertex_id, node in node_by_id.items()],
        "id bigint, rank double",
    )
    assert collect_by_key(label_ranks(ranks, vertices)) == {
        vertex_id: (node, len(node)) for vertex_id, node in node_by_id.items()
    }


def test_property_graph_maps_back_to_link_triples(
    triples, colliding_hashes, salted, tmp_path
):
    graph = export_property_graph(triples, LINK, str(tmp_path))
    node_by_id = collect_by_key(graph.vertices)
    assert sorted(node_by_id.values()) == sorted(GRAPH.endpoints)
    id_by_node = {node: vertex_id for vertex_id, node in node_by_id.items()}
    assert_rows_equal(
        graph.labelled_edges(),
        [
            (id_by_node[src], id_by_node[dst], src, dst, "<link>")
            for src, dst in GRAPH.link_rows
        ],
    )


def test_upsert_vertex_ids_preserves_existing_ids_and_is_idempotent(
    spark, triples, colliding_hashes, tmp_path
):
    existing_ids = {f"<gone {vertex_id}>": vertex_id for vertex_id in range(40)} | {
        "<0>": 2**63 - 1
    }
    dictionary = SnapshotTable(spark, str(tmp_path), SCHEMAS["vertices"])
    dictionary.publish(
        make_df(
            spark,
            [(vertex_id, node) for node, vertex_id in existing_ids.items()],
            "vertices",
        )
    )
    first_run = collect_by_key(upsert_vertex_ids(dictionary, triples, LINK))
    assert first_run.keys() == existing_ids.keys() | GRAPH.endpoints
    assert {
        node: vertex_id for node, (vertex_id, is_new) in first_run.items() if not is_new
    } == existing_ids
    assert len({vertex_id for vertex_id, _ in first_run.values()}) == len(first_run)
    second_run = collect_by_key(upsert_vertex_ids(dictionary, triples, LINK))
    assert second_run == {
        node: (vertex_id, False) for node, (vertex_id, _) in first_run.items()
    }


def test_dictionary_with_duplicate_ids_is_not_published(spark, triples, tmp_path):
    dictionary = SnapshotTable(spark, str(tmp_path), SCHEMAS["vertices"])
    dictionary.publish(make_df(spark, [(7, "<a>"), (7, "<b>")], "vertices"))
    with pytest.raises(ValueError, match="vertex_id 7"):
        upsert_vertex_ids(dictionary, triples, LINK)
    assert dictionary.version() == 0
