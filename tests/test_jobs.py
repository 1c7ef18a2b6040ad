import gzip

import pytest

from linkrank.jobs.loading import DumpStore
from linkrank.jobs.maintenance import (
    RANK_TABLE_SCHEMA,
    TripleStore,
    merge_dump,
    refresh_ranks,
)
from linkrank.jobs.resumable import CheckpointMismatchError, resumable_pagerank
from linkrank.queries.dumps import load_triple_store
from linkrank.sources.tables import SCHEMAS
from linkrank.sources.versions import SnapshotTable
from tests.brute_force import ReferenceGraph, make_random_triples
from tests.support import (
    LINK,
    Stop,
    assert_rows_equal,
    make_change_row,
    make_df,
    make_triples_df,
    link_rows,
    collect_sorted_rows,
    fail_before_commit,
    write_tables,
)


def test_pagerank_resumes_from_last_committed_iteration(spark, tmp_path, salted):
    rows = make_random_triples(20, 30)
    triples = make_df(spark, rows, "triples")
    with pytest.raises(Stop), fail_before_commit("ranks", version=3):
        resumable_pagerank(triples, LINK, 4, str(tmp_path))
    assert list(tmp_path.glob("ranks/000000000003-*/part-*"))

    saved_iterations = []
    ranks = resumable_pagerank(
        triples.repartition(3), LINK, 4, str(tmp_path), on_saved=saved_iterations.append
    )
    assert saved_iterations == [3, 4]
    assert_rows_equal(
        ranks,
        [(node, rank, 2) for node, rank in ReferenceGraph(rows).classic(4).items()],
    )


def test_pagerank_rejects_mismatched_checkpoint(spark, tmp_path):
    triples = make_triples_df(spark, [(1, 2)])
    resumable_pagerank(triples, LINK, 1, str(tmp_path))
    with pytest.raises(CheckpointMismatchError):
        resumable_pagerank(triples, LINK, 1, str(tmp_path), scale_teleport=True)
    with pytest.raises(CheckpointMismatchError):
        resumable_pagerank(make_triples_df(spark, [(2, 1)]), LINK, 1, str(tmp_path))


def test_interrupted_and_repeated_loads_ingest_each_line_exactly_once(spark, tmp_path):
    dump_dir = tmp_path / "dump"
    dump_dir.mkdir()
    (dump_dir / "a.nt").write_text(
        "<a> <link> <b> .\n<a> <link> <b> .\n# note\nmade-up junk\n"
    )
    store = DumpStore(spark, f"{tmp_path}/store")
    with pytest.raises(Stop), fail_before_commit("store", version=0):
        store.load(str(dump_dir), LINK)
    store.load(str(dump_dir), LINK)
    (dump_dir / "b.nt").write_text('<b> <title> "B" .\n')
    store.load(str(dump_dir), LINK)
    store.load(str(dump_dir), LINK)

    links = [("<a>", "<link>", "<b>", "a.nt")] * 2
    assert_rows_equal(store.triples(), [*links, ("<b>", "<title>", '"B"', "b.nt")])
    assert_rows_equal(store.triples(LINK), links)
    assert_rows_equal(store.quarantine().drop("reason"), [("a.nt", "made-up junk")])
    assert_rows_equal(
        store.ledger(), [("a.nt", 4, 2, 2, 1, 1), ("b.nt", 1, 1, 0, 0, 0)]
    )


def test_load_tracks_duplicate_file_names_and_empty_files(spark, tmp_path):
    store = DumpStore(spark, f"{tmp_path}/store")
    for month in ("march", "april"):
        (tmp_path / month).mkdir()
        (tmp_path / month / "links [é].nt").write_text(f"<{month}> <link> <b> .\n")
        (tmp_path / month / f"{month}.nt").touch()
        store.load(str(tmp_path / month), LINK)
    assert collect_sorted_rows(store.triples().select("s")) == [
        ("<april>",),
        ("<march>",),
    ]
    zero_counts = (0, 0, 0, 0, 0)
    assert_rows_equal(
        store.ledger(),
        [
            ("links [é].nt", 2, 2, 2, 0, 0),
            ("march.nt", *zero_counts),
            ("april.nt", *zero_counts),
        ],
    )


def test_load_triple_store_is_idempotent(spark, tmp_path):
    data_dir = write_tables(
        spark, tmp_path / "tables", {"nt_lines": [("a.nt", 1, "<a> <p> <b> .")]}
    )
    for _ in range(2):
        assert_rows_equal(
            load_triple_store(spark, data_dir, f"{tmp_path}/store"),
            [("a.nt", 1, 1, 0, 0, 0)],
        )


def test_load_skips_already_ingested_files(spark, tmp_path):
    gzip_path = tmp_path / "a.nt.gz"
    gzip_path.write_bytes(gzip.compress(b"<a> <link> <b> .\n"))
    store = DumpStore(spark, f"{tmp_path}/store")
    store.load(str(gzip_path), LINK)
    gzip_path.write_bytes(b"made-up bytes, not gzip".ljust(gzip_path.stat().st_size))
    store.load(str(gzip_path), LINK)
    assert store.triples().count() == 1


def test_change_feed_result_is_independent_of_batching(spark, tmp_path):
    newer = [
        make_change_row(5, "delete", 1, 2, minute=9),
        make_change_row(2, "add", 3, 4),
        make_change_row(7, "touch", 5, 6),
    ]
    older = [
        make_change_row(9, "add", 1, 2, minute=1),
        make_change_row(1, "delete", 3, 4),
        make_change_row(3, "delete", 8, 9),
    ]
    initial = make_triples_df(
        spark, [(1, 2), (5, 6), (5, 6)], [(None, "<link>", "<1>")]
    )
    for scenario, batches in {
        "late": [newer, older],
        "repeated": [older, newer, newer],
        "at once": [older + newer],
    }.items():
        store = TripleStore(spark, f"{tmp_path}/{scenario}")
        for changes in batches:
            store.rewrite(make_df(spark, changes, "triple_changes"), initial)
        assert_rows_equal(
            store.triples(),
            [("<3>", "<link>", "<4>", 2), ("<5>", "<link>", "<6>", None)],
        )
        assert collect_sorted_rows(
            store.quarantine().select("change_id", "reason")
        ) == [(7, "unknown_op")]


def test_merge_dump_is_atomic_and_idempotent(spark, tmp_path):
    (tmp_path / "dump.nt").write_text(
        "<1> <link> <2> .\n<1> <link> <4> .\n<5> <link>\n"
    )
    initial_rows = link_rows([(1, 2), (1, 3), (5, 1)])
    merged_rows = link_rows([(1, 2), (1, 4), (5, 1)])
    store = SnapshotTable(spark, f"{tmp_path}/store", SCHEMAS["triples"])
    store.publish(make_df(spark, initial_rows, "triples"))
    with pytest.raises(Stop), fail_before_commit("store", version=1):
        merge_dump(store, f"{tmp_path}/dump.nt", f"{tmp_path}/first")
    assert_rows_equal(store.read(), initial_rows)

    merge_dump(store, f"{tmp_path}/dump.nt", f"{tmp_path}/second")
    assert_rows_equal(
        merge_dump(store, f"{tmp_path}/dump.nt", f"{tmp_path}/third"),
        [(*triple, "kept") for triple in merged_rows],
    )
    assert_rows_equal(store.read(), merged_rows)


def test_refresh_ranks_replaces_old_ranks_and_is_idempotent(spark, tmp_path):
    store = TripleStore(spark, f"{tmp_path}/graph")
    table = SnapshotTable(spark, f"{tmp_path}/ranks", RANK_TABLE_SCHEMA)
    table.publish(make_df(spark, [("<1>", 0.5), ("<2>", 0.7)], RANK_TABLE_SCHEMA))
    changes = make_df(
        spark,
        [make_change_row(1, "delete", 1, 2), make_change_row(2, "add", 1, 3)],
        "triple_changes",
    )

    def refresh():
        store.rewrite(changes, initial=make_triples_df(spark, [(1, 2)]))
        return refresh_ranks(store, table, LINK, 1)

    assert_rows_equal(
        refresh(),
        [
            ("<1>", 0.5, 0.15, "update"),
            ("<2>", 0.7, None, "delete"),
            ("<3>", None, 1.0, "insert"),
        ],
    )
    refresh()
    assert_rows_equal(table.read(), [("<1>", 0.15), ("<3>", 1.0)])
