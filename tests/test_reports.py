import math
from pathlib import Path

import pytest

from linkrank import cli
from linkrank.jobs.programs import (
    export_ranks,
    publish_rank_answers,
    read_exported_ranks,
)
from linkrank.operators import ranks as rank_operators
from linkrank.operators.ranks import XSD_DOUBLE, leading_pages, rank_triples
from linkrank.plans.partitioning import overridden
from linkrank.queries.rankings import configured_rank_runs
from linkrank.ranking.iteration import NotSettledError
from linkrank.ranking.reports import fixed_methods, rank_report, serve_rank_requests
from linkrank.sources.ntriples import read_ntriples
from linkrank.sources.versions import VersionedFolder
from tests.brute_force import ReferenceGraph, get_top_ranked, make_random_triples
from tests.support import (
    LINK,
    assert_rows_equal,
    collect_by_key,
    make_df,
    make_triples_df,
    link_rows,
    collect_sorted_rows,
    write_tables,
)

RANKS_SCHEMA = "node string, rank double"


def write_dump(path, pairs, *extra_lines):
    path.write_text(
        "".join(f"{' '.join(triple)} .\n" for triple in link_rows(pairs))
        + "\n".join(extra_lines)
    )
    return str(path)


def read_output_lines(folder):
    return [
        line
        for part in sorted(Path(folder).glob("part-*"))
        for line in part.read_text().splitlines()
    ]


@pytest.mark.parametrize("limit", [0, 1, 4, 2**31 - 1])
def test_leading_pages_breaks_near_ties_by_node(spark, limit):
    ranks = {
        "e": 2 + 4e-16,
        "d": 2.0,
        "f": 1 + 1e-9,
        "c": 1 + 2e-15,
        "b": 1 + 1e-15,
        "a": 1.0,
    }
    expected = [
        (position, node, ranks[node])
        for position, node in enumerate("defabc"[:limit], start=1)
    ]
    assert (
        collect_sorted_rows(
            leading_pages(make_df(spark, ranks.items(), RANKS_SCHEMA), limit)
        )
        == expected
    )


def test_leading_pages_orders_correctly_with_distributed_sort(spark, monkeypatch):
    monkeypatch.setattr(rank_operators, "SHORT_LIST_ROWS", 1)
    ranks = make_df(
        spark, [("c", 3.0), ("b", 2 + 4e-16), ("a", 2.0), ("d", 0.15)], RANKS_SCHEMA
    )
    assert collect_by_key(leading_pages(ranks, 3).drop("rank")) == {
        1: "c",
        2: "a",
        3: "b",
    }


@pytest.mark.parametrize("limit", [3, 10_000, 10_001])
def test_chained_ties_near_one_are_ordered_consistently_across_limits(spark, limit):
    ranks = spark.range(10_010).selectExpr(
        "format_string('%05d', id) AS node", "1 + (id % 5 - 2) * 0.9e-10 AS rank"
    )
    assert collect_by_key(leading_pages(ranks, limit).drop("rank")) == {
        n + 1: f"{n:05d}" for n in range(limit)
    }


def test_rank_triples_supports_literal_and_rank_first_layouts(spark):
    ranks = make_df(spark, [("_:b", 0.575)], RANKS_SCHEMA)
    assert_rows_equal(
        rank_triples(ranks, "p", rank_as="literal"),
        [("_:b", 0.575, "<b>", "<p>", f'"0.575"^^<{XSD_DOUBLE}>')],
    )
    assert_rows_equal(
        rank_triples(ranks, "p", rank_first=True),
        [("_:b", 0.575, "<0.575>", "<p>", "<b>")],
    )
    with pytest.raises(ValueError):
        rank_triples(ranks, rank_as="literal", rank_first=True)


def test_rank_report_from_triples_dataframe(spark):
    report = rank_report(
        make_triples_df(spark, [(1, 2), (2, 2)]), LINK, fixed_methods(1), limit=1
    )
    assert_rows_equal(
        report.select("method", "s", "rank"),
        [("classic", "<2>", 1.85), ("normalized", "<2>", 1.85)],
    )


def test_rank_requests_are_served_or_rejected_independently(spark):
    triples = make_random_triples(15, 25)
    valid_requests = [
        (1, "fixed", LINK, 2, None, True, 5),
        (2, "converged", LINK, None, 0.1, None, 1_000),
        (3, "fixed", None, 1, -1.0, None, 3),
        (4, "fixed", LINK, 1, None, None, None),
    ]
    invalid_requests = [
        (5, "fixed", LINK, None, 0.1, None, 5),
        (6, "fixed", LINK, 1, None, None, -1),
        (7, "FIXED", LINK, 1, 0.1, None, 5),
        *(
            (8 + n, "converged", LINK, 3, tolerance, None, 5)
            for n, tolerance in enumerate([None, math.nan, math.inf])
        ),
    ]
    reference = ReferenceGraph(triples)
    expected_by_run = {
        (1, "classic"): get_top_ranked(reference.classic(2, scale_teleport=True), 5),
        (1, "normalized"): get_top_ranked(reference.normalized(2), 5),
        (2, "classic"): get_top_ranked(reference.classic(tolerance=0.1), 1_000),
        (2, "normalized"): get_top_ranked(reference.incremental(0.1), 1_000),
        (3, "classic"): get_top_ranked(ReferenceGraph(triples, "").classic(1), 3),
    }
    expected = [(*run, *row) for run, rows in expected_by_run.items() for row in rows]
    expected += [
        (request[0], "rejected", 0, None, None) for request in invalid_requests
    ]
    result_df = serve_rank_requests(
        make_df(spark, triples, "triples"),
        make_df(spark, valid_requests + invalid_requests, "run_configs"),
    )
    assert_rows_equal(result_df, expected)


def test_configured_rank_runs_executes_stored_requests(spark, tmp_path):
    tables = {
        "triples": link_rows([(1, 2)]),
        "run_configs": [(7, "converged", LINK, None, 0.2, None, 1)],
    }
    result_df = configured_rank_runs(spark, write_tables(spark, tmp_path, tables))
    assert_rows_equal(
        result_df, [(7, "classic", 1, "<2>", 0.2775), (7, "normalized", 1, "<1>", 1.0)]
    )


def test_non_converging_request_raises_after_other_results_are_written(spark, tmp_path):
    rows = [
        (1, "fixed", LINK, 3, None, None, 1),
        (2, "converged", LINK, None, 1e-16, None, 1),
    ]
    triples = make_triples_df(spark, [(1, 2), (2, 1)])
    requests = make_df(spark, rows, "run_configs")
    with pytest.raises(NotSettledError, match=r"runs \[2\]"):
        publish_rank_answers(triples, requests, str(tmp_path), max_iterations=2)
    output_df = spark.read.parquet(VersionedFolder(spark, str(tmp_path)).latest())
    assert_rows_equal(
        output_df.select("run_id", "method"),
        [(1, "classic"), (1, "normalized"), (2, "unsettled")],
    )


def test_cli_reports_classic_and_normalized_rankings(spark, tmp_path, capsys):
    dump_path = write_dump(
        tmp_path / "dump.nt",
        [(1, 2), (1, 3), (2, 3), (3, 1)],
        '<4> <title> "Four".',
        "made-up junk",
    )
    cli.main(
        [
            "fixed",
            "-i",
            dump_path,
            "-o",
            f"{tmp_path}/out",
            "-p",
            LINK,
            "-n",
            "1",
            "-q",
            "2",
            "-c",
        ]
    )
    assert "4 pages, 4 subjects, 4 link triples" in capsys.readouterr().out
    folder = VersionedFolder(spark, f"{tmp_path}/out").latest()
    output_rows = [
        line.split()
        for method in ("classic", "normalized")
        for line in read_output_lines(f"{folder}/{method}")
    ]
    assert [(s, p) for s, p, _, _ in output_rows] == [
        ("<3>", "<http://property/pageRank>"),
        ("<1>", "<http://property/pageRank>"),
        ("<3>", "<http://property/graphXPageRank>"),
        ("<1>", "<http://property/graphXPageRank>"),
    ]
    assert [float(o.strip("<>")) for _, _, o, _ in output_rows] == pytest.approx(
        [1.3125, 0.8875, 1.425, 1.0]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{folder}/malformed").drop("reason")
    ) == [("dump.nt", "made-up junk")]
    assert spark.read.json(f"{folder}/counts").first().asDict() == {
        "n_pages": 4,
        "n_subjects": 4,
        "n_link_triples": 4,
    }
    assert read_ntriples(spark, f"{tmp_path}/out").count() == 4


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("fixed -n 0 -q 1", "at least one iteration"),
        ("fixed -n 1 -q -1", "must not be negative"),
        ("converged -t 0 -q 1", "must be positive"),
        ("converged -t 0.1 -q 1", "no input"),
        ("export -n 1", "no input"),
        ("converged -q 1", "--tolerance"),
    ],
)
def test_cli_rejects_invalid_options_without_writing_output(
    spark, tmp_path, capsys, arguments, complaint
):
    with pytest.raises(SystemExit):
        cli.main(
            [
                *arguments.split(),
                "-i",
                f"{tmp_path}/absent",
                "-o",
                f"{tmp_path}/out",
                "-p",
                LINK,
            ]
        )
    assert complaint in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_cli_check_reports_line_numbers_across_input_splits(spark, tmp_path, capsys):
    (tmp_path / "dump").mkdir()
    malformed_by_file = {"large.nt": [1, 150, 151, 400], "other.nt": [7]}
    for name, line_numbers in malformed_by_file.items():
        lines = [
            f"made-up junk {n}" if n in line_numbers else f"<{n}> <p> <o> ."
            for n in range(1, 401)
        ]
        (tmp_path / "dump" / name).write_text("\n".join(lines))
    with overridden(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        cli.main(["check", "-i", f"{tmp_path}/dump", "-o", f"{tmp_path}/out"])
    assert "5 malformed lines" in capsys.readouterr().out
    malformed_df = spark.read.parquet(
        f"{VersionedFolder(spark, f'{tmp_path}/out').latest()}/malformed"
    ).drop("reason")
    assert_rows_equal(
        malformed_df,
        [
            (name, n, f"made-up junk {n}")
            for name, line_numbers in malformed_by_file.items()
            for n in line_numbers
        ],
    )


def test_cli_lists_and_runs_builtin_queries(spark, small_data, tmp_path, capsys):
    cli.main(["queries"])
    assert "graph_counts" in capsys.readouterr().out
    cli.main(["query", "graph_counts", "-d", small_data, "-o", str(tmp_path)])
    assert (
        spark.read.parquet(VersionedFolder(spark, str(tmp_path)).latest())
        .first()
        .n_pages
        > 0
    )


def test_export_is_sorted_descending_across_files_and_replaced_on_rerun(
    spark, tmp_path
):
    pairs = [(n, n // 3) for n in range(60)]
    output_path = f"{tmp_path}/out"
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        folder = export_ranks(
            spark,
            write_dump(tmp_path / "old.nt", pairs),
            output_path,
            predicate=LINK,
            iterations=2,
        )
    assert len(list(Path(folder).glob("part-*"))) > 1
    expected = sorted(
        ReferenceGraph(link_rows(pairs)).classic(2).values(), reverse=True
    )
    assert [
        float(line.split()[2].strip("<>")) for line in read_output_lines(folder)
    ] == pytest.approx(expected)

    new_dump_path = write_dump(tmp_path / "new.nt", [], '<a b> <link> "a b" .')
    export_ranks(spark, new_dump_path, output_path, predicate=LINK, iterations=1)
    assert_rows_equal(
        read_exported_ranks(spark, output_path).drop("p"),
        [("<a b>", 0.15), ("<a b>", 1.0)],
    )
    assert_rows_equal(
        read_ntriples(spark, output_path).drop("p"),
        [("<a b>", "<0.15>"), ("<a b>", "<1.0>")],
    )
