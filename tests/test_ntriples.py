import gzip
import random

import pytest
from pyspark.errors import PySparkException

from linkrank.sources.lines import read_lines, read_numbered_lines, write_lines
from linkrank.sources.ntriples import (
    extract_malformed_lines,
    parse_lines,
    read_ntriples,
    write_ntriples,
)
from tests.support import (
    assert_rows_equal,
    collect_by_key,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)

EXPECTED_OBJECT_BY_LINE = {
    "<a> <p> <b>.": "<b>",
    "<a>\t<p>\t<b.> .\r": "<b.>",
    '<a><p>"x y".': '"x y"',
    "  _:b1 <p> _:b.2.": "_:b.2",
    '<a> <p> "hi"@en-GB . # note \\q': '"hi"@en-GB',
    r'<a> <p> "4"^^<\u0069nt> .': '"4"^^<int>',
    r'<a> <p> "q\" \\n \U0001F600 <x> . # $1" .': '"q" \\n 😀 <x> . # $1"',
    r'<a> <p> "\t\b\n\r\f\'\u005Cn\uFEFF\U0010FFFF" .': '"\t\b\n\r\f\'\\n\ufeff\U0010ffff"',
    "<a> <p> <relative path%2> .": "<relative path%2>",
}

# Synthetic malformed lines, each mapped to a keyword expected in its error reason.
MALFORMED_LINES = {
    "<a> <p> <b>": "dot",
    "<a> <p> <b> <g> .": "dot",
    '<a> <p> "x"@ .': "dot",
    '"l" <p> <b> .': "subject",
    "@prefix x: <y> .": "subject",
    "<a> _:p <b> .": "predicate",
    '<a> <p> "open .': "object",
    "<a> <p> .": "object",
    "<a> <p> <b> . <a> <p> <c> .": "comment",
    r'<a> <p> "\q" .': "escape",
    r"<a> <p> <\u12> .": "escape",
    r'<a> <p> "\uD83D\uDE00" .': "escape",
    r'<a> <p> "\U0000d800" .': "escape",
    r'<a> <p> "\U00110000" .': "escape",
}


def parse_test_lines(spark, lines):
    return parse_lines(make_df(spark, [(line,) for line in lines], "line_text string"))


def test_parser_accepts_lenient_syntax_and_decodes_escapes(spark):
    assert (
        collect_by_key(
            parse_test_lines(spark, EXPECTED_OBJECT_BY_LINE).select("line_text", "o")
        )
        == EXPECTED_OBJECT_BY_LINE
    )


def test_blank_lines_and_comments_are_skipped(spark):
    lines = ["", " \t", "\r", "#", "  # <a> <p> <b> .\r"]
    assert collect_by_key(
        parse_test_lines(spark, lines).select("line_text", "kind")
    ) == dict.fromkeys(lines, "skipped")


def test_malformed_lines_include_error_reason(spark):
    reasons = collect_by_key(
        extract_malformed_lines(
            parse_test_lines(spark, [*MALFORMED_LINES, *EXPECTED_OBJECT_BY_LINE])
        )
    )
    assert reasons.keys() == MALFORMED_LINES.keys()
    assert all(keyword in reasons[line] for line, keyword in MALFORMED_LINES.items())


def test_reads_plain_and_compressed_files_and_keeps_duplicates(spark, tmp_path):
    (tmp_path / "a b+%41.nt").write_bytes('<a> <p> "é\rx" .\r\n<a> <p> <b> .'.encode())
    (tmp_path / "more.nt.gz").write_bytes(gzip.compress(b"<a> <p> <b> .\n"))
    assert_rows_equal(
        read_ntriples(spark, str(tmp_path)),
        [("<a>", "<p>", '"é\rx"'), *[("<a>", "<p>", "<b>")] * 2],
    )
    assert collect_sorted_rows(
        read_lines(spark, f"{tmp_path}/*.nt").select("file_name").distinct()
    ) == [("a b+%41.nt",)]


def test_reads_recursively_and_rejects_hidden_data_files(spark, tmp_path):
    (tmp_path / "sub").mkdir()
    for name in ("a.nt", "sub/b.nt", "_SUCCESS"):
        (tmp_path / name).write_text(f"<{name}> <p> <o> .")
    assert collect_sorted_rows(read_ntriples(spark, str(tmp_path)).select("s")) == [
        ("<a.nt>",),
        ("<sub/b.nt>",),
    ]
    (tmp_path / "sub" / "_c.nt").write_text("<c> <p> <o> .")
    with pytest.raises(ValueError, match="_c.nt"):
        read_ntriples(spark, str(tmp_path))


@pytest.mark.parametrize("step", [1, -1])
def test_leading_bom_is_preserved_in_any_row_order(spark, tmp_path, step):
    lines = [
        ("a.nt", "\ufeff<a> <p> <b> ."),
        ("a.nt", "\ufeff"),
        ("a.nt", "<a> <p> <c> ."),
    ][::step]
    write_lines(
        make_df(spark, lines, "file_name string, line_text string").coalesce(1),
        f"{tmp_path}/dump",
    )
    assert_rows_equal(read_lines(spark, f"{tmp_path}/dump"), lines)


def test_read_numbered_lines_splits_on_line_feeds_and_preserves_content(
    spark, tmp_path
):
    files = {
        "a.nt": ["\ufeffone\r", "\ufeff\u2028\f", "last"],
        "b.nt": ["\ufeffonly", ""],
        "c.nt": ["", "é", ""],
    }
    for name, lines in {**files, "empty.nt": []}.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    expected_lines_by_file = {
        name: lines if lines[-1] else lines[:-1] for name, lines in files.items()
    }
    expected = [
        (name, *line)
        for name, lines in expected_lines_by_file.items()
        for line in enumerate(lines, start=1)
    ]
    assert_rows_equal(read_numbered_lines(spark, str(tmp_path)), expected)


def test_strict_mode_fails_on_malformed_line(spark, tmp_path):
    (tmp_path / "dump.nt").write_text("<a> <p> <b> .\n<a> <p>\n")
    assert read_ntriples(spark, str(tmp_path), on_error="skip").count() == 1
    with pytest.raises(PySparkException, match="Malformed line in dump.nt"):
        read_ntriples(spark, str(tmp_path)).filter("p = '<other>'").count()


@pytest.mark.parametrize("name", ["absent.nt", "*.nt"])
def test_missing_input_raises_file_not_found(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError):
        read_ntriples(spark, f"{tmp_path}/{name}")


def test_parser_runs_regex_once_without_shuffle_or_python_udf(spark, tmp_path):
    (tmp_path / "dump.nt").write_text("<a> <p> <b> .\n")
    plan = get_physical_plan(
        read_ntriples(spark, str(tmp_path), on_error="skip").filter("p = '<p>'")
    )
    assert plan.count("regexp_replace") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_writer_escapes_only_required_characters(spark, tmp_path):
    triple = ("_:s", "<a b>{é}>", '"\\ " \n \r \t 😀"^^<t|>')
    write_ntriples(make_df(spark, [triple], "triples"), f"{tmp_path}/out")
    expected_line = (
        '_:s <a\\u0020b\\u003E\\u007Bé\\u007D> "\\\\ \\" \\n \\r \t 😀"^^<t\\u007C> .'
    )
    assert collect_sorted_rows(
        read_lines(spark, f"{tmp_path}/out").select("line_text")
    ) == [(expected_line,)]


def test_valid_triples_round_trip_and_invalid_triples_are_quarantined(spark, tmp_path):
    rng = random.Random(1)

    def make_random_text(length):
        """Generate random text with a high proportion of N-Triples special characters."""
        return "".join(
            rng.choices(
                "ab\\\"'<>{}|^`#.@_:un \t\n\r\x00\x1f\x85\u2028\ufeffé😀$", k=length
            )
        )

    valid_rows = [
        (
            f"<{make_random_text(6)}>",
            f"<{make_random_text(3)}>",
            f'"{make_random_text(12)}"{tag}',
        )
        for tag in ["", "@en", "^^<a\n>"] * 200
    ]
    valid_rows += [
        ("_:a", "<p>", f'"{make_random_text(300_000)}"'),
        *[("<a>", "<p>", "_:b")] * 2,
    ]
    invalid_rows = [
        (None, "<p>", "<b>"),
        ('"s"', "<p>", "<b>"),
        ("<a>", "_:p", "<b>"),
        ("<a>", "<p>", "bare"),
    ]
    write_ntriples(
        make_df(spark, valid_rows + invalid_rows, "triples"),
        f"{tmp_path}/out",
        f"{tmp_path}/rejected",
    )
    assert_rows_equal(read_ntriples(spark, f"{tmp_path}/out"), valid_rows)
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/rejected"), invalid_rows)


def test_write_fails_on_invalid_triple_without_quarantine_path(spark, tmp_path):
    with pytest.raises(PySparkException, match="Not a statement"):
        write_ntriples(
            make_df(spark, [("<a>", "<p>", None)], "triples"), f"{tmp_path}/out"
        )
