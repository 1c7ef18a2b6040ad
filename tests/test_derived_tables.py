from datetime import UTC, date

from linkrank.jobs.page_table import PageVocabulary, build_page_table
from linkrank.jobs.search_index import SearchIndex
from linkrank.jobs.triple_history import TripleHistory
from linkrank.sources.versions import VersionedFolder
from tests.support import (
    LINK,
    timestamp_at_minute,
    assert_rows_equal,
    make_change_row,
    make_df,
    make_triples_df,
    link_rows,
    get_physical_plan,
)

RANKS_SCHEMA = "node string, rank double"
VOCABULARY = PageVocabulary(
    link=LINK,
    title="title",
    type="type",
    size="size",
    modified="day",
    integer="int",
    date="date",
)


def test_page_table_rejects_invalid_integers_and_dates(spark, tmp_path):
    valid_facts = [
        ("<size>", f'"{text}"^^<int>') for text in ("-5", "+" + "0" * 30 + "7")
    ]
    valid_facts += [
        ("<day>", f'"{text}"^^<date>') for text in ("0001-01-01", "1582-10-10")
    ]
    valid_facts += [
        ("<type>", "<b>"),
        ("<type>", "<a>"),
        ("<title>", '"Z"@en'),
        ("<title>", '"A"@de'),
    ]
    invalid_facts = [
        ("<size>", f'"{text}"^^<int>')
        for text in (" 8", "8.0", "9\n", str(2**63), "٩", "")
    ]
    invalid_facts += [
        ("<day>", f'"{text}"^^<date>')
        for text in ("0000-01-01", "2023-02-29", "2024-1-1")
    ]
    invalid_facts += [("<size>", '"9"'), ("<day>", '"2024-01-01"^^<int>')]
    triples_df = make_triples_df(
        spark, [(1, 2)], [("<1>", *fact) for fact in (valid_facts + invalid_facts) * 2]
    )
    pages_df = build_page_table(
        triples_df,
        make_df(spark, [("<2>", 0.5), ("<gone>", 1.0)], RANKS_SCHEMA),
        VOCABULARY,
        str(tmp_path),
    )
    expected_first_page = (
        "<1>",
        None,
        "Z",
        ["<a>", "<b>"],
        7,
        date(1582, 10, 10),
        len(invalid_facts),
    )
    assert_rows_equal(
        pages_df, [expected_first_page, ("<2>", 0.5, None, [], None, None, 0)]
    )
    rejected_df = spark.read.parquet(
        f"{VersionedFolder(spark, str(tmp_path)).latest()}/rejected"
    )
    assert_rows_equal(rejected_df.select("p", "o"), invalid_facts)


def test_lookup_normalizes_case_and_unicode_and_orders_by_rank(
    spark, tmp_path, either_plan
):
    texts = {
        "<a>": '"Cafe\u0301, CAFÉ_2"@fr',
        "<b>": '"café"',
        "<c>": '"café"',
        "<d>": '"café"',
        "<e>": "<café>",
    }
    triples_df = make_df(
        spark, [(node, "<title>", text) for node, text in texts.items()] * 2, "triples"
    )
    index = SearchIndex(spark, str(tmp_path))
    index.build(
        triples_df,
        ["title"],
        make_df(spark, [("<b>", 1.0), ("<c>", 2.0), ("<d>", 1.0)], RANKS_SCHEMA),
    )
    result_df = index.look_up("CAFE\u0301")
    assert_rows_equal(
        result_df.drop("word"),
        [
            (1, "<c>", 2.0, 1),
            (2, "<b>", 1.0, 1),
            (3, "<d>", 1.0, 1),
            (4, "<a>", None, 2),
        ],
    )
    assert "EqualTo(word,café)" in get_physical_plan(result_df)


def test_history_merges_adjacent_periods_and_drops_empty_ones(
    spark, tmp_path, either_plan
):
    flapping_events = zip(
        "add delete add delete delete add delete add".split(), [1, 2, 2, 3, 4, 5, 6, 7]
    )
    changes = [
        make_change_row(change_id, op, 1, 2, minute)
        for change_id, (op, minute) in enumerate(flapping_events)
    ]
    changes += [
        make_change_row(10, "add", 5, 6),
        make_change_row(11, "delete", 5, 6),
        make_change_row(12, "add", 7, 8, 3),
        make_change_row(13, None, 3, 4),
    ]
    history = TripleHistory(spark, str(tmp_path))
    history.build(
        make_triples_df(spark, [(1, 2), (1, 2), (3, 4)]),
        make_df(spark, changes * 2, "triple_changes"),
    )
    periods = [
        ("<1>", 1, None, 3),
        ("<1>", 2, 5, 6),
        ("<1>", 3, 7, None),
        ("<3>", 1, None, None),
        ("<7>", 1, 3, None),
    ]
    expected = [
        (
            s,
            period_number,
            start and timestamp_at_minute(start),
            end and timestamp_at_minute(end),
        )
        for s, period_number, start, end in periods
    ]
    assert_rows_equal(history.periods().drop("p", "o"), expected)
    assert_rows_equal(
        history.as_of(timestamp_at_minute(3).replace(tzinfo=UTC)),
        link_rows([(3, 4), (7, 8)]),
    )
