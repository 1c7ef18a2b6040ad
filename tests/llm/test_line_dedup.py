from collections import Counter, defaultdict

import pytest

from linkrank.llm import queries
from linkrank.llm.line_dedup import drop_repeated_lines, keep_bitmaps
from tests.llm.support import (
    make_documents_df,
    preserves_extra_columns,
    is_jvm_only_plan,
    collect_sorted_rows,
    query_duckdb,
)

LONG_TEXT = "\n".join(
    "menu" if n in (0, 63, 64, 19_000) else f"line {n}" for n in range(20_000)
)
TEXTS = [
    None,
    "",
    "\n \n",
    "Menu\nown\n\tMENU \r",
    "menu",
    LONG_TEXT,
    "É\nx\nx\nx\n",
    "é\n\u00a0menu",
    "é\n",
    "é",
]


def brute_force_dedup_lines(
    texts: list, min_documents: int, keep_first: bool
) -> list[tuple]:
    doc_lines = [(text or "").split("\n") for text in texts]
    occurrences = defaultdict(list)
    for doc_id, lines in enumerate(doc_lines):
        for position, line in enumerate(lines):
            occurrences[line.encode().strip().lower()].append((doc_id, position))
    duplicates = [
        locations
        for key, locations in occurrences.items()
        if key and len(dict(locations)) >= min_documents
    ]
    to_drop = {
        location for locations in duplicates for location in locations[keep_first:]
    }
    deduped = [
        [line for j, line in enumerate(lines) if (i, j) not in to_drop]
        for i, lines in enumerate(doc_lines)
    ]
    return [
        (text and "\n".join(new), len(old), len(old) - len(new))
        for text, old, new in zip(texts, doc_lines, deduped)
    ]


@pytest.mark.parametrize("keep_first", [False, True])
def test_line_dedup_matches_brute_force(spark, either_plan, keep_first):
    rows = (
        drop_repeated_lines(make_documents_df(spark, TEXTS), 3, keep_first=keep_first)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (row.text, row.n_lines, row.n_dropped) for row in rows
    ] == brute_force_dedup_lines(TEXTS, 3, keep_first)
    assert preserves_extra_columns(rows)


def test_bitmaps_omit_words_with_no_dropped_lines(spark):
    bitmaps = dict(
        keep_bitmaps(make_documents_df(spark, TEXTS), 3, keep_first=False)
        .select("doc_id", "keep")
        .collect()
    )
    assert (
        list(map(tuple, bitmaps[5])) == [(0, 2**63 - 2), (0, ~1), (294, ~(1 << 56))]
        and 2 not in bitmaps
    )


def test_document_frequency_ignores_duplicate_rows_and_null_ids(spark):
    docs = make_documents_df(spark, ["a\nb", "a\nb", "a\nb", "b"], [None, 1, 1, 2])
    rows = drop_repeated_lines(docs, keep_first=False).orderBy("doc_id").collect()
    assert [row.text for row in rows] == ["a\nb", "a", "a", ""]


def test_texts_sharing_an_id_are_filtered_independently(spark):
    docs = make_documents_df(
        spark, ["own\nx\nmenu", "menu\nmine", "solo", None, "menu"], [1, 1, 1, 1, 2]
    )
    rows = (
        drop_repeated_lines(docs, keep_first=False)
        .select("text", "n_lines", "n_dropped")
        .collect()
    )
    assert Counter(rows) == Counter(
        [("own\nx", 3, 1), ("mine", 2, 1), ("solo", 1, 0), (None, 1, 0), ("", 1, 1)]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(make_documents_df(spark, [])).collect() == []


def test_line_dedup_matches_reference_sql_with_jvm_only_plan(spark, medium_data):
    result = queries.texts_without_common_lines(spark, medium_data)
    assert collect_sorted_rows(result) == query_duckdb(
        medium_data, queries.TEXTS_WITHOUT_COMMON_LINES_SQL
    )
    assert is_jvm_only_plan(result)
