import hashlib
import random
from collections import defaultdict
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkrank.llm import queries, repeats
from linkrank.llm.anchors import find_anchors
from linkrank.llm.batches import sizes_to_offsets
from linkrank.llm.repeats import remove_repeats, repeat_groups
from tests.llm.support import (
    make_documents_df,
    preserves_extra_columns,
    make_random_text,
    collect_sorted_rows,
    read_table_rows,
)


def brute_force_remove_repeats(texts: list, window: int) -> list[tuple[bytes, list]]:
    """Return the retained bytes and removed spans of each text. ``texts`` must be sorted by document ID."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = True
            seen.add(data[start : start + window])
        spans = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        results.append(
            (
                np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes(),
                list(map(tuple, spans.tolist())),
            )
        )
    return results


def make_overlapping_texts() -> list:
    rng = random.Random(0)
    passage = make_random_text(0, 40)
    overlapping = [
        f"{make_random_text(n, n % 9)}{passage[n % 7 :]}{make_random_text(-n - 100, 5)}"
        for n in range(1, 40)
    ]
    low_entropy = ["".join(rng.choices("ab", k=200)) for _ in range(4)]
    periodic = ["a" * 400, "é" * 150, passage * 2]
    return [
        None,
        "",
        passage[:60],
        passage[60:120],
        *overlapping,
        *low_entropy,
        *periodic,
        passage,
        passage,
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("ab", max_size=40).map(str.encode), max_size=5), st.integers(1, 12)
)
def test_each_window_has_one_anchor_shared_by_identical_windows(texts, window):
    anchors = find_anchors(
        np.frombuffer(b"".join(texts), np.uint8),
        sizes_to_offsets(list(map(len, texts))),
        window,
    )
    anchors_by_window = defaultdict(set)
    window_starts = []
    for text_index, seed, position, before, after in zip(*anchors.values()):
        for start in range(position - before, position + after - window + 1):
            anchors_by_window[texts[text_index][start : start + window]].add(
                (seed, position - start)
            )
            window_starts.append((text_index, start))
    assert window_starts == [
        (i, start)
        for i, text in enumerate(texts)
        for start in range(len(text) - window + 1)
    ]
    assert all(
        len(window_anchors) == 1 for window_anchors in anchors_by_window.values()
    )


@pytest.mark.parametrize(
    "window, bucket_size, segment",
    [(100, 2_000, 1 << 18), (100, 2, 150), (12, 5, 1_000)],
)
def test_remove_repeats_matches_brute_force_across_bucket_and_segment_sizes(
    spark, monkeypatch, window, bucket_size, segment
):
    monkeypatch.setattr(repeats, "SEGMENT_BYTES", segment)
    texts = [
        *make_overlapping_texts(),
        make_random_text(77, 12_000) + make_random_text(77, 9_000),
    ]
    rows = (
        remove_repeats(make_documents_df(spark, texts), window, bucket_size=bucket_size)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (row.kept, list(map(tuple, row.removed))) for row in rows
    ] == brute_force_remove_repeats(texts, window)
    assert preserves_extra_columns(rows)


def test_groups_are_maximal_and_list_all_occurrences(spark):
    texts = [(text or "").encode() for text in make_overlapping_texts()]
    occurrences_by_window = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for start in range(len(text) - 29):
            occurrences_by_window[text[start : start + 30]].append((doc_id, start))
    expected = set()
    for occurrences in (
        occurrences
        for occurrences in occurrences_by_window.values()
        if len(occurrences) > 1
    ):
        left = len(
            commonprefix([texts[doc_id][:start][::-1] for doc_id, start in occurrences])
        )
        right = len(
            commonprefix([texts[doc_id][start:] for doc_id, start in occurrences])
        )
        starts = [(doc_id, start - left) for doc_id, start in occurrences]
        expected |= {
            (*starts[0], left + right, len(occurrences), *location)
            for location in starts
        }
    assert collect_sorted_rows(
        repeat_groups(
            make_documents_df(spark, make_overlapping_texts()), 30, bucket_size=8
        )
    ) == sorted(expected)


def test_repeat_is_not_split_when_its_substring_occurs_elsewhere(spark, salted):
    text = "".join(random.Random(0).choices("abcdefgh", k=1_000))
    full_text_group = [(0, 0, 1_000, 2, doc_id, 0) for doc_id in (0, 1)]
    substring_group = [
        (0, 400, 200, 3, *location) for location in [(0, 400), (1, 400), (2, 0)]
    ]
    assert (
        collect_sorted_rows(
            repeat_groups(make_documents_df(spark, [text, text, text[400:600]]))
        )
        == full_text_group + substring_group
    )


def test_duplicate_rows_count_as_one_document_and_null_id_rows_are_unchanged(spark):
    text = make_random_text(3, 40)
    rows = (
        remove_repeats(make_documents_df(spark, [text] * 4, [None, 1, 1, 2]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in rows] == [text.encode()] * 3 + [b""]


def test_texts_with_same_id_are_deduplicated_independently(spark):
    text_a = make_random_text(1, 40)
    text_b = make_random_text(2, 60)
    docs_df = make_documents_df(
        spark, [text_a, text_a, text_b, "short", None, text_b], [10, 20, 20, 20, 20, 30]
    )
    rows = remove_repeats(docs_df).collect()
    assert {(row.doc_id, row.text) for row in rows if row.removed} == {
        (20, text_a),
        (30, text_b),
    }
    assert sorted(row.kept.decode() for row in rows) == sorted(
        [text_a, text_b, "short", "", "", ""]
    )
    assert preserves_extra_columns(rows)
    expected = [(10, 0, len(text_a.encode()), 2, doc_id, 0) for doc_id in (10, 20)]
    expected += [(20, 0, len(text_b.encode()), 2, doc_id, 0) for doc_id in (20, 30)]
    assert collect_sorted_rows(repeat_groups(docs_df)) == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []


def test_corpus_repeat_removal_matches_brute_force(spark, medium_data):
    docs = sorted(
        (doc["doc_id"], doc["text"] or "")
        for doc in read_table_rows(medium_data, "documents")
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for (doc_id, text), (retained_bytes, spans) in zip(
            docs, brute_force_remove_repeats([text for _, text in docs], 100)
        )
    ]
    assert (
        collect_sorted_rows(queries.texts_without_repeats(spark, medium_data))
        == expected
    )
