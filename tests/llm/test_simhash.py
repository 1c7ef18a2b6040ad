import numpy as np
import pytest
import xxhash

from linkrank.llm import queries
from linkrank.llm.gray_index import GrayIndex
from linkrank.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    make_documents_df,
    preserves_extra_columns,
    make_random_text,
    collect_sorted_rows,
    read_table_rows,
)


def brute_force_simhash_clusters(
    docs: dict, max_distance: int
) -> list[tuple[int, int, int]]:
    fingerprints, cluster_ids = {}, {}
    for doc_id, text in docs.items():
        words = (text or "").encode().lower().split()
        shingles = [
            b" ".join(words[start : start + 3])
            for start in range(max(len(words) - 2, bool(words)))
        ]
        hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
        fingerprints[doc_id] = sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    for root_id in sorted(docs):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in cluster_ids:
                cluster_ids[doc_id] = root_id
                stack += [
                    other_id
                    for other_id in docs
                    if (fingerprints[other_id] ^ fingerprints[doc_id]).bit_count()
                    <= max_distance
                ]
    return [
        (doc_id, fingerprints[doc_id], cluster_ids[doc_id]) for doc_id in sorted(docs)
    ]


@pytest.mark.parametrize("n_prints", [1, 4, 5, 1_500])
def test_gray_index_finds_exactly_the_pairs_within_hamming_distance(n_prints):
    ranks = np.unique(
        np.random.default_rng(0).integers(0, 1 << 64, n_prints, np.uint64)
        & 0xF00F00000F00F00F
    )
    fingerprints = ranks ^ ranks >> 1
    actual = [
        pair
        for probes, matches in GrayIndex(fingerprints).search(fingerprints, 3)
        for pair in zip(probes, matches)
    ]
    expected_indices = np.nonzero(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3
    )
    assert sorted(actual) == sorted(
        zip(fingerprints[expected_indices[0]], fingerprints[expected_indices[1]])
    )


def test_transitive_clusters_across_ranges_match_brute_force(spark, either_plan):
    words = make_random_text(0, 500).split()
    sliding_windows = [
        " ".join(words[start : start + 300]) for start in range(0, 200, 2)
    ]
    texts = [
        *sliding_windows,
        None,
        "",
        " \t",
        "One",
        "oNE",
        "é",
        "É",
        "two words",
        make_random_text(1, 70_000),
        *[make_random_text(2, 30)] * 20,
    ]
    rows = collect_sorted_rows(
        near_duplicate_groups(
            make_documents_df(spark, texts), max_distance=3, range_size=10
        )
    )
    expected = brute_force_simhash_clusters(dict(enumerate(texts)), 3)
    assert [
        (doc_id, fingerprint % 2**64, cluster_id)
        for doc_id, fingerprint, cluster_id in rows
    ] == expected
    assert any(
        (fingerprint ^ expected[cluster_id][1]).bit_count() > 3
        for _, fingerprint, cluster_id in expected
    )


def test_keeps_one_row_per_cluster(spark):
    docs_df = make_documents_df(
        spark,
        ["a b c", "A  b c", "a b c", "d e f", "d e f", None, ""],
        [5, 4, None, 6, 6, 7, 8],
    )
    rows = drop_near_duplicates(docs_df).orderBy("doc_id").collect()
    assert [(row.doc_id, row.text) for row in rows] == [
        (4, "A  b c"),
        (6, "d e f"),
        (7, None),
    ]
    assert preserves_extra_columns(rows)


def test_texts_with_same_id_are_deduplicated_per_cluster(spark):
    docs_df = make_documents_df(
        spark, ["a b c", "a b c", "x y z", "p q r", "P q r"], [1, 2, 2, 2, 2]
    )
    actual = sorted(
        (row.doc_id, row.text.lower())
        for row in drop_near_duplicates(docs_df).collect()
    )
    assert actual == [(1, "a b c"), (2, "p q r"), (2, "x y z")]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_corpus_clusters_match_brute_force(spark, small_data):
    docs = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(small_data, "documents")
    }
    expected = [
        (doc_id, f"{fingerprint:016x}", cluster_id)
        for doc_id, fingerprint, cluster_id in brute_force_simhash_clusters(docs, 2)
    ]
    assert (
        collect_sorted_rows(queries.simhash_components(spark, small_data)) == expected
    )
