import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linkrank.llm import queries
from linkrank.llm.batches import WordCache
from linkrank.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from linkrank.llm.packing_plan import (
    pack_best_fit,
    solve_knapsack,
    plan_packing,
    solve_relaxation,
)
from linkrank.llm.tokens import Encoder
from tests.llm.support import (
    compute_crc32,
    make_documents_df,
    ids_of,
    preserves_extra_columns,
    make_random_text,
    read_table_rows,
    with_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    "",
    " \n",
    "It's 12..\tΣΑΣ İ e \u0301 a\u00a0b\x1fc",
    "x<|endoftext|>y 😀",
    "a" * 5_000,
    make_random_text(1, 900),
]


def get_sequence_lengths(chunks: list) -> list[int]:
    """Return the length of each sequence, asserting that its chunks are contiguous."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    return list(lengths.values())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_full_text_tokenization(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    batch = pa.record_batch(
        {"doc_id": range(len(EDGE_CASE_TEXTS)), "text": EDGE_CASE_TEXTS}
    )
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7]
        for text in EDGE_CASE_TEXTS
    ]
    encoded = Encoder(tokenizer.to_str(), 7).encode([batch, batch[2:]])
    actual = [
        doc_tokens.tolist()
        for _, token_ids, offsets in encoded
        for doc_tokens in np.split(token_ids, offsets[1:-1])
    ]
    assert actual == expected + expected[2:]


def test_word_cache_is_correct_after_eviction():
    cache = WordCache(
        lambda words: pa.array([len(word) for word in words.to_pylist()]),
        pa.int64(),
        max_bytes=200,
    )
    for seed in range(4):
        words = make_random_text(seed, 100).split()
        assert cache(pa.array(words)).to_pylist() == list(map(len, words))


def test_knapsack_finds_max_value_configuration():
    best_values, configurations = solve_knapsack(
        np.array([0, 0, 0, 4.0, 0, 7.0, 0, 0, 0, 0])
    )
    assert (
        best_values[9],
        configurations[9],
        sorted(configurations[8]),
        configurations[2],
    ) == (12, (3, 3, 3), [3, 5], ())


@settings(max_examples=25, deadline=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 17, 10**10]), min_size=1, max_size=24))
def test_plan_assigns_each_chunk_once_within_capacity(counts):
    plan = plan_packing(np.array([0, *counts]))
    packed_counts = Counter()
    for configuration, n_sequences in plan.items():
        assert 0 < sum(configuration) <= len(counts) and n_sequences > 0
        for length in configuration:
            packed_counts[length] += n_sequences
    assert packed_counts == Counter(dict(enumerate(counts, start=1)))


def test_lp_packing_is_near_lower_bound_when_best_fit_is_not():
    histogram = np.zeros(513, int)
    histogram[125:225] = 400
    lower_bound = histogram @ np.arange(513) / 512
    assert pack_best_fit(histogram.tolist(), Counter()).total() > 1.1 * lower_bound
    assert sum(solve_relaxation(histogram).values()) == pytest.approx(
        lower_bound, rel=0.03
    )
    assert plan_packing(histogram).total() < 1.03 * lower_bound


def test_packing_preserves_all_tokens_of_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, None, "twice", "twice", "no id"]
    doc_ids = [*range(7), 7, 7, None]
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    chunks_df = chunk_documents(
        make_documents_df(spark, texts, doc_ids), queries.tokenizer_file(), 64, 0
    )
    packed_df = pack_chunks(with_conflicting_columns(chunks_df), 64)
    rows = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }

    expected = Counter()
    for doc_id, text in zip(doc_ids, texts):
        tokens = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0)
        expected.update(
            (doc_id, start // 64, start, tokens[start : start + 64])
            for start in range(0, len(tokens), 64)
        )
    actual = [
        (row, ids_of(sequences[row.sequence_id])[row.offset :][: row.length])
        for row in rows
    ]
    assert (
        Counter(
            (row.doc_id, row.piece, row.start, tuple(tokens)) for row, tokens in actual
        )
        == expected
    )
    assert max(get_sequence_lengths(rows)) == 64 and preserves_extra_columns(rows)


def test_packing_handles_empty_input_and_rejects_oversized_chunks(spark):
    assert (
        pack_chunks(
            queries.build_production_chunks(make_documents_df(spark, [])), 2048
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_chunks(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), 8)


def test_corpus_packs_into_near_minimum_sequence_count(spark, medium_data):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    expected = {}
    for doc in read_table_rows(medium_data, "documents"):
        token_ids = [
            *tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids,
            0,
        ]
        expected |= {
            (doc["doc_id"], start): compute_crc32(token_ids[start : start + 2048])
            for start in range(0, len(token_ids), 2048)
        }
    chunks = queries.packed_pieces(spark, medium_data).collect()
    lengths = get_sequence_lengths(chunks)
    assert {
        (chunk.doc_id, chunk.start): chunk.ids_crc32 for chunk in chunks
    } == expected
    assert max(lengths) <= 2048 and len(lengths) <= 1.005 * sum(lengths) / 2048 + 1
