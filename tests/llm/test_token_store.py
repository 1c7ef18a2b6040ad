import numpy as np
import pytest
from tokenizers import Tokenizer

from linkrank.llm import queries
from linkrank.llm.addressable_codes import TokenFile, encode_file
from linkrank.llm.token_store import look_up_tokens, read_token_store, write_token_store
from tests.llm.support import (
    compute_crc32,
    make_documents_df,
    ids_of,
    make_random_text,
    collect_sorted_rows,
    read_table_rows,
)


def encode_token_ids(token_ids: np.ndarray) -> bytes:
    return b"".join(
        encode_file(np.array([1]), np.array([0, len(token_ids)]), token_ids)
    )


def stream(docs: dict) -> list[tuple]:
    """Build the expected ``(doc_id, start, n_tokens, ids)`` rows by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    rows = []
    start = 0
    for doc_id, text in sorted(docs.items()):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        rows.append((doc_id, start, len(token_ids), token_ids))
        start += len(token_ids)
    return rows


@pytest.mark.parametrize(
    "n_tokens, n_symbols", [(1, 1), (512, 256), (1_024, 1_000), (300_001, 200_000)]
)
def test_token_file_supports_random_access_with_one_to_three_levels(
    n_tokens, n_symbols
):
    rng = np.random.default_rng(0)
    token_ids = rng.integers(0, n_symbols, n_tokens, np.uint32)
    positions = rng.permutation(n_tokens)
    token_file = TokenFile(memoryview(encode_token_ids(token_ids)))
    assert (token_file.all_ids() == token_ids).all() and (
        token_file.at(positions) == token_ids[positions]
    ).all()


def test_token_file_compresses_frequent_ids_and_detects_truncation():
    data = encode_token_ids(
        40_000 + np.random.default_rng(0).zipf(1.5, 100_000) % 9_000
    )
    assert len(data) < 130_000
    for truncated in (data[1:], data[:-100]):
        with pytest.raises(ValueError):
            TokenFile(memoryview(truncated))


def test_edge_case_rows_round_trip_in_order_across_files(spark, tmp_path):
    docs = {
        -5: None,
        3: "",
        2**40: make_random_text(0, 30_000),
        **{100 - n: make_random_text(n, n) for n in range(40)},
    }
    store_dir = tmp_path / "a store"
    expected = stream(docs)
    docs_df = make_documents_df(
        spark, [*docs.values(), docs[70], "no id"], [*docs, 70, None]
    )
    write_token_store(
        docs_df, str(store_dir), queries.tokenizer_file(), 2, file_tokens=200
    )
    # Simulate a partial file that a task might leave behind after executor loss.
    (store_dir / "tokens" / "stray.dac").write_bytes(b"half a file")

    rows = collect_sorted_rows(read_token_store(spark, str(store_dir)))
    assert [(*row[:3], ids_of(row[3])) for row in rows] == expected
    tokens = [token for row in expected for token in row[3]]
    positions_df = spark.range(-7, len(tokens) + 50, 7).toDF("position")
    assert (
        collect_sorted_rows(look_up_tokens(positions_df, str(store_dir)))
        == list(enumerate(tokens))[::7]
    )
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, str(store_dir), queries.tokenizer_file(), 2)


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_token_store(
        make_documents_df(spark, []),
        str(tmp_path / "store"),
        queries.tokenizer_file(),
        2,
    )
    assert read_token_store(spark, str(tmp_path / "store")).collect() == []


def test_corpus_round_trips_through_token_store(spark, small_data):
    expected = stream(
        {doc["doc_id"]: doc["text"] for doc in read_table_rows(small_data, "documents")}
    )
    assert collect_sorted_rows(queries.stored_tokens(spark, small_data)) == [
        (*row[:3], compute_crc32(row[3])) for row in expected
    ]
