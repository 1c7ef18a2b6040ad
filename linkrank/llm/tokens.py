"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library.

In a table, each row's ids are packed into one binary value of little-endian unsigned 32-bit integers.
"""

import os
import string
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from linkrank.llm.batches import WordCache, cache_per_worker, slice_by_bytes
from linkrank.llm.frames import text_or_empty

ID_TYPE = np.dtype("<u4")
_ID_LIST_TYPE = pa.list_(pa.uint32())
_TEXT_BYTES_AT_ONCE = 8 << 20
_MEMO_BYTES = 64 << 20
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = ".,;:!?"


class Encoder:
    """Encodes texts without special tokens and appends ``end_id`` to each.

    If the tokenizer splits on whitespace and discards it, a word's ids do not depend on context. Ids are then cached
    per distinct word, which is several times faster. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._end_id = end_id
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._ids_of_words = None
        if self._ignores_white_space():
            fast_path = _PlainWordEncoder(self._tokenizer, self._ids_of)
            self._ids_of_words = WordCache(
                fast_path.ids_of if fast_path.agrees() else self._ids_of,
                _ID_LIST_TYPE,
                _MEMO_BYTES,
            )

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield the ``doc_id`` values, flattened token ids and per-document offsets for each chunk of documents."""
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], _TEXT_BYTES_AT_ONCE):
                ids, offsets = self._encode(batch["text"][chunk])
                terminated_ids = np.insert(ids, offsets[1:], self._end_id)
                yield batch["doc_id"][chunk], terminated_ids, offsets + np.arange(
                    len(offsets)
                )

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._ids_of_words is None:
            id_lists = pa.concat_arrays(
                [self._ids_of(texts[chunk]) for chunk in slice_by_bytes(texts, 1 << 18)]
            )
            return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()
        words = pc.ascii_split_whitespace(texts)
        id_lists = self._ids_of_words(words.values)
        return (
            id_lists.values.to_numpy(),
            id_lists.offsets.to_numpy()[words.offsets.to_numpy()],
        )

    def _ids_of(self, texts: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)

    def _ignores_white_space(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(token.content.split() != [token.content] for token in added_tokens):
            return False
        words = ["In", "to", "it", "'s", ".", ".", "1", "2", "e", "\u0301", "é"]
        expected_ids = self._ids_of(pa.array(words)).values.to_pylist()
        texts = [
            separator.join(["", *words, ""])
            for separator in [*string.whitespace, string.whitespace]
        ]
        return all(
            ids == expected_ids for ids in self._ids_of(pa.array(texts)).to_pylist()
        )


class _PlainWordEncoder:
    """Fast path that calls the model directly for words of Latin-1 letters with at most one trailing punctuation mark.

    Normalising and pre-tokenizing a word takes three times as long as encoding it, so both steps are precomputed per
    letter. ``agrees`` checks that this produces the same ids as the full tokenizer pipeline.
    """

    def __init__(
        self, tokenizer: Tokenizer, fallback_encode: Callable[[pa.Array], pa.Array]
    ):
        self._tokenize = tokenizer.model.tokenize
        self._the_long_way = fallback_encode
        self._spellings = {
            ord(letter): self._spelling(tokenizer, letter) for letter in _LETTERS
        }
        self._ids_of_stops = dict(
            zip(
                ["", *_PUNCTUATION],
                fallback_encode(pa.array(["", *_PUNCTUATION])).to_pylist(),
            )
        )
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]

    def agrees(self) -> bool:
        stems = [
            _LETTERS,
            _LETTERS[::-1],
            *(f"{letter}a{letter}{letter}" for letter in _LETTERS),
        ]
        words = pa.array(
            [stem + punct for stem in stems for punct in self._ids_of_stops]
        )
        may_miss_added_token = any(
            not token.strip(_LETTERS + _PUNCTUATION) for token in self._added
        )
        return not may_miss_added_token and self.ids_of(words) == self._the_long_way(
            words
        )

    def ids_of(self, words: pa.Array) -> pa.Array:
        matches = pc.extract_regex(
            words, f"^(?P<stem>[{_LETTERS}]+)(?P<stop>[{_PUNCTUATION}]?)$"
        )
        stems, punctuation = (
            column.to_numpy(zero_copy_only=False)
            for column in matches.drop_null().flatten()
        )
        normalized = zip(
            " ".join(stems).translate(self._spellings).split(" "), punctuation
        )
        ids = [
            [token.id for token in self._tokenize(stem)] + self._ids_of_stops[punct]
            for stem, punct in normalized
        ]
        all_ids = pa.concat_arrays(
            [
                pa.array(ids, _ID_LIST_TYPE),
                self._the_long_way(words.filter(matches.is_null())),
            ]
        )
        return all_ids.take(pc.sort_indices(pc.sort_indices(matches.is_null())))

    @staticmethod
    def _spelling(tokenizer: Tokenizer, letter: str) -> str:
        normalized = (
            tokenizer.normalizer.normalize_str(letter)
            if tokenizer.normalizer
            else letter
        )
        parts = (
            tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            if tokenizer.pre_tokenizer
            else [(normalized, None)]
        )
        return "".join(part for part, _ in parts)


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> Callable[[], Encoder]:
    """Read the vocabulary on the driver and broadcast it, so executors do not need a copy of the file."""
    return cache_per_worker(
        spark, Encoder, Path(tokenizer_file).read_text(encoding="utf-8"), end_id
    )


def prepare_encoder_input(docs: DataFrame) -> DataFrame:
    """Select the columns that ``Encoder.encode`` expects, replacing invalid UTF-8 with U+FFFD."""
    return docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )


def id_column(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the ids between each pair of consecutive offsets into one binary value."""
    byte_offsets = (offsets * ID_TYPE.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(ids.astype(ID_TYPE, copy=False)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
