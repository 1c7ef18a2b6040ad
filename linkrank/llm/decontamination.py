"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Words are runs of digits, ASCII letters and non-ASCII characters. Only ASCII letters are lowercased. Each automaton
symbol is a whole word, so matches always start and end on word boundaries.
"""

import re
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise, repeat
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from linkrank.llm.automaton import Automaton
from linkrank.llm.batches import (
    expand_runs,
    sizes_to_offsets,
    make_batch_udf,
    cache_per_worker,
    slice_by_bytes,
)
from linkrank.llm.frames import text_or_empty, with_struct_fields

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_NORMALIZATION_TABLE = bytes(
    byte if re.match(_WORD_PATTERN, chr(byte)) else ord(" ") for byte in range(256)
).lower()
_HITS_SCHEMA = (
    "struct<n_words: bigint, n_hit: bigint, item_ids: array<string>, "
    "spans: array<struct<first_word: bigint, n_words: bigint, start: bigint, end: bigint>>>"
)


class _BenchmarkIndex(NamedTuple):
    """Benchmark n-gram index. ``owners`` maps n-grams to text indices, and ``item_ids`` maps those to item ids."""

    automaton: Automaton
    vocabulary: dict[bytes, int]
    owners: np.ndarray
    item_ids: list[str | None]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    columns: Sequence[str] = ("text",),
    window_words: int = 13,
    min_share: Fraction = Fraction(1, 20),
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated`` to every row of ``docs``.

    ``benchmark`` has an ``item_id`` and the text ``columns``, such as a question and an answer. Each text is split into
    n-grams of ``window_words`` words, and a shorter text forms a single n-gram. A document word is a hit if it is part
    of a matching n-gram. ``spans`` lists the runs of consecutive hits, with ``start`` and ``end`` as character offsets
    into the original text. ``item_ids`` lists the matched items, sorted as strings. A document is contaminated if it
    has at least one hit and hits make up at least ``min_share`` of its words.

    Null texts are treated as empty, and benchmark items are deduplicated. An item with a null id still produces hits
    but is omitted from ``item_ids``.

    A single automaton contains all n-grams, so each document is scanned once. The benchmark texts are broadcast and
    each worker builds its own automaton, using up to 16 bytes per word of each n-gram.
    """
    texts = explode(array(*map(text_or_empty, columns))).alias("text")
    items = (
        benchmark.select("item_id", texts)
        .selectExpr("string(item_id)", "binary(text)")
        .distinct()
    )
    n_hit, n_words = col("n_hit"), col("n_words")
    is_contaminated = (n_hit > 0) & (
        n_hit * min_share.denominator >= n_words * min_share.numerator
    )
    return with_struct_fields(docs, _scan(items, window_words)).withColumn(
        "contaminated", is_contaminated
    )


def _scan(items: DataFrame, window_words: int) -> Column:
    get_index = cache_per_worker(
        items.sparkSession,
        _build_index,
        [tuple(row) for row in items.collect()],
        window_words,
    )
    hits_type = to_arrow_type(DataType.fromDDL(_HITS_SCHEMA))

    def scan(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(
                list(_find_hits(get_index(), texts[row_slice].to_pylist())), hits_type
            )
            for row_slice in slice_by_bytes(texts)
        ]
        return pa.chunked_array(results, hits_type).combine_chunks()

    return make_batch_udf(scan, _HITS_SCHEMA)(text_or_empty().cast("binary"))


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _build_index(
    items: list[tuple[str | None, bytes]], window_words: int
) -> _BenchmarkIndex:
    vocabulary, symbols, offsets = {}, [], [0]
    for _, text in items:
        symbols.extend(
            vocabulary.setdefault(word, len(vocabulary) + 1) for word in _words(text)
        )
        offsets.append(len(symbols))
    symbols = np.array(symbols, np.int32)
    n_words = np.diff(offsets)
    ngram_lengths = np.minimum(n_words, window_words)
    text_indices, ngram_starts = expand_runs(
        np.where(n_words > 0, n_words - ngram_lengths + 1, 0)
    )
    automaton = Automaton(
        symbols,
        sizes_to_offsets(n_words)[text_indices] + ngram_starts,
        ngram_lengths[text_indices],
    )
    return _BenchmarkIndex(
        automaton, vocabulary, text_indices, [item_id for item_id, _ in items]
    )


def _find_hits(index: _BenchmarkIndex, texts: list[bytes]) -> Iterator[dict[str, Any]]:
    """Yield a hit summary per text from a single scan. Symbol 0 marks text boundaries and out-of-vocabulary words."""
    symbols, offsets = [], [0]
    for text in texts:
        symbols.extend(map(index.vocabulary.get, _words(text), repeat(0)))
        symbols.append(0)
        offsets.append(len(symbols))
    matches = index.automaton.scan(np.array(symbols, np.int32))
    for text, (start, stop) in zip(texts, pairwise(offsets)):
        yield _summarize_hits(index, text, matches[start : stop - 1])


def _summarize_hits(
    index: _BenchmarkIndex, text: bytes, matches: np.ndarray
) -> dict[str, Any]:
    match_ends = np.flatnonzero(matches)
    if not len(match_ends):
        return {"n_words": len(matches), "n_hit": 0, "item_ids": [], "spans": []}

    is_hit = np.zeros(len(matches), bool)
    match_indices, offsets_from_end = expand_runs(
        index.automaton.lengths(matches[match_ends])
    )
    is_hit[match_ends[match_indices] - offsets_from_end] = True
    text_indices = np.unique(
        index.owners[index.automaton.patterns(matches[match_ends])]
    )
    item_ids = {index.item_ids[text_index] for text_index in text_indices.tolist()} - {
        None
    }

    word_spans = [
        word.span()
        for word in re.finditer(_WORD_PATTERN, text.decode(errors="replace"))
    ]
    hit_runs = (
        np.flatnonzero(np.diff(is_hit, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )
    spans = [
        {
            "first_word": start,
            "n_words": stop - start,
            "start": word_spans[start][0],
            "end": word_spans[stop - 1][1],
        }
        for start, stop in hit_runs
    ]
    return {
        "n_words": len(matches),
        "n_hit": int(is_hit.sum()),
        "item_ids": sorted(item_ids),
        "spans": spans,
    }
