"""Deduplicate lines across documents using only built-in DataFrame functions.

Duplicate detection operates on hashes alone. The result for each document is a keep bitmap with one bit per line,
run-length encoded as a list of ``(skip, bits)``: ``skip`` 64-bit words in which every line is kept, followed by the
word ``bits``. Lines after the last word are kept.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_repeat,
    bit_count,
    bit_get,
    bitwise_not,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    get,
    lag,
    length,
    lit,
    md5,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from linkrank.functions.text import ascii_lower
from linkrank.llm.frames import (
    TEXT_KEY,
    text_hash,
    text_or_empty,
    join_document_results,
)
from linkrank.plans.lineage import stage, staged
from linkrank.plans.skew import join_broadcast_or_salted

_WORD_BITS = 64


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 2,
    *,
    keep_first: bool = True,
    min_length: int = 1,
) -> DataFrame:
    """Remove the duplicate lines found by ``keep_bitmaps`` from ``text``, and add ``n_lines`` and ``n_dropped``."""
    return apply_keep_bitmaps(
        docs,
        keep_bitmaps(docs, min_documents, keep_first=keep_first, min_length=min_length),
    )


def keep_bitmaps(
    docs: DataFrame,
    min_documents: int = 2,
    *,
    keep_first: bool = True,
    min_length: int = 1,
) -> DataFrame:
    """Return ``(doc_id, text_hash, keep)`` for each text with at least one line to drop.

    Text is split on line feeds. A line's deduplication key is the line trimmed of ASCII whitespace, with A-Z
    lowercased. If a key has at least ``min_length`` characters and appears in at least ``min_documents`` documents, all
    its occurrences are dropped. With ``keep_first``, the first occurrence by ``doc_id`` and position is retained.

    Rows that share a ``doc_id`` count as one document, but each distinct text gets its own bitmap. Rows with a null
    ``doc_id`` are excluded from the counts and keep all their lines.
    """
    with staged(_hash_lines(docs, min_length)) as lines_df, staged(
        _find_repeated_keys(lines_df, min_documents)
    ) as repeated_keys_df:
        dropped_df = join_broadcast_or_salted(lines_df, repeated_keys_df, "line_hash")
        if keep_first:
            dropped_df = dropped_df.filter(struct("doc_id", "position") != col("first"))
        return stage(_build_bitmaps(dropped_df))


def apply_keep_bitmaps(docs: DataFrame, bitmaps_df: DataFrame) -> DataFrame:
    """Filter the lines of ``text`` by its keep bitmap, and add ``n_lines`` (before filtering) and ``n_dropped``.

    A null or empty text counts as one empty line and is left unchanged. A text with all lines dropped becomes empty.
    """
    keep_all_mask = lit(-1).cast("long")
    words = flatten(
        transform(
            "keep",
            lambda run: array_append(array_repeat(keep_all_mask, run.skip), run.bits),
        )
    )

    def filter_lines(bitmap: Column) -> Column:
        def should_keep(_: Column, position: Column) -> Column:
            word = coalesce(
                get(bitmap, (position / _WORD_BITS).cast("int")), keep_all_mask
            )
            return bit_get(word, position % _WORD_BITS) == 1

        filtered_text = array_join(F.filter(_lines(), should_keep), "\n")
        n_dropped = aggregate(
            bitmap,
            lit(0).cast("long"),
            lambda acc, word: acc + bit_count(bitwise_not(word)),
        )
        return struct(
            when(bitmap.isNull(), col("text")).otherwise(filtered_text).alias("text"),
            size(_lines()).cast("long").alias("n_lines"),
            coalesce(n_dropped, lit(0)).alias("n_dropped"),
        )

    return join_document_results(
        docs, bitmaps_df.select(*TEXT_KEY, words.alias("words")), filter_lines
    )


def _lines() -> Column:
    return split(text_or_empty(), "\n")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return ``(line_hash, doc_id, text_hash, position)`` for each eligible line.

    The line hash has 128 bits, so no collisions are expected even with 10^12 lines.
    """
    return (
        docs.filter(col("doc_id").isNotNull() & col("text").isNotNull())
        .select("doc_id", text_hash().alias("text_hash"), "text")
        .select(*TEXT_KEY, posexplode(_lines()).alias("position", "line"))
        .withColumn("line", btrim("line", lit(string.whitespace)))
        .filter(length("line") >= min_length)
        .select(
            unhex(md5(ascii_lower(col("line")))).alias("line_hash"),
            *TEXT_KEY,
            "position",
        )
    )


def _find_repeated_keys(lines_df: DataFrame, min_documents: int) -> DataFrame:
    """Return ``(line_hash, first)`` for keys that appear in at least ``min_documents`` documents.

    Range partitioning by hash and document spreads hot keys across partitions to avoid skew. Each partition streams
    its sorted rows, keeps a key's first occurrence in each document, and emits one partial aggregate per key.
    """
    doc_line_window = Window.partitionBy("line_hash", "doc_id").orderBy("position")
    return (
        lines_df.drop("text_hash")
        .repartitionByRange("line_hash", "doc_id")
        .sortWithinPartitions("line_hash", "doc_id", "position")
        .withColumn("is_first", lag("position").over(doc_line_window).isNull())
        .filter("is_first")
        .groupBy("line_hash")
        .agg(
            count("*").alias("n_documents"),
            F.min(struct("doc_id", "position")).alias("first"),
        )
        .filter(col("n_documents") >= min_documents)
        .drop("n_documents")
    )


def _build_bitmaps(dropped_df: DataFrame) -> DataFrame:
    """Build the keep bitmaps. Positions are packed into words before the shuffle, which also deduplicates rows."""
    runs_sql = "transform(words, (one, n) -> struct(one.word - nvl(get(words, n - 1).word, -1) - 1 AS skip, one.bits))"
    return (
        dropped_df.groupBy(
            *TEXT_KEY, (col("position") / _WORD_BITS).cast("int").alias("word")
        )
        .agg(expr(f"~bit_or(shiftleft(1L, position % {_WORD_BITS})) AS bits"))
        .groupBy(*TEXT_KEY)
        .agg(sort_array(collect_list(struct("word", "bits"))).alias("words"))
        .select(*TEXT_KEY, expr(runs_sql).alias("keep"))
    )
