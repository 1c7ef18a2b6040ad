"""Find exact repeated substrings of at least ``min_bytes`` across a corpus using a distributed sparse suffix array.

1. Sample suffixes at anchors, which preserves every repeat. Only hashes are shuffled to find recurring anchors.
2. Extract each recurring anchor's context: the suffix and preceding bytes covered by that anchor's windows.
3. Deduplicate the contexts, sort them by bucket and suffix, and scan each bucket for repeats.

Texts are compared as UTF-8 bytes, and matches never cross document boundaries. Duplicate rows count as one document.
Distinct texts sharing a ``doc_id`` are treated as separate documents, ordered by hash. Rows with a null id are ignored.
"""

from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial, reduce
from itertools import batched, groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    lag,
    least,
    length,
    lit,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from linkrank.llm.anchors import find_anchors, seed_length
from linkrank.llm.batches import sizes_to_offsets, make_row_udf, slice_by_bytes
from linkrank.llm.frames import (
    TEXT_KEY,
    has_duplicates,
    text_hash,
    text_or_empty,
    join_document_results,
)
from linkrank.llm.interval_tree import maximal_repeats
from linkrank.plans.lineage import stage, staged
from linkrank.plans.ordering import top_n
from linkrank.plans.partitioning import overridden
from linkrank.plans.skew import HotKeys, join_skewed, join_broadcast_or_salted

SEGMENT_BYTES = 1 << 18
_DEFAULT_BUCKET_SIZE = 2_000
_SPLIT_FACTOR = 9
_ROW_BATCH_SIZE = 10_000
_PARTS_SCHEMA = (
    "bucket bigint, context bigint, "
    "parts array<struct<before: int, after: int, first_doc_id: bigint, first_position: int, n_occurrences: bigint>>"
)
_FIRST_OCCURRENCE_COLUMNS = ["first_doc_id", "first_start"]
_REMOVAL_SCHEMA = (
    "struct<kept: binary, removed: array<struct<start: bigint, end: bigint>>>"
)

# Each step is materialized, so its shuffle files can be deleted immediately instead of waiting for garbage collection.
# Contexts overlap, so they benefit from stronger compression.
_LOW_DISK_USAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, *, bucket_size: int = _DEFAULT_BUCKET_SIZE
) -> DataFrame:
    """Add ``removed``, the maximal ``(start, end)`` spans of duplicate bytes, and ``kept``, the remaining bytes.

    A byte is removed if it is in a substring of ``min_bytes`` that also starts earlier, either in a smaller ``doc_id``
    or in the same text (overlaps included). A span boundary may split a character, so ``kept`` is binary. Null text is
    treated as empty.
    """
    if has_duplicates(docs, "doc_id"):
        with staged(_assign_surrogate_ids(docs)) as texts:
            surrogate_spans = _find_duplicate_spans(texts, min_bytes, bucket_size).join(
                texts, "doc_id"
            )
            spans = stage(
                surrogate_spans.selectExpr("given_id AS doc_id", "text_hash", "bounds")
            )
    else:
        spans = _find_duplicate_spans(docs, min_bytes, bucket_size)
    return join_document_results(
        docs,
        spans,
        partial(
            make_row_udf(_remove_spans, _REMOVAL_SCHEMA), text_or_empty().cast("binary")
        ),
    )


def repeat_groups(
    docs: DataFrame, min_bytes: int = 100, *, bucket_size: int = _DEFAULT_BUCKET_SIZE
) -> DataFrame:
    """Return ``(first_doc_id, first_start, length, n_occurrences, doc_id, start)`` per occurrence of a maximal repeat.

    Each repeated substring of ``min_bytes`` is extended in both directions while all of its occurrences match, even if
    part of it also occurs elsewhere. Groups may therefore overlap or share a start offset. The first three columns
    uniquely identify a group.
    """
    if not has_duplicates(docs, "doc_id"):
        return _find_occurrences(docs, min_bytes, bucket_size)
    with staged(_assign_surrogate_ids(docs)) as texts:
        occurrences = _find_occurrences(texts, min_bytes, bucket_size)
        for id_col in ("first_doc_id", "doc_id"):
            joined = join_broadcast_or_salted(
                occurrences, texts.selectExpr(f"doc_id AS {id_col}", "given_id"), id_col
            )
            occurrences = joined.withColumn(id_col, col("given_id")).select(
                occurrences.columns
            )
        return stage(occurrences)


def _assign_surrogate_ids(docs: DataFrame) -> DataFrame:
    """Deduplicate by id and text, and assign an order-preserving surrogate ``doc_id``. The original is ``given_id``."""
    texts = docs.select(
        col("doc_id").cast("long"), text_hash().alias("text_hash"), "text"
    ).dropna(subset="doc_id")
    numbered = texts.dropDuplicates(TEXT_KEY).join(
        top_n(texts.select(TEXT_KEY).distinct(), TEXT_KEY), TEXT_KEY
    )
    return numbered.selectExpr(
        "position AS doc_id", "doc_id AS given_id", "text_hash", "text"
    )


def _find_duplicate_spans(
    docs: DataFrame, min_bytes: int, bucket_size: int
) -> DataFrame:
    """Return ``(doc_id, bounds)`` for spans that also occur earlier. Requires unique document ids."""

    def is_duplicate(part: Column) -> Column:
        return (part.first_doc_id != col("doc_id")) | (
            part.first_position != col("position")
        )

    # All parts around an anchor contain it, so their union is one contiguous span.
    span = expr(
        "array(position - array_max(parts.before), position + array_max(parts.after))"
    )
    bounds = flatten(collect_list(when(size("parts") > 0, span))).alias("bounds")
    with _find_repeat_parts(docs, min_bytes, bucket_size) as anchor_parts:
        return stage(
            anchor_parts.withColumn("parts", F.filter("parts", is_duplicate))
            .groupBy("doc_id")
            .agg(bounds)
        )


def _find_occurrences(docs: DataFrame, min_bytes: int, bucket_size: int) -> DataFrame:
    """Compute ``repeat_groups`` for documents with unique ids."""
    with ExitStack() as stack:
        cores = stack.enter_context(staged(_find_cores(docs, min_bytes, bucket_size)))
        hot_keys = HotKeys.find(cores, _FIRST_OCCURRENCE_COLUMNS)
        # Several cores may extend to the same repeat. Take its occurrences from the first core.
        groups = (
            _compute_core_extensions(cores, hot_keys, min_bytes, stack)
            .groupBy(*_FIRST_OCCURRENCE_COLUMNS, "length")
            .agg(
                expr("first_start + min(side * gained) AS group_start"),
                expr("length + sum(gained) AS group_length"),
            )
            .groupBy("first_doc_id", "group_start", "group_length")
            .agg(F.min("first_start").alias("first_start"))
        )
        occurrences = hot_keys.join(cores, groups).withColumn(
            "start", expr("start - first_start + group_start")
        )
        group_columns = {
            "first_start": col("group_start"),
            "length": col("group_length"),
        }
        return stage(occurrences.withColumns(group_columns).select(cores.columns))


def _compute_core_extensions(
    cores: DataFrame, hot_keys: HotKeys, window: int, stack: ExitStack
) -> DataFrame:
    """Compute each core's extension in bytes (``gained``) on each ``side`` (-1 or 1).

    A core extends over the cores adjacent to all of its occurrences. This uses a binary search on hashes of the next
    1, 2, 4, ... cores, so a text with n cores takes log n passes.
    """
    n_levels = (
        cores.groupBy("doc_id").count().agg(F.max("count") - 1).first()[0] or 0
    ).bit_length()
    edge = expr("if(side < 0, -start, start + length)")
    sides = cores.withColumn("side", expr("explode(array(-1, 1))")).withColumn(
        "edge", edge
    )
    level_hashes = stack.enter_context(
        staged(_add_level_hashes(sides, window, n_levels))
    )
    first_occurrences = sides.where("doc_id = first_doc_id AND start = first_start")
    extensions = first_occurrences.selectExpr(
        *_FIRST_OCCURRENCE_COLUMNS, "length", "side", "0L AS gained"
    )
    gain_expr = expr(
        "max(gained) + if(count(hash) = count(*) AND min(hash) = max(hash), max(gain), 0) AS gained"
    )
    for level in reversed(range(n_levels)):
        steps = level_hashes.selectExpr(
            "doc_id", "side", "edge", f"hash{level} AS hash", f"gain{level} AS gain"
        )
        boundaries = hot_keys.join(cores.drop("length"), extensions).withColumn(
            "edge", edge + col("gained")
        )
        candidates = boundaries.join(steps.dropna(), ["doc_id", "side", "edge"], "left")
        extensions = stack.enter_context(
            staged(
                candidates.groupBy(*_FIRST_OCCURRENCE_COLUMNS, "length", "side").agg(
                    gain_expr
                )
            )
        )
    return extensions


def _add_level_hashes(sides: DataFrame, window: int, n_levels: int) -> DataFrame:
    """Add the byte ``gain`` and ``hash`` of the next ``2 ** level`` cores per level. The hash is null across a gap."""

    def lead(column: Column | str, offset: int = 1) -> Column:
        return F.lead(column, offset).over(
            Window.partitionBy("doc_id", "side").orderBy("edge")
        )

    is_adjacent = lead("edge") - col("edge") == lead("length") - (window - 1)
    digest = when(is_adjacent, lead(xxhash64(*_FIRST_OCCURRENCE_COLUMNS)))
    for level in range(n_levels):
        sides = sides.withColumns(
            {
                f"hash{level}": digest,
                f"gain{level}": lead("edge", 1 << level) - col("edge"),
            }
        )
        current_hash = col(f"hash{level}")
        next_hash = lead(f"hash{level}", 1 << level)
        digest = when(
            current_hash.isNotNull() & next_hash.isNotNull(),
            xxhash64(current_hash, next_hash),
        )
    return sides


def _find_cores(docs: DataFrame, min_bytes: int, bucket_size: int) -> DataFrame:
    """Return the occurrences of each core: a maximal run of consecutive windows that always occur together."""
    part_key = _FIRST_OCCURRENCE_COLUMNS
    group_key = ["first_doc_id", "n_occurrences", "places"]
    window_spec = Window.partitionBy(*group_key).orderBy("first_start")
    next_window_start = expr(f"first_start + length - {min_bytes - 1}")
    is_group_start = (
        ~lag(next_window_start).over(window_spec).eqNullSafe(col("first_start"))
    )
    with _find_repeat_parts(docs, min_bytes, bucket_size) as anchor_parts:
        occurrences = stage(
            anchor_parts.select("doc_id", "position", inline("parts")).selectExpr(
                "first_doc_id",
                "bigint(first_position - before) AS first_start",
                "before + after AS length",
                "n_occurrences",
                "doc_id",
                "bigint(position - before) AS start",
            )
        )
    # A long repeat yields one part per anchor. Merge consecutive parts that occur at the same relative offsets.
    groups = (
        occurrences.groupBy(*part_key, "length", "n_occurrences")
        .agg(expr("bit_xor(xxhash64(doc_id, start - first_start)) AS places"))
        .withColumn(
            "group_start",
            F.max(when(is_group_start, col("first_start"))).over(window_spec),
        )
        .groupBy(*group_key, "group_start")
        .agg(expr("max(first_start + length) - group_start AS length"))
        .selectExpr("first_doc_id", "group_start AS first_start", "length")
    )
    joined = join_skewed(occurrences.drop("length"), groups, part_key)
    return joined.select(*part_key, "length", "n_occurrences", "doc_id", "start")


@contextmanager
def _find_repeat_parts(
    docs: DataFrame, window: int, bucket_size: int
) -> Iterator[DataFrame]:
    """Yield ``(doc_id, position, parts)`` per anchor in a repeat. ``parts`` are the repeats clipped to its context."""
    if window < 1:
        raise ValueError(f"A repeat must have at least one byte, got {window}.")
    segments = _split_into_segments(docs, window)
    with overridden(docs.sparkSession, _LOW_DISK_USAGE_CONF), ExitStack() as stack:
        anchors = stack.enter_context(staged(_find_recurring_anchors(segments, window)))
        with_anchors = segments.join(anchors.hint("merge"), ["doc_id", "base"])
        contexts = with_anchors.mapInArrow(
            _extract_contexts, "doc_id bigint, position int, before int, bytes binary"
        )
        contexts = _assign_bounded_buckets(
            contexts.where(length("bytes") >= window), window, bucket_size, stack
        )
        grouped = contexts.groupBy("bucket", "context", "before", "bytes")
        deduplicated = grouped.agg(
            count("*").alias("count"),
            F.min(struct("doc_id", "position")).alias("first"),
        )
        split_exprs = (
            "substr(bytes, before + 1) AS suffix",
            "substr(bytes, 1, before) AS left",
        )
        suffix_array = (
            stack.enter_context(staged(deduplicated))
            .selectExpr("bucket", "context", *split_exprs, "count", "first.*")
            .repartition("bucket")
            .sortWithinPartitions("bucket", "suffix")
        )
        scan = partial(
            _scan_buckets, window, to_arrow_type(DataType.fromDDL(_PARTS_SCHEMA))
        )
        parts = stack.enter_context(
            staged(suffix_array.mapInArrow(scan, _PARTS_SCHEMA))
        )
        yield join_skewed(
            contexts.drop("before", "bytes"), parts, ["bucket", "context"]
        )


def _split_into_segments(docs: DataFrame, window: int) -> DataFrame:
    """Split texts into ``(doc_id, base, text)`` segments that overlap so each window is fully contained in one."""
    base_offsets = sequence(
        lit(0), greatest(length("text") - window, lit(0)), lit(SEGMENT_BYTES)
    )
    return (
        docs.select(
            col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
        )
        .where(col("doc_id").isNotNull())
        .withColumn("base", explode(base_offsets))
        .withColumn(
            "text", expr(f"substr(text, base + 1, {SEGMENT_BYTES + window - 1})")
        )
    )


def _find_recurring_anchors(segments: DataFrame, window: int) -> DataFrame:
    """Return ``(doc_id, base, anchors)`` for anchors whose seed occurs more than once."""
    schema = (
        "seed bigint, salt bigint, doc_id bigint, position int, before int, size int"
    )
    seed_count = count("*").over(Window.partitionBy("seed", "salt"))
    return (
        segments.mapInArrow(partial(_generate_salted_anchors, window), schema)
        .withColumn("n_alike", seed_count)
        .where("n_alike > 1 OR salt IS NOT NULL")
        .where("size > 0")
        .groupBy(
            "doc_id",
            expr(
                f"int((position - before) div {SEGMENT_BYTES}) * {SEGMENT_BYTES} AS base"
            ),
        )
        .agg(collect_set(struct("position", "before", "size")).alias("anchors"))
    )


def _generate_salted_anchors(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield anchors, salting seeds that the task already knows recur, since those need no global count.

    Each salted seed also emits an unsalted, zero-size placeholder row so its unsalted occurrences still find a match.
    """
    recurring_seeds = np.empty(0, np.int64)
    for batch in (
        full_batch[rows]
        for full_batch in batches
        for rows in slice_by_bytes(full_batch["text"], 8 << 20)
    ):
        texts = batch["text"].to_pylist()
        anchors = find_anchors(
            np.frombuffer(b"".join(texts), np.uint8),
            sizes_to_offsets(list(map(len, texts))),
            window,
        )
        seeds, first_idx, counts = np.unique(
            anchors["seed"], return_index=True, return_counts=True
        )
        placeholders = first_idx[(counts > 1) & ~np.isin(seeds, recurring_seeds)]
        recurring_seeds = np.append(recurring_seeds, anchors["seed"][placeholders])
        doc_ids = batch["doc_id"].to_numpy()[anchors["text"]]
        columns = {
            "seed": pa.array(anchors["seed"]),
            "salt": pa.array(doc_ids, mask=~np.isin(anchors["seed"], recurring_seeds)),
            "doc_id": pa.array(doc_ids),
            "position": pa.array(
                batch["base"].to_numpy()[anchors["text"]] + anchors["position"],
                pa.int32(),
            ),
            "before": pa.array(anchors["before"], pa.int32()),
            "size": pa.array(anchors["before"] + anchors["after"], pa.int32()),
        }
        yield pa.record_batch(columns)
        overrides = {
            "salt": pa.nulls(len(placeholders), pa.int64()),
            "size": np.zeros(len(placeholders), np.int32),
        }
        yield pa.record_batch(
            {name: column.take(placeholders) for name, column in columns.items()}
            | overrides
        )


def _extract_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (
        full_batch[rows]
        for full_batch in batches
        for rows in slice_by_bytes(full_batch["text"])
    ):
        texts, parent_indices = (
            batch["text"].to_pylist(),
            batch["anchors"].value_parent_indices(),
        )
        anchors = pa.Table.from_struct_array(batch["anchors"].flatten()).append_column(
            "owner", parent_indices
        )
        for chunk in anchors.to_batches(_ROW_BATCH_SIZE):
            base_offsets = batch["base"].take(chunk["owner"]).to_numpy()
            starts = (
                chunk["position"].to_numpy() - chunk["before"].to_numpy() - base_offsets
            )
            spans = zip(
                chunk["owner"].to_numpy().tolist(),
                starts.tolist(),
                (starts + chunk["size"].to_numpy()).tolist(),
            )
            contexts = pa.array(
                [texts[text_idx][start:end] for text_idx, start, end in spans],
                pa.binary(),
            )
            columns = [
                batch["doc_id"].take(chunk["owner"]),
                chunk["position"],
                chunk["before"],
                contexts,
            ]
            yield pa.record_batch(columns, ["doc_id", "position", "before", "bytes"])


def _assign_bounded_buckets(
    contexts: DataFrame, window: int, bucket_size: int, stack: ExitStack
) -> DataFrame:
    """Add a ``bucket`` key shared by identical windows, with at most ``bucket_size`` distinct contexts per bucket.

    Contexts are initially bucketed by seed. Those in oversized buckets are split into narrower window ranges, which
    share more bytes and so give a more selective key. In the worst case, splitting continues until a bucket holds only
    duplicates of a single window.
    """
    completed, width = [], 1
    while width <= window - seed_length(window):
        width *= _SPLIT_FACTOR
    while True:
        contexts = stack.enter_context(staged(_split_contexts(contexts, window, width)))
        sizes = contexts.groupBy("bucket").agg(count_distinct("context").alias("size"))
        oversized = stack.enter_context(
            staged(sizes.where(col("size") > bucket_size).select("bucket"))
        )
        if width == 1 or oversized.isEmpty():
            return reduce(DataFrame.unionByName, completed, contexts)
        completed.append(
            join_broadcast_or_salted(contexts, oversized, "bucket", "left_anti")
        )
        contexts = join_broadcast_or_salted(contexts, oversized, "bucket", "left_semi")
        width = width // _SPLIT_FACTOR


def _split_contexts(contexts: DataFrame, window: int, width: int) -> DataFrame:
    """Group each context's windows by their start offset from the anchor, in ranges of ``width``.

    The ``context`` hash only needs to be unique among the few contexts in one bucket.
    """
    return (
        contexts.withColumn("after", length("bytes") - col("before"))
        .withColumn(
            "low",
            expr(
                f"explode(sequence(int(({window} - after) div {width}) * {width}, before, {width}))"
            ),
        )
        .withColumn(
            "high", expr(f"least(low + {width - 1}, {window - seed_length(window)})")
        )
        .withColumn("reach", least("before", "high"))
        .selectExpr(
            f"xxhash64(low, high, substr(bytes, before - low + 1, {window} - high + low)) AS bucket",
            "doc_id",
            "position",
            "reach AS before",
            f"substr(bytes, before - reach + 1, reach + least(after, {window} - low)) AS bytes",
        )
        .withColumn("context", xxhash64("before", "bytes"))
    )


def _scan_buckets(
    window: int, row_type: pa.DataType, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(
                *(
                    column.to_numpy(zero_copy_only=False).tolist()
                    for column in batch.columns
                )
            )

    results = (
        row
        for _, bucket in groupby(iter_rows(), itemgetter(0))
        for row in _scan_bucket(window, bucket)
    )
    for chunk in batched(results, _ROW_BATCH_SIZE):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))


def _scan_bucket(
    window: int, rows: Iterable[tuple]
) -> list[tuple[int, int, list[tuple]]]:
    buckets, contexts, suffixes, prefixes, counts, doc_ids, positions = zip(*rows)
    locations = list(zip(doc_ids, positions))
    parts_by_member = {}
    for members, before, after in maximal_repeats(
        suffixes, [prefix[::-1] for prefix in prefixes], counts, window
    ):
        part = (
            before,
            after,
            *min(map(locations.__getitem__, members)),
            sum(map(counts.__getitem__, members)),
        )
        for member in members:
            parts_by_member.setdefault(member, []).append(part)
    return [
        (buckets[member], contexts[member], parts)
        for member, parts in parts_by_member.items()
    ]


def _remove_spans(text: bytes, bounds: list[int] | None) -> dict[str, Any]:
    """Merge the spans and remove them from ``text``. ``bounds`` is a flat list of alternating start and end offsets."""
    removed_spans, kept_chunks, cursor = [], [], 0
    for start, end in sorted(batched(bounds or (), 2)):
        if start > cursor or not removed_spans:
            kept_chunks.append(text[cursor:start])
            removed_spans.append({"start": start})
        cursor = removed_spans[-1]["end"] = max(cursor, end)
    return {"kept": b"".join([*kept_chunks, text[cursor:]]), "removed": removed_spans}
