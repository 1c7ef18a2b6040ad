"""Pack documents into training sequences without splitting any document that fits in a single sequence."""

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from linkrank.llm.batches import expand_runs
from linkrank.llm.frames import unused_column_name, with_struct_fields
from linkrank.llm.packing_plan import Plan, plan_packing
from linkrank.llm.tokens import id_column, broadcast_encoder, prepare_encoder_input
from linkrank.plans.lineage import stage
from linkrank.plans.ordering import add_running_total

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "each",
    "first_sequence",
    "first_offset",
)


def chunk_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into chunks of ``capacity`` tokens plus a remainder.

    Returns ``(doc_id, piece, start, length, ids)``. A null or empty text produces one chunk containing only ``end_id``.
    Every row is chunked, including rows with a null or duplicate ``doc_id``. Other columns are ignored.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file, end_id)

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, offsets in get_encoder().encode(batches):
            doc_index, chunk_index = expand_runs(-(-np.diff(offsets) // capacity))
            bounds = np.append(
                offsets[doc_index] + chunk_index * capacity, len(token_ids)
            )
            columns = [
                doc_ids.take(doc_index),
                chunk_index.astype(np.int32),
                chunk_index * capacity,
                np.diff(bounds),
            ]
            yield pa.record_batch(
                [*columns, id_column(token_ids, bounds)],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    return prepare_encoder_input(docs).mapInArrow(
        chunk_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_chunks(chunks_df: DataFrame, capacity: int) -> DataFrame:
    """Add a zero-based ``sequence_id`` and an ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Only the length histogram is collected to the driver. The resulting plan allocates slots for each length, and
    chunks are assigned to them in rank order. Ranks are computed across sorted range partitions to tolerate skewed
    lengths. Only the keys are ranked, and the full rows are attached with a single join.

    Duplicate rows each get their own slot. Raises ValueError if a length is null, below 1 or above ``capacity``.
    """
    indexed_df = stage(
        chunks_df.select(
            monotonically_increasing_id().alias("row_id"), struct("*").alias("row")
        )
    )
    keys_df = indexed_df.select("row_id", "row.length", "row.doc_id", "row.piece")
    slots_df = chunks_df.sparkSession.createDataFrame(
        _build_slot_table(plan_packing(_compute_length_histogram(keys_df, capacity)))
    )
    assignment_sql = "struct(first_sequence + nth div each AS sequence_id, first_offset + nth % each * length AS offset)"
    assignments_df = (
        add_running_total(keys_df, ["length"], ["doc_id", "piece", "row_id"], lit(1))
        .join(broadcast(slots_df), "length")
        .filter("running > first_rank AND running <= end_rank")
        .withColumn("nth", expr("running - 1 - first_rank"))
        .selectExpr("row_id", f"{assignment_sql} AS place")
    )
    temp_name = unused_column_name(chunks_df)
    packed_df = indexed_df.join(assignments_df.hint("shuffle_hash"), "row_id").select(
        "row.*", col("place").alias(temp_name)
    )
    return with_struct_fields(packed_df, col(temp_name)).drop(temp_name)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate chunks into ``(sequence_id, ids, doc_ids, offsets)``, retaining document boundaries for masking."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            aggregate(
                "parts.ids", lit(b""), lambda acc, token_ids: concat(acc, token_ids)
            ).alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _compute_length_histogram(df: DataFrame, capacity: int) -> np.ndarray:
    counts = dict(
        df.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}."
        )
    return np.array([counts.get(length, 0) for length in range(capacity + 1)])


def _build_slot_table(plan: Plan) -> pa.Table:
    """Build a lookup table from chunk rank ranges to sequence positions, with one row per configuration and length.

    The solver tries at most 32 configurations per length, so the table size does not scale with the corpus.
    """
    rows, next_rank, sequence_id = [], Counter(), 0
    for configuration, n_sequences in sorted(plan.items()):
        offset = 0
        for length, n_per_sequence in Counter(configuration).items():
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + n_per_sequence * n_sequences,
                    n_per_sequence,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += n_per_sequence * n_sequences
            offset += n_per_sequence * length
        sequence_id += n_sequences
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )
