"""Near-duplicate detection with SimHash fingerprints and a Gray-order index.

Fingerprints are deduplicated first, so exact duplicates add no search cost. The distinct values are range-partitioned
by Gray rank, which keeps partitions balanced under skew. The bits common to each range form the top level of the index
and prune the ranges beyond a fingerprint's maximum Hamming distance. Each range's task builds the lower levels.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    col,
    count,
    expr,
    spark_partition_id,
    struct,
)

from linkrank.llm.batches import sizes_to_offsets, make_row_udf, probe_groups
from linkrank.llm.frames import TEXT_KEY, has_duplicates, text_hash, text_or_empty
from linkrank.llm.gray_index import GrayIndex
from linkrank.plans.lineage import checkpoint, checkpoint_counting, stage, staged
from linkrank.plans.skew import join_skewed
from linkrank.structure.components import label_connected_components

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16

# Capping the number of ranges limits the broadcast top-level index to 1.5 MB.
_MAX_RANGES = 1 << 16
_MIN_RANGE_SIZE, _RANGE_SIZE = 2_000, 2_000_000


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    range_size: int = _RANGE_SIZE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest ``doc_id``
    in the connected component. Null texts and texts without words have fingerprint 0, so they form one component. A row
    with a null ``doc_id`` is connected like any other, but cannot supply the ``component_id``.
    """
    fingerprints = stage(
        docs.select(
            "doc_id", fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
        )
    )
    return _assign_components(fingerprints, max_distance, range_size).drop("label")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group. Rows with a null id are dropped.

    Different texts that share an id are evaluated independently. Within a group, the text hash breaks the tie.
    """
    key = "doc_id", text_hash().alias("text_hash")
    fingerprints = stage(
        docs.select(
            *key, fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
        )
    )
    candidates = _assign_components(fingerprints, max_distance, _RANGE_SIZE).filter(
        "doc_id = component_id"
    )
    representatives = candidates.groupBy("label", "doc_id").agg(
        F.min("text_hash").alias("text_hash")
    )
    rows = docs.select(*key, struct("*").alias("row"))
    if has_duplicates(fingerprints, "doc_id"):
        rows = rows.dropDuplicates(TEXT_KEY)
    return rows.join(representatives.hint("merge"), TEXT_KEY, "left_semi").select(
        "row.*"
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash as a long. A bit is set if it is set in more than half of the XXH64 shingle hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Fewer than ``shingle_words`` words form a single shingle.
    """
    return make_row_udf(partial(_compute_fingerprint, shingle_words), "bigint")(
        text.cast("binary")
    )


def _compute_fingerprint(shingle_words: int, text: bytes) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)),
        np.uint64,
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _assign_components(
    fingerprints: DataFrame, max_distance: int, range_size: int
) -> DataFrame:
    """Add ``component_id``, and a ``label`` that stays unique per component even if components share a ``doc_id``."""
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("n_rows")
    )
    n_ranges = _range_count(fingerprints, range_size)
    with staged(_assign_gray_ranges(distinct, n_ranges)) as ranges:
        edges, n_edges = checkpoint_counting(_links(ranges, n_ranges, max_distance))
        labels = label_connected_components(edges, n_edges, 2 * n_edges).toDF(
            "fingerprint", "label"
        )
        labeled = checkpoint(
            labels.join(ranges.select("fingerprint", "first_id"), "fingerprint")
        )
        component_ids = labeled.groupBy("label").agg(
            F.min("first_id").alias("component_id")
        )
        assigned = ranges.join(
            join_skewed(labeled.drop("first_id"), component_ids, "label"),
            "fingerprint",
            "left",
        )
        duplicates = assigned.filter("n_rows > 1 OR component_id IS NOT NULL")
        groups = stage(
            duplicates.selectExpr(
                "fingerprint",
                "label",
                "coalesce(component_id, first_id) AS component_id",
            )
        )
    return join_skewed(fingerprints, groups, "fingerprint", "left").selectExpr(
        *fingerprints.columns,
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(label, fingerprint) AS label",
    )


def _range_count(fingerprints: DataFrame, range_size: int) -> int:
    n_rows = fingerprints.count()
    target_parallelism = min(
        4 * fingerprints.sparkSession.sparkContext.defaultParallelism,
        n_rows // _MIN_RANGE_SIZE,
    )
    return min(max(1, target_parallelism, -(-n_rows // range_size)), _MAX_RANGES)


def _assign_gray_ranges(distinct_fingerprints: DataFrame, n_ranges: int) -> DataFrame:
    """Add ``gray_rank`` and the range partition id as ``group``. Gray order is cyclic, so signed ranks also work."""
    ranked = distinct_fingerprints.withColumn("gray_rank", col("fingerprint"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "gray_rank", expr(f"gray_rank ^ shiftrightunsigned(gray_rank, {shift})")
        )
    return ranked.repartitionByRange(n_ranges, "gray_rank").withColumn(
        "group", spark_partition_id().cast("long")
    )


def _links(ranges: DataFrame, n_ranges: int, max_distance: int) -> DataFrame:
    """Return enough ``(src, dst)`` edges to preserve the connected components of near-duplicate fingerprints."""
    summaries = (
        ranges.groupBy("group")
        .agg(bit_and("fingerprint"), bit_or("fingerprint"))
        .collect()
    )
    top_level = ranges.sparkSession.sparkContext.broadcast(
        np.array(summaries, np.int64).reshape(-1, 3)
    )

    def route_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            range_ids = batch["group"].to_numpy()
            fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
            for range_id in np.unique(range_ids):
                yield _build_range_probes(
                    top_level.value[top_level.value[:, 0] >= range_id],
                    fingerprints[range_ids == range_id],
                    max_distance,
                )

    def search_range(
        members: pa.Table, probe_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        index = GrayIndex(
            members.sort_by("gray_rank")["fingerprint"].to_numpy().view(np.uint64)
        )
        for batch in probe_batches:
            for probes, matches in index.search(
                batch["probes"].flatten().to_numpy().view(np.uint64), max_distance
            ):
                is_distinct = probes != matches
                yield pa.record_batch(
                    _to_star_edges(
                        probes[is_distinct].view(np.int64),
                        matches[is_distinct].view(np.int64),
                    )
                )

    probes = ranges.select("group", "fingerprint").mapInArrow(
        route_probes, "group bigint, probes array<bigint>"
    )
    members = ranges.select("group", "gray_rank", "fingerprint")
    return probe_groups(
        members, probes, search_range, "src bigint, dst bigint", n_ranges
    )


def _build_range_probes(
    summaries: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return, for each unpruned range, the fingerprints within ``max_distance`` of the range's common bits."""
    patterns = summaries[:, 1].view(np.uint64)
    masks = ~(patterns ^ summaries[:, 2].view(np.uint64))
    common_mask = ~(
        np.bitwise_and.reduce(fingerprints) ^ np.bitwise_or.reduce(fingerprints)
    )
    candidates = np.flatnonzero(
        np.bitwise_count((fingerprints[0] ^ patterns) & masks & common_mask)
        <= max_distance
    )
    range_probes = [
        fingerprints[
            np.bitwise_count((fingerprints ^ patterns[i]) & masks[i]) <= max_distance
        ]
        for i in candidates
    ]
    offsets = sizes_to_offsets(np.array([len(group) for group in range_probes])).astype(
        np.int32
    )
    probes = pa.ListArray.from_arrays(
        offsets, np.concatenate(range_probes).view(np.int64)
    )
    return pa.record_batch(
        {"group": summaries[candidates, 0], "probes": probes}
    ).filter(np.diff(offsets) > 0)


def _to_star_edges(left: np.ndarray, right: np.ndarray) -> dict[str, np.ndarray]:
    """Reduce each connected component to a star, with one edge from every other node to its smallest node."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = node_indices[: len(left)], node_indices[len(left) :]
    roots = np.arange(len(nodes))
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_leaf = roots != np.arange(len(nodes))
    return {"src": nodes[is_leaf], "dst": nodes[roots[is_leaf]]}
