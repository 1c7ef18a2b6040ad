"""Storage for a tokenized corpus as a single stream of ids, with random access by token position.

A store is a directory containing ``tokens/*.dac``, in the ``addressable_codes`` format, and a ``manifest`` Parquet
table. Each task attempt writes uniquely named files, and the manifest lists only those from successful attempts. A lost
executor can therefore leave orphaned files but cannot corrupt the store. The directory must be a path or URI accessible
to both Spark and ``pyarrow.fs``.
"""

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkrank.files import HadoopFileSystem
from linkrank.llm.addressable_codes import TokenFile, encode_file
from linkrank.llm.batches import sizes_to_offsets
from linkrank.llm.tokens import id_column, broadcast_encoder, prepare_encoder_input
from linkrank.plans.lineage import staged
from linkrank.plans.ordering import add_running_total
from linkrank.plans.skew import join_broadcast_or_salted

_TOKENS_PER_FILE = 1 << 22


def write_token_store(
    docs: DataFrame,
    store_dir: str,
    tokenizer_file: str,
    end_id: int,
    *,
    file_tokens: int = _TOKENS_PER_FILE,
) -> None:
    """Write each document's token ids followed by ``end_id``, in ascending ``doc_id`` order, to a new directory.

    Null or empty text produces only ``end_id``. Rows are deduplicated by ``doc_id``, keeping the text that sorts first,
    and rows with a null id are dropped. Files hold whole documents and roll over once they reach ``file_tokens``.
    """
    spark = docs.sparkSession
    hadoop_fs = HadoopFileSystem(spark, store_dir)
    if hadoop_fs.exists(store_dir):
        raise FileExistsError(f"{store_dir} is there already.")
    get_encoder = broadcast_encoder(spark, tokenizer_file, end_id)
    tokens_uri = hadoop_fs.qualified(f"{store_dir}/tokens")

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = fs.FileSystem.from_uri(tokens_uri)
        filesystem.create_dir(path)
        for doc_ids, tokens in _batch_documents_by_file(
            get_encoder().encode(batches), file_tokens
        ):
            name = f"{doc_ids[0]:019d}-{uuid.uuid4().hex}.dac"
            offsets = sizes_to_offsets([len(ids) for ids in tokens])
            with filesystem.open_output_stream(f"{path}/{name}") as file:
                file.writelines(
                    encode_file(np.array(doc_ids), offsets, np.concatenate(tokens))
                )
            yield pa.record_batch(
                {"file": [name], "first_doc_id": doc_ids[:1], "n_tokens": offsets[-1:]}
            )

    sorted_docs = (
        prepare_encoder_input(docs)
        .filter(col("doc_id").isNotNull())
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    with staged(
        sorted_docs.mapInArrow(
            write_partition, "file string, first_doc_id bigint, n_tokens bigint"
        )
    ) as entries:
        manifest = add_running_total(entries, [], ["first_doc_id"], col("n_tokens"))
    manifest.selectExpr(*entries.columns, "running - n_tokens AS start").write.parquet(
        f"{store_dir}/manifest"
    )


def read_token_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)`` for every document, where ``start`` is its offset in the stream."""
    tokens_uri = HadoopFileSystem(spark, store_dir).qualified(f"{store_dir}/tokens")

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            file = open_token_file(f"{tokens_uri}/{entry['file']}")
            columns = [
                file.doc_ids,
                entry["start"] + file.offsets[:-1],
                np.diff(file.offsets),
            ]
            ids = id_column(file.all_ids(), file.offsets)
            yield pa.record_batch(
                [*columns, ids], ["doc_id", "start", "n_tokens", "ids"]
            )

    # The manifest is tiny, so without repartitioning a single task would read every token file.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    entries = _read_manifest(spark, store_dir).repartition(n_partitions, "file")
    return entries.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def look_up_tokens(positions: DataFrame, store_dir: str) -> DataFrame:
    """Return ``(position, token_id)`` for each distinct ``position`` within the bounds of the stream."""
    spark = positions.sparkSession
    tokens_uri = HadoopFileSystem(spark, store_dir).qualified(f"{store_dir}/tokens")

    def look_up_positions(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in (
                pa.table(batch)
                .group_by(["file", "start"])
                .aggregate([("position", "list")])
                .to_pylist()
            ):
                requested = np.array(entry["position_list"])
                ids = open_token_file(f"{tokens_uri}/{entry['file']}").at(
                    requested - entry["start"]
                )
                yield pa.record_batch(
                    {"position": requested, "token_id": ids.astype(np.int64)}
                )

    bucket_expr = f"explode(sequence(start div {_TOKENS_PER_FILE}, (start + n_tokens - 1) div {_TOKENS_PER_FILE})) AS stretch"
    requested = positions.selectExpr(
        "bigint(position)", f"position div {_TOKENS_PER_FILE} AS stretch"
    ).distinct()
    return (
        join_broadcast_or_salted(
            requested,
            _read_manifest(spark, store_dir).selectExpr("*", bucket_expr),
            "stretch",
        )
        .filter("position >= start AND position < start + n_tokens")
        .orderBy("position")
        .mapInArrow(look_up_positions, "position bigint, token_id bigint")
    )


def open_token_file(uri: str) -> TokenFile:
    """Open a token file, memory-mapping it if it is on a mounted file system and downloading it otherwise."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    with (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    ) as file:
        return TokenFile(memoryview(file.read_buffer()))


def _read_manifest(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema("file string, start bigint, n_tokens bigint").parquet(
        f"{store_dir}/manifest"
    )


def _batch_documents_by_file(
    encoded_batches: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]], file_tokens: int
) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Deduplicate sorted documents by ``doc_id`` and yield the document ids and tokens for each output file."""
    doc_ids = []
    tokens = []
    n_tokens = 0
    prev_doc_id = None
    for batch_doc_ids, token_ids, offsets in encoded_batches:
        for doc_id, doc_tokens in zip(
            batch_doc_ids.to_pylist(), np.split(token_ids, offsets[1:-1])
        ):
            if doc_id != prev_doc_id:
                doc_ids.append(prev_doc_id := doc_id)
                tokens.append(doc_tokens)
                n_tokens += len(doc_tokens)
            if n_tokens >= file_tokens:
                yield doc_ids, tokens
                doc_ids, tokens, n_tokens = [], [], 0
    if doc_ids:
        yield doc_ids, tokens
