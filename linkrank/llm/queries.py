"""Queries that run the operators on corpus tables with production settings. Each takes ``(spark, data_dir)``.

Texts and id lists are reported as digests, which makes two runs cheap to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    floor,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
    when,
)

from linkrank.llm.decontamination import find_contamination
from linkrank.llm.frames import text_or_empty
from linkrank.llm.html_text import extract_main_text
from linkrank.llm.line_dedup import drop_repeated_lines
from linkrank.llm.packing import chunk_documents, pack_chunks
from linkrank.llm.pivot_search import top_k_inner_products
from linkrank.llm.repeats import remove_repeats
from linkrank.llm.sharding import assign_shards
from linkrank.llm.simhash import near_duplicate_groups
from linkrank.llm.token_store import read_token_store, write_token_store
from linkrank.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from linkrank.plans.workspace import new_folder_path

TOKENIZER_NAME = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
PACKED_END_ID, STORED_END_ID = 0, 2
N_SHARDS = 16
REPEAT_BYTES = 100
TOXICITY_THRESHOLD = 0.5
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
COMMON_LINE_DOCUMENTS = 10
QUANTISATION = 1024
QUERY_EVERY = 100
N_NEIGHBOURS = 10


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer path. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def build_production_chunks(docs: DataFrame) -> DataFrame:
    """Tokenize and chunk ``docs``, adding a checksum of each chunk's token ids."""
    return chunk_documents(
        docs, tokenizer_file(), SEQUENCE_TOKENS, PACKED_END_ID
    ).withColumn("ids_crc32", crc32("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into as few training sequences as possible and return each chunk's placement."""
    return pack_chunks(
        build_production_chunks(read_corpus_table(spark, data_dir, "documents")).drop(
            "ids"
        ),
        SEQUENCE_TOKENS,
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into shards with equal numbers of rows."""
    return assign_shards(
        read_corpus_table(spark, data_dir, "documents"), N_SHARDS
    ).select(
        "doc_id",
        (length(_text_bytes()) + 1).cast("long").alias("size"),
        crc32(_text_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long substrings that occur earlier in the corpus and return per-document statistics and digests."""
    return remove_repeats(
        read_corpus_table(spark, data_dir, "documents"), REPEAT_BYTES
    ).select(
        "doc_id",
        length(_text_bytes()).cast("long").alias("n_bytes"),
        (length(_text_bytes()) - length("kept")).cast("long").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark
), split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), items AS (
    SELECT item_id, words, least(len(words), 13) AS n FROM split WHERE doc_id IS NULL AND len(words) > 0
), windows AS (
    SELECT item_id, n, unnest([words[i:i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS gram FROM items
), grams AS (
    SELECT doc_id, unnest(range(1, len(words) - n + 2)) AS place,
        unnest([words[i:i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS gram
    FROM split, (SELECT DISTINCT n FROM items) WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + n)) AS word FROM grams JOIN windows USING (gram))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the corpus labels, holding out 20% for testing."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return train_toxicity(docs, labels.filter(~_is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out from training."""
    scored = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


NEAREST_EMBEDDINGS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, [floor({QUANTISATION} * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % {QUERY_EVERY} = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= {N_NEIGHBOURS}
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top-k matches for every hundredth embedding, by inner product of the quantised vectors."""

    def quantise(x: Column) -> Column:
        return when(F.abs(x) < float("inf"), floor(x.cast("double") * QUANTISATION))

    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", transform("embedding", quantise).alias("vector")
    )
    return top_k_inner_products(
        vectors, vectors.filter(col("vec_id") % QUERY_EVERY == 0), N_NEIGHBOURS
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the tokenized corpus to a token store, then read back each document's offset, token count and checksum."""
    store_dir = output or new_folder_path(spark, "tokens")
    write_token_store(
        read_corpus_table(spark, data_dir, "documents"),
        store_dir,
        tokenizer_file(),
        STORED_END_ID,
    )
    return read_token_store(spark, store_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


TEXTS_WITHOUT_COMMON_LINES_SQL = rf"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS place FROM split)
), judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= {COMMON_LINE_DOCUMENTS} AS goes FROM lines
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def texts_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many documents and return per-document line counts and digests."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return drop_repeated_lines(docs, COMMON_LINE_DOCUMENTS, keep_first=False).select(
        "doc_id", "n_lines", "n_dropped", sha2(_text_bytes(), 256).alias("kept_sha256")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from every web page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def _text_bytes() -> Column:
    return text_or_empty().cast("binary")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
