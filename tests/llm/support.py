"""Helpers for building and checking small test corpora. All generated text is synthetic."""

import random
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Intermediate column names used by the operators, plus two names that need quoting.
CONFLICTING_COLUMNS = (
    *"row row_id key text_hash label position first keep total running group _spare0".split(),
    "a.b",
    "c d",
)


def make_documents_df(
    spark: SparkSession, texts: list, ids: list | None = None
) -> DataFrame:
    """Build a documents DataFrame with ``CONFLICTING_COLUMNS`` added. Ids default to a sequence starting at 0."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def preserves_extra_columns(rows: list) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def make_random_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ba ke li mo nu pra ste vi zo ä é".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def query_duckdb(data_dir: str, query: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark", "embeddings"):
            connection.register(
                table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
            )
        return sorted(connection.sql(query).fetchall())


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def ids_of(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def compute_crc32(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def is_jvm_only_plan(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not any(
        keyword in plan for keyword in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )
