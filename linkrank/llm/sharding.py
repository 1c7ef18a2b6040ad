"""Uniform random shuffle into shards of exact sizes, using only DataFrame functions.

Under a uniform permutation, the row counts sent from each source partition to each target follow a hypergeometric
distribution (Gustedt, 2003), so this communication matrix is sampled first. Each source then permutes its rows and
distributes them according to its matrix row, and each target permutes the rows it receives. A target is a contiguous
range of slots, so no task has to hold a whole shard. Only keys go through these steps; the full rows are attached with
a single join.
"""

import json

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    from_json,
    lit,
    pmod,
    posexplode,
    row_number,
    struct,
    xxhash64,
)

from linkrank.llm.frames import has_duplicates, unused_column_name, with_struct_fields
from linkrank.plans.lineage import stage
from linkrank.plans.ordering import add_running_total

# Capping the source count limits the broadcast matrix to 16 MB regardless of table size.
_MIN_SOURCES, _MAX_SOURCES = 64, 1024
_KEYS_PER_SOURCE = 4_000_000


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add zero-based, contiguous ``shard`` and ``slot`` indices. Shard sizes differ by at most one row.

    The result depends on the ids and the seed, not on the input partitioning. Every row gets a unique slot, even with
    a null or duplicate ``doc_id``. The other columns are only used to break ties among such rows.
    """
    if n_shards < 1:
        raise ValueError(f"There must be at least one shard, got {n_shards}.")
    rows, keys = _assign_row_keys(docs)
    positions = _assign_positions(keys, n_shards, seed)
    temp_col = unused_column_name(docs)
    joined = rows.join(positions.hint("merge"), "row_id").select(
        "row.*", col("place").alias(temp_col)
    )
    return with_struct_fields(joined, col(temp_col)).drop(temp_col)


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of ``assign_shards`` to ``output_dir/shard=N``. File name order matches slot order per shard."""
    sorted_rows = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(output_dir)


def sample_communication_matrix(
    sources: np.ndarray, targets: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample the number of rows each source sends to each target, given the source and target sizes."""
    remaining_capacity = targets.copy()
    matrix = np.zeros((len(sources), len(targets)), np.int64)
    for source, size in enumerate(sources):
        matrix[source] = _sample_hypergeometric(remaining_capacity, size, rng)
        remaining_capacity -= matrix[source]
    return matrix


def _sample_hypergeometric(
    population: np.ndarray, n_samples: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample without replacement and return the count per category. NumPy's sampler is limited to 10^9 items.

    Bernoulli sampling selects a uniform subset. If the subset is too large, sampling continues within it. Otherwise it
    is accepted and sampling continues on the remaining population.
    """
    counts = np.zeros_like(population)
    while n_samples:
        subset = rng.binomial(population, n_samples / population.sum())
        if subset.sum() > n_samples:
            population = subset
        else:
            counts = counts + subset
            population = population - subset
            n_samples = n_samples - subset.sum()
    return counts


def _assign_row_keys(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(row_id, row)`` and ``(row_id, key)``, where ``row_id`` is unique and ``key`` drives the shuffle.

    Normally the ``doc_id`` hash serves as both. If it has duplicates, the table is staged with a generated id per row.
    Duplicates are then numbered across sorted ranges, which avoids skew even if a third of all rows share one id.
    """
    rows = docs.select(xxhash64("doc_id").alias("key"), struct("*").alias("row"))
    if not has_duplicates(rows, "key"):
        return rows.selectExpr("key AS row_id", "row"), rows.selectExpr(
            "key AS row_id", "key"
        )
    rows = stage(
        rows.selectExpr(
            "*",
            "xxhash64(string(row)) AS content",
            "monotonically_increasing_id() AS row_id",
        )
    )
    numbered = add_running_total(
        rows.drop("row"), ["key"], ["content", "row_id"], lit(1)
    )
    keys = numbered.selectExpr(
        "row_id", "if(running = 1, key, xxhash64(key, running)) AS key"
    )
    return rows.select("row_id", "row"), stage(keys)


def _assign_positions(keys: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Return ``(row_id, place)``. Sources and permutations are hash-based, so task retries are deterministic."""
    n_rows = keys.count()
    n_sources = min(max(n_rows // _KEYS_PER_SOURCE, _MIN_SOURCES), _MAX_SOURCES)
    n_targets = (
        n_shards * -(-n_sources // n_shards) if n_shards <= _MAX_SOURCES else n_sources
    )

    def hash_key(salt: str) -> Column:
        return xxhash64(lit(f"{salt} {seed}"), "key")

    def rank_by_hash(group: str) -> Column:
        return (
            row_number().over(
                Window.partitionBy(group).orderBy(
                    hash_key(f"order in {group}"), "row_id"
                )
            )
            - 1
        )

    keys = keys.withColumn(
        "source", pmod(hash_key("source"), lit(n_sources)).cast("int")
    )
    source_counts = dict(keys.groupBy("source").count().collect())
    matrix = sample_communication_matrix(
        np.array([source_counts.get(source, 0) for source in range(n_sources)]),
        np.diff(np.arange(n_targets + 1) * n_rows // n_targets),
        np.random.default_rng(seed),
    )
    return (
        _assign_targets(keys.withColumn("rank", rank_by_hash("source")), matrix)
        .withColumn(
            "position",
            expr(f"target * {n_rows}L div {n_targets}") + rank_by_hash("target"),
        )
        .withColumn(
            "shard",
            expr(f"int(((position + 1) * {n_shards} - 1) div {max(n_rows, 1)}L)"),
        )
        .selectExpr(
            "row_id",
            f"struct(shard, position - shard * {n_rows}L div {n_shards} AS slot) AS place",
        )
    )


def _assign_targets(ranked: DataFrame, matrix: np.ndarray) -> DataFrame:
    """Return ``(row_id, key, target)`` by binary searching for each key's rank in its source's cumulative counts."""
    running_totals = from_json(
        lit(json.dumps(matrix.cumsum(axis=1).tolist())), "array<array<bigint>>"
    )
    lookup = ranked.sparkSession.range(1, numPartitions=1).select(
        posexplode(running_totals).alias("source", "totals")
    )
    assigned = ranked.join(broadcast(lookup), "source").withColumn("target", lit(0))
    for power in reversed(range(matrix.shape[1].bit_length())):
        step = 1 << power
        assigned = assigned.withColumn(
            "target",
            expr(f"target + if(get(totals, target + {step - 1}) <= rank, {step}, 0)"),
        )
    return assigned.select("row_id", "key", "target")
