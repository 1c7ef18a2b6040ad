"""Unique 64-bit ids for terms.

A term's id is its hash, so links can be encoded without a join. With billions of terms, a few hash collisions occur.
These are detected, and all but one term in each collision are rehashed to a new id.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, lit, row_number, xxhash64

from linkrank.plans.lineage import checkpoint, checkpoint_counting
from linkrank.plans.skew import join_broadcast_or_salted


def term_hash(term: Column, attempt: int = 0) -> Column:
    """Return a term's candidate id. Retries salt the hash with the attempt number."""
    return xxhash64(term) if attempt == 0 else xxhash64(lit(attempt), term)


@dataclass(frozen=True)
class TermIds:
    """Node-to-id mapping. ``table`` has one row per ``node`` with its ``id``, and is partitioned by that id."""

    table: DataFrame
    exceptions: DataFrame | None = None

    @classmethod
    def number(cls, nodes: DataFrame) -> "TermIds":
        """Assign an id to every row of ``nodes``, which must be unique on ``node``. Other columns are preserved."""
        hashed = nodes.withColumn("id", term_hash(col("node")))
        hashed, n_collisions = checkpoint_counting(
            hashed.withColumn("_won", _is_first_node_per_id()), ~col("_won")
        )
        if n_collisions == 0:
            return cls(hashed.drop("_won"))
        assigned = hashed.filter("_won").drop("_won")
        rehashed = assign_unique_ids(
            hashed.filter("NOT _won").drop("_won", "id"), assigned, first_attempt=1
        )
        return cls(
            checkpoint(assigned.unionByName(rehashed).repartition("id")),
            rehashed.select("node", "id"),
        )

    def encode(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the terms in ``columns`` with their ids. Every term must already have an id."""
        for column in columns:
            hashed = term_hash(col(column))
            if self.exceptions is None:
                df = df.withColumn(column, hashed)
            else:
                df = join_broadcast_or_salted(
                    df, self.exceptions.toDF(column, "_id"), column, "left"
                )
                df = df.withColumn(column, coalesce("_id", hashed)).drop("_id")
        return df


def assign_unique_ids(
    nodes: DataFrame, used_ids: DataFrame, first_attempt: int = 0
) -> DataFrame:
    """Assign each distinct ``node`` a unique ``id`` that is not in ``used_ids``, rehashing on collision."""
    used_ids = used_ids.select("id")
    assigned = []
    for attempt in count(first_attempt):
        candidates = (
            nodes.withColumn("id", term_hash(col("node"), attempt))
            .join(used_ids.withColumn("_taken", lit(True)), "id", "left")
            .withColumn("_won", col("_taken").isNull() & _is_first_node_per_id())
            .drop("_taken")
        )
        candidates, n_collisions = checkpoint_counting(candidates, ~col("_won"))
        assigned.append(candidates.filter("_won").drop("_won"))
        if n_collisions == 0:
            return reduce(DataFrame.unionByName, assigned)
        used_ids = used_ids.union(assigned[-1].select("id"))
        nodes = candidates.filter("NOT _won").drop("_won", "id")


def require_one_to_one(dictionary: DataFrame, *columns: str) -> None:
    """Raise ``ValueError`` if any of ``columns`` contains a null or duplicate value."""
    violations = [
        dictionary.groupBy(column)
        .count()
        .filter((col("count") > 1) | col(column).isNull())
        .select(lit(column), col(column).cast("string"))
        for column in columns
    ]
    violation = reduce(DataFrame.union, violations).first()
    if violation is not None:
        raise ValueError(
            f"The id dictionary is broken: {violation[0]} {violation[1]} is null or comes twice."
        )


def _is_first_node_per_id() -> Column:
    return row_number().over(Window.partitionBy("id").orderBy("node")) == 1
