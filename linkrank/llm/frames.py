"""Helpers for identifying rows in a caller's DataFrame and adding result columns without changing the other columns."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

# Merged corpora may reuse a doc_id for different texts, so identifying a text requires this composite key.
TEXT_KEY = ["doc_id", "text_hash"]


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def text_hash() -> Column:
    return xxhash64(text_or_empty())


def has_duplicates(df: DataFrame, column: str) -> bool:
    """Return whether ``column`` contains duplicate non-null values. Only that column is read."""
    values_df = df.select(col(column).alias("value")).dropna()
    return not values_df.groupBy("value").count().filter("count > 1").isEmpty()


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_spare{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate ``struct_col`` once per row and add its fields as columns."""
    temp_name = unused_column_name(df)
    extended_df = df.withColumn(temp_name, struct_col)
    field_names = extended_df.schema[temp_name].dataType.names
    return extended_df.withColumns(
        {name: col(temp_name)[name] for name in field_names}
    ).drop(temp_name)


def join_document_results(
    docs: DataFrame, results_df: DataFrame, build_struct: Callable[[Column], Column]
) -> DataFrame:
    """Left join ``results_df`` to ``docs`` and add the fields of ``build_struct(value)`` as columns.

    ``results_df`` contains the join key (``doc_id`` or ``TEXT_KEY``) followed by one value column. The value is null
    for unmatched documents. The shuffle hash join shuffles the texts once and never sorts them.
    """
    temp_name, (*join_keys, value_name) = unused_column_name(docs), results_df.columns
    doc_key_exprs = {"doc_id": col("doc_id"), "text_hash": text_hash()}
    lookup_df = results_df.select(struct("*").alias(temp_name)).hint("shuffle_hash")
    joined_df = docs.join(
        lookup_df,
        [doc_key_exprs[name] == col(temp_name)[name] for name in join_keys],
        "left",
    )
    return with_struct_fields(joined_df, build_struct(col(temp_name)[value_name])).drop(
        temp_name
    )
