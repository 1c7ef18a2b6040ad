"""Schemas and I/O helpers for the knowledge base's Parquet tables."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMAS = {
    "triples": "s string, p string, o string",
    "nt_lines": "file_name string, line_no bigint, line_text string",
    "triple_changes": (
        "change_id bigint, op string, s string, p string, o string, changed_at timestamp, published_at timestamp"
    ),
    "rank_history": "node string, run_date date, score double",
    "vertices": "vertex_id bigint, node string",
    "page_labels": "node string, is_spam boolean, held_out boolean",
    "predicates": "predicate string, object_kind string, single_valued boolean, link_weight double",
    "topic_anchors": "topic string, node string, weight double",
    "triple_patterns": "pattern_id bigint, s string, p string, o string",
    "run_configs": (
        "run_id bigint, job_kind string, predicate string, iterations int, tolerance double, "
        "scale_teleport boolean, row_limit int"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def write_metrics(
    spark: SparkSession, metrics: Mapping[str, float | None], output_dir: str
) -> None:
    """Write metrics to a new directory as a single line of JSON."""
    spark.range(1, numPartitions=1).select(lit(json.dumps(dict(metrics)))).write.text(
        output_dir
    )
