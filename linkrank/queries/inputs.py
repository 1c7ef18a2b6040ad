"""Helpers that prepare knowledge base tables as job inputs."""

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators.history import latest_ranks
from linkrank.plans.workspace import scratch_folder
from linkrank.sources.lines import write_lines
from linkrank.sources.tables import read_table


def read_latest_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rank vector of the latest stored run."""
    return latest_ranks(read_table(spark, data_dir, "rank_history"))


def unpack_dump(spark: SparkSession, data_dir: str) -> str:
    """Write the dump stored in the ``nt_lines`` table to files in a scratch folder and return the folder path."""
    folder = scratch_folder(spark, "dump")
    write_lines(read_table(spark, data_dir, "nt_lines"), folder)
    return folder
