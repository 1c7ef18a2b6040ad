"""Manage the shared folder for checkpoints and intermediate tables."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from posixpath import dirname, normpath
from urllib.parse import urlsplit

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from linkrank.files import HadoopFileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_folders: list[tuple[HadoopFileSystem, str]] = []


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir`` and set it as Spark's checkpoint directory.

    If the setting is missing, local mode falls back to a temporary folder. On a cluster this raises ``RuntimeError``,
    because a node-local folder is inaccessible to other executors and is lost if the node fails.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if current_dir is not None and (
        not configured_dir or _is_child_folder(current_dir, configured_dir)
    ):
        return current_dir
    sc.setCheckpointDir(configured_dir or _create_temp_folder(sc.master))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new folder path for data backing a lazy result. It is deleted by ``release_scratch`` or at exit."""
    folder = new_folder_path(spark, purpose)
    _scratch_folders.append((HadoopFileSystem(spark, folder), folder))
    return folder


@contextmanager
def borrowed_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary path in the shared folder and delete it when the ``with`` block exits."""
    folder = new_folder_path(spark, purpose)
    try:
        yield folder
    finally:
        HadoopFileSystem(spark, folder).remove(folder)


def release_scratch() -> None:
    """Delete this process's scratch folders, invalidating any results backed by them that were not written out."""
    while _scratch_folders:
        fs, folder = _scratch_folders.pop()
        fs.remove(folder)


@atexit.register
def _release_scratch_at_exit() -> None:
    with suppress(Py4JError, ConnectionError):
        release_scratch()


def _is_child_folder(folder: str, parent: str) -> bool:
    return dirname(urlsplit(folder).path).endswith(
        normpath(urlsplit(parent).path or "/")
    )


def _create_temp_folder(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    folder = tempfile.mkdtemp(prefix="linkrank-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
