"""Directory utilities for Hadoop-compatible file systems, and the session's shared scratch storage."""

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SCRATCH_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# Matches the files left by a completed or interrupted Spark write.
_SPARK_OUTPUT_GLOB = "{part-*,_*,.*.crc,.spark-staging-*}"

_scratch_lock = threading.Lock()


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory contains the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{directory}/_SUCCESS")


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def get_size_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, path = _get_filesystem_and_path(spark, directory)
    return fs.getContentSummary(path).getLength()


def require_safe_overwrite(spark: SparkSession, directory: str) -> None:
    """Raise ``FileExistsError`` if overwriting the directory would delete anything other than Spark output."""
    fs, path = _get_filesystem_and_path(spark, directory)
    if fs.exists(path):
        _, output_glob = _get_filesystem_and_path(
            spark, f"{escape_glob(directory)}/{_SPARK_OUTPUT_GLOB}"
        )
        if len(fs.listStatus(path)) > len(fs.globStatus(output_glob) or []):
            raise FileExistsError(
                f"{directory} holds files that are not the output of an earlier run."
            )


def _remove_at_exit(spark: SparkSession, scratch_dir: str) -> None:
    fs, path = _get_filesystem_and_path(spark, scratch_dir)
    fs.deleteOnExit(path)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors, and use it as the checkpoint directory if none is set.

    It must be configured on a cluster. Local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    with _scratch_lock:
        root = spark.conf.get(SCRATCH_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {SCRATCH_DIR_CONFIG_KEY} to a folder that all executors can reach."
                )
            root = f"file:{tempfile.mkdtemp(prefix='tallyworks-')}"
            _remove_at_exit(spark, root)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
    return root


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a uniquely named directory under the scratch root. It is deleted when the application exits."""
    scratch_dir = f"{get_scratch_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    fs, path = _get_filesystem_and_path(spark, scratch_dir)
    fs.mkdirs(path)
    _remove_at_exit(spark, scratch_dir)
    return scratch_dir


@contextmanager
def short_lived_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary scratch directory that is deleted when the ``with`` block exits."""
    scratch_dir = create_scratch_dir(spark, purpose)
    try:
        yield scratch_dir
    finally:
        fs, path = _get_filesystem_and_path(spark, scratch_dir)
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)
