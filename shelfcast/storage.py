"""Helpers for Hadoop file system paths and for materializing DataFrames to shared storage."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import closing
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import is_local

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"


def join_path(base_path: str, *parts: str) -> str:
    """Append path segments to a local path or a URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def is_subpath(spark: SparkSession, path: str, directory: str) -> bool:
    """Return whether ``path`` equals or is under ``directory``, comparing fully qualified paths."""

    def qualify_path(raw_path: str) -> str:
        fs, hadoop_path = _get_filesystem_and_path(spark, raw_path)
        return f"{fs.makeQualified(hadoop_path)}/"

    return qualify_path(path).startswith(qualify_path(directory))


def is_committed(spark: SparkSession, directory: str) -> bool:
    """Return whether the Spark write to ``directory`` was committed."""
    return exists(spark, join_path(directory, SUCCESS_MARKER))


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any file left by a previous attempt."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a text file written by ``write_text``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def delete_owned_path(spark: SparkSession, owned_path: str) -> None:
    """Recursively delete a file or directory that the caller created during this run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, owned_path)
    fs.delete(hadoop_path, True)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Fingerprint a path by file count, size and modification time for change detection."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    # Object stores have no modification times for directories, so use that of the commit marker.
    mtime_path = path if is_file(spark, path) else join_path(path, SUCCESS_MARKER)
    mtime = 0
    if exists(spark, mtime_path):
        mtime = fs.getFileStatus(
            _get_filesystem_and_path(spark, mtime_path)[1]
        ).getModificationTime()
    return f"{summary.getFileCount()}:{summary.getLength()}:{mtime}"


def _delete_on_exit(spark: SparkSession, owned_dir: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, owned_dir)
    fs.deleteOnExit(hadoop_path)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may do without the setting. It gets a temporary folder that lasts as
    long as the application.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    temp_dir = Path(tempfile.mkdtemp(prefix="shelfcast-")).as_uri()
    _delete_on_exit(spark, temp_dir)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return join_path(get_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint directory and return a scan of that copy.

    The copy survives executor loss, so all downstream reads see the same rows. It is deleted when
    the application exits.
    """
    spark = df.sparkSession
    temp_path = make_temp_path(spark, "working")
    df.write.parquet(temp_path)
    _delete_on_exit(spark, temp_path)
    return spark.read.schema(df.schema).parquet(temp_path)
