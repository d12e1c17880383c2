"""Hadoop FileSystem helpers for local, HDFS and object store paths."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` to a fully qualified URI using Spark's default file system and working directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_artefact(spark: SparkSession, path: str) -> None:
    if not exists(spark, path):
        raise FileNotFoundError(f"{path} is missing; run the job that writes it first.")


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_complete_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the names of the subdirectories of ``parent`` that contain a ``_SUCCESS`` marker."""
    fs, marker_glob = _get_filesystem_and_path(spark, f"{parent}/*/_SUCCESS")
    return [
        status.getPath().getParent().getName()
        for status in fs.globStatus(marker_glob) or ()
    ]


def mark_complete(spark: SparkSession, folder: str) -> None:
    fs, marker_path = _get_filesystem_and_path(spark, f"{folder}/_SUCCESS")
    fs.create(marker_path).close()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def remove(spark: SparkSession, scratch_dir: str) -> None:
    """Recursively delete a scratch directory that this application created and no longer needs."""
    fs, hadoop_path = _get_filesystem_and_path(spark, scratch_dir)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def remove_at_exit(spark: SparkSession, scratch_dir: str) -> None:
    """Register a scratch directory that this application has just created for deletion on exit."""
    fs, hadoop_path = _get_filesystem_and_path(spark, scratch_dir)
    fs.deleteOnExit(hadoop_path)
