"""Versioned outputs whose artifacts must be published atomically, such as a model and its metadata.

Each run writes to its own folder under ``versions`` and marks it complete as its last step. Readers use the
latest complete version, so they never see a mix of two runs or partial output from a failed run.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from emberlens.sources import files


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new version folder. It becomes the current version if the block succeeds and is removed otherwise."""
    prefixes = [
        name.partition("-")[0]
        for name in files.list_child_names(spark, f"{folder}/versions")
    ]
    next_number = 1 + max(
        (int(prefix) for prefix in prefixes if prefix.isdecimal()), default=0
    )
    version_path = f"{folder}/versions/{next_number:06d}-{uuid.uuid4().hex}"
    try:
        yield version_path
    except BaseException:
        files.remove(spark, version_path)
        raise
    files.mark_complete(spark, version_path)


def current_version(spark: SparkSession, folder: str) -> str:
    """Return the latest complete version's path, or ``folder`` if it has none (e.g. it is itself an older version)."""
    complete_versions = files.list_complete_folders(spark, f"{folder}/versions")
    return (
        f"{folder}/versions/{max(complete_versions)}"
        if complete_versions
        else str(folder)
    )
