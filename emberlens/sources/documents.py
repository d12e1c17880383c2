"""Read and write JSON documents: reports and model metadata.

Documents use Spark's text output layout: ``NAME.json`` is a directory with a single part file.
This works on every file system, and ``spark.read.json`` can read it directly. A document that is too large for one
task has several part files, which must be concatenated in file name order.
"""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.sources import files


def document_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.json"


def publish_row(df: DataFrame, folder: str, name: str) -> None:
    """Write a single-row DataFrame as a JSON document with one top-level field per column."""
    json_df = df.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
    json_df.write.mode("overwrite").text(document_path(folder, name))


def publish_document(
    spark: SparkSession, content: dict[str, Any], folder: str, name: str
) -> None:
    json_df = spark.range(1, numPartitions=1).select(F.lit(json.dumps(content)))
    json_df.write.mode("overwrite").text(document_path(folder, name))


def publish_fragments(fragments_df: DataFrame, folder: str, name: str) -> None:
    """Write the JSON fragments in the ``text`` column as one document, ordered by the remaining columns."""
    json_df = fragments_df.orderBy(fragments_df.drop("text").columns).select("text")
    json_df.write.mode("overwrite").text(document_path(folder, name), lineSep=" ")


def read_document(spark: SparkSession, folder: str, name: str) -> dict[str, Any]:
    path = document_path(folder, name)
    files.require_artefact(spark, path)
    parts = (
        spark.read.text(path, wholetext=True)
        .select("_metadata.file_name", "value")
        .collect()
    )
    return json.loads("".join(text for _, text in sorted(parts)))


def json_object_agg(key: str, value: str, condition: str, order_by: str) -> str:
    """Build an aggregate that collects rows matching ``condition`` into a JSON object, sorted by ``order_by``."""
    entries = f"collect_list(struct({order_by} AS place, {key} AS key, {value} AS value)) FILTER (WHERE {condition})"
    sorted_entries = f"array_sort({entries}, (a, b) -> if(a.place < b.place, -1, if(a.place > b.place, 1, 0)))"
    return f"map_from_entries(transform({sorted_entries}, entry -> struct(entry.key, entry.value)))"
