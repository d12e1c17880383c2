"""Ingestion jobs for raw CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberlens.sources.csv_lines import (
    get_accepted_rows,
    infer_column_types,
    parse_csv_lines,
    read_lines,
    get_rejected_lines,
)
from emberlens.sources.tables import publish, publish_all
from emberlens.workspace import cached, resolve_output_folder


def ingest_survey_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw CSV lines into a typed table and quarantine those that do not match the schema.

    Writes ``accepted_responses`` and ``rejected_lines``. Returns ``accepted_responses``.
    """
    folder = resolve_output_folder(spark, "ingest_survey_csv", output_dir)
    with cached(parse_csv_lines(read_lines(spark, data_dir))) as parsed:
        table_builders = {
            "accepted_responses": lambda: get_accepted_rows(parsed),
            "rejected_lines": lambda: get_rejected_lines(parsed),
        }
        return publish_all(spark, folder, table_builders)["accepted_responses"]


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the rejected CSV lines, each with its first validation error.

    Writes them with their original text to ``rejected_lines``.
    """
    folder = resolve_output_folder(spark, "csv_rejected_lines", output_dir)
    rejected = get_rejected_lines(parse_csv_lines(read_lines(spark, data_dir)))
    return publish(rejected, folder, "rejected_lines").drop("line")


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column types from all its lines, to detect schema drift between files."""
    return infer_column_types(read_lines(spark, data_dir))
