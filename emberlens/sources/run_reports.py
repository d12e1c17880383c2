"""Read training run metrics stored as one JSON string per row: (report_id, body)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberlens.sources import files
from emberlens.sources.documents import document_path
from emberlens.sources.tables import read_table, ensure_parallelism, table_path
from emberlens.sources.versions import current_version


def parse_reports(raw_df: DataFrame) -> DataFrame:
    """Parse each body once and return (report_id, report) for those that are a single well-formed JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, each body is parsed as
    the first element of an array whose second element is the body's hash: trailing content displaces the hash.

    If an object has duplicate keys, the last value is used. Spark only offers this as a session-level setting,
    which this function enables as a side effect.
    """
    raw_df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed_with_hash = "try_parse_json('[' || body || ',' || xxhash64(body) || ']')"
    return (
        raw_df.filter(r"body RLIKE r'\A\s*+\{'")
        .selectExpr(
            "report_id",
            "xxhash64(body) AS seal",
            f"explode(array({parsed_with_hash})) AS sealed",
        )
        .filter("try_variant_get(sealed, '$[1]', 'bigint') = seal")
        .selectExpr("report_id", "variant_get(sealed, '$[0]', 'variant') AS report")
    )


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``run_reports``, falling back to the run's metrics report if ``data_dir`` is a training output directory."""
    metrics_path = document_path(current_version(spark, data_dir), "metrics")
    if files.exists(spark, metrics_path) and not files.exists(
        spark, table_path(data_dir, "run_reports")
    ):
        return parse_reports(
            spark.read.text(metrics_path, wholetext=True).selectExpr(
                "1L AS report_id", "value AS body"
            )
        )
    return parse_reports(ensure_parallelism(read_table(spark, data_dir, "run_reports")))
