"""Read and write standard CSV: a header row, double quotes escaped by doubling, and no whitespace trimming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberlens.functions.csv_fields import is_missing, cast_field
from emberlens.functions.sql import to_aliased_columns, to_column_map, literal, quoted
from emberlens.schema import Columns
from emberlens.sources import files

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # By default this is the NUL character, which the reader would then drop from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# An explicit line separator stops the reader from normalising line breaks inside values.
_EXPORT_DIALECT = {**_DIALECT, "lineSep": "\n", "emptyValue": ""}


def read_csv(spark: SparkSession, path: str, schema: Columns) -> DataFrame:
    """Read CSV files and cast columns to ``schema`` by name. Missing-value markers such as 'NA' become null.

    A value that cannot be cast fails the job; use ``csv_lines`` to quarantine malformed lines instead.
    Multiline records are not supported, which lets Spark split large files.
    Undeclared columns are inferred as the narrowest type that fits all their values, at the cost of an extra pass.
    """
    raw_df = spark.read.options(**_DIALECT, mode="FAILFAST", enforceSchema=False).csv(
        path
    )
    schema = {**_infer_narrowest_types(raw_df.drop(*schema)), **schema}

    def cast_or_raise(name: str) -> str:
        field = f"coalesce({quoted(name)}, '')"
        error_expr = f"raise_error({literal(f'Not a {schema[name]} in column {name}: ')} || {field})"
        return f"coalesce({cast_field(field, schema[name])}, if({is_missing(field)}, NULL, {error_expr}))"

    return raw_df.withColumns(
        to_column_map(
            {name: cast_or_raise(name) for name in raw_df.columns if name in schema}
        )
    )


def _infer_narrowest_types(df: DataFrame) -> Columns:
    def infer_type(name: str) -> str:
        field = f"coalesce({quoted(name)}, '')"
        dtypes = ("bigint", "double")
        checks = {
            dtype: f"bool_and({is_missing(field)} OR {cast_field(field, dtype)} IS NOT NULL)"
            for dtype in dtypes
        }
        return (
            "CASE "
            + " ".join(
                f"WHEN {check} THEN '{dtype}'" for dtype, check in checks.items()
            )
            + " ELSE 'string' END"
        )

    return (
        df.agg(*to_aliased_columns({name: infer_type(name) for name in df.columns}))
        .first()
        .asDict()
        if df.columns
        else {}
    )


def export_csv(df: DataFrame, path: str, partitions_df: DataFrame) -> DataFrame:
    """Write ``df`` as CSV in one pass, partitioned by the only column of ``partitions_df``, and read it back.

    Values in ``partitions_df`` with no matching rows get a header-only partition.
    """
    spark, [partition_col] = df.sparkSession, partitions_df.columns
    writer = df.write.options(**_EXPORT_DIALECT, partitionOverwriteMode="static")
    writer.mode("overwrite").partitionBy(partition_col).csv(path)
    for [value] in partitions_df.toLocalIterator():
        if not files.exists(spark, f"{path}/{partition_col}={value}"):
            df.drop(partition_col).limit(0).write.options(**_EXPORT_DIALECT).csv(
                f"{path}/{partition_col}={value}"
            )
    reader = spark.read.schema(df.schema).options(**_EXPORT_DIALECT, multiLine=True)
    return reader.csv(path).select(df.columns)
