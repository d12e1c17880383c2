"""Ingest raw CSV files as one text line per row: (line_id, file_name, line_no, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.functions.csv_fields import (
    is_missing,
    is_number,
    is_plain_integer,
    split_fields,
    cast_field,
)
from emberlens.functions.sql import to_aliased_columns, literal_list, literal
from emberlens.operators.joins import lookup_join
from emberlens.schema import RESPONSE_ID, RESPONSE_SCHEMA, Columns
from emberlens.sources import files
from emberlens.sources.tables import read_table, ensure_parallelism, table_path
from emberlens.workspace import SizedTable, stage

# Ordered from narrowest to widest; a column takes the widest type among its fields.
_INFERRED_TYPES = ("integer", "float", "text")


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``survey_lines`` table, falling back to the lines of the CSV files in ``data_dir``."""
    if files.exists(spark, table_path(data_dir, "survey_lines")):
        return ensure_parallelism(read_table(spark, data_dir, "survey_lines"))
    return _number_lines(spark.read.text(data_dir, pathGlobFilter="*.csv"))


def _number_lines(df: DataFrame) -> DataFrame:
    """Assign per-file line numbers and global line IDs ordered by file name.

    Spark reads a large file in splits. Each split is offset by the line count of the preceding splits, so only
    the per-split counts need sorting.
    """
    split_keys = ["file_name", "file_block_start"]
    lines_df = stage(
        df.selectExpr(
            *(f"_metadata.{name}" for name in split_keys),
            "*",
            "monotonically_increasing_id() AS id",
        )
    )
    splits_df = lines_df.groupBy(split_keys).agg(
        *to_aliased_columns({"first_id": "min(id)", "n": "count(*)"})
    )
    offsets = {
        "to_line_id": "sum(n) OVER (ORDER BY file_name, file_block_start) - n - first_id + 1",
        "to_line_no": "sum(n) OVER (PARTITION BY file_name ORDER BY file_block_start) - n - first_id + 1",
    }
    joined_df = lookup_join(
        lines_df,
        SizedTable.staged(splits_df.select(*split_keys, *to_aliased_columns(offsets))),
        split_keys,
        spread_by="id",
    )
    return joined_df.selectExpr(
        "id + to_line_id AS line_id",
        "file_name",
        "id + to_line_no AS line_no",
        "value AS line",
    )


def _with_fields(lines_df: DataFrame) -> DataFrame:
    """Drop header and empty lines, and split the rest into a ``fields`` array.

    Catalyst pushes filters through projections by inlining their expressions, which would split a line once
    per field reference. It does not push through a generator, hence the one-element explode.
    """
    data_lines_df = lines_df.filter("line_no != 1 AND line != ''")
    return data_lines_df.selectExpr(
        "*", f"explode_outer(array({split_fields('line')})) AS fields"
    )


def parse_csv_lines(
    lines_df: DataFrame, schema: Columns = RESPONSE_SCHEMA, key: str = RESPONSE_ID
) -> DataFrame:
    """Parse each data line into ``schema``, adding the ``reason`` and ``column_name`` of its first validation error.

    The raw text is retained only for invalid lines.
    """
    indices_by_type = {
        dtype: [
            i for i, column_type in enumerate(schema.values()) if column_type == dtype
        ]
        for dtype in schema.values()
    }
    # One loop per type keeps the generated code small enough for the JVM to compile.
    cast_exprs = ", ".join(
        f"transform(array({literal_list(indices)}), place -> {cast_field('get(fields, place)', dtype)}) AS as_{dtype}"
        for dtype, indices in indices_by_type.items()
    )
    column_exprs = [
        f"as_{dtype}[{indices_by_type[dtype].index(i)}] AS {name}"
        for i, (name, dtype) in enumerate(schema.items())
    ]
    invalid_indices = ", ".join(
        f"filter(array({literal_list(indices)}), (place, i) -> as_{dtype}[i] IS NULL AND NOT {is_missing('get(fields, place)')})"
        for dtype, indices in indices_by_type.items()
    )
    first_invalid_column = (
        f"get(array({literal_list(schema)}), array_min(concat({invalid_indices})))"
    )
    error_expr = f"""
        CASE WHEN fields IS NULL THEN ('quoting', NULL)
             WHEN size(fields) != {len(schema)} THEN ('field_count', NULL)
             WHEN bad_number IS NOT NULL THEN ('bad_number', bad_number AS col2)
             WHEN {key} IS NULL THEN ('missing_id', {literal(key)})
        END"""
    return (
        _with_fields(lines_df)
        .selectExpr("*", f"inline_outer(array(struct({cast_exprs})))")
        .selectExpr("*", *column_exprs, f"{first_invalid_column} AS bad_number")
        .selectExpr(
            *lines_df.columns,
            *schema,
            f"inline_outer(array({error_expr})) AS (reason, column_name)",
        )
        .withColumn("line", F.expr("if(reason IS NULL, NULL, line)"))
    )


def get_accepted_rows(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NULL").drop(
        "file_name", "line_no", "line", "reason", "column_name"
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    rejected_df = parsed_df.filter("reason IS NOT NULL")
    return rejected_df.select(
        "line_id", "file_name", "line_no", "reason", "column_name", "line"
    )


def infer_column_types(
    lines_df: DataFrame, schema: Columns = RESPONSE_SCHEMA
) -> DataFrame:
    """Infer each column's type per file, as if the file were loaded without a schema."""
    type_index = (
        f"CASE WHEN {is_plain_integer('field')} THEN 0"
        f" WHEN {is_missing('field')} OR {is_number('field')} THEN 1 ELSE 2 END"
    )
    agg_exprs = {
        "widest": f"max({type_index})",
        "lines": "count(*)",
        "missing": f"count_if({is_missing('field')})",
    }
    return (
        _with_fields(lines_df)
        .filter(f"size(fields) = {len(schema)}")
        .selectExpr("file_name", "posexplode(fields) AS (place, field)")
        .groupBy("file_name", "place")
        .agg(*to_aliased_columns(agg_exprs))
        .selectExpr(
            "file_name",
            f"array({literal_list(schema)})[place] AS column_name",
            f"array({literal_list(_INFERRED_TYPES)})[widest] AS inferred",
            "lines",
            "missing",
        )
    )
