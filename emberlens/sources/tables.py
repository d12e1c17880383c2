"""Read and write Parquet tables."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import AtomicType, IntegralType, NumericType

from emberlens.functions.features import DERIVED_FEATURES
from emberlens.functions.sql import finite_or_null, quoted
from emberlens.schema import (
    FORM_SCHEMA,
    PROBABILITY_COLUMNS,
    REQUEST_ID,
    TABLES,
    Columns,
)
from emberlens.sources import files
from emberlens.sources.csv_files import read_csv
from emberlens.workspace import run_concurrently

# Tables that may have extra answer columns beyond their declared schema.
_FORM_TABLES = ("survey_responses", "risk_requests")
# Names reserved for columns that jobs add to questionnaire data.
_RESERVED_NAMES = {
    *DERIVED_FEATURES,
    *PROBABILITY_COLUMNS,
    *(
        "copies",
        "flags",
        "label",
        "level",
        "fold",
        "encoding_fold",
        "features",
        "probability",
        "probabilities",
    ),
    *(
        "predicted",
        "risk_score",
        "problems",
        "view_id",
        "position",
        "stage",
        "column_name",
        "setting",
        "value",
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def require_columns(
    available: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    """Fail fast with a ValueError listing all missing required columns."""
    present = set(available)
    missing = [name for name in dict.fromkeys(required) if name not in present]
    if missing:
        raise ValueError(f"{source_name} lacks the columns: {', '.join(missing)}")


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null, so downstream steps handle a single missing-value representation."""
    return df.selectExpr(
        *(
            (
                f"{finite_or_null(quoted(name))} AS {quoted(name)}"
                if dtype in ("double", "float")
                else quoted(name)
            )
            for name, dtype in df.dtypes
        )
    )


def conform_to_schema(df: DataFrame, schema: Columns, table_name: str) -> DataFrame:
    """Cast and reorder the columns of ``df`` to match ``schema``, appending extra columns for form tables."""
    actual_schema = dict(df.dtypes)
    require_columns(actual_schema, schema, table_name)
    if list(actual_schema.items()) == list(schema.items()):
        return df
    cast_exprs = (
        f"cast({name} AS {dtype}) AS {name}" for name, dtype in schema.items()
    )
    return df.selectExpr(
        *cast_exprs,
        *(_extra_column_exprs(df, schema) if table_name in _FORM_TABLES else ()),
    )


def _extra_column_exprs(df: DataFrame, declared_schema: Columns) -> Iterator[str]:
    """Yield expressions that cast undeclared scalar columns to bigint, double or string.

    Names are normalised: 'Commute (min)' becomes 'commute_min', and conflicting names are prefixed with 'extra_'.
    """
    used_names = {*declared_schema, *_RESERVED_NAMES}
    target_types = (
        (IntegralType, "bigint"),
        (NumericType, "double"),
        (AtomicType, "string"),
    )
    for field in df.schema:
        dtype = next(
            (
                dtype
                for base_type, dtype in target_types
                if isinstance(field.dataType, base_type)
            ),
            None,
        )
        if dtype and field.name not in declared_schema:
            name = re.sub(r"[^a-z0-9]+", "_", field.name.lower()).strip("_")
            while name in used_names or not name[:1].isalpha():
                name = f"extra_{name}"
            used_names.add(name)
            yield f"cast({quoted(field.name)} AS {dtype}) AS {name}"


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a declared table without cleaning its values.

    Reads ``NAME.parquet`` in ``data_dir``, falling back to ``NAME.csv``; either may be a file or a directory.
    """
    path = table_path(data_dir, name)
    csv_path = f"{data_dir}/{name}.csv"
    if not files.exists(spark, path) and files.exists(spark, csv_path):
        return conform_to_schema(
            read_csv(spark, csv_path, TABLES[name]), TABLES[name], name
        )
    return conform_to_schema(spark.read.parquet(path), TABLES[name], name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a declared table, replacing NaN and infinities with null."""
    return nullify_non_finite(read_raw_table(spark, data_dir, name))


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_responses")


def read_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the submitted prediction forms without deduplicating them.

    Resubmissions are exact duplicates, and so are their row-wise results. Jobs with few output columns therefore
    apply ``distinct`` to the output, which avoids shuffling the full forms.
    """
    return read_table(spark, data_dir, "risk_requests")


def read_requests(
    spark: SparkSession, data_dir: str, columns: Iterable[str] = FORM_SCHEMA
) -> DataFrame:
    """Read the request ID and ``columns`` of the submitted forms, removing duplicates."""
    return read_submissions(spark, data_dir).selectExpr(REQUEST_ID, *columns).distinct()


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with few partitions across all cores before heavy row-wise work. Large scans are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def publish(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the table ``name`` with ``df`` and read it back."""
    path = table_path(folder, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_all(
    spark: SparkSession, folder: str, builders: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Build and publish independent tables concurrently."""

    def build_and_publish(name: str) -> DataFrame:
        return publish(builders[name](), folder, name)

    tables = run_concurrently(
        spark, [partial(build_and_publish, name) for name in builders]
    )
    return dict(zip(builders, tables, strict=True))


def read_published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    path = table_path(folder, name)
    files.require_artefact(spark, path)
    return spark.read.parquet(path)
