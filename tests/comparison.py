"""Helpers for comparing Spark results against DuckDB and plain Python references."""

import math
from pathlib import Path

import duckdb
from pyspark.sql.pandas.types import from_arrow_schema


def run_sql(sql, data_dir):
    """Run DuckDB SQL over the tables in ``data_dir``, each a Parquet file or a folder of Parquet files."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_rows(df):
    return df.toArrow().to_pylist()


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same schema and rows, ignoring row order and floating-point error."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    sort_cols = [
        name for name, dtype in _column_types(expected) if "double" not in dtype
    ]

    def sort_rows(table):
        return sorted(
            table.to_pylist(),
            key=lambda row: [(row[name] is None, str(row[name])) for name in sort_cols],
        )

    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        differences = {
            name: (actual_row[name], value)
            for name, value in expected_row.items()
            if not _values_match(actual_row[name], value)
        }
        assert not differences, [expected_row[name] for name in sort_cols[:3]]


def _column_types(table):
    return [
        (field.name, field.dataType.simpleString())
        for field in from_arrow_schema(table.schema)
    ]


def _values_match(one, other):
    if isinstance(one, list) and isinstance(other, list):
        return len(one) == len(other) and all(map(_values_match, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-7, abs_tol=1e-9)
    return one == other


def macro_f1(pairs):
    """Return the mean F1 over the classes that occur in the (actual, predicted) pairs."""
    pairs = list(pairs)
    classes = {label for pair in pairs for label in pair}
    scores = [
        2 * pairs.count((label, label)) / sum(pair.count(label) for pair in pairs)
        for label in classes
    ]
    return sum(scores) / len(scores)
