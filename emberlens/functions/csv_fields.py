"""Expressions for strict CSV parsing and type casting.

Spark's CSV parser tolerates malformed quotes and accepts numbers such as '1e3' or ' 4'. Ingestion needs exact
validation rules to report why a line was rejected, so they are defined here as regular expressions.
"""

from __future__ import annotations

from emberlens.functions.sql import finite_or_null, literal_list

# Placeholders that export tools write for missing values.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_WHOLE_NUMBER_PATTERN = r"\A-?[0-9]++(?:\.0++)?\z"
_NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def split_fields(line: str) -> str:
    """Split ``line`` into unquoted fields; null if its quoting is malformed."""
    raw_fields = f"regexp_extract_all(',' || {line}, r',({_FIELD_PATTERN})')"
    unquoted = """if(startswith(raw, '"'), replace(substr(raw, 2, length(raw) - 2), '""', '"'), raw)"""
    return (
        f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')"""
        f" WHEN {line} RLIKE r'{_LINE_PATTERN}' THEN transform({raw_fields}, raw -> {unquoted}) END"
    )


def is_missing(field: str) -> str:
    return f"{field} IN ({literal_list(MISSING_MARKERS)})"


def is_plain_integer(field: str) -> str:
    return f"({field} RLIKE r'{_INTEGER_PATTERN}' AND try_cast({field} AS bigint) IS NOT NULL)"


def is_number(field: str) -> str:
    return f"{field} RLIKE r'{_NUMBER_PATTERN}'"


def cast_field(field: str, data_type: str) -> str:
    """Cast ``field`` to the SQL type ``data_type``; null if the value is missing or invalid."""
    if data_type == "bigint":
        integer_part = f"try_cast(substring_index({field}, '.', 1) AS bigint)"
        return f"if({field} RLIKE r'{_WHOLE_NUMBER_PATTERN}', {integer_part}, NULL)"
    if data_type == "double":
        return f"if({is_number(field)}, {finite_or_null(f'try_cast({field} AS double)')}, NULL)"
    return f"if({is_missing(field)}, NULL, try_cast({field} AS {data_type}))"
