"""Helpers for building Spark SQL expressions safely.

Expressions that repeat over dozens of columns are built as SQL strings, which read like the formula and
cost one JVM call instead of one per operator. Identifiers and values are always escaped with ``quoted`` and
``literal``.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from itertools import batched

from pyspark.sql import Column
from pyspark.sql import functions as F

Scalar = str | bool | int | float | None

_PLAIN_TEXT = re.compile(r"[\w ()+&./-]*", re.ASCII)


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def literal(value: Scalar) -> str:
    """Render ``value`` as a SQL literal. Strings with special characters use hex, which no parser setting affects."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _PLAIN_TEXT.fullmatch(value)
            else f"string(X'{value.encode().hex()}')"
        )
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    return str(value)


def literal_list(values: Iterable[Scalar]) -> str:
    """Render comma-separated SQL literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def map_lookup(
    value: str, mapping: Mapping[Scalar, Scalar], default: Scalar = None
) -> str:
    """Build a CASE expression that looks up ``value`` in a small mapping."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {literal(result)}" for key, result in mapping.items()
    )
    return (
        f"CASE {value} {branches} ELSE {literal(default)} END"
        if mapping
        else literal(default)
    )


def total(terms: Sequence[str]) -> str:
    """Sum ``terms`` as a balanced expression tree to keep the nesting depth logarithmic."""
    if len(terms) <= 1:
        return terms[0] if terms else "0"
    middle = (len(terms) + 1) // 2
    return f"({total(terms[:middle])} + {total(terms[middle:])})"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def flag(condition: str) -> str:
    """Build an indicator that is 1 if ``condition`` is true and 0 if it is false or null."""
    return f"if({condition}, 1, 0)"


def compact_array(items: Iterable[tuple[str, str]]) -> str:
    """Build an array from (condition, value) pairs, keeping the values whose condition is true."""
    return (
        "array_compact(array("
        + ", ".join(f"if({condition}, {value}, NULL)" for condition, value in items)
        + "))"
    )


def null_bits(values: Sequence[str]) -> str:
    """Build a bitmask over at most 63 values, with a bit set for each null."""
    return total(
        [
            f"if({value} IS NULL, {1 << position}L, 0L)"
            for position, value in enumerate(values)
        ]
    )


def row_hash(values: Sequence[str], seed: int = 0) -> str:
    """Compute a 64-bit hash of ``values``. Spark's hash functions skip nulls, so a null bitmask is hashed too."""
    return f"xxhash64({seed}, {', '.join([*map(null_bits, batched(values, 63)), *values])})"


def to_column_map(exprs: Mapping[str, str]) -> dict[str, Column]:
    """Convert named SQL expressions to a column mapping for ``withColumns``."""
    return {name: F.expr(sql) for name, sql in exprs.items()}


def to_aliased_columns(exprs: Mapping[str, str]) -> list[Column]:
    """Convert named SQL expressions to aliased columns for ``select`` and ``agg``."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in exprs.items()]
