"""Strictly typed access to parsed JSON (Spark's VARIANT).

Spark's built-in casts are lenient: they coerce the string "0.7" to a number and numbers to strings. These
expressions return null for a value of the wrong JSON type, as they do for a missing value.
"""

from __future__ import annotations

from emberlens.functions.sql import literal_list

# The first character of a serialized JSON value identifies its type.
_NUMBER_START_CHARS = literal_list("-0123456789")


def _cast_if_starting_with(value: str, start_chars: str, data_type: str) -> str:
    return f"if(left(to_json({value}), 1) IN ({start_chars}), try_cast({value} AS {data_type}), NULL)"


def as_number(value: str) -> str:
    return _cast_if_starting_with(value, _NUMBER_START_CHARS, "double")


def as_text(value: str) -> str:
    return _cast_if_starting_with(value, literal_list('"'), "string")


def as_integer(value: str) -> str:
    return (
        f"if(schema_of_variant({value}) = 'BIGINT', try_cast({value} AS bigint), NULL)"
    )


def as_list(value: str) -> str:
    return f"try_cast({value} AS array<variant>)"


def as_object(value: str) -> str:
    return f"try_cast({value} AS map<string, variant>)"


def field(value: str, name: str) -> str:
    """Extract a field from a JSON object by its case-sensitive name."""
    return f"""try_variant_get({value}, '$["{name}"]', 'variant')"""
