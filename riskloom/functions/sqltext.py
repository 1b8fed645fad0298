"""Helpers for building Spark SQL identifiers and literals.

Expressions over hundreds of columns are built as SQL strings, which takes one JVM call where the
Column API takes thousands.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit


def identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def number(value: float) -> str:
    """Format ``value`` as a double literal without losing precision."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{float(value)}')"


def text(value: str) -> str:
    """Build a string literal, hex-encoded so that quotes and ``${...}`` aren't interpreted."""
    return f"string(X'{value.encode().hex()}')"


def typed_array(expressions: Iterable[str], element_type: str) -> Column:
    """Build an array from SQL expressions, cast so that it keeps its type when empty."""
    return expr(f"CAST(array({', '.join(expressions)}) AS array<{element_type}>)")


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal of any size. It is parsed once, during query optimization."""
    return from_json(lit(json.dumps(value)), data_type)


def double_array_literal(values: Iterable[float]) -> Column:
    """Build an ``array<double>`` literal."""
    return typed_literal([float(value) for value in values], "array<double>")


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal."""
    return typed_literal(list(values), "array<string>")


def string_map_literal(values: Mapping[str, str]) -> Column:
    """Build a ``map<string, string>`` literal."""
    return typed_literal(dict(values), "map<string, string>")
