"""Helpers for building Spark SQL expressions from Python values."""

import math
import re
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# Characters that end a string literal, or start an escape, a variable or a placeholder.
_SPECIAL_CHARS_PATTERN = re.compile(r"['\\${}]")


def exprs(*expressions: str) -> list[Column]:
    """Parse expressions for APIs that only take columns, such as `agg`."""
    return [expr(expression) for expression in expressions]


def literal(value: str | int | float | date) -> str:
    """Convert `value` to an escaped SQL literal.

    Use this for every argument or stored value interpolated into an expression.
    """
    if isinstance(value, str):
        return (
            "'"
            + _SPECIAL_CHARS_PATTERN.sub(lambda match: f"\\u{ord(match[0]):04x}", value)
            + "'"
        )
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, int):
        return str(value)
    raise TypeError(f"no SQL literal for {value!r}")


def is_in(column: str, values: Iterable[str | int]) -> str:
    """Build an IN predicate for `column`, or `false` if `values` is empty."""
    value_list = ", ".join(literal(value) for value in values)
    return f"{column} IN ({value_list})" if value_list else "false"


def partition_by(keys: Iterable[str]) -> str:
    """Build a window's PARTITION BY clause, or an empty string if there are no keys."""
    key_list = ", ".join(keys)
    return f"PARTITION BY {key_list}" if key_list else ""


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to `name` until it does not collide with any column in `dfs`."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
