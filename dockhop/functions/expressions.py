"""Helpers for composing Spark SQL expressions."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockhop.settings import MICROSECOND


def double_literal(value: float | str) -> str:
    """Format a double literal. A string is treated as a column name and returned unchanged."""
    return value if isinstance(value, str) else f"({float(value)!r}D)"


def timestamp_literal(value: datetime) -> str:
    """Format a ``TIMESTAMP_NTZ`` literal."""
    return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"


def interval_literal(value: timedelta) -> str:
    """Format a non-negative duration as an interval literal."""
    seconds, micros = divmod(value // MICROSECOND, 1_000_000)
    return f"INTERVAL '{seconds}.{micros:06d}' SECOND"


def is_finite(value: str) -> str:
    """Return a SQL predicate that is false for NaN and for positive or negative infinity."""
    return f"(abs({value}) < double('inf'))"


def over(partition_by: Sequence[str], order_clause: str = "") -> str:
    """Build an ``OVER`` clause. ``order_clause`` may end with a window frame."""
    return f"OVER (PARTITION BY {', '.join(partition_by)} {order_clause})"


def exact_sum(value: str, window: str = "") -> str:
    """Return SQL that sums doubles to nine decimal places, independent of row order."""
    return f"double(sum(cast({value} AS decimal(28, 9))) {window})"


def extend_schema_ddl(df: DataFrame, *extra_fields: str) -> str:
    """Return the schema of ``df`` as a DDL string, with ``extra_fields`` appended."""
    return ", ".join([*map(" ".join, df.dtypes), *extra_fields])


def columns(**expressions: str) -> dict[str, Column]:
    """Convert named SQL expressions to a column mapping for ``withColumns``."""
    return {name: F.expr(expr) for name, expr in expressions.items()}


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert named SQL expressions to aliased columns for ``select``, ``groupBy`` and ``agg``."""
    return [F.expr(f"{expr} AS `{name}`") for name, expr in expressions.items()]
