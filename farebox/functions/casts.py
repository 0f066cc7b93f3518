"""Casts to the feed contract and missing-value tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.feeds import spark_type


def conform_cast(column: Column | str, target: str) -> Column:
    """Cast a column to a contract type without failing the job.

    ``try_cast`` truncates doubles toward zero when the target is integral
    (1.9 -> 1, -1.9 -> -1) and yields NULL for NaN, infinities, values out of
    the target's range and text that is not a number. ANSI mode stays on.
    """
    col = F.col(column) if isinstance(column, str) else column
    return col.try_cast(spark_type(target))


def is_missing(column: str, data_type: T.DataType) -> Column:
    """NULL, or NaN in a floating-point column: what pandas counts as missing."""
    col = F.col(column)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def present(column: str, data_type: T.DataType) -> Column:
    """The column's value, with NaN turned into NULL so aggregates skip it."""
    col = F.col(column)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(col), col)
    return col
