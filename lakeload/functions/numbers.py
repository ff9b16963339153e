"""Exact arithmetic for monetary amounts and 64-bit keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, expr, lit, when
from pyspark.sql.types import DecimalType

from lakeload.functions.names import column


def is_finite(value: Column) -> Column:
    """Check whether a double is finite, in a form that supports predicate pushdown."""
    return (value > float("-inf")) & (value < float("inf"))


def to_decimal_amount(value: Column) -> Column:
    """Cast a double to a decimal rounded to cents, so that sums don't depend on row order.

    Infinities and NaN become null.
    """
    return when(is_finite(value), value.cast("decimal(38,2)"))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double. Intended as the final step of a report."""
    return df.withColumns(
        {
            field.name: column(field.name).cast("double")
            for field in df.schema
            if isinstance(field.dataType, DecimalType)
        }
    )


def equal_width_bucket(key: Column, low: int, high: int, num_buckets: int) -> Column:
    """Return the zero-based bucket of ``key`` among equal-width buckets over ``[low, high]``."""
    span = high - low + 1
    if span * num_buckets >= 2**63:
        key = key.cast("decimal(20,0)")
    offset = key - lit(low).cast("long")
    return call_function("div", offset * num_buckets, expr(str(span)))
