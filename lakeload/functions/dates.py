"""Date and time expressions that are independent of the session time zone.

Timestamps without a time zone and epoch milliseconds are interpreted as UTC.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    date_from_unix_date,
    date_part,
    floor,
    hour,
    lit,
    minute,
    substring,
    unix_date,
    unix_millis,
)
from pyspark.sql.types import DataType, LongType, TimestampNTZType, TimestampType

from lakeload.functions.names import column, get_column_type

MILLIS_PER_DAY = 86_400_000


def epoch_millis(timestamp: Column) -> Column:
    """Convert a timestamp without a time zone to epoch milliseconds, rounding down.

    Spark's timestamp arithmetic uses the session time zone, which shifts times that fall in a
    daylight saving gap, so the value is computed from the date and time fields instead.
    """
    days = unix_date(timestamp.cast("date")).cast("long")
    minutes = (days * 24 + hour(timestamp)) * 60 + minute(timestamp)
    return minutes * 60_000 + (date_part(lit("second"), timestamp) * 1000).cast("long")


def with_epoch_millis(df: DataFrame) -> DataFrame:
    """Convert every timestamp column in ``df`` to epoch milliseconds."""
    converters = {TimestampNTZType: epoch_millis, TimestampType: unix_millis}
    return df.withColumns(
        {
            field.name: converters[type(field.dataType)](column(field.name))
            for field in df.schema
            if type(field.dataType) in converters
        }
    )


def to_utc_date(value: Column, data_type: DataType) -> Column:
    """Convert a date, timestamp or epoch milliseconds value to a UTC date."""
    if isinstance(data_type, TimestampType):
        return to_utc_date(unix_millis(value), LongType())
    if isinstance(data_type, LongType):
        return date_from_unix_date(floor(value / MILLIS_PER_DAY).cast("int"))
    return value.cast("date")


def utc_date_column(df: DataFrame, name: str) -> Column:
    """Return the UTC date of a date, timestamp or epoch milliseconds column."""
    return to_utc_date(column(name), get_column_type(df.schema, name))


def utc_month_column(df: DataFrame, name: str) -> Column:
    """Return the UTC month (``yyyy-MM``) of a date, timestamp or epoch milliseconds column."""
    return substring(utc_date_column(df, name).cast("string"), 1, 7)
