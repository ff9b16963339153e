import math
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lakeload.functions.dates import (
    utc_date_column,
    utc_month_column,
    with_epoch_millis,
)
from lakeload.functions.fields import split_fields
from lakeload.functions.names import column, resolve_name, sql_string_literal
from lakeload.functions.numbers import equal_width_bucket, to_decimal_amount
from tests.comparison import collect_rows
from tests.sample_tables import EDGE_CASE_STRINGS

TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 999_500),
    datetime(1970, 1, 1),
    datetime(2013, 3, 10, 2, 30),
    datetime(2013, 7, 31, 23, 59, 59, 999_999),
    datetime(2013, 8, 1),
    datetime(2041, 9, 3, 1, 2, 3, 4_999),
]


@pytest.mark.parametrize("kind, zone", [("timestamp_ntz", None), ("timestamp", UTC)])
def test_timestamps_convert_to_epoch_millis_and_utc_date_and_month(spark, kind, zone):
    timestamps_df = spark.createDataFrame(
        [(ts.replace(tzinfo=zone),) for ts in TIMESTAMPS], f"at {kind}"
    )
    millis_df = with_epoch_millis(timestamps_df)
    expected = [
        (ts - datetime(1970, 1, 1)) // timedelta(milliseconds=1) for ts in TIMESTAMPS
    ]
    assert [row.at for row in millis_df.collect()] == expected
    for df in (timestamps_df, millis_df):
        actual = collect_rows(
            df.select(utc_date_column(df, "at"), utc_month_column(df, "at"))
        )
        assert actual == [(ts.date(), f"{ts:%Y-%m}") for ts in TIMESTAMPS]


def test_decimal_amounts_sum_exactly_and_ignore_non_finite_values(spark):
    prices = spark.createDataFrame(
        [(x,) for x in (0.1, 0.2, math.nan, math.inf, None)], "x double"
    )
    assert prices.select(F.sum(to_decimal_amount(prices.x))).first()[0] == Decimal(
        "0.30"
    )


@pytest.mark.parametrize(
    "low, high", [(1, 68_883), (5, 5), (-(2**63), 2**63 - 1), (0, 2**62)]
)
def test_equal_width_bucket_is_exact_for_any_key_range(spark, low, high):
    keys = [low, high, (low + high) // 2, min((low + high) // 2 + 1, high)]
    df = spark.createDataFrame([(key,) for key in keys], "key long")
    actual = collect_rows(df.select(equal_width_bucket(df.key, low, high, 16)))
    assert actual == [((key - low) * 16 // (high - low + 1),) for key in keys]


@pytest.mark.parametrize("separator", ",\t|*^.+$")
def test_split_fields_treats_separator_literally_and_keeps_empty_fields(
    spark, separator
):
    record = lit(separator.join(["a", "", "b", ""]))
    assert spark.range(1).select(split_fields(record, separator)).first()[0] == [
        "a",
        "",
        "b",
        "",
    ]


def test_sql_identifiers_and_literals_escape_special_characters(spark):
    assert collect_rows(spark.range(1).toDF("a.b `c`").select(column("a.b `c`"))) == [
        (0,)
    ]
    texts = tuple(text for text in EDGE_CASE_STRINGS if text is not None)
    assert collect_rows(spark.range(1).selectExpr(*map(sql_string_literal, texts))) == [
        texts
    ]


def test_resolve_name_is_case_insensitive_unless_ambiguous():
    assert resolve_name("orders", ["ORDERS"], "table") == "ORDERS"
    assert resolve_name("Id", ["ID", "Id"], "column") == "Id"
    with pytest.raises(ValueError, match="ambiguous column"):
        resolve_name("id", ["ID", "Id"], "column")
    with pytest.raises(ValueError, match="unknown table"):
        resolve_name("order", ["ORDERS"], "table")
