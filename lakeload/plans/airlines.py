"""Reports on airlines and their flights. A flight is all legs with the same flight number."""

from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    regr_intercept,
    regr_slope,
    substring,
)

from lakeload.functions.numbers import (
    cast_decimals_to_double,
    to_decimal_amount,
    is_finite,
)
from lakeload.functions.ordering import desc
from lakeload.operators.joins import skew_join
from lakeload.operators.ranking import top_per_group
from lakeload.sources.tables import load
from lakeload.workspace import materialize


def _airline_code() -> Column:
    """Extract the airline code from the first two characters of the flight number."""
    return substring("flight_number", 1, 2).alias("airline")


def airline_distance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's total distance and mean distance per leg."""
    legs = load(spark, data_dir, "flight_legs")
    return legs.groupBy(_airline_code()).agg(
        F.sum("distance").alias("total_distance"),
        avg("distance").alias("average_distance"),
    )


AIRLINE_DISTANCE_STATS_SQL = """
SELECT substr(flight_number, 1, 2) AS airline,
       sum(distance)::BIGINT AS total_distance, avg(distance) AS average_distance
FROM flight_legs GROUP BY 1
"""


def top_flights(legs: DataFrame, metric: Literal["distance", "price"]) -> DataFrame:
    """Return each airline's top flights by total distance or price, sorted by price descending.

    All tied flights are kept. Prices are summed as decimals, so leg order can't affect ties.
    """
    flights = (
        legs.where("flight_number IS NOT NULL")
        .groupBy(_airline_code(), "flight_number")
        .agg(
            F.sum("distance").alias("distance"),
            F.sum(to_decimal_amount(legs.price)).alias("price"),
        )
        .where(col(metric).isNotNull())
    )
    top_ranked = top_per_group(flights, ["airline"], [desc(metric)], 1, ties=True)
    return cast_decimals_to_double(top_ranked).orderBy(F.desc("price"), "flight_number")


def longest_flight_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's longest flights, sorted by price descending."""
    return top_flights(load(spark, data_dir, "flight_legs"), "distance")


def most_expensive_flight_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's most expensive flights, sorted by price descending."""
    return top_flights(load(spark, data_dir, "flight_legs"), "price")


def long_top_flights(
    spark: SparkSession, data_dir: str, threshold: int = 1500
) -> DataFrame:
    """Return each airline's longest flights with ``distance > threshold``, by price descending."""
    return longest_flight_per_airline(spark, data_dir).where(
        col("distance") > threshold
    )


_TOP_FLIGHTS_SQL = """
WITH flights AS (
    SELECT substr(flight_number, 1, 2) AS airline, flight_number, sum(distance)::BIGINT AS distance,
           sum(CASE WHEN isfinite(price) THEN price::DECIMAL(38, 2) END) AS price
    FROM flight_legs WHERE flight_number IS NOT NULL GROUP BY ALL
), leaders AS (
    SELECT * FROM flights QUALIFY {by} = max({by}) OVER (PARTITION BY airline)
)
SELECT airline, flight_number, distance, price::DOUBLE AS price, 1 AS rank FROM leaders
"""
LONGEST_FLIGHT_PER_AIRLINE_SQL = _TOP_FLIGHTS_SQL.format(by="distance")
MOST_EXPENSIVE_FLIGHT_PER_AIRLINE_SQL = _TOP_FLIGHTS_SQL.format(by="price")
LONG_TOP_FLIGHTS_SQL = LONGEST_FLIGHT_PER_AIRLINE_SQL + "WHERE distance > 1500"


def fare_distance_model(
    spark: SparkSession, data_dir: str, min_legs: int = 10
) -> DataFrame:
    """Fit ``price = base_fare + fare_per_unit * distance`` by least squares for each airline.

    An airline needs at least ``min_legs`` priced legs and two distinct distances. RMSE is computed
    in a second scan to stay accurate for a near-perfect fit, where the one-pass formula loses
    precision by subtracting two large sums of squares.
    """
    legs = load(spark, data_dir, "flight_legs").dropna(
        subset=["flight_number", "distance"]
    )
    priced_legs = legs.where(is_finite(legs.price)).select(
        _airline_code(), "distance", "price"
    )
    models = materialize(
        priced_legs.groupBy("airline")
        .agg(
            count("*").alias("legs"),
            regr_intercept("price", "distance").alias("base_fare"),
            regr_slope("price", "distance").alias("fare_per_unit"),
            expr("min(distance) < max(distance) AS varied"),
        )
        .where(col("varied") & (col("legs") >= min_legs))
        .drop("varied")
    )
    rmse = expr(
        "sqrt(avg(pow(price - base_fare - fare_per_unit * distance, 2))) AS rmse"
    )
    return skew_join(priced_legs, models, ["airline"]).groupBy(models.columns).agg(rmse)


FARE_DISTANCE_MODEL_SQL = """
WITH priced AS (
    SELECT substr(flight_number, 1, 2) AS airline, distance, price FROM flight_legs
    WHERE flight_number IS NOT NULL AND distance IS NOT NULL AND isfinite(price)
), models AS (
    SELECT airline, count(*) AS legs, regr_intercept(price, distance) AS base_fare,
           regr_slope(price, distance) AS fare_per_unit
    FROM priced GROUP BY 1 HAVING count(*) >= 10 AND count(DISTINCT distance) >= 2
)
SELECT airline, legs, base_fare, fare_per_unit,
       sqrt(avg(pow(price - base_fare - fare_per_unit * distance, 2))) AS rmse
FROM priced JOIN models USING (airline) GROUP BY 1, 2, 3, 4
"""
