"""Reports on fares by route. A route is an (origin, destination) pair of airports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    expr,
    ifnull,
    lit,
    percentile_approx,
)

from lakeload.functions.numbers import (
    cast_decimals_to_double,
    to_decimal_amount,
    is_finite,
)
from lakeload.functions.ordering import asc
from lakeload.operators.graph import two_hop_paths
from lakeload.operators.ranking import rank_within, top_per_group
from lakeload.sources.catalog import save_table, scratch_table
from lakeload.sources.tables import load
from lakeload.workspace import materialize

ROUTE_COLUMNS = ["origin", "dest"]
FARE_SORT_ORDER = [asc("price"), asc("flight_number", nulls_last=True)]

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def filter_valid_fares(legs: DataFrame) -> DataFrame:
    """Return route, flight number and price for legs with non-null airports and a finite price."""
    legs_with_route = legs.where("origin IS NOT NULL AND dest IS NOT NULL")
    return legs_with_route.where(is_finite(legs.price)).select(
        *ROUTE_COLUMNS, "flight_number", "price"
    )


VALID_FARES_SQL = """
SELECT origin, dest, flight_number, price FROM flight_legs
WHERE origin IS NOT NULL AND dest IS NOT NULL AND isfinite(price)
"""
RANKED_FARES_SQL = f"""
SELECT *, row_number() OVER (
    PARTITION BY origin, dest ORDER BY price, flight_number NULLS LAST
)::INTEGER AS flight_rank
FROM ({VALID_FARES_SQL})
"""


def route_cheapest_fares(
    spark: SparkSession, data_dir: str, per_route: int = 2
) -> DataFrame:
    """Return the ``per_route`` cheapest legs of each route, breaking ties by flight number."""
    fares = filter_valid_fares(load(spark, data_dir, "flight_legs"))
    return top_per_group(
        fares, ROUTE_COLUMNS, FARE_SORT_ORDER, per_route, "flight_rank"
    )


ROUTE_CHEAPEST_FARES_SQL = f"SELECT * FROM ({RANKED_FARES_SQL}) WHERE flight_rank <= 2"


def route_ranking_table(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Rank each route's legs by ascending price and save the result as a new catalog table."""
    fares = filter_valid_fares(load(spark, data_dir, "flight_legs"))
    ranking = rank_within(
        fares, ROUTE_COLUMNS, FARE_SORT_ORDER, position="place"
    ).selectExpr(
        "origin AS orig",
        "dest",
        "flight_number AS flight_no",
        "price",
        "int(place) AS flight_rank",
    )
    return save_table(ranking, table or scratch_table(spark, "route_ranking"))


ROUTE_RANKING_TABLE_SQL = f"""
SELECT origin AS orig, dest, flight_number AS flight_no, price, flight_rank
FROM ({RANKED_FARES_SQL})
"""


def route_fare_lists(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Paginate each route's distinct offers as ``flight:price`` entries, cheapest first.

    Pages are numbered from 1 and hold ``page_size`` offers; a route's last page may hold fewer.
    This bounds the row size without dropping any offers.
    """
    offers = materialize(
        filter_valid_fares(load(spark, data_dir, "flight_legs")).distinct()
    )
    entry = concat_ws(
        ":", ifnull("flight_number", lit("null")), to_decimal_amount(col("price"))
    )
    return (
        rank_within(offers, ROUTE_COLUMNS, FARE_SORT_ORDER, position="place")
        .withColumn("entry", entry)
        .groupBy(*ROUTE_COLUMNS, ceil(col("place") / page_size).alias("page"))
        .agg(
            count("*").alias("offer_count"),
            expr("listagg(entry, ',') WITHIN GROUP (ORDER BY place) AS offers"),
        )
    )


ROUTE_FARE_LISTS_SQL = f"""
SELECT origin, dest, ceil(place / 100)::BIGINT AS page, count(*) AS offer_count,
       string_agg(
           coalesce(flight_number, 'null') || ':' || price::DECIMAL(38, 2), ',' ORDER BY place
       ) AS offers
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY origin, dest ORDER BY price, flight_number NULLS LAST
    ) AS place
    FROM (SELECT DISTINCT * FROM ({VALID_FARES_SQL}))
) GROUP BY 1, 2, 3
"""


def approx_route_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each route's median and 90th percentile fare without sorting its legs."""
    quantiles = percentile_approx("price", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        filter_valid_fares(load(spark, data_dir, "flight_legs"))
        .groupBy(ROUTE_COLUMNS)
        .agg(count("*").alias("legs"), quantiles.alias("quantiles"))
        .selectExpr(
            *ROUTE_COLUMNS,
            "legs",
            "quantiles[0] AS median_price",
            "quantiles[1] AS p90_price",
        )
    )


def one_stop_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's lowest direct fare with its cheapest one-stop connection."""
    routes = materialize(
        filter_valid_fares(load(spark, data_dir, "flight_legs"))
        .where("origin != dest")
        .groupBy(ROUTE_COLUMNS)
        .agg(to_decimal_amount(F.min("price")))
        .toDF("src", "dst", "cost")
    )
    connections = (
        two_hop_paths(routes)
        .groupBy("src", "dst")
        .agg(expr("min(struct(cost, via)) AS best"))
    )
    fare_comparison = routes.join(connections, ["src", "dst"], "left").selectExpr(
        "src AS origin",
        "dst AS dest",
        "cost AS direct_price",
        "best.via",
        "best.cost AS one_stop_price",
        "coalesce(best.cost < cost, false) AS stop_is_cheaper",
    )
    return cast_decimals_to_double(fare_comparison)


ONE_STOP_FARES_SQL = f"""
WITH routes AS (
    SELECT origin, dest, min(price)::DECIMAL(36, 2) AS price
    FROM ({VALID_FARES_SQL}) WHERE origin != dest GROUP BY ALL
), connections AS (
    SELECT a.origin, b.dest, a.dest AS via, a.price + b.price AS total
    FROM routes a JOIN routes b ON a.dest = b.origin
    QUALIFY row_number() OVER (PARTITION BY a.origin, b.dest ORDER BY total, via) = 1
)
SELECT origin, dest, price::DOUBLE AS direct_price, via, total::DOUBLE AS one_stop_price,
       coalesce(total < price, false) AS stop_is_cheaper
FROM routes LEFT JOIN connections USING (origin, dest)
"""
