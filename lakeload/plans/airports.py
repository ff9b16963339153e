"""Reports on airport connectivity in the flight schedule. Airport codes are matched exactly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, expr, try_divide, when

from lakeload.functions.numbers import to_decimal_amount, is_finite
from lakeload.functions.ordering import desc
from lakeload.operators.graph import connected_components, shortest_paths
from lakeload.operators.joins import skew_join
from lakeload.operators.ranking import top_per_group
from lakeload.sources.tables import load
from lakeload.workspace import materialize

ENDPOINTS_NOT_NULL = "origin IS NOT NULL AND dest IS NOT NULL"


def origin_destination_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each origin's destination count and its total distance divided by that count."""
    legs = load(spark, data_dir, "flight_legs")
    destination_count = count_distinct("dest")
    return legs.groupBy("origin").agg(
        destination_count.alias("destinations"),
        try_divide(F.sum("distance"), destination_count).alias(
            "distance_per_destination"
        ),
    )


ORIGIN_DESTINATION_STATS_SQL = """
SELECT origin, count(DISTINCT dest) AS destinations,
       sum(distance) / nullif(count(DISTINCT dest), 0) AS distance_per_destination
FROM flight_legs GROUP BY 1
"""


def best_connected_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origins with the most destinations, with their leg count and mean leg distance."""
    origin_stats = (
        load(spark, data_dir, "flight_legs")
        .where(ENDPOINTS_NOT_NULL)
        .groupBy("origin")
        .agg(
            count_distinct("dest").alias("destinations"),
            count("*").alias("legs"),
            avg("distance").alias("average_distance"),
        )
    )
    return top_per_group(origin_stats, [], [desc("destinations")], 1, ties=True).drop(
        "rank"
    )


BEST_CONNECTED_AIRPORTS_SQL = f"""
SELECT origin, count(DISTINCT dest) AS destinations, count(*) AS legs,
       avg(distance) AS average_distance
FROM flight_legs WHERE {ENDPOINTS_NOT_NULL} GROUP BY 1 QUALIFY destinations = max(destinations) OVER ()
"""


def airport_link_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each airport's destinations, origins, and neighbours in either direction.

    Links are deduplicated first, so the collected lists are never larger than the result needs.
    """
    links = (
        load(spark, data_dir, "flight_legs")
        .where(ENDPOINTS_NOT_NULL)
        .selectExpr(
            "stack(2, origin, dest, true, dest, origin, false) AS (airport, other, leaves)"
        )
        .groupBy("airport", "other")
        .agg(expr("any(leaves) AS outbound"), expr("any(NOT leaves) AS inbound"))
    )
    sorted_links = expr(
        "sort_array(collect_list(struct(other, outbound, inbound))) AS links"
    )
    return (
        links.groupBy("airport")
        .agg(sorted_links)
        .selectExpr(
            "airport",
            "array_join(filter(links, link -> link.outbound).other, ',') AS destinations",
            "array_join(filter(links, link -> link.inbound).other, ',') AS origins",
            "array_join(links.other, ',') AS neighbours",
            "bigint(size(links)) AS neighbour_count",
        )
    )


AIRPORT_LINK_SETS_SQL = f"""
WITH links AS (
    SELECT origin AS airport, dest AS other, true AS leaves FROM flight_legs WHERE {ENDPOINTS_NOT_NULL}
    UNION SELECT dest, origin, false FROM flight_legs WHERE {ENDPOINTS_NOT_NULL}
)
SELECT airport,
       coalesce(string_agg(other, ',' ORDER BY other) FILTER (leaves), '') AS destinations,
       coalesce(string_agg(other, ',' ORDER BY other) FILTER (NOT leaves), '') AS origins,
       string_agg(DISTINCT other, ',' ORDER BY other) AS neighbours,
       count(DISTINCT other) AS neighbour_count
FROM links GROUP BY 1
"""


def _find_hub(routes: DataFrame) -> DataFrame:
    """Return the ``src`` with the most routes (at most one row), breaking ties by lowest code."""
    return (
        routes.groupBy("src")
        .count()
        .orderBy(F.desc("count"), "src")
        .limit(1)
        .select("src")
    )


def _distinct_airports(routes: DataFrame) -> DataFrame:
    endpoints = routes.selectExpr("explode(array(src, dst)) AS node")
    return endpoints.where("node IS NOT NULL").distinct()


def airport_hops_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's minimum hops from the best-connected airport; null if unreachable."""
    legs = load(spark, data_dir, "flight_legs").where(ENDPOINTS_NOT_NULL)
    routes = materialize(
        legs.selectExpr("origin AS src", "dest AS dst", "1 AS cost").distinct()
    )
    hub = _find_hub(routes)
    return (
        _distinct_airports(routes)
        .join(shortest_paths(routes, hub), "node", "left")
        .select("node", hub.scalar(), "steps")
        .toDF("airport", "hub", "hops")
    )


def cheapest_fares_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest total fare from the best-connected airport to each reachable airport.

    ``legs`` is the fewest legs among the trips at that fare. Legs under a cent count as unpriced.
    """
    legs = load(spark, data_dir, "flight_legs").where(ENDPOINTS_NOT_NULL)
    valid_price = when(is_finite(legs.price) & (legs.price >= 0.01), legs.price)
    min_fares = legs.groupBy("origin", "dest").agg(
        to_decimal_amount(F.min(valid_price))
    )
    routes = materialize(min_fares.toDF("src", "dst", "cost"))
    return shortest_paths(
        routes.where("cost IS NOT NULL"), _find_hub(routes)
    ).selectExpr(
        "node AS airport",
        "source AS hub",
        "double(cost) AS total_price",
        "steps AS legs",
    )


def route_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route graph's connected components, each labelled by its lowest airport code."""
    legs = load(spark, data_dir, "flight_legs")
    routes = materialize(legs.selectExpr("origin AS src", "dest AS dst").distinct())
    members = connected_components(_distinct_airports(routes), routes.dropna()).toDF(
        "airport", "network"
    )
    sizes = members.groupBy("network").agg(count("*").alias("network_size"))
    return skew_join(members, sizes, ["network"]).select(
        "airport", "network", "network_size"
    )
