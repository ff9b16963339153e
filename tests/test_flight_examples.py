"""Test the flight reports against hand-calculated results for a small schedule."""

import pytest

from lakeload.plans import airlines, airports, fares
from lakeload.sources.catalog import scratch_table
from tests.comparison import assert_rows_equal, collect_rows
from tests.sample_tables import write_tables

# An example schedule: flight number, origin, destination, distance and price of each leg.
SCHEDULE = """
6E101 BLR AMD 1600 3486.50
6E101 AMD DEL  900 2280.33
6E101 DEL IXJ  500 5600.10
6E508 AMD BLR 1600 3777.77
6E508 BOM DEL 1600 3774.77
9W098 AMD PNQ  800 3291.11
9W098 PNQ BLR  800 1997.00
9W099 AMD PNQ  800 2122.68
9W278 AMD PNQ  800 1500.34
9W662 DEL BOM 1200 3489.23
9W662 BOM PNQ  200 1765.10
9W662 DEL PNQ 1400 4876.12
9W669 DEL MAA 2500 5298.11
AI003 BOM CCU 1500 4532.77
GA567 BOM MAA 2000 3673.22
GA876 DEL CCU 2000 4322.54
SG123 BOM DEL 1200 3398.00
SG234 BLR BOM  100 2300.00
"""


@pytest.fixture(scope="module")
def schedule_dir(tmp_path_factory):
    records = [line.split() for line in SCHEDULE.strip().splitlines()]
    legs = [
        (*codes, int(distance), float(price)) for *codes, distance, price in records
    ]
    return write_tables(tmp_path_factory.mktemp("schedule"), flight_legs=legs)


def test_distance_per_airline(spark, schedule_dir):
    assert_rows_equal(
        airlines.airline_distance_stats(spark, schedule_dir),
        [
            ("6E", 6200, 1240.0),
            ("9W", 8500, 1062.5),
            ("AI", 1500, 1500.0),
            ("GA", 4000, 2000.0),
            ("SG", 1300, 650.0),
        ],
    )


def test_distance_per_destination(spark, schedule_dir):
    assert_rows_equal(
        airports.origin_destination_stats(spark, schedule_dir),
        [
            ("AMD", 3, 4900 / 3),
            ("BLR", 2, 850.0),
            ("BOM", 4, 1625.0),
            ("DEL", 5, 1520.0),
            ("PNQ", 1, 800.0),
        ],
    )
    assert_rows_equal(
        airports.best_connected_airports(spark, schedule_dir), [("DEL", 5, 5, 1520.0)]
    )


def test_longest_flights_include_ties_and_sort_by_price_descending(spark, schedule_dir):
    expected = [
        ("9W", "9W662", 2800, 10130.45, 1),
        ("6E", "6E508", 3200, 7552.54, 1),
        ("AI", "AI003", 1500, 4532.77, 1),
        ("GA", "GA876", 2000, 4322.54, 1),
        ("GA", "GA567", 2000, 3673.22, 1),
        ("SG", "SG123", 1200, 3398.00, 1),
    ]
    assert (
        collect_rows(airlines.longest_flight_per_airline(spark, schedule_dir))
        == expected
    )
    assert (
        collect_rows(airlines.long_top_flights(spark, schedule_dir))
        == expected[:2] + expected[3:5]
    )


def test_most_expensive_flight_per_airline(spark, schedule_dir):
    actual = airlines.most_expensive_flight_per_airline(spark, schedule_dir).collect()
    assert [row.flight_number for row in actual] == [
        "6E101",
        "9W662",
        "AI003",
        "GA876",
        "SG123",
    ]
    assert actual[0].price == 11366.93


def test_fares_are_ranked_per_route(spark, schedule_dir):
    table = scratch_table(spark, "ranking")
    fares.route_ranking_table(spark, schedule_dir, table)
    assert spark.table(table).count() == 18
    assert_rows_equal(
        spark.table(table).where("flight_rank > 1"),
        [
            ("AMD", "PNQ", "9W099", 2122.68, 2),
            ("AMD", "PNQ", "9W098", 3291.11, 3),
            ("BOM", "DEL", "6E508", 3774.77, 2),
        ],
    )
    assert fares.route_cheapest_fares(spark, schedule_dir).count() == 17


def test_fare_model_has_zero_error_on_linear_data(spark, tmp_path):
    legs = [
        ("XX1", "A", "B", distance, 10_000.5 + 3.25 * distance)
        for distance in range(0, 9000, 7)
    ]
    legs += [("YY1", "A", "B", 100, float(price)) for price in range(20)]
    models = airlines.fare_distance_model(
        spark, write_tables(tmp_path, flight_legs=legs)
    )
    assert_rows_equal(models, [("XX", 1286, 10_000.5, 3.25, 0.0)])
