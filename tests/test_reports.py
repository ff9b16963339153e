"""Compare each report with its reference SQL on typical, edge-case, all-null and empty tables."""

from pathlib import Path

import pytest

from lakeload.plans import (
    airlines,
    customers,
    fares,
    products,
)
from lakeload.workspace import materialize
from tests.comparison import (
    assert_matches_sql,
    assert_no_cross_join_or_python,
    capture_plans,
)


def test_detects_cross_join_upstream_of_materialized_result(spark):
    with capture_plans() as plans:
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other"))).collect()
    with pytest.raises(AssertionError):
        assert_no_cross_join_or_python(plans)


@pytest.mark.parametrize(
    "report, sql, default, other",
    [
        (airlines.long_top_flights, airlines.LONG_TOP_FLIGHTS_SQL, 1500, 9000),
        (
            customers.name_counts_by_city,
            customers.NAME_COUNTS_BY_CITY_SQL,
            "Mary",
            "th",
        ),
        (
            customers.pending_value_by_state,
            customers.PENDING_VALUE_BY_STATE_SQL,
            "PENDING",
            "HELD",
        ),
        (
            customers.top_customers_by_products,
            customers.TOP_CUSTOMERS_BY_PRODUCTS_SQL,
            10,
            3,
        ),
        (fares.route_cheapest_fares, fares.ROUTE_CHEAPEST_FARES_SQL, 2, 5),
        (fares.route_fare_lists, fares.ROUTE_FARE_LISTS_SQL, 100, 7),
        (products.expensive_products, products.EXPENSIVE_PRODUCTS_SQL, 100, 500),
        (
            products.ranked_products_below_price,
            products.RANKED_PRODUCTS_BELOW_PRICE_SQL,
            100,
            20,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_limits_and_search_terms_are_configurable(
    spark, shop_dir, report, sql, default, other
):
    assert_matches_sql(
        report(spark, shop_dir, other), shop_dir, sql.replace(str(default), str(other))
    )


def test_price_ranks_are_sorted_by_department_then_rank_descending(spark, shop_dir):
    rows = products.product_rank_in_department(spark, shop_dir).collect()
    sort_keys = [(row.department_id, -row.product_price_rank) for row in rows]
    assert sort_keys == sorted(sort_keys)


def test_name_counts_are_written_sorted_by_name(spark, shop_dir, tmp_path):
    customers.name_counts_by_city(spark, shop_dir, target=f"{tmp_path}/out")
    text = "".join(
        path.read_text() for path in sorted(Path(tmp_path, "out").glob("part-*"))
    )
    names = [line.split("|")[1] for line in text.splitlines()]
    assert len(set(names)) > 1 and names == sorted(names)
