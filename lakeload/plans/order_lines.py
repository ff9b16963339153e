"""Reports on order lines, the largest table, which is heavily skewed toward one product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lakeload.functions.numbers import cast_decimals_to_double
from lakeload.functions.ordering import asc, desc
from lakeload.operators.ranking import concat_per_group, rank_within
from lakeload.operators.total_order import read_with_position, write_sorted
from lakeload.sources.tables import load
from lakeload.workspace import scratch_path


def product_line_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's rank, dense rank and row number per product, by descending subtotal."""
    lines = load(spark, data_dir, "order_items")
    ranked = rank_within(
        lines.select("order_item_id", "order_item_product_id", "order_item_subtotal"),
        ["order_item_product_id"],
        [desc("order_item_subtotal")],
        [asc("order_item_id")],
        rank="line_rank",
        dense_rank="line_dense_rank",
        position="line_position",
    )
    return cast_decimals_to_double(ranked)


PRODUCT_LINE_RANKS_SQL = """
SELECT order_item_id, order_item_product_id, order_item_subtotal::DOUBLE AS order_item_subtotal,
       rank() OVER by_amount AS line_rank, dense_rank() OVER by_amount AS line_dense_rank,
       row_number() OVER (
           PARTITION BY order_item_product_id
           ORDER BY order_item_subtotal DESC NULLS LAST, order_item_id
       ) AS line_position
FROM order_items
WINDOW by_amount AS (
    PARTITION BY order_item_product_id ORDER BY order_item_subtotal DESC NULLS LAST
)
"""


def order_basket_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each order's lines into a string of ``product:price`` entries, cheapest first."""
    lines = load(spark, data_dir, "order_items").selectExpr(
        "order_item_order_id AS order_id",
        "order_item_id",
        "order_item_product_id AS product",
        "order_item_product_price AS price",
    )
    baskets = concat_per_group(
        lines.where("order_id IS NOT NULL"),
        ["order_id"],
        [asc("price", nulls_last=True), asc("order_item_id")],
        expr("ifnull(string(product), 'null') || ':' || ifnull(string(price), 'null')"),
    )
    return baskets.toDF("order_id", "line_count", "basket")


ORDER_BASKET_LISTS_SQL = """
SELECT order_item_order_id AS order_id, count(*) AS line_count,
       string_agg(
           coalesce(order_item_product_id::VARCHAR, 'null') || ':'
               || coalesce(order_item_product_price::VARCHAR, 'null'),
           ',' ORDER BY order_item_product_price NULLS LAST, order_item_id
       ) AS basket
FROM order_items WHERE order_item_order_id IS NOT NULL GROUP BY 1
"""


def order_items_sorted_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export lines sorted by product, then descending subtotal; return them with their position."""
    folder = write_sorted(
        load(spark, data_dir, "order_items"),
        [
            asc("order_item_product_id"),
            desc("order_item_subtotal"),
            asc("order_item_id"),
        ],
        target or scratch_path(spark, "sorted_order_items"),
    )
    return cast_decimals_to_double(read_with_position(spark, folder))


ORDER_ITEMS_SORTED_EXPORT_SQL = """
SELECT * REPLACE (
           order_item_subtotal::DOUBLE AS order_item_subtotal,
           order_item_product_price::DOUBLE AS order_item_product_price
       ),
       row_number() OVER (
           ORDER BY order_item_product_id NULLS FIRST, order_item_subtotal DESC NULLS LAST,
                    order_item_id
       ) AS position
FROM order_items
"""


def order_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines where subtotal != quantity * price, with the difference and unit price charged."""
    mismatches = (
        load(spark, data_dir, "order_items")
        .selectExpr(
            "order_item_id",
            "order_item_quantity AS quantity",
            "order_item_subtotal AS subtotal",
            "order_item_quantity * order_item_product_price AS expected_amount",
        )
        .where("subtotal != expected_amount")
        .selectExpr(
            "order_item_id",
            "expected_amount",
            "subtotal - expected_amount AS difference",
            "greatest(difference, 0) AS overcharge",
            "greatest(-difference, 0) AS undercharge",
            "round(try_divide(subtotal, quantity), 2) AS charged_unit_price",
        )
    )
    return cast_decimals_to_double(mismatches)


ORDER_LINE_AUDIT_SQL = """
WITH lines AS (
    SELECT order_item_id, order_item_quantity::HUGEINT AS quantity,
           (order_item_subtotal::DECIMAL(38, 2) * 100)::HUGEINT AS charged,
           (order_item_product_price::DECIMAL(38, 2) * 100)::HUGEINT * quantity AS expected
    FROM order_items
)
SELECT order_item_id, expected / 100 AS expected_amount, (charged - expected) / 100 AS difference,
       greatest(difference, 0) AS overcharge, greatest(-difference, 0) AS undercharge,
       sign(charged * quantity)
           * ((abs(charged) * 2 + abs(quantity)) // (abs(nullif(quantity, 0)) * 2)) / 100
           AS charged_unit_price
FROM lines WHERE charged != expected
"""
