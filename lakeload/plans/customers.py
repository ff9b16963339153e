"""Reports on customers and their purchases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, expr

from lakeload.sources.catalog import run_sql, save_table, scratch_table
from lakeload.sources.delimited import Delimited
from lakeload.sources.formats import Folder
from lakeload.sources.tables import attach, load
from lakeload.workspace import compute_in_bounded_tasks, scratch_path


def join_items_to_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join order lines to their orders.

    Both sides come straight from a scan, so adaptive query execution (AQE) splits a skewed order's
    lines across tasks. Grouping the result by the join key disables that skew handling.
    """
    return items.join(orders, expr("order_item_order_id = order_id"))


def top_buyers_by_distinct_products(
    spark: SparkSession, database: str, k: int
) -> DataFrame:
    """Return the top ``k`` customers by distinct products bought, from a catalog database.

    Ties are broken by lowest customer id. Orders with a null customer are ranked as one group.
    """
    items, orders = (
        spark.table(f"{database}.{name}") for name in ("order_items", "retail_orders")
    )
    top_buyers = (
        join_items_to_orders(items, orders)
        .groupBy("order_customer_id")
        .agg(count_distinct("order_item_product_id").alias("pcount"))
        .orderBy(desc("pcount"), "order_customer_id")
        .limit(k)
    )
    return compute_in_bounded_tasks(top_buyers, items)


def top_customers_by_products(
    spark: SparkSession, data_dir: str, k: int = 10, table: str | None = None
) -> DataFrame:
    """Save the result of :func:`top_buyers_by_distinct_products` as a new catalog table."""
    database = attach(spark, data_dir, "order_items", "retail_orders")
    return save_table(
        top_buyers_by_distinct_products(spark, database, k),
        table or scratch_table(spark, "buyers"),
    )


TOP_CUSTOMERS_BY_PRODUCTS_SQL = """
SELECT order_customer_id, count(DISTINCT order_item_product_id) AS pcount
FROM order_items JOIN retail_orders ON order_item_order_id = order_id
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 10
"""


def name_counts_by_city(
    spark: SparkSession, data_dir: str, text: str = "Mary", target: str | None = None
) -> DataFrame:
    """Count customers per city and first name containing ``text``; save as pipe-separated text."""
    counts = (
        load(spark, data_dir, "retail_customers")
        .where(col("customer_fname").contains(text))
        .groupBy("customer_city", "customer_fname")
        .agg(count("*").alias("customer_count"))
        .orderBy("customer_fname", "customer_city")
    )
    folder = Folder(
        target or scratch_path(spark, "name_counts"), Delimited.lossless(separator="|")
    )
    return folder.write(counts).read(spark)


NAME_COUNTS_BY_CITY_SQL = """
SELECT customer_city, customer_fname, count(*) AS customer_count
FROM retail_customers GROUP BY 1, 2 HAVING customer_fname LIKE '%Mary%'
"""


def customer_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's orders, distinct products, spend, and first and last order dates.

    Orders and order lines are pre-aggregated per customer before the join to the customer table.
    """
    orders = load(spark, data_dir, "retail_orders").withColumnRenamed(
        "order_customer_id", "customer_id"
    )
    order_stats = orders.groupBy("customer_id").agg(
        count("*").alias("order_count"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    items = load(spark, data_dir, "order_items")
    purchase_stats = (
        join_items_to_orders(items, orders)
        .groupBy("customer_id")
        .agg(
            count_distinct("order_item_product_id").alias("product_count"),
            F.sum("order_item_subtotal").alias("total_amount"),
        )
    )
    return (
        load(spark, data_dir, "retail_customers")
        .join(order_stats, "customer_id", "left")
        .join(compute_in_bounded_tasks(purchase_stats, items), "customer_id", "left")
        .selectExpr(
            "customer_id",
            "zeroifnull(order_count) AS order_count",
            "zeroifnull(product_count) AS product_count",
            "double(zeroifnull(total_amount)) AS total_amount",
            "first_order",
            "last_order",
        )
    )


CUSTOMER_PURCHASE_SUMMARY_SQL = """
SELECT customer_id, count(DISTINCT order_id) AS order_count,
       count(DISTINCT order_item_product_id) AS product_count,
       coalesce(sum(order_item_subtotal), 0)::DOUBLE AS total_amount,
       min(order_date) AS first_order, max(order_date) AS last_order
FROM retail_customers
LEFT JOIN retail_orders ON order_customer_id = customer_id
LEFT JOIN order_items ON order_item_order_id = order_id
GROUP BY 1
"""


def pending_value_by_state(
    spark: SparkSession, data_dir: str, text: str = "PENDING"
) -> DataFrame:
    """Return customer count, order count and value per state for statuses containing ``text``.

    Implemented in SQL over named datasets. Each level is pre-aggregated before it is joined to the
    next, so every join is one-to-one and can't be skewed by a large order or high-volume customer.
    """
    query = """
        WITH per_order AS (
            SELECT order_item_order_id AS order_id, sum(order_item_subtotal) AS amount
            FROM order_items GROUP BY 1
        ), per_customer AS (
            SELECT order_customer_id AS customer_id, count(*) AS orders, sum(amount) AS amount
            FROM retail_orders JOIN per_order USING (order_id)
            WHERE contains(order_status, :text) GROUP BY 1
        )
        SELECT customer_state, count(*) AS customer_count, sum(orders) AS order_count,
               double(sum(amount)) AS total_amount
        FROM retail_customers JOIN per_customer USING (customer_id) GROUP BY 1
    """
    table_names = ("retail_customers", "retail_orders", "order_items")
    datasets = {name: load(spark, data_dir, name) for name in table_names}
    return run_sql(spark, query, datasets, {"text": text})


PENDING_VALUE_BY_STATE_SQL = """
SELECT customer_state, count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT order_id) AS order_count, sum(order_item_subtotal)::DOUBLE AS total_amount
FROM retail_orders
JOIN retail_customers ON order_customer_id = customer_id
JOIN order_items ON order_item_order_id = order_id
WHERE order_status LIKE '%PENDING%' GROUP BY 1
"""
