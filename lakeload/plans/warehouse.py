"""Tables published for downstream teams: the denormalized sales fact table and Hive tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, substring_index

from lakeload.functions.numbers import cast_decimals_to_double
from lakeload.plans.orders import with_month
from lakeload.sources.catalog import scratch_database, scratch_table
from lakeload.sources.formats import Avro
from lakeload.sources.hive import SEPARATOR, HiveTable
from lakeload.sources.tables import LONG, REVIEWED_PRODUCTS, attach, load, build_schema
from lakeload.workspace import scratch_path

RETAIL_TABLES = (
    "order_items retail_orders retail_customers products categories departments".split()
)

SALES_COLUMNS = """
    order_item_id order_item_order_id order_item_product_id order_item_quantity order_item_subtotal
    order_date order_status order_customer_id customer_city customer_state
    product_name category_id category_name department_id department_name
""".split()


def build_sales_facts(spark: SparkSession, database: str) -> DataFrame:
    """Left join each order item to its order, customer, product, category and department.

    Orders and products are enriched first, so order items go through two joins rather than five.
    Adaptive query execution handles skew from the best seller and null keys in those joins.
    """
    order_items, orders, customers, products, categories, departments = (
        spark.table(f"{database}.{name}") for name in RETAIL_TABLES
    )
    category_departments = categories.join(
        departments, expr("category_department_id = department_id"), "left"
    )
    enriched_products = products.join(
        category_departments, expr("product_category_id = category_id"), "left"
    )
    enriched_orders = orders.join(
        customers, expr("order_customer_id = customer_id"), "left"
    )
    fully_matched_expr = (
        "customer_id IS NOT NULL AND department_id IS NOT NULL AS fully_matched"
    )
    return with_month(
        order_items.join(
            enriched_orders, expr("order_item_order_id = order_id"), "left"
        )
        .join(enriched_products, expr("order_item_product_id = product_id"), "left")
        .selectExpr(*SALES_COLUMNS, fully_matched_expr)
    )


def sales_fact_table(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Make the :func:`sales_facts` the whole content of a catalog table partitioned by month."""
    table = table or scratch_table(spark, "sales")
    facts = build_sales_facts(spark, attach(spark, data_dir, *RETAIL_TABLES))
    facts.hint("rebalance", "order_month").write.saveAsTable(
        table, "parquet", "overwrite", partitionBy="order_month"
    )
    return cast_decimals_to_double(spark.table(table))


SALES_FACT_TABLE_SQL = """
SELECT order_item_id, order_item_order_id, order_item_product_id, order_item_quantity,
       order_item_subtotal::DOUBLE AS order_item_subtotal, order_date, order_status,
       order_customer_id, customer_city, customer_state, product_name, category_id, category_name,
       department_id, department_name,
       list_count([order_id, customer_id, product_id, category_id, department_id]) = 5
           AS fully_matched,
       strftime(order_date, '%Y-%m') AS order_month
FROM order_items
LEFT JOIN retail_orders ON order_item_order_id = order_id
LEFT JOIN retail_customers ON order_customer_id = customer_id
LEFT JOIN products ON order_item_product_id = product_id
LEFT JOIN categories ON product_category_id = category_id
LEFT JOIN departments ON category_department_id = department_id
"""


def hive_readable_tables(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish reviewed products as a Hive text table and orders as Avro partitioned by month.

    Returns the raw file contents: each product's text ``line``, and each order's partition
    directory and stored date.
    """
    root = root or scratch_path(spark, "hive")
    database = database or scratch_database(spark, root)
    products = HiveTable(database, "products_hive", root)
    orders = HiveTable(database, "orders_avro", root)
    products.publish_text(load(spark, data_dir, "products_replica"))
    orders.publish_avro(
        with_month(load(spark, data_dir, "retail_orders")), "order_month"
    )

    product_lines = spark.read.text(products.path).select(
        lit(products.name).alias("table_name"),
        substring_index("value", SEPARATOR, 1).cast("long").alias("record_id"),
        col("value").alias("line"),
    )
    order_records = (
        Avro()
        .read(spark, orders.path, build_schema("order_id", order_date=LONG))
        .selectExpr(
            f"'{orders.name}' AS table_name",
            "order_id AS record_id",
            "split_part(_metadata.file_path, '/', -2) AS partition_folder",
            "order_date",
        )
    )
    return product_lines.unionByName(order_records, allowMissingColumns=True)


def _hive_escape_sql(name: str) -> str:
    escaped = rf"replace(replace({name}::VARCHAR, '\', '\\'), chr(1), '\' || chr(1))"
    return rf"coalesce(replace(replace({escaped}, chr(10), '\n'), chr(13), '\r'), '\N')"


HIVE_READABLE_TABLES_SQL = f"""
SELECT 'products_hive' AS table_name, product_id AS record_id,
       concat_ws(chr(1), {", ".join(map(_hive_escape_sql, REVIEWED_PRODUCTS.names))}) AS line,
       null::VARCHAR AS partition_folder, null::BIGINT AS order_date
FROM products_replica
UNION ALL
SELECT 'orders_avro', order_id, null,
       'order_month=' || coalesce(strftime(order_date, '%Y-%m'), '__HIVE_DEFAULT_PARTITION__'),
       epoch_ms(date_trunc('millisecond', order_date))
FROM retail_orders
"""
