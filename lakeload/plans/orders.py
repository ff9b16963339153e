"""Daily order reports and publishing of orders to month-partitioned tables."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count

from lakeload.functions.dates import utc_date_column, utc_month_column
from lakeload.sources.catalog import create_avro_table, overwrite_partitions
from lakeload.sources.formats import Avro, TableFormat
from lakeload.sources.tables import load


def with_month(orders: DataFrame) -> DataFrame:
    """Add ``order_month`` (``yyyy-MM``), the partition column of the order tables."""
    return orders.withColumn("order_month", utc_month_column(orders, "order_date"))


def orders_on_top_day(orders: DataFrame, by: Literal["date", "count"]) -> DataFrame:
    """Return all orders from the latest or busiest day, with its order count as ``day_orders``.

    Ties are broken by latest date. ``order_date`` may be a timestamp or epoch milliseconds.
    """
    dated_orders = orders.where("order_date IS NOT NULL").withColumn(
        "day", utc_date_column(orders, "order_date")
    )
    sort_columns = {"date": ["day"], "count": ["day_orders", "day"]}[by]
    daily_counts = dated_orders.groupBy("day").agg(count("*").alias("day_orders"))
    top_day = daily_counts.orderBy(sort_columns, ascending=False).limit(1)
    return dated_orders.join(broadcast(top_day), "day").drop("day")


def busiest_day_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders from the day with the most orders."""
    return orders_on_top_day(load(spark, data_dir, "retail_orders"), "count")


BUSIEST_DAY_ORDERS_SQL = """
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY order_date::DATE) AS day_orders
    FROM retail_orders WHERE order_date IS NOT NULL
)
SELECT * FROM counted QUALIFY rank() OVER (ORDER BY day_orders DESC, order_date::DATE DESC) = 1
"""


def latest_landed_orders(
    spark: SparkSession, path: str, table: str, schema_file: str
) -> DataFrame:
    """Register landed Avro orders as an external table and return the latest day's orders."""
    create_avro_table(spark, table, path, schema_file)
    return orders_on_top_day(spark.table(table), "date").drop("day_orders")


def publish_by_month(
    orders: DataFrame, table: str, table_format: TableFormat = Avro()
) -> DataFrame:
    """Load ``orders`` into a catalog table partitioned by month, and return a scan of it.

    Each month in the data replaces that month of the table, so a repeated load adds no rows.
    """
    overwrite_partitions(with_month(orders), table, "order_month", table_format)
    return orders.sparkSession.table(table)
