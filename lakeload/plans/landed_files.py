"""Jobs and layouts for the raw text files delivered by the retail source systems."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, expr

from lakeload.sources.formats import Folder, JsonLines
from lakeload.sources.raw_text import LineLayout, read_raw_text
from lakeload.sources.tables import (
    CUSTOMERS,
    LONG,
    ORDERS,
    REVIEWED_PRODUCTS,
    TEXT,
    build_schema,
)

log = logging.getLogger(__name__)

CUSTOMER_EXTRACT_SCHEMA = build_schema(
    customer_id=TEXT, customer_name=TEXT, customer_city=TEXT
)

# The layout of the files in each landing folder.
LAYOUTS = {
    "orders": LineLayout(ORDERS, ",", ids=("order_id", "order_customer_id")),
    "customers": LineLayout(CUSTOMERS, ",", ids=("customer_id",)),
    "customer_extract": LineLayout(CUSTOMER_EXTRACT_SCHEMA, "\t"),
    "customer_new": LineLayout(CUSTOMERS, "^", ids=("customer_id",)),
    "products": LineLayout(
        REVIEWED_PRODUCTS, "|", "NOT-AVAILABLE", "-1", ids=("product_id",)
    ),
}

# For jobs that read only the leading fields, without converting null markers to nulls.
LENIENT_PARSE_OPTIONS = {"null_string": None, "null_other": None, "allow_surplus": True}


def list_pending_orders(
    spark: SparkSession,
    customers_path: str,
    orders_path: str,
    output_dir: str,
    text: str = "PENDING",
) -> tuple[DataFrame, int]:
    """Join raw customer and order files, and save the orders whose status contains ``text``.

    Only the ids must be parseable; lines without valid ids go to ``output_dir/quarantine``.
    Returns the saved rows and the row count.
    """
    customer_schema = build_schema("customer_id", customer_fname=TEXT)
    order_schema = build_schema(
        "order_id", order_date=TEXT, order_customer_id=LONG, order_status=TEXT
    )
    customer_layout = replace(
        LAYOUTS["customers"], schema=customer_schema, **LENIENT_PARSE_OPTIONS
    )
    order_layout = replace(
        LAYOUTS["orders"], schema=order_schema, **LENIENT_PARSE_OPTIONS
    )
    customers = read_raw_text(
        spark, customers_path, customer_layout, f"{output_dir}/quarantine/customers"
    )
    orders = read_raw_text(
        spark, orders_path, order_layout, f"{output_dir}/quarantine/orders"
    )

    observation = Observation()
    # Nothing relies on this join's partitioning, so AQE can split partitions skewed by a customer.
    pending = (
        orders.where(col("order_status").contains(text))
        .join(customers, expr("order_customer_id = customer_id"))
        .select("customer_id", "customer_fname", "order_id", "order_status")
        .observe(observation, count("*").alias("rows"))
    )
    output_folder = Folder(f"{output_dir}/pending_orders").write(pending)
    log.info("%d orders have a status containing %r", observation.get["rows"], text)
    return output_folder.read(spark), observation.get["rows"]


def extract_city_customers(
    spark: SparkSession, path: str, output_dir: str, city: str = "Brownsville"
) -> DataFrame:
    """Extract one city's customers from raw tab-separated files and save them as JSON Lines.

    Lines with fewer than three fields go to ``output_dir/quarantine``.
    """
    layout = replace(LAYOUTS["customer_extract"], **LENIENT_PARSE_OPTIONS)
    customers = read_raw_text(spark, path, layout, f"{output_dir}/quarantine")
    city_customers = customers.where(col("customer_city") == city)
    return (
        Folder(f"{output_dir}/customers", JsonLines()).write(city_customers).read(spark)
    )
