"""Schemas and loaders for the retail tables and the flight schedule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from lakeload.sources.catalog import create_table, scratch_database

LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
DAY = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(18, 2)


def build_schema(key: str | None = None, /, **columns: DataType) -> StructType:
    """Build a schema of nullable ``columns``, preceded by a non-null bigint ``key`` if given."""
    key_fields = [StructField(key, LONG, nullable=False)] if key else []
    return StructType(
        key_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return ``schema`` with nullable ``columns`` appended."""
    return StructType([*schema, *build_schema(**columns)])


DEPARTMENTS = build_schema("department_id", department_name=TEXT)
CATEGORIES = build_schema(
    "category_id", category_department_id=LONG, category_name=TEXT
)
PRODUCTS = build_schema(
    "product_id",
    product_category_id=LONG,
    product_name=TEXT,
    product_description=TEXT,
    product_price=MONEY,
    product_image=TEXT,
)
REVIEWED_PRODUCTS = extend_schema(PRODUCTS, product_grade=INT, product_sentiment=TEXT)
CUSTOMERS = build_schema(
    "customer_id",
    customer_fname=TEXT,
    customer_lname=TEXT,
    customer_street=TEXT,
    customer_city=TEXT,
    customer_state=TEXT,
    customer_zipcode=TEXT,
)
ORDERS = build_schema(
    "order_id", order_date=TIMESTAMP_NTZ, order_customer_id=LONG, order_status=TEXT
)
ORDER_ITEMS = build_schema(
    "order_item_id",
    order_item_order_id=LONG,
    order_item_product_id=LONG,
    order_item_quantity=INT,
    order_item_subtotal=MONEY,
    order_item_product_price=MONEY,
)
ORDER_CHANGES = extend_schema(ORDERS, modified_at=TIMESTAMP_NTZ, batch_no=INT)
LANDED_LINES = build_schema(file_name=TEXT, line_no=LONG, folder=TEXT, line=TEXT)
FLIGHT_LEGS = build_schema(
    flight_number=TEXT, origin=TEXT, dest=TEXT, distance=INT, price=DOUBLE
)

SCHEMAS = {
    "departments": DEPARTMENTS,
    "categories": CATEGORIES,
    "products": PRODUCTS,
    "products_replica": REVIEWED_PRODUCTS,
    "products_external": REVIEWED_PRODUCTS,
    "retail_customers": CUSTOMERS,
    "retail_orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "order_changes": ORDER_CHANGES,
    "landed_lines": LANDED_LINES,
    "flight_legs": FLIGHT_LEGS,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a job to infer it from the file footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def attach(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Register external tables in a database dedicated to ``data_dir`` and return its name."""
    database = scratch_database(spark, data_dir)
    for name in names:
        location = table_path(data_dir, name)
        create_table(
            spark, f"{database}.{name}", SCHEMAS[name], location=location, exist_ok=True
        )
        spark.catalog.refreshTable(f"{database}.{name}")
    return database
