"""Product catalog and product sales reports."""

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit

from lakeload.functions.numbers import cast_decimals_to_double
from lakeload.functions.ordering import asc, desc
from lakeload.ingest.convert import fan_out
from lakeload.ingest.imports import import_table
from lakeload.operators.cooccurrence import top_partners
from lakeload.operators.ranking import rank_within, top_per_group
from lakeload.sources.catalog import save_table, scratch_table
from lakeload.sources.database import Database
from lakeload.sources.delimited import Delimited
from lakeload.sources.extract import SplitConfig
from lakeload.sources.formats import Avro, Folder
from lakeload.sources.tables import attach, load
from lakeload.workspace import materialize, scratch_path

HIERARCHY_TABLES = ("products", "categories", "departments")

# Field separators used by downstream consumers of the text extracts.
SEPARATORS = {"comma": ",", "tab": "\t", "pipe": "|", "asterisk": "*", "caret": "^"}


def price_stats(products: DataFrame, price_threshold: Decimal | int = 100) -> DataFrame:
    """Compute per-category price statistics for products priced below ``price_threshold``.

    Results are sorted by category ID, descending. ``product_id`` is the primary key, so the row
    count equals the distinct product count.
    """
    return (
        products.where(col("product_price") < price_threshold)
        .groupBy("product_category_id")
        .agg(
            expr("max(product_price) AS highest_value"),
            expr("count(*) AS total_products"),
            expr("double(sum(product_price)) / count(*) AS average_price"),
            expr("min(product_price) AS min_value"),
        )
        .orderBy(F.desc("product_category_id"))
    )


def publish_price_stats(
    database: Database,
    root: str,
    price_threshold: Decimal | int = 100,
    split_config: SplitConfig = SplitConfig(),
) -> DataFrame:
    """Import the products as pipe-delimited text and write their :func:`price_stats` as Avro."""
    spark = database.spark
    text_folder = Folder(f"{root}/products", Delimited(separator="|"))
    import_result = import_table(database, "products", text_folder, split=split_config)
    stats = price_stats(import_result.folder.read(spark), price_threshold)
    return cast_decimals_to_double(
        Folder(f"{root}/price_stats", Avro()).write(stats).read(spark)
    )


def price_ranks(
    spark: SparkSession, database: str, price_threshold: Decimal | int | None = None
) -> DataFrame:
    """Rank products by price within each department, using the catalog tables in ``database``.

    The lowest price has rank 1, nulls sort first, and ties leave gaps. Products priced at or above
    ``price_threshold`` can't affect the rank of cheaper ones, so they are filtered out first.
    """
    products, categories, departments = (
        spark.table(f"{database}.{name}") for name in HIERARCHY_TABLES
    )
    category_departments = categories.join(
        departments, expr("category_department_id = department_id"), "left_semi"
    ).selectExpr(
        "category_id AS product_category_id", "category_department_id AS department_id"
    )
    if price_threshold is not None:
        products = products.where(
            isnull("product_price") | (col("product_price") < price_threshold)
        )
    department_products = products.join(category_departments, "product_category_id")
    return rank_within(
        materialize(
            department_products.select(
                "product_id", "product_name", "product_price", "department_id"
            )
        ),
        ["department_id"],
        [asc("product_price")],
        [asc("product_id")],
        rank="product_price_rank",
    )


def product_rank_in_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return :func:`price_ranks` for all products, sorted by department and descending price."""
    ranks = price_ranks(spark, attach(spark, data_dir, *HIERARCHY_TABLES))
    sort_columns = ["department_id", F.desc("product_price_rank"), "product_id"]
    return cast_decimals_to_double(ranks).orderBy(sort_columns)


PRODUCT_RANK_IN_DEPARTMENT_SQL = """
SELECT product_id, product_name, product_price::DOUBLE AS product_price, department_id,
       rank() OVER (PARTITION BY department_id ORDER BY product_price NULLS FIRST)
           AS product_price_rank
FROM products
JOIN categories ON product_category_id = category_id
JOIN departments ON category_department_id = department_id
"""


def ranked_products_below_price(
    spark: SparkSession,
    data_dir: str,
    price_threshold: Decimal | int = 100,
    table: str | None = None,
) -> DataFrame:
    """Save the products priced below ``price_threshold`` to a new catalog table.

    Each price rank is relative to all products in the department.
    """
    database = attach(spark, data_dir, *HIERARCHY_TABLES)
    cheap_products = price_ranks(spark, database, price_threshold).where(
        col("product_price") < price_threshold
    )
    return cast_decimals_to_double(
        save_table(cheap_products, table or scratch_table(spark, "cheap_products"))
    )


RANKED_PRODUCTS_BELOW_PRICE_SQL = f"""
SELECT * FROM ({PRODUCT_RANK_IN_DEPARTMENT_SQL}) WHERE product_price < 100
"""


def expensive_products(
    spark: SparkSession,
    data_dir: str,
    price_threshold: Decimal | int = 100,
    target: str | None = None,
) -> DataFrame:
    """Save the reviewed products priced strictly above ``price_threshold`` as Parquet."""
    products = spark.table(
        f"{attach(spark, data_dir, 'products_replica')}.products_replica"
    )
    folder = Folder(target or scratch_path(spark, "expensive_products"))
    written_folder = folder.write(
        products.where(col("product_price") > price_threshold)
    )
    return cast_decimals_to_double(written_folder.read(spark))


EXPENSIVE_PRODUCTS_SQL = """
SELECT * REPLACE (product_price::DOUBLE AS product_price)
FROM products_replica WHERE product_price > 100
"""


def products_text_round_trip(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the products as lossless delimited text, once per separator, and read them back."""
    root = target or scratch_path(spark, "product_text")
    folders = [
        Folder(f"{root}/{name}", Delimited.lossless(separator=separator))
        for name, separator in SEPARATORS.items()
    ]
    round_trip_dfs = [
        folder.read(spark).select(lit(name).alias("separator"), "*")
        for name, folder in zip(
            SEPARATORS, fan_out(load(spark, data_dir, "products"), folders)
        )
    ]
    return cast_decimals_to_double(reduce(DataFrame.union, round_trip_dfs))


PRODUCTS_TEXT_ROUND_TRIP_SQL = f"""
SELECT unnest({list(SEPARATORS)}) AS separator, * REPLACE (product_price::DOUBLE AS product_price)
FROM products
"""


def top_products_per_category(
    spark: SparkSession, data_dir: str, k: int = 3
) -> DataFrame:
    """Return the top ``k`` products by revenue in each category, including ties.

    Order items are aggregated per product before the join, so best sellers can't skew it.
    """
    sales = (
        load(spark, data_dir, "order_items")
        .where("order_item_subtotal IS NOT NULL")
        .groupBy(col("order_item_product_id").alias("product_id"))
        .agg(
            F.sum("order_item_subtotal").alias("revenue"),
            count("*").alias("line_count"),
        )
    )
    product_sales = (
        load(spark, data_dir, "products")
        .where("product_category_id IS NOT NULL")
        .join(sales, "product_id")
        .select(
            "product_category_id", "product_id", "product_name", "revenue", "line_count"
        )
    )
    top_products = top_per_group(
        product_sales, ["product_category_id"], [desc("revenue")], k, ties=True
    )
    return cast_decimals_to_double(
        top_products.selectExpr(*product_sales.columns, "bigint(rank) AS revenue_rank")
    )


TOP_PRODUCTS_PER_CATEGORY_SQL = """
SELECT product_category_id, product_id, product_name, sum(order_item_subtotal)::DOUBLE AS revenue,
       count(*) AS line_count,
       rank() OVER (PARTITION BY product_category_id ORDER BY sum(order_item_subtotal) DESC)
           AS revenue_rank
FROM order_items JOIN products ON order_item_product_id = product_id
WHERE order_item_subtotal IS NOT NULL AND product_category_id IS NOT NULL
GROUP BY 1, 2, 3 QUALIFY revenue_rank <= 3
"""


def products_bought_together(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """For each product, return the ``k`` products that most often appear in the same order."""
    basket_items = load(spark, data_dir, "order_items").selectExpr(
        "order_item_order_id AS basket", "order_item_product_id AS item"
    )
    return top_partners(basket_items, k).selectExpr(
        "item AS product_id",
        "place AS pair_rank",
        "partner AS other_product_id",
        "shared AS shared_orders",
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (
    SELECT DISTINCT order_item_order_id AS order_id, order_item_product_id AS product_id
    FROM order_items
)
SELECT a.product_id,
       row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id)::INTEGER
           AS pair_rank,
       b.product_id AS other_product_id, count(*) AS shared_orders
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id != b.product_id
GROUP BY a.product_id, b.product_id QUALIFY pair_rank <= 5
"""
