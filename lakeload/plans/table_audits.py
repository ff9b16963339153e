"""Audits for planning a load: referential integrity, replica drift and split column skew."""

from pyspark.sql import DataFrame, SparkSession

from lakeload.operators.profiling import (
    ForeignKey,
    audit_foreign_keys,
    diff_by_key,
    profile_even_ranges,
)
from lakeload.operators.sketches import heavy_hitters, quantile_cuts
from lakeload.sources.tables import load

FOREIGN_KEYS = [
    ForeignKey("order_items", "order_item_order_id", "retail_orders", "order_id"),
    ForeignKey("order_items", "order_item_product_id", "products", "product_id"),
    ForeignKey("retail_orders", "order_customer_id", "retail_customers", "customer_id"),
    ForeignKey("products", "product_category_id", "categories", "category_id"),
    ForeignKey("categories", "category_department_id", "departments", "department_id"),
]

# Candidate split columns for a parallel import of order_items.
SPLIT_CANDIDATES = ["order_item_id", "order_item_order_id", "order_item_product_id"]


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each foreign key, count the rows that an inner join would silently drop."""
    table_names = {
        name for key in FOREIGN_KEYS for name in (key.child_table, key.parent_table)
    }
    return audit_foreign_keys(
        {name: load(spark, data_dir, name) for name in table_names}, FOREIGN_KEYS
    )


FOREIGN_KEY_AUDIT_SQL = "UNION ALL".join(f"""
    SELECT '{child}' AS child_table, '{child_key}' AS child_column, count(*) AS child_rows,
           count(*) - count({child_key}) AS null_rows,
           count({child_key}) FILTER ({parent_key} IS NULL) AS orphan_rows,
           count(DISTINCT {child_key}) FILTER ({parent_key} IS NULL) AS orphan_keys,
           (SELECT count(*) FROM {parent} ANTI JOIN {child} ON {child_key} = {parent_key}) AS unused_parents
    FROM {child} LEFT JOIN {parent} ON {child_key} = {parent_key}
    """ for child, child_key, parent, parent_key in FOREIGN_KEYS)


def replica_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the products and columns that differ between the warehouse and the export target."""
    product_tables = [
        load(spark, data_dir, name)
        for name in ("products_replica", "products_external")
    ]
    return (
        diff_by_key(*product_tables, ["product_id"])
        .replace(
            {"only_left": "only_replica", "only_right": "only_external"}, subset="drift"
        )
        .selectExpr(
            "product_id", "drift", "array_join(changed_columns, ',') AS changed_columns"
        )
    )


REPLICA_DRIFT_REPORT_SQL = """
SELECT product_id, drift, if(drift = 'changed', differing, null) AS changed_columns
FROM (
    SELECT product_id,
           CASE WHEN e.product_id IS NULL THEN 'only_replica'
                WHEN r.product_id IS NULL THEN 'only_external' ELSE 'changed' END AS drift,
           concat_ws(
               ',',
               if(r.product_category_id IS DISTINCT FROM e.product_category_id,
                  'product_category_id', null),
               if(r.product_name IS DISTINCT FROM e.product_name, 'product_name', null),
               if(r.product_description IS DISTINCT FROM e.product_description,
                  'product_description', null),
               if(r.product_price IS DISTINCT FROM e.product_price, 'product_price', null),
               if(r.product_image IS DISTINCT FROM e.product_image, 'product_image', null),
               if(r.product_grade IS DISTINCT FROM e.product_grade, 'product_grade', null),
               if(r.product_sentiment IS DISTINCT FROM e.product_sentiment,
                  'product_sentiment', null)
           ) AS differing
    FROM products_replica r FULL JOIN products_external e USING (product_id)
)
WHERE drift != 'changed' OR differing != ''
"""


def split_column_profile(
    spark: SparkSession, data_dir: str, num_splits: int = 16
) -> DataFrame:
    """Profile how evenly each candidate column spreads order items over ``num_splits`` key ranges."""
    return profile_even_ranges(
        load(spark, data_dir, "order_items"), SPLIT_CANDIDATES, num_splits
    )


SPLIT_COLUMN_PROFILE_SQL = "UNION ALL".join(f"""
    SELECT '{name}' AS column_name, split_no::INTEGER AS split_no,
           coalesce(sum(copies), 0)::BIGINT AS row_count, count(value) AS distinct_values,
           coalesce(max(copies) FILTER (value IS NOT NULL), 0) AS top_value_rows
    FROM range(16) ranges (split_no) LEFT JOIN (
        SELECT *, coalesce(
            (value - min(value) OVER ()) * 16 // (max(value) OVER () - min(value) OVER () + 1), 0
        ) AS split_no
        FROM (SELECT {name}::HUGEINT AS value, count(*) AS copies FROM order_items GROUP BY 1)
    ) USING (split_no)
    GROUP BY 2
    """ for name in SPLIT_CANDIDATES)


def approx_split_points(
    spark: SparkSession, data_dir: str, num_splits: int = 8
) -> DataFrame:
    """Estimate each candidate column's boundaries for ``num_splits`` ranges of similar row count."""
    return quantile_cuts(
        load(spark, data_dir, "order_items"), SPLIT_CANDIDATES, num_splits
    )


def approx_hot_products(
    spark: SparkSession, data_dir: str, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find products that account for at least ``min_share`` of order items and would cause skew."""
    order_items = load(spark, data_dir, "order_items")
    hot_products = heavy_hitters(order_items, "order_item_product_id", min_share, error)
    return hot_products.toDF("product_id", "approx_lines", "total_lines")
