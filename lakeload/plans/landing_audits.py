"""Audits of the landing area's text files, stored one row per line in ``landed_lines``."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    get,
    isnull,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    when,
)

from lakeload.functions.fields import evaluate_once, split_fields
from lakeload.plans.landed_files import LAYOUTS
from lakeload.sources.formats import Folder
from lakeload.sources.tables import load
from lakeload.workspace import materialize, scratch_path

# The source table that each landing folder should mirror.
SOURCE_TABLE_BY_FOLDER = {
    "orders": "retail_orders",
    "customers": "retail_customers",
    "customer_extract": "retail_customers",
    "products": "products_replica",
}

# The number of salt buckets used to spread duplicates of one line across tasks.
DEDUP_SALT_BUCKETS = 256

SPLIT_LINES_SQL = """
SELECT *, string_split(line, separator) AS fields
FROM landed_lines LEFT JOIN (
    VALUES ('orders', ',', 4), ('customers', ',', 7), ('customer_extract', chr(9), 3),
           ('customer_new', '^', 7), ('products', '|', 8)
) layouts (folder, separator, width) USING (folder)
"""


def _case_by_folder(exprs_by_folder: dict[str, Column]) -> Column:
    """Select the expression for each line's folder, or null if the folder is unknown."""
    folder = col("folder")
    return coalesce(
        *[when(folder == name, expr) for name, expr in exprs_by_folder.items()]
    )


def _split_line_fields() -> Column:
    line = col("line")
    return _case_by_folder(
        {name: split_fields(line, layout.separator) for name, layout in LAYOUTS.items()}
    )


def landed_count_reconciliation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Reconcile source row counts with landed line counts to flag incomplete or duplicate loads.

    Per-file line counts are saved to ``target`` to help investigate mismatches.
    """
    counts_per_file = (
        load(spark, data_dir, "landed_lines")
        .where(col("folder").isin(*SOURCE_TABLE_BY_FOLDER))
        .groupBy("folder", "file_name")
        .agg(count("*").alias("line_count"))
    )
    saved_counts = (
        Folder(target or scratch_path(spark, "lines_per_file"))
        .write(counts_per_file)
        .read(spark)
    )
    landed_counts = saved_counts.groupBy("folder").agg(
        count("*").alias("files"), F.sum("line_count").alias("line_count")
    )
    source_counts = [
        load(spark, data_dir, table).select(lit(folder), count("*"))
        for folder, table in SOURCE_TABLE_BY_FOLDER.items()
    ]
    return (
        reduce(DataFrame.union, source_counts)
        .toDF("folder", "source_rows")
        .join(landed_counts, "folder", "left")
        .selectExpr(
            "folder",
            "source_rows",
            "zeroifnull(files) AS file_count",
            "zeroifnull(line_count) AS landed_rows",
            "landed_rows - source_rows AS difference",
            "difference = 0 AS counts_match",
        )
    )


LANDED_COUNT_RECONCILIATION_SQL = """
WITH sources (folder, source_rows) AS (
    SELECT 'orders', count(*) FROM retail_orders
    UNION ALL SELECT 'customers', count(*) FROM retail_customers
    UNION ALL SELECT 'customer_extract', count(*) FROM retail_customers
    UNION ALL SELECT 'products', count(*) FROM products_replica
)
SELECT folder, source_rows, count(DISTINCT file_name) AS file_count, count(line) AS landed_rows,
       count(line) - source_rows AS difference, count(line) = source_rows AS counts_match
FROM sources LEFT JOIN landed_lines USING (folder) GROUP BY 1, 2
"""


def landed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each field position of each folder, to check a layout before declaring a schema."""
    return (
        load(spark, data_dir, "landed_lines")
        .select("folder", posexplode(_split_line_fields()).alias("place", "field"))
        .groupBy("folder", F.expr("place + 1 AS position"), "field")
        .agg(count("*").alias("copies"))
        .groupBy("folder", "position")
        .agg(
            F.expr("sum(copies) AS field_count"),
            F.expr("sum(if(field = '', copies, 0)) AS empty_count"),
            F.expr(r"sum(if(field RLIKE r'\A[0-9]+\z', copies, 0)) AS digit_count"),
            F.expr("count(*) AS distinct_count"),
            F.expr("max(length(field)) AS max_length"),
        )
    )


LANDED_FIELD_PROFILE_SQL = f"""
SELECT folder, position::INTEGER AS position, count(*) AS field_count,
       count(*) FILTER (field = '') AS empty_count,
       count(*) FILTER (regexp_full_match(field, '[0-9]+')) AS digit_count,
       count(DISTINCT field) AS distinct_count, max(length(field))::INTEGER AS max_length
FROM (
    SELECT folder, unnest(fields) AS field, generate_subscripts(fields, 1) AS position
    FROM ({SPLIT_LINES_SQL}) WHERE width IS NOT NULL
)
GROUP BY 1, 2
"""


def with_validation_status(lines: DataFrame) -> DataFrame:
    """Add a ``verdict`` column: unknown_folder, empty, field_count, bad_id, repeated or ok.

    A line is repeated if the same text occurs earlier in its folder. Duplicates are found by
    aggregation, and only those are joined back, on a salted key, so a heavily duplicated line
    needs no sort and doesn't skew the join.
    """
    line_position = struct("file_name", "line_no")
    salted = lines.withColumn("salt", pmod(F.hash(line_position), DEDUP_SALT_BUCKETS))
    duplicates = materialize(
        salted.groupBy("folder", "line")
        .agg(
            F.min(line_position).alias("original"),
            count("*").alias("copies"),
            collect_set("salt").alias("salts"),
        )
        .where("copies > 1")
        .selectExpr("folder", "line", "explode(salts) AS salt", "original")
    )
    expected_field_count = _case_by_folder(
        {name: lit(len(layout.schema)) for name, layout in LAYOUTS.items()}
    )
    validation_status = (
        when(isnull("fields"), "unknown_folder")
        .when(col("line") == "", "empty")
        .when(size("fields") != expected_field_count, "field_count")
        .when(~get("fields", 0).rlike(r"\A[0-9]{1,18}\z"), "bad_id")
        .when(line_position > col("original"), "repeated")
        .otherwise("ok")
    )
    return (
        salted.join(duplicates, ["folder", "line", "salt"], "left")
        .withColumn("fields", evaluate_once(_split_line_fields()))
        .select(*lines.columns, validation_status.alias("verdict"))
    )


def landed_lines_validation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate landed lines, quarantine the invalid ones, and count lines per file and status.

    In one pass, valid lines are written to ``target/area=<folder>`` and invalid lines, with file
    name, line number and ``verdict``, to ``target/area=quarantine``.
    """
    path = target or scratch_path(spark, "validated_lines")
    validated_lines = with_validation_status(load(spark, data_dir, "landed_lines"))
    routed_lines = validated_lines.selectExpr(
        "*", "if(verdict = 'ok', folder, 'quarantine') AS area"
    )
    routed_lines.write.parquet(path, partitionBy="area")
    return (
        Folder(path, schema=routed_lines.schema)
        .read(spark)
        .groupBy("folder", "file_name", "verdict")
        .agg(count("*").alias("line_count"), F.min("line_no").alias("first_line_no"))
    )


LANDED_LINES_VALIDATION_SQL = f"""
SELECT folder, file_name, verdict, count(*) AS line_count, min(line_no) AS first_line_no
FROM (
    SELECT *, CASE
        WHEN width IS NULL THEN 'unknown_folder'
        WHEN line = '' THEN 'empty'
        WHEN len(fields) != width THEN 'field_count'
        WHEN NOT regexp_full_match(fields[1], '[0-9]{{1,18}}') THEN 'bad_id'
        WHEN row_number() OVER (PARTITION BY folder, line ORDER BY file_name, line_no) > 1
            THEN 'repeated'
        ELSE 'ok'
    END AS verdict
    FROM ({SPLIT_LINES_SQL})
)
GROUP BY 1, 2, 3
"""
