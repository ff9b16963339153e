"""Streaming jobs that maintain daily totals with exact distinct counts, including all late data.

Deduplication keys and running totals are stored in Spark's RocksDB state store. Each micro-batch
looks up its own keys there and writes only the days that it changed. There is no watermark,
because a duplicate key must be detected no matter how late it arrives.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from lakeload.sources.keyed_table import KeyedTable
from lakeload.sources.tables import LONG, ORDER_CHANGES, ORDER_ITEMS, build_schema
from lakeload.streaming.runtime import TriggerConfig, start_upsert_stream

ORDER_SUBTOTALS_SCHEMA = build_schema(
    order_id=LONG, amount=DecimalType(28, 2), lines=LONG
)


def stream_daily_revenue(
    orders_df: DataFrame,
    input_path: str,
    output_path: str,
    trigger: TriggerConfig = TriggerConfig(),
) -> tuple[KeyedTable, StreamingQuery]:
    """Maintain revenue, line count and distinct orders per day and status as order lines arrive.

    A line with no match in ``orders_df`` is dropped without updating state, so an order that is
    added later is counted only from its next line onward.
    """
    spark = orders_df.sparkSession
    group_keys = ["order_date", "order_status"]
    order_lookup_df = orders_df.selectExpr(
        "order_id", "date(order_date) AS order_date", "order_status"
    )
    lines_df = trigger.read(spark, input_path, "parquet", ORDER_ITEMS, [output_path])
    matched_df = _preaggregate_order_lines(lines_df).join(order_lookup_df, "order_id")
    distinct_orders_df = matched_df.selectExpr(
        "order_id", *group_keys, "true AS is_new"
    ).dropDuplicates(["order_id"])
    totals_df = (
        matched_df.unionByName(distinct_orders_df, allowMissingColumns=True)
        .groupBy(group_keys)
        .agg(
            F.sum("amount").alias("total_amount"),
            F.sum("lines").alias("total_lines"),
            count("is_new").alias("total_orders"),
        )
    )
    table = KeyedTable(spark, output_path, totals_df.schema, group_keys)
    return table, start_upsert_stream(totals_df, table, trigger)


def _preaggregate_order_lines(lines_df: DataFrame) -> DataFrame:
    """Sum lines per order within each Arrow batch, so a large order doesn't become a hot key.

    A ``groupBy`` would be a stateful operator here, and Spark allows no deduplication after one.
    """
    arrow_schema = to_arrow_schema(ORDER_SUBTOTALS_SCHEMA)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by("order_id", use_threads=False)
            subtotals = grouped.aggregate([("amount", "sum"), ([], "count_all")])
            yield from subtotals.rename_columns(arrow_schema.names).cast(
                arrow_schema
            ).to_batches()

    amounts_df = lines_df.selectExpr(
        "order_item_order_id AS order_id", "order_item_subtotal AS amount"
    )
    return amounts_df.mapInArrow(aggregate_batches, ORDER_SUBTOTALS_SCHEMA)


def stream_daily_changes(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    trigger: TriggerConfig = TriggerConfig(),
) -> tuple[KeyedTable, StreamingQuery]:
    """Maintain the count of order changes per day and status, deduplicating redelivered rows."""
    group_keys = ["change_day", "order_status"]
    counts_df = (
        trigger.read(spark, input_path, "parquet", ORDER_CHANGES, [output_path])
        .select("order_id", "batch_no", "order_status", "modified_at")
        .dropDuplicates(["order_id", "batch_no"])
        .withColumn("change_day", expr("date(modified_at)"))
        .groupBy(group_keys)
        .agg(
            count("*").alias("change_count"),
            F.max("modified_at").alias("last_modified"),
        )
    )
    table = KeyedTable(spark, output_path, counts_df.schema, group_keys)
    return table, start_upsert_stream(counts_df, table, trigger)
