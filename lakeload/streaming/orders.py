"""Streaming jobs that maintain the order tables. Late-arriving rows are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from lakeload.operators.merge import latest_per_key
from lakeload.plans.landed_files import LAYOUTS
from lakeload.plans.orders import with_month
from lakeload.sources.formats import Folder
from lakeload.sources.keyed_table import KeyedTable
from lakeload.sources.raw_text import name_lines
from lakeload.sources.tables import ORDER_CHANGES, ORDERS, TEXT, extend_schema
from lakeload.streaming.runtime import TriggerConfig, start_upsert_stream


def ingest_order_text(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    quarantine_path: str,
    trigger: TriggerConfig = TriggerConfig(),
) -> tuple[Folder, list[StreamingQuery]]:
    """Load arriving order text files into a Parquet table partitioned by month.

    Unreadable lines go to ``quarantine`` with the reason. Each output has its own query, so both
    get the exactly-once guarantee of Spark's file sink. Returns the table and the two queries.
    """
    layout = LAYOUTS["orders"]
    lines_df = name_lines(
        trigger.read(spark, input_path, "text", outputs=[output_path, quarantine_path])
    )
    orders_df = with_month(layout.accepted(lines_df)).hint("rebalance", "order_month")
    queries = [
        trigger.schedule(orders_df.writeStream, output_path).start(
            output_path, partitionBy="order_month"
        ),
        trigger.schedule(layout.rejected(lines_df).writeStream, quarantine_path).start(
            quarantine_path
        ),
    ]
    return Folder(output_path, schema=extend_schema(ORDERS, order_month=TEXT)), queries


def upsert_order_changes(
    snapshot_df: DataFrame,
    input_path: str,
    output_path: str,
    trigger: TriggerConfig = TriggerConfig(),
) -> tuple[KeyedTable, StreamingQuery]:
    """Upsert a stream of changes into a table of current orders initialized from ``snapshot_df``.

    The change with the greatest ``modified_at``, then ``batch_no``, wins regardless of arrival
    order. The table compares these versions during the upsert, so the query is stateless.
    """
    spark = snapshot_df.sparkSession
    table = KeyedTable(
        spark, output_path, ORDER_CHANGES, ["order_id"], ["modified_at", "batch_no"]
    )
    if table.last_number() is None:
        table.replace(
            snapshot_df.withColumns(dict.fromkeys(table.version_by, lit(None)))
        )

    def apply_batch(batch_df: DataFrame, batch_number: int) -> None:
        table.upsert(
            latest_per_key(batch_df, table.keys, table.version_by), batch_number
        )

    changes_df = trigger.read(
        spark, input_path, "parquet", ORDER_CHANGES, [output_path]
    )
    return table, start_upsert_stream(changes_df, table, trigger, apply_batch)
