"""A streaming job that maintains the lowest fare for each route."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQuery

from lakeload.plans.fares import ROUTE_COLUMNS, filter_valid_fares
from lakeload.sources.keyed_table import KeyedTable
from lakeload.sources.tables import FLIGHT_LEGS
from lakeload.streaming.runtime import TriggerConfig, start_upsert_stream


def stream_lowest_fares(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    trigger: TriggerConfig = TriggerConfig(),
) -> tuple[KeyedTable, StreamingQuery]:
    """Maintain a table of each route's lowest fare, its flight number, and the count of legs seen.

    The state is one row per route, and partial aggregation reduces hot routes within each task
    before the shuffle. Only the routes present in a micro-batch are written.
    """
    fare = expr("struct(price, flight_number IS NULL AS unnumbered, flight_number)")
    lowest_fares_df = (
        filter_valid_fares(
            trigger.read(spark, input_path, "parquet", FLIGHT_LEGS, [output_path])
        )
        .groupBy(ROUTE_COLUMNS)
        .agg(F.min(fare).alias("best"), count("*").alias("legs_seen"))
        .select(*ROUTE_COLUMNS, "best.flight_number", "best.price", "legs_seen")
    )
    table = KeyedTable(spark, output_path, lowest_fares_df.schema, ROUTE_COLUMNS)
    return table, start_upsert_stream(lowest_fares_df, table, trigger)
