"""Jobs and reports on the change feed: numbered batches of updated and new orders.

A batch contains one version of an order, but may contain duplicates of it. An order's current row
is the one from its latest batch, falling back to its row in the snapshot.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, lead, lit, row_number, struct

from lakeload.functions.numbers import cast_decimals_to_double
from lakeload.ingest.merges import merge_change_batches
from lakeload.operators.joins import skew_join
from lakeload.operators.merge import latest_per_key, merge_by_key
from lakeload.plans.orders import publish_by_month, with_month
from lakeload.plans.revenue import REPORT_KEY, daily_totals, order_amounts
from lakeload.sources.catalog import (
    in_partitions,
    recover_and_read_table,
    replace_rows,
    scratch_table,
)
from lakeload.sources.formats import Parquet
from lakeload.sources.keyed_table import KeyedTable
from lakeload.sources.tables import INT, ORDERS, extend_schema, load
from lakeload.workspace import materialize, scratch_path


def _get_latest_order_changes(changes: DataFrame) -> DataFrame:
    """Return the latest row for each order in the feed, with its batch number and month."""
    latest = latest_per_key(
        changes.select(*ORDERS.names, "batch_no"), ["order_id"], ["batch_no"]
    )
    return materialize(with_month(latest))


def order_changes_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the feed into a stored dataset, initializing it from the snapshot if it doesn't exist.

    ``batch_no`` is the batch that an order's row came from, or null if the order never changed.
    """
    path = target or scratch_path(spark, "current_orders")
    dataset = KeyedTable(
        spark, path, extend_schema(ORDERS, batch_no=INT), ["order_id"], ["batch_no"]
    )
    if dataset.last_number() is None:
        dataset.replace(
            load(spark, data_dir, "retail_orders").withColumn("batch_no", lit(None))
        )
    merge_change_batches(dataset, load(spark, data_dir, "order_changes"), "batch_no")
    return dataset.read()


ORDER_CHANGES_MERGE_SQL = """
SELECT * FROM (
    SELECT *, null::INTEGER AS batch_no FROM retail_orders
    UNION ALL SELECT * EXCLUDE (modified_at) FROM order_changes
)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_no DESC NULLS LAST) = 1
"""


def refresh_months(table: str, changes: DataFrame) -> list[str | None]:
    """Apply changes to an order table partitioned by month, and return the months rewritten.

    These are the months that a changed order lies in or moves to. No other file is touched. A table
    with a ``batch_no`` column keeps each row's pull there, and ignores pulls that aren't newer.
    """
    return _upsert_orders(table, _get_latest_order_changes(changes))


def _upsert_orders(table: str, updates: DataFrame) -> list[str | None]:
    existing = recover_and_read_table(updates.sparkSession, table)
    if "batch_no" in existing.columns:
        existing_versions = existing.selectExpr(
            "order_id AS held_id", "batch_no AS held_batch"
        )
        is_stale = expr("order_id = held_id AND batch_no <= held_batch")
        updates = materialize(updates.join(existing_versions, is_stale, "left_anti"))
    upsert_rows = updates.select(existing.columns)
    return replace_rows(
        table, "order_month", upsert_rows.select("order_id"), upsert_rows
    )


def month_partition_refresh(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Apply the feed to a month-partitioned table, loading the snapshot first if it has no rows.

    ``rewritten`` flags orders in a month affected by the feed: one that contains a changed order
    now or did in the snapshot. The flag is stable across reruns.
    """
    table = table or scratch_table(spark, "orders_by_month")
    snapshot = load(spark, data_dir, "retail_orders")
    if not _is_loaded(spark, table):
        publish_by_month(
            snapshot.selectExpr("*", "int(null) AS batch_no"), table, Parquet()
        )
    updates = _get_latest_order_changes(load(spark, data_dir, "order_changes"))
    _upsert_orders(table, updates)
    old_months = with_month(snapshot.join(updates, "order_id", "left_semi")).select(
        "order_month"
    )
    is_rewritten = _month_partition_filter(
        old_months.union(updates.select("order_month"))
    )
    return spark.table(table).drop("batch_no").withColumn("rewritten", is_rewritten)


def _month_partition_filter(df: DataFrame) -> Column:
    months = df.select("order_month").distinct().collect()
    return in_partitions("order_month", [month for (month,) in months])


def _is_loaded(spark: SparkSession, table: str) -> bool:
    return (
        spark.catalog.tableExists(table)
        and not recover_and_read_table(spark, table).isEmpty()
    )


MONTH_PARTITION_REFRESH_SQL = f"""
WITH current_orders AS (
    SELECT *, strftime(order_date, '%Y-%m') AS order_month FROM ({ORDER_CHANGES_MERGE_SQL})
), touched AS (
    SELECT order_month AS month FROM current_orders WHERE batch_no IS NOT NULL
    UNION SELECT strftime(order_date, '%Y-%m') FROM retail_orders
    WHERE order_id IN (SELECT order_id FROM order_changes)
)
SELECT * EXCLUDE (batch_no),
       EXISTS (SELECT 1 FROM touched WHERE month IS NOT DISTINCT FROM order_month) AS rewritten
FROM current_orders
"""


def _ledger_table_name(report_table: str) -> str:
    return f"{report_table}_orders"


def store_daily_revenue(table: str, snapshot: DataFrame, items: DataFrame) -> None:
    """Write the daily revenue report and the ledger table used to refresh it incrementally.

    The ledger is partitioned by month and holds the date, status, amount and batch of each order
    with order lines. It includes orders missing from the snapshot, as a later batch may add them.
    """
    orders = order_amounts(items).join(snapshot, "order_id", "left")
    ledger = materialize(
        _build_ledger_rows(orders.selectExpr("*", "int(null) AS batch_no"))
    )
    publish_by_month(daily_totals(ledger.dropna(subset=REPORT_KEY)), table, Parquet())
    publish_by_month(ledger, _ledger_table_name(table), Parquet())


def _build_ledger_rows(orders: DataFrame) -> DataFrame:
    date_expr = "date(order_date) AS order_date"
    return with_month(
        orders.selectExpr("order_id", date_expr, "order_status", "amount", "batch_no")
    )


def refresh_daily_revenue(table: str, changes: DataFrame) -> None:
    """Incrementally refresh a report written by :func:`store_daily_revenue`.

    The refresh is idempotent and accepts batches in any order. Only the old and new dates of
    changed orders are re-aggregated, from the matching ledger partitions; order lines are not read.
    Groups with no remaining orders are deleted. The report is written before the ledger, so an
    interrupted refresh can be completed by rerunning it.
    """
    ledger = recover_and_read_table(changes.sparkSession, _ledger_table_name(table))
    order_updates = materialize(
        ledger.selectExpr(
            "order_id", "amount", "order_date AS left_day", "batch_no AS held_batch"
        )
        .join(_get_latest_order_changes(changes), "order_id")
        .where("held_batch IS NULL OR held_batch < batch_no")
    )
    ledger_updates = _build_ledger_rows(order_updates)
    old_and_new_days = order_updates.selectExpr(
        "explode(array(left_day, date(order_date))) AS order_date"
    )
    affected_days = materialize(with_month(old_and_new_days.dropna().distinct()))
    merged = merge_by_key(
        ledger.where(_month_partition_filter(affected_days)),
        ledger_updates,
        ["order_id"],
    )
    affected_orders = merged.join(
        affected_days, affected_days.columns, "left_semi"
    ).dropna(subset=REPORT_KEY)
    replace_rows(
        table,
        "order_month",
        affected_days,
        materialize(with_month(daily_totals(affected_orders))),
    )
    replace_rows(
        _ledger_table_name(table),
        "order_month",
        ledger_updates.select("order_id"),
        ledger_updates,
    )


def revenue_incremental_refresh(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Refresh the stored daily revenue from the feed, initializing from the snapshot if needed."""
    table = table or scratch_table(spark, "daily_revenue")
    if not _is_loaded(spark, _ledger_table_name(table)):
        snapshot, items = (
            load(spark, data_dir, name) for name in ("retail_orders", "order_items")
        )
        store_daily_revenue(table, snapshot, items)
    refresh_daily_revenue(table, load(spark, data_dir, "order_changes"))
    return cast_decimals_to_double(spark.table(table).drop("order_month"))


REVENUE_INCREMENTAL_REFRESH_SQL = f"""
SELECT order_date::DATE AS order_date, order_status,
       sum(order_item_subtotal)::DOUBLE AS total_amount, count(DISTINCT order_id) AS total_orders
FROM ({ORDER_CHANGES_MERGE_SQL}) JOIN order_items ON order_item_order_id = order_id
WHERE order_date IS NOT NULL AND order_status IS NOT NULL GROUP BY 1, 2
"""


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each order's status history (SCD Type 2), starting from its snapshot row.

    Changes are deduplicated before the window, so it sees at most one row per order and batch.
    """
    columns = ["order_id", "order_status", "modified_at", "batch_no"]
    changes = load(spark, data_dir, "order_changes").select(columns).distinct()
    snapshot = load(spark, data_dir, "retail_orders").select("order_id", "order_status")
    # The snapshot row has a null modified_at, so it sorts first.
    order_window = Window.partitionBy("order_id").orderBy("modified_at", "batch_no")
    status = struct("order_status")
    return (
        changes.unionByName(snapshot, allowMissingColumns=True)
        .withColumn("opens_period", ~status.eqNullSafe(lag(status).over(order_window)))
        .where("opens_period")
        .select(
            "order_id",
            row_number().over(order_window).alias("period_no"),
            "order_status",
            col("modified_at").alias("valid_from"),
            lead("modified_at").over(order_window).alias("valid_to"),
        )
    )


ORDER_STATUS_HISTORY_SQL = """
WITH versions AS (
    SELECT order_id, order_status, modified_at, batch_no FROM order_changes
    UNION SELECT order_id, order_status, null, null FROM retail_orders
), openings AS (
    SELECT * FROM versions
    WINDOW timeline AS (PARTITION BY order_id ORDER BY modified_at NULLS FIRST, batch_no)
    QUALIFY row_number() OVER timeline = 1
        OR order_status IS DISTINCT FROM lag(order_status) OVER timeline
)
SELECT order_id, (row_number() OVER timeline)::INTEGER AS period_no, order_status,
       modified_at AS valid_from, lead(modified_at) OVER timeline AS valid_to
FROM openings WINDOW timeline AS (PARTITION BY order_id ORDER BY modified_at NULLS FIRST, batch_no)
"""


def change_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserted, updated and late-arriving orders and the duplicate rows in each batch.

    An order is late if its modification time is before the high watermark of the earlier batches;
    an incremental import by last-modified time would have missed it.
    """
    versions = (
        load(spark, data_dir, "order_changes")
        .groupBy("batch_no", "order_id", "modified_at")
        .agg(count("*").alias("copies"))
    )
    # The window is unpartitioned, but the running maximum only sees one row per batch.
    prior_batches = Window.orderBy("batch_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks = materialize(
        versions.groupBy("batch_no")
        .agg(F.max("modified_at").alias("newest"))
        .select(
            "batch_no", F.max("newest").over(prior_batches).alias("previous_last_value")
        )
    )
    batch_stats = (
        skew_join(versions, watermarks, ["batch_no"])
        .groupBy("batch_no", "previous_last_value")
        .agg(
            expr("sum(copies) AS delivered_rows"),
            expr("count(*) AS orders"),
            expr("count_if(modified_at < previous_last_value) AS late_orders"),
        )
    )
    insert_counts = (
        versions.groupBy("order_id")
        .agg(F.min("batch_no").alias("batch_no"))
        .join(load(spark, data_dir, "retail_orders"), "order_id", "left_anti")
        .groupBy("batch_no")
        .agg(count("*").alias("inserted"))
    )
    return batch_stats.join(insert_counts, "batch_no", "left").selectExpr(
        "batch_no",
        "delivered_rows",
        "delivered_rows - orders AS repeated_rows",
        "zeroifnull(inserted) AS inserted_orders",
        "orders - inserted_orders AS updated_orders",
        "previous_last_value",
        "late_orders",
    )


CHANGE_BATCH_REPORT_SQL = """
WITH versions AS (
    SELECT batch_no, order_id, modified_at, count(*) AS copies FROM order_changes GROUP BY ALL
), marked AS (
    SELECT *,
           (SELECT max(modified_at) FROM versions e WHERE e.batch_no < v.batch_no) AS mark,
           order_id NOT IN (SELECT order_id FROM retail_orders)
               AND batch_no = min(batch_no) OVER (PARTITION BY order_id) AS inserted
    FROM versions v
)
SELECT batch_no, sum(copies)::BIGINT AS delivered_rows, sum(copies - 1)::BIGINT AS repeated_rows,
       count(*) FILTER (inserted) AS inserted_orders,
       count(*) FILTER (NOT inserted) AS updated_orders, mark AS previous_last_value,
       count(*) FILTER (modified_at < mark) AS late_orders
FROM marked GROUP BY batch_no, mark
"""
