import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException

from lakeload.plans import changes, products
from lakeload.plans.orders import latest_landed_orders, publish_by_month
from lakeload.sources import catalog
from lakeload.sources.catalog import (
    overwrite_partitions,
    run_sql,
    save_table,
    scratch_database,
    scratch_table,
)
from lakeload.sources.formats import Avro, Folder
from lakeload.sources.tables import ORDER_CHANGES, ORDERS
from tests.comparison import assert_matches_sql, assert_rows_equal, collect_rows
from tests.sample_tables import write_tables

MILLIS_PER_DAY = 86_400_000
JUNE, JULY, AUGUST = (datetime(2013, month, 1) for month in (6, 7, 8))


@pytest.fixture
def table(spark):
    return scratch_table(spark, "orders")


def list_partition_files(spark, table, month):
    return {path for path in spark.table(table).inputFiles() if f"={month}/" in path}


def test_external_table_reads_in_place_and_keeps_files_on_drop(spark, tmp_path, table):
    rows = [
        (1, MILLIS_PER_DAY - 1),
        (2, MILLIS_PER_DAY - 1),
        (3, MILLIS_PER_DAY - 1),
        (4, MILLIS_PER_DAY),
        (5, 2 * MILLIS_PER_DAY - 1),
        (6, None),
    ]
    orders = spark.createDataFrame(rows, "order_id long, order_date long")
    landing_folder = Folder(f"{tmp_path}/orders", Avro()).write(orders)
    schema_file = tmp_path / "schemas/orders.avsc"
    assert_rows_equal(
        latest_landed_orders(spark, landing_folder.path, table, str(schema_file)),
        rows[3:5],
    )
    fields = json.loads(schema_file.read_text())["fields"]
    assert [field["name"] for field in fields] == orders.columns
    assert all(landing_folder.path in path for path in spark.table(table).inputFiles())
    spark.sql(f"DROP TABLE {table}")
    assert_rows_equal(landing_folder.read(spark), rows)


def test_load_overwrites_only_partitions_present_in_input(spark, table):
    schema = "order_id long, order_date long"
    orders = spark.createDataFrame(
        [(1, -1), (2, 0), (3, None), (4, 26_000 * MILLIS_PER_DAY)], schema
    )
    expected = [
        (1, -1, "1969-12"),
        (3, None, None),
        (4, 26_000 * MILLIS_PER_DAY, "2041-03"),
    ]
    for _ in range(2):
        assert_rows_equal(
            publish_by_month(orders, table), [*expected, (2, 0, "1970-01")]
        )
    original_files = list_partition_files(spark, table, "1969-12")
    reloaded = publish_by_month(spark.createDataFrame([(5, 1)], schema), table)
    assert_rows_equal(reloaded, [*expected, (5, 1, "1970-01")])
    assert list_partition_files(spark, table, "1969-12") == original_files
    assert [path.rsplit(".", 1)[1] for path in original_files] == ["avro"]


def test_existing_table_is_not_accidentally_recreated_or_overwritten(spark, table):
    df = spark.sql("SELECT 1 AS id, 'a' AS month")
    save_table(df, table)
    with pytest.raises(AnalysisException, match="already exists"):
        save_table(df, table)
    with pytest.raises(ValueError, match="not partitioned by month"):
        overwrite_partitions(spark.sql("SELECT 2 AS id, 'b' AS month"), table, "month")
    assert_rows_equal(spark.table(table), [(1, "a")])


def test_refresh_clears_stale_partitions_and_skips_unaffected_ones(spark, table):
    orders = [(1, JUNE, 7, "A"), (2, JULY, 7, "A"), (3, None, 7, "A")]
    publish_by_month(spark.createDataFrame(orders, ORDERS), table)
    original_files = list_partition_files(spark, table, "2013-06")
    updates = spark.createDataFrame(
        [(key, AUGUST, 7, None, AUGUST, 1) for key in (2, 3)], ORDER_CHANGES
    )
    expected = [
        (*orders[0], "2013-06"),
        *[(key, AUGUST, 7, None, "2013-08") for key in (2, 3)],
    ]
    for months in ({"2013-07", "2013-08", None}, {"2013-08"}):
        assert set(changes.refresh_months(table, updates)) == months
        assert_rows_equal(spark.table(table), expected)
    assert list_partition_files(spark, table, "2013-06") == original_files


def test_persisted_results_update_as_change_feed_grows(spark, tmp_path):
    tables = {
        "retail_orders": [(1, JUNE, 7, "A"), (2, JULY, 7, "A")],
        "order_items": [(key, key, 1, 1, Decimal(key), None) for key in (1, 2)],
    }
    feed = [(2, AUGUST, 7, "B", AUGUST, 1), (2, JULY.replace(day=9), 7, "C", AUGUST, 2)]
    database = scratch_database(spark)
    jobs = [
        (
            changes.revenue_incremental_refresh,
            f"{database}.revenue",
            changes.REVENUE_INCREMENTAL_REFRESH_SQL,
        ),
        (
            changes.order_changes_merge,
            f"{tmp_path}/merged",
            changes.ORDER_CHANGES_MERGE_SQL,
        ),
    ]
    june_files = set()
    for step, num_batches in enumerate([1, 2, 2]):
        data_dir = write_tables(
            tmp_path / str(step), order_changes=feed[:num_batches], **tables
        )
        for job, destination, sql in jobs:
            assert_matches_sql(job(spark, data_dir, destination), data_dir, sql)
        june_files |= list_partition_files(spark, f"{database}.revenue", "2013-06")
    assert len(june_files) == 1
    order_dates = spark.table(f"{database}.revenue").select("order_date")
    assert_rows_equal(order_dates, [(date(2013, 6, 1),), (date(2013, 7, 9),)])


def test_refresh_handles_single_late_and_replayed_batches_without_rereading_items(
    spark, tmp_path
):
    orders = [(1, JUNE, 7, "A"), (2, JUNE, 7, "A"), (3, JULY, 7, "A")]
    items = [(key, key, 1, 1, Decimal(10), None) for key in (1, 2, 4)]
    feed = [(2, JULY, 7, "B", AUGUST, 1), (2, AUGUST, 7, "C", AUGUST, 2)]
    feed += [(4, JUNE, 7, "A", JUNE, 3)]
    full_data_dir = write_tables(
        tmp_path, retail_orders=orders, order_items=items, order_changes=feed
    )
    revenue_table = scratch_table(spark, "revenue")
    orders_table = scratch_table(spark, "orders")
    for step, batch_index in enumerate([0, 1, 0, 2, 1]):
        tables = {
            "order_changes": [feed[batch_index]],
            "order_items": [] if step else items,
        }
        data_dir = write_tables(tmp_path / str(step), retail_orders=orders, **tables)
        report = changes.revenue_incremental_refresh(spark, data_dir, revenue_table)
        refreshed = changes.month_partition_refresh(spark, data_dir, orders_table)
        assert refreshed.where("order_id = 2").first().order_status == (
            "C" if step else "B"
        )
    assert_matches_sql(report, full_data_dir, changes.REVENUE_INCREMENTAL_REFRESH_SQL)


def test_month_partition_refresh_is_idempotent(spark, tmp_path, table):
    orders = [(1, JUNE, 7, "A"), (2, JUNE, 7, "A"), (3, JULY, 7, "A")]
    feed = [(2, AUGUST, 7, "B", AUGUST, 1)]
    data_dir = write_tables(tmp_path, retail_orders=orders, order_changes=feed)
    for _ in range(2):
        refreshed = changes.month_partition_refresh(spark, data_dir, table)
        assert_matches_sql(refreshed, data_dir, changes.MONTH_PARTITION_REFRESH_SQL)


def test_refresh_recovers_from_failed_commit_without_data_loss(
    spark, table, monkeypatch
):
    publish_by_month(
        spark.createDataFrame([(1, JUNE, 7, "A"), (2, JUNE, 7, "A")], ORDERS), table
    )
    change = spark.createDataFrame([(2, JUNE, 7, "B", JULY, 1)], ORDER_CHANGES)

    def fail_after_clearing_partition(*_):
        for file in list_partition_files(spark, table, "2013-06"):
            Path(urlparse(file).path).unlink()
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(catalog, "insert_partitions", fail_after_clearing_partition)
        changes.refresh_months(table, change)
    changes.refresh_months(table, change)
    changes.refresh_months(table, change.replace("B", "C"))
    current = catalog.recover_and_read_table(spark, table).select(
        "order_id", "order_status"
    )
    assert_rows_equal(current, [(1, "A"), (2, "C")])


def test_rerunning_report_does_not_create_new_databases(spark, shop_dir):
    products.expensive_products(spark, shop_dir)
    databases = spark.catalog.listDatabases()
    products.expensive_products(spark, shop_dir)
    assert spark.catalog.listDatabases() == databases


def test_run_sql_does_not_replace_or_leak_temp_views(spark):
    spark.range(1).createOrReplaceTempView("numbers")
    views = collect_rows(spark.sql("SHOW VIEWS"))
    query = """
        WITH large AS (SELECT * FROM numbers WHERE id >= :least)
        SELECT id, '{braces}' FROM large ORDER BY id DESC;
    """
    result = run_sql(spark, query, {"numbers": spark.range(5)}, {"least": 3})
    assert collect_rows(result) == [(4, "{braces}"), (3, "{braces}")]
    assert collect_rows(spark.sql("SHOW VIEWS")) == views
    assert spark.table("numbers").count() == 1
