"""Test streaming jobs with input that arrives in batches, restarting the job between batches."""

import os
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from lakeload.sources.tables import FLIGHT_LEGS, ORDER_CHANGES, ORDER_ITEMS, ORDERS
from lakeload.streaming.fares import stream_lowest_fares
from lakeload.streaming.orders import ingest_order_text, upsert_order_changes
from lakeload.streaming.runtime import TriggerConfig, list_pending_files
from lakeload.streaming.totals import stream_daily_changes, stream_daily_revenue
from tests.comparison import assert_rows_equal

MONDAY = datetime(2014, 10, 6)
TUESDAY = datetime(2014, 10, 7)
OLD_TIMESTAMP = datetime(2001, 1, 1, 23, 59, 59, 999_999)


@pytest.fixture
def arrivals(tmp_path):
    (tmp_path / "arrivals").mkdir()
    return f"{tmp_path}/arrivals"


@pytest.fixture
def target(tmp_path):
    return f"{tmp_path}/target"


@pytest.fixture
def deliver(spark, arrivals):
    def write_input_file(schema, *rows):
        spark.createDataFrame(list(rows), schema).coalesce(1).write.parquet(
            arrivals, "append"
        )

    return write_input_file


def await_and_read(job):
    table, query = job
    query.awaitTermination()
    return table.read()


def lines(*order_amounts):
    return [
        (0, order_id, 1, 1, amount and Decimal(amount), None)
        for order_id, amount in order_amounts
    ]


def delete_last_commit(output_dir):
    """Delete the last checkpoint commit to simulate a crash after writing a micro-batch."""
    last_commit = max(Path(output_dir, "_checkpoint/commits").glob("[0-9]*"))
    last_commit.with_name(f".{last_commit.name}.crc").unlink()
    last_commit.unlink()


def test_text_files_are_parsed_partitioned_and_ingested_exactly_once(
    spark, tmp_path, arrivals, target
):
    quarantine_dir = f"{tmp_path}/quarantine"

    def run_ingestion():
        table, queries = ingest_order_text(spark, arrivals, target, quarantine_dir)
        for query in queries:
            query.awaitTermination()
        return table.read(spark)

    # The malformed lines are synthetic test data.
    Path(arrivals, "a.txt").write_text(
        "1,2014-10-06 00:00:00.000,7,NEW\n2,null,null,\ncut,off\n"
    )
    run_ingestion()
    Path(arrivals, "b.txt").write_text(
        "1,2014-10-06 00:00:00.000,7,NEW\n3,2014-02-30,7,NEW\n"
    )
    run_ingestion()
    delete_last_commit(target)
    delete_last_commit(quarantine_dir)
    assert_rows_equal(
        run_ingestion(),
        [(1, MONDAY, 7, "NEW", "2014-10")] * 2 + [(2, None, None, "", None)],
    )
    assert Path(target, "order_month=2014-10").is_dir()
    quarantined_df = spark.read.parquet(quarantine_dir).select("file_name", "problem")
    assert_rows_equal(
        quarantined_df, [("a.txt", "field_count"), ("b.txt", "bad_order_date")]
    )


def test_backfilled_text_files_are_ingested_exactly_once(
    spark, tmp_path, arrivals, target
):
    quarantine_dir = f"{tmp_path}/quarantine"
    for order_id, year in enumerate([2010, 2020, 2001, 2021]):
        file = Path(arrivals, f"{year} é+%.txt")
        mtime = datetime(year, 1, 1).timestamp()
        # The malformed line is synthetic test data.
        file.write_text(f"{order_id},null,7,NEW\ncut,off\n")
        os.utime(file, (mtime, mtime))
        assert list_pending_files(spark, arrivals, target).count() == 1
        table, queries = ingest_order_text(spark, arrivals, target, quarantine_dir)
        for query in queries:
            query.awaitTermination()
    assert_rows_equal(table.read(spark).select("order_id"), [(0,), (1,), (2,), (3,)])
    assert spark.read.parquet(quarantine_dir).count() == 4


def test_backfilled_files_are_counted_once_in_running_totals(
    spark, arrivals, target, deliver
):
    deliver(FLIGHT_LEGS, ("AA1", "A", "B", 1, 9.0))
    await_and_read(stream_lowest_fares(spark, arrivals, target))
    processed_files = set(Path(arrivals).iterdir())
    deliver(FLIGHT_LEGS, ("AA2", "A", "B", 1, 5.0))
    for file in set(Path(arrivals).iterdir()) - processed_files:
        os.utime(file, (OLD_TIMESTAMP.timestamp(),) * 2)
    for _ in range(2):
        lowest_fares_df = await_and_read(stream_lowest_fares(spark, arrivals, target))
        assert_rows_equal(lowest_fares_df, [("A", "B", "AA2", 5.0, 2)])


def test_upsert_ignores_stale_changes(spark, arrivals, target, deliver):
    snapshot_df = spark.createDataFrame(
        [(order_id, MONDAY, 7, "NEW") for order_id in (1, 2, 3)], ORDERS
    )
    latest_change = (1, None, None, None, TUESDAY, 1)
    tie_winner = (2, MONDAY, 7, "A", MONDAY, 2)
    new_order = (4, MONDAY, 8, "NEW", OLD_TIMESTAMP, 3)
    deliver(ORDER_CHANGES, latest_change, tie_winner)
    await_and_read(upsert_order_changes(snapshot_df, arrivals, target))
    deliver(
        ORDER_CHANGES,
        (1, MONDAY, 7, "Z", MONDAY, 3),
        (2, MONDAY, 7, "Z", MONDAY, 1),
        new_order,
    )
    deliver(ORDER_CHANGES, new_order)
    await_and_read(upsert_order_changes(snapshot_df, arrivals, target))
    delete_last_commit(target)
    current_df = await_and_read(upsert_order_changes(snapshot_df, arrivals, target))
    assert_rows_equal(
        current_df,
        [latest_change, tie_winner, (3, MONDAY, 7, "NEW", None, None), new_order],
    )


def test_order_arriving_after_its_first_line_item_is_counted(
    spark, arrivals, target, deliver
):
    orders_df = spark.createDataFrame([(1, MONDAY, 7, "A")], ORDERS)
    deliver(ORDER_ITEMS, *lines((1, "9")))
    assert_rows_equal(
        await_and_read(
            stream_daily_revenue(orders_df.where("order_id = 0"), arrivals, target)
        ),
        [],
    )
    deliver(ORDER_ITEMS, *lines((1, "2")))
    revenue_df = await_and_read(stream_daily_revenue(orders_df, arrivals, target))
    assert_rows_equal(revenue_df, [(MONDAY.date(), "A", Decimal(2), 1, 1)])


def test_micro_batch_updates_state_only_for_affected_keys(
    spark, arrivals, target, deliver
):
    orders_df = spark.createDataFrame(
        [(order_id, MONDAY, 7, "A") for order_id in range(100)], ORDERS
    )
    deliver(ORDER_ITEMS, *lines(*[(order_id, "1") for order_id in range(99)]))
    await_and_read(stream_daily_revenue(orders_df, arrivals, target))
    deliver(ORDER_ITEMS, *lines((99, "1"), *[(0, "1")] * 500))
    job = stream_daily_revenue(orders_df, arrivals, target)
    assert_rows_equal(
        await_and_read(job), [(MONDAY.date(), "A", Decimal(600), 600, 100)]
    )
    state_operators = job[1].lastProgress["stateOperators"]
    row_counts = {(op["numRowsTotal"], op["numRowsUpdated"]) for op in state_operators}
    assert row_counts == {(100, 1), (1, 1)}


def test_daily_changes_deduplicates_events_and_counts_late_data(
    spark, arrivals, target, deliver
):
    duplicate_change = (1, None, None, "A", MONDAY, 1)
    noon = MONDAY.replace(hour=12)
    deliver(
        ORDER_CHANGES, duplicate_change, duplicate_change, (2, None, None, "A", noon, 1)
    )
    await_and_read(stream_daily_changes(spark, arrivals, target))
    deliver(ORDER_CHANGES, duplicate_change, (1, None, None, "A", MONDAY, 2))
    deliver(ORDER_CHANGES, duplicate_change, (1, None, None, None, OLD_TIMESTAMP, 3))
    counts_df = await_and_read(
        stream_daily_changes(spark, arrivals, target, TriggerConfig(max_batch_bytes=1))
    )
    assert_rows_equal(
        counts_df,
        [(MONDAY.date(), "A", 3, noon), (date(2001, 1, 1), None, 1, OLD_TIMESTAMP)],
    )


def test_lowest_fares_are_correct_after_restart_and_replay(
    spark, arrivals, target, deliver
):
    deliver(
        FLIGHT_LEGS,
        (None, "A", "B", 1, 5.0),
        ("Z1", "B", "A", 1, 9.0),
        ("Z2", "A", None, 1, 1.0),
    )
    await_and_read(stream_lowest_fares(spark, arrivals, target))
    deliver(FLIGHT_LEGS, ("Z3", "A", "B", 1, 5.0), ("Z0", "A", "B", 1, float("nan")))
    await_and_read(stream_lowest_fares(spark, arrivals, target))
    delete_last_commit(target)
    lowest_fares_df = await_and_read(stream_lowest_fares(spark, arrivals, target))
    assert_rows_equal(
        lowest_fares_df, [("A", "B", "Z3", 5.0, 2), ("B", "A", "Z1", 9.0, 1)]
    )


def test_query_with_processing_time_trigger_keeps_running(
    spark, arrivals, target, deliver
):
    table, query = stream_lowest_fares(
        spark, arrivals, target, TriggerConfig(interval="100 milliseconds")
    )
    try:
        for expected_count, price in enumerate([9.0, 4.0], start=1):
            deliver(FLIGHT_LEGS, ("Z1", "A", "B", 1, price))
            query.processAllAvailable()
            assert_rows_equal(table.read(), [("A", "B", "Z1", price, expected_count)])
    finally:
        query.stop()
