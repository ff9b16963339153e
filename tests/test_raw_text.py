"""The malformed lines in this module are synthetic test data."""

import json
from datetime import datetime

import pytest

from lakeload.plans.landed_files import extract_city_customers, list_pending_orders
from lakeload.plans.landing_audits import (
    landed_count_reconciliation,
    landed_lines_validation,
)
from tests.comparison import assert_rows_equal
from tests.sample_tables import write_tables


@pytest.fixture
def land(tmp_path):
    def write_lines(dir_name, lines):
        (tmp_path / dir_name).mkdir()
        (tmp_path / dir_name / "a.txt").write_text(
            "".join(f"{line}\n" for line in lines)
        )
        return str(tmp_path / dir_name)

    return write_lines


def test_pending_orders_join_on_numeric_keys_and_fan_out_on_duplicates(
    spark, tmp_path, land
):
    customers_path = land("customers", ["01,Ann,surplus", "1,null", "2", "id,name"])
    orders_path = land(
        "orders",
        ["5,any,1,REFUND_PENDING,surplus", "6,,1,pending", "7,,2,PENDING", "8,,x"],
    )
    pending_df, count = list_pending_orders(
        spark, customers_path, orders_path, f"{tmp_path}/out"
    )
    assert_rows_equal(
        pending_df, [(1, "Ann", 5, "REFUND_PENDING"), (1, "null", 5, "REFUND_PENDING")]
    )
    assert count == 2
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/quarantine/*").select("line")
    assert_rows_equal(quarantined_df, [("2",), ("id,name",), ("8,,x",)])


def test_extract_city_customers_writes_json(spark, tmp_path, land):
    path = land("extract", ["x\tnull\tRome\tsurplus", "2\tBo\tRome ", "3\tRome"])
    assert extract_city_customers(spark, path, f"{tmp_path}/out", "Rome").count() == 1
    [output_file] = (tmp_path / "out/customers").glob("part-*")
    expected = {"customer_id": "x", "customer_name": "null", "customer_city": "Rome"}
    assert json.loads(output_file.read_text()) == expected


def test_landing_audits_write_detail_records(spark, tmp_path):
    lines = [
        ("b", 1, "orders", "1,,,"),
        ("a", 9, "orders", "1,,,"),
        ("a", 2, "orders", "x,,,"),
    ]
    data_dir = write_tables(tmp_path / "tables", landed_lines=lines)
    landed_lines_validation(spark, data_dir, f"{tmp_path}/out")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/area=orders"), [(*lines[1], "ok")]
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/area=quarantine")
    assert_rows_equal(quarantined_df, [(*lines[0], "repeated"), (*lines[2], "bad_id")])
    landed_count_reconciliation(spark, data_dir, f"{tmp_path}/files")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/files"),
        [("orders", "a", 2), ("orders", "b", 1)],
    )
