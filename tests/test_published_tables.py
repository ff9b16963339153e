import json
import subprocess
import sys
from pathlib import Path

import pytest

import lakeload
from lakeload.plans.warehouse import (
    SALES_FACT_TABLE_SQL,
    hive_readable_tables,
    sales_fact_table,
)
from lakeload.sources.catalog import scratch_table
from lakeload.sources.evolving_table import EvolvingTable, SchemaChangeError
from lakeload.sources.formats import Avro, Folder, read_avro_schema
from tests.comparison import assert_matches_sql, assert_rows_equal

# Reads both tables through Hive's native readers, using an embedded metastore.
HIVE_SESSION_SCRIPT = """
import sys
from lakeload.functions.dates import with_epoch_millis
from lakeload.plans.orders import with_month
from lakeload.plans.warehouse import hive_readable_tables
from lakeload.session import build_session
from lakeload.sources.tables import load

spark = build_session(master="local[1]", settings={"spark.sql.catalogImplementation": "hive"})
hive_readable_tables(spark, sys.argv[1], "published", "default")
orders = with_epoch_millis(with_month(load(spark, sys.argv[1], "retail_orders")))
products = load(spark, sys.argv[1], "products_replica")
for table, rows in [("products_hive", products), ("orders_avro", orders)]:
    # Spark, unlike Hive, shows the name of the null partition as its value.
    found = spark.table(table).replace("__HIVE_DEFAULT_PARTITION__", None)
    assert not (different := set(found.collect()) ^ set(rows.collect())), different
"""


@pytest.fixture
def land(spark, tmp_path):
    return (
        lambda name, sql: Folder(f"{tmp_path}/{name}", Avro())
        .write(spark.sql(sql))
        .path
    )


@pytest.fixture
def goods(spark, tmp_path, land):
    table = EvolvingTable(
        spark, scratch_table(spark, "goods"), f"{tmp_path}/goods.avsc"
    )
    table.add_load(land("first", "SELECT 1 AS id, 'a' AS name"))
    return table


def test_sales_reload_overwrites_all_partitions(spark, shop_dir, awkward_dir):
    table = scratch_table(spark, "sales")
    sales_fact_table(spark, shop_dir, table)
    reloaded = sales_fact_table(spark, awkward_dir, table)
    assert_matches_sql(reloaded, awkward_dir, SALES_FACT_TABLE_SQL)
    assert all("/order_month=" in path for path in spark.table(table).inputFiles())


def test_hive_ddl_references_avro_schema_matching_data_files(
    spark, awkward_dir, tmp_path
):
    hive_readable_tables(spark, awkward_dir, str(tmp_path))
    assert f"{tmp_path}/orders_avro.avsc" in (tmp_path / "orders_avro.hql").read_text()
    writer_schema = read_avro_schema(
        spark, str(min(tmp_path.glob("orders_avro/order_month=*")))
    )
    assert json.loads((tmp_path / "orders_avro.avsc").read_text()) == json.loads(
        writer_schema
    )


def test_published_tables_round_trip_through_hive_readers(
    awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setenv("PYTHONPATH", str(Path(lakeload.__file__).parents[1]))
    command = [sys.executable, "-c", HIVE_SESSION_SCRIPT, awkward_dir]
    result = subprocess.run(
        command, cwd=tmp_path, capture_output=True, text=True, timeout=600
    )
    assert result.returncode == 0, result.stderr[-2000:]


def test_defaults_apply_only_to_files_missing_the_column(goods, land, tmp_path):
    original_files = {
        path: path.read_bytes() for path in (tmp_path / "first").iterdir()
    }
    second_load = land(
        "second",
        "VALUES (null, 'b', 2, 'x'), (5, '', 3, null) t(grade, name, id, note)",
    )
    for _ in range(2):
        actual = goods.add_load(second_load, {"grade": -1, "note": None})
        assert_rows_equal(
            actual, [(1, "a", -1, None, 1), (2, "b", None, "x", 2), (3, "", 5, None, 2)]
        )
    assert {
        path: path.read_bytes() for path in (tmp_path / "first").iterdir()
    } == original_files


@pytest.mark.parametrize(
    "columns", ["2 AS id, 'b' AS name, 3 AS grade", "'2' AS id, 'b' AS name", "2 AS id"]
)
def test_incompatible_schema_change_is_rejected(spark, goods, land, columns):
    original_schema = Path(goods.schema_file).read_text()
    with pytest.raises(SchemaChangeError):
        goods.add_load(land("second", f"SELECT {columns}"))
    assert Path(goods.schema_file).read_text() == original_schema
    assert_rows_equal(spark.table(goods.name), [(1, "a", 1)])
