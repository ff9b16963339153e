from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from lakeload.ingest import imports
from lakeload.ingest.reconcile import reconcile_counts
from lakeload.plans.products import publish_price_stats
from lakeload.sources.delimited import Delimited
from lakeload.sources.extract import SplitConfig, extract
from lakeload.sources.formats import Avro, Folder, Parquet
from lakeload.workspace import unique_name
from tests.comparison import assert_rows_equal, get_final_plan, collect_rows
from tests.sample_database import create, insert

ORDERS = [
    (1, datetime(1969, 12, 31, 23, 59, 59, 999_500), "HELD, CALL\nBACK"),
    (2, datetime(2013, 7, 24, 23, 59, 59, 999_999), ""),
    (3, datetime(2013, 7, 25), None),
    (9, None, " padded "),
]


@pytest.fixture
def shop(database):
    create(
        database,
        "orders",
        "id BIGINT PRIMARY KEY, placed TIMESTAMP, status VARCHAR(30)",
        ORDERS,
    )
    return database


@pytest.fixture
def target(tmp_path):
    return Folder(f"{tmp_path}/landed", Delimited())


def read_output_text(path: str) -> str:
    return "".join(part.read_text() for part in sorted(Path(path).glob("part-*")))


def test_existing_target_requires_overwrite_mode(spark, shop, target):
    imports.import_table(shop, "orders", target, where="id = 1")
    with pytest.raises(AnalysisException, match="already exists"):
        imports.import_table(shop, "orders", target)
    result = imports.import_table(shop, "orders", target, mode="overwrite")
    assert (result.row_count, result.range_count) == (4, 4)
    assert_rows_equal(result.folder.read(spark), ORDERS)


def test_import_with_invalid_split_column_writes_nothing(shop, target):
    with pytest.raises(ValueError):
        imports.import_table(shop, "orders", target, split=SplitConfig(column="status"))
    assert not Path(target.path).exists()


def test_primary_key_matching_null_token_is_preserved(spark, shop, tmp_path):
    target = Folder(f"{tmp_path}/landed", Delimited(null_other="9"))
    assert_rows_equal(
        imports.import_table(shop, "orders", target).folder.read(spark), ORDERS
    )


def test_single_import_writes_multiple_formats(spark, shop, tmp_path):
    formats = [Delimited(separator="\t"), Parquet(), Avro(epoch_millis=True)]
    targets = [Folder(f"{tmp_path}/{index}", fmt) for index, fmt in enumerate(formats)]
    text, parquet, avro = imports.import_to_targets(shop, "orders", targets)
    assert_rows_equal(text.read(spark), ORDERS)
    assert_rows_equal(parquet.read(spark), ORDERS)
    millis_df = Folder(avro.path, Avro()).read(spark).select("placed")
    assert_rows_equal(
        millis_df, [(-1,), (1_374_710_399_999,), (1_374_710_400_000,), (None,)]
    )


def test_query_is_pushed_down_to_database(spark, shop, target):
    sql = "SELECT COUNT(status) AS filled, MAX(id) AS highest FROM orders"
    assert "Aggregate" not in get_final_plan(shop.query(sql))
    assert_rows_equal(imports.import_query(shop, sql, target).read(spark), [(3, 9)])


def test_balanced_split_partitions_skewed_keys_evenly(database):
    create(database, "events", "k BIGINT", [(key,) for key in [*range(99), 10**12]])
    events = database.table("events")
    split = imports.compute_balanced_split(
        extract(events, split=SplitConfig(1)).rows, "K", readers=4
    )
    df = extract(events, split=replace(split, tag="range")).rows
    assert_rows_equal(df.groupBy("range").count(), [(0, 24), (1, 25), (2, 25), (3, 26)])


def test_import_rejects_path_traversal_in_table_name(database, target):
    create(database, '"../elsewhere"', "id INT")
    with pytest.raises(ValueError, match="no folder can be named"):
        imports.import_all_tables(database, target, mode="overwrite")


def test_catalog_import_creates_tables_and_rejects_existing_ones(spark, shop, tmp_path):
    db_name = unique_name("warehouse")
    imports.import_all_to_catalog(shop, db_name, location=str(tmp_path))
    assert_rows_equal(spark.sql(f"SELECT * FROM {db_name}.orders"), ORDERS)
    assert "9,null, padded \n" in read_output_text(f"{tmp_path}/orders")
    with pytest.raises(FileExistsError, match="orders"):
        imports.import_all_to_catalog(shop, db_name)


def test_reconciliation_detects_missing_rows(shop, target):
    imports.import_table(shop, "orders", target, split=SplitConfig(2))
    assert_rows_equal(reconcile_counts(shop, "orders", target), [(4, 4, 2, True)])
    insert(shop, "orders", [(10, None, None)])
    assert_rows_equal(reconcile_counts(shop, "orders", target), [(5, 4, 2, False)])


def test_query_import_derives_partition_bounds_from_query_result(spark, shop, tmp_path):
    sql = (
        "SELECT a.id, b.status FROM orders a JOIN orders b ON b.id = a.id + 1 -- next;"
    )
    split = SplitConfig(readers=2, column="id", tag="range")
    folder = imports.import_query(shop, sql, Folder(f"{tmp_path}/out"), split=split)
    assert_rows_equal(folder.read(spark), [(1, "", 0), (2, None, 1)])
    assert len(folder.read(spark).inputFiles()) == 2


def test_price_stats_are_correct_after_pipe_delimited_import(database, tmp_path):
    create(
        database,
        "products",
        "product_id INT PRIMARY KEY, product_category_id INT, product_price DECIMAL(18,2), "
        "product_image VARCHAR(9)",
        [
            (1, 1, -5, "a|b"),
            (2, 1, -2, ""),
            (3, 2, 100, None),
            (4, None, 0, "a\nb"),
            (5, 2, 99, '"'),
        ],
    )
    assert collect_rows(publish_price_stats(database, str(tmp_path))) == [
        (2, 99.0, 1, 99.0, 99.0),
        (1, -2.0, 2, -3.5, -5.0),
        (None, 0.0, 1, 0.0, 0.0),
    ]
