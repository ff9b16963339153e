import math
import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, row_number, spark_partition_id

from lakeload.functions.ordering import asc, desc, to_sort_columns
from lakeload.operators import total_order
from lakeload.operators.ranking import concat_per_group, rank_within, top_per_group
from lakeload.operators.slicing import slice_hot_groups
from lakeload.operators.total_order import read_with_position, write_sorted
from lakeload.session import session_settings
from lakeload.workspace import materialize
from tests.comparison import assert_rows_equal, get_final_plan, collect_rows
from tests.sample_tables import EDGE_CASE_STRINGS

ALL_RANKS = {"rank": "rank", "dense_rank": "dense", "position": "position"}


@pytest.fixture(autouse=True)
def many_slices(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "23"}):
        yield


@pytest.fixture(scope="module")
def rows(spark):
    """Skewed data with two hot keys (one null), many small groups and frequent ties."""
    choice = random.Random(1).choice
    data = [
        (
            row_id,
            choice(["hot", "hot", None, f"cold {row_id % 90}"]),
            choice([None, Decimal(5), Decimal(5), Decimal(row_id % 40 - 20)]),
            choice([None, math.nan, -0.0, 0.0, math.inf, row_id / 7]),
            choice(EDGE_CASE_STRINGS),
            datetime(2013, 3, 10, 2, 30, 0, row_id % 50),
        )
        for row_id in range(1200)
    ]
    schema = "id int, team string, amount decimal(9,2), ratio double, text string, at timestamp_ntz"
    return materialize(spark.createDataFrame(data, schema))


def reference_window_ranks(df, group_by, order_by, tie_break):
    window = Window.partitionBy(*group_by)
    return df.select(
        "*",
        F.rank().over(window.orderBy(to_sort_columns(order_by))),
        dense_rank().over(window.orderBy(to_sort_columns(order_by))),
        row_number().over(window.orderBy(to_sort_columns([*order_by, *tie_break]))),
    )


@pytest.mark.parametrize(
    "group_by, order_by, hot_rows",
    [
        (["team"], [desc("amount")], None),
        (["team"], [desc("amount")], 1),
        (["team"], [desc("amount")], 37),
        (["team"], [asc("amount")], 150),
        (["team"], [desc("ratio", nulls_last=False)], 25),
        (["team", "amount"], [desc("text"), asc("ratio", nulls_last=True)], 9),
        ([], [asc("at")], 60),
    ],
)
def test_sliced_ranks_match_window_functions(rows, group_by, order_by, hot_rows):
    ranked_df = rank_within(
        rows, group_by, order_by, [asc("id")], hot_rows=hot_rows, **ALL_RANKS
    )
    assert ranked_df.columns == [*rows.columns, *ALL_RANKS.values()]
    assert_rows_equal(
        ranked_df,
        collect_rows(reference_window_ranks(rows, group_by, order_by, [asc("id")])),
    )


@pytest.mark.parametrize("kind", ALL_RANKS)
def test_single_rank_type_handles_duplicate_rows(rows, kind):
    input_df = rows.select("team", "amount")
    ranked_df = rank_within(
        input_df, ["team"], [asc("amount")], hot_rows=30, **{kind: "number"}
    )
    expected_df = reference_window_ranks(input_df, ["team"], [asc("amount")], [])
    assert_rows_equal(
        ranked_df,
        collect_rows(
            expected_df.toDF(*input_df.columns, *ALL_RANKS)[[*input_df.columns, kind]]
        ),
    )


def test_hot_group_of_duplicate_rows_is_sliced_evenly(spark):
    df = spark.range(0, 90_000, 1, 12).selectExpr(
        "if(id % 3 = 0, -1, id) AS team", "7 AS amount"
    )
    regular_df, hot_df = slice_hot_groups(df, ["team"], [asc("amount")])
    assert regular_df.count() == 60_000
    sizes = [size for _, size in hot_df.groupBy("_slice").count().collect()]
    assert sum(sizes) == 30_000 and max(sizes) <= 10_000


@pytest.mark.parametrize("ties, kind", [(True, "rank"), (False, "position")])
@pytest.mark.parametrize("largest_pushed_limit", ["1000", "1"])
def test_top_per_group_with_and_without_ties(
    spark, rows, ties, kind, largest_pushed_limit
):
    input_df = rows.select("team", "amount")
    ranked_df = reference_window_ranks(input_df, ["team"], [desc("amount")], []).toDF(
        *input_df.columns, *ALL_RANKS
    )
    settings = {"spark.sql.optimizer.windowGroupLimitThreshold": largest_pushed_limit}
    with session_settings(spark, settings):
        top_df = top_per_group(input_df, ["team"], [desc("amount")], 3, ties=ties)
        assert_rows_equal(
            top_df,
            collect_rows(
                ranked_df.where(f"{kind} <= 3").select(*input_df.columns, kind)
            ),
        )


@pytest.mark.parametrize("group_by", [["team"], []])
def test_null_nan_and_signed_zero_ties_match_window_rank(spark, group_by):
    scores = [None, None, -0.0, 0.0, 1.0, math.nan, math.nan]
    data = [(team, score) for team in ("a", None) for score in scores]
    scores_df = spark.createDataFrame(data, "team string, score double")
    for sort_key in (asc("score"), desc("score")):
        rank = F.rank().over(
            Window.partitionBy(*group_by).orderBy(sort_key.sort_order())
        )
        expected_df = scores_df.withColumn("rank", rank).where("rank <= 5")
        assert_rows_equal(
            top_per_group(scores_df, group_by, [sort_key], 5, ties=True),
            collect_rows(expected_df),
        )


def test_large_tie_for_top_rank_is_spread_across_partitions(spark):
    df = spark.range(0, 90_000, 1, 12).selectExpr(
        "id", "1 AS team", "least(id % 3, 1) AS amount"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        top_df = top_per_group(df, ["team"], [asc("amount")], 2, ties=True)
        sizes = [
            size for _, size in top_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == 30_000 and max(sizes) <= 15_000


def test_top_per_group_applies_partial_limit_before_shuffle(rows):
    plan = get_final_plan(top_per_group(rows, ["team"], [desc("amount")], 2))
    assert "2, Partial" in plan.split("Exchange")[1]


@pytest.mark.parametrize("hot_rows", [None, 20])
def test_concat_per_group_preserves_order_across_slices(rows, hot_rows):
    order_by = [desc("amount"), asc("id")]
    expected = {}
    for row in rows.orderBy(to_sort_columns(order_by)).collect():
        expected.setdefault(row.team, []).append(str(row.id))
    result_df = concat_per_group(
        rows, ["team"], order_by, col("id").cast("string"), ";", hot_rows
    )
    assert_rows_equal(
        result_df, [(team, len(ids), ";".join(ids)) for team, ids in expected.items()]
    )


@pytest.mark.parametrize("max_files", [total_order.MAX_FILES, 3])
def test_files_read_in_name_order_are_globally_sorted(
    spark, rows, tmp_path, monkeypatch, max_files
):
    monkeypatch.setattr(total_order, "MAX_FILES", max_files)
    order_by = [asc("team"), desc("amount"), asc("id")]
    expected = [row.id for row in rows.orderBy(to_sort_columns(order_by)).collect()]
    # Disable AQE partition coalescing, which would merge this small dataset into one file.
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sorted_output = write_sorted(rows, order_by, f"{tmp_path}/sorted")
    files = sorted(Path(sorted_output.path).glob("part-*"))
    assert 1 < len(files) <= max_files
    assert [
        row_id for path in files for row_id in pq.read_table(path)["id"].to_pylist()
    ] == expected
    positions_df = read_with_position(spark, sorted_output).select("position", "id")
    assert_rows_equal(positions_df, enumerate(expected, start=1))
