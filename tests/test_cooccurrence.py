import random

import pytest

from lakeload.operators.cooccurrence import _build_basket_tiles, top_partners
from lakeload.workspace import checkpoint
from tests.brute_force import brute_force_top_pairs
from tests.comparison import assert_rows_equal


@pytest.mark.parametrize(
    "piece_size, min_shared", [(512, 1), (8, 1), (8, 3), (3, 2), (1, 1)]
)
def test_top_partners_matches_brute_force_for_any_tile_size(
    spark, piece_size, min_shared
):
    rng = random.Random(piece_size + min_shared)
    basket_sizes = [
        150,
        90,
        60,
        60,
        30,
        20,
        12,
        9,
        *[rng.randint(1, 6) for _ in range(150)],
    ]
    basket_items = [
        (basket, 77 if rng.random() < 1 / 3 else rng.randrange(200))
        for basket, size in enumerate(basket_sizes)
        for _ in range(size)
    ]
    basket_items += [(None, 1), (None, 2), (0, None), (999, 999)]
    df = spark.createDataFrame(basket_items, "basket long, item long")
    actual = top_partners(df, 3, min_shared, piece_size)
    assert_rows_equal(actual, brute_force_top_pairs(basket_items, 3, min_shared))


def test_large_baskets_are_not_exploded_into_pairs(spark):
    # Exploding these baskets into item pairs would produce 50 billion rows.
    all_items = spark.range(200_000).selectExpr("1 AS basket", "id AS item")
    even_items = spark.range(0, 200_000, 2).selectExpr("2", "id")
    small_baskets = spark.sql("VALUES (3, 7), (3, 199999), (4, 7), (4, 199999)")
    actual = top_partners(all_items.union(even_items).union(small_baskets), 2)
    expected = [
        (0, 2, 2, 1),
        (0, 4, 2, 2),
        (7, 199_999, 3, 1),
        (7, 0, 1, 2),
        (9, 0, 1, 1),
        (9, 1, 1, 2),
    ]
    assert_rows_equal(checkpoint(actual).where("item IN (0, 7, 9)"), expected)


def test_large_basket_is_balanced_across_partitions(spark):
    tiles = _build_basket_tiles(
        spark.range(5000).selectExpr("id DIV 5000 AS basket", "id AS item"), 100
    )
    pair_counts = tiles.selectExpr(
        "spark_partition_id() AS task", "size(items) * size(others) AS pairs"
    )
    pairs_per_task = [
        row[1] for row in pair_counts.groupBy("task").sum("pairs").collect()
    ]
    assert len(pairs_per_task) == 4 and max(pairs_per_task) < 1.3 * min(pairs_per_task)
