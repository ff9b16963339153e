import json
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from lakeload.plans import recommendations
from lakeload.plans.customers import join_items_to_orders
from lakeload.plans.recommendations import product_recommendations, recommend
from lakeload.plans.sentiment import SENTIMENTS, product_sentiment_model
from lakeload.sources.tables import load
from tests.brute_force import brute_force_top_pairs
from tests.comparison import assert_rows_equal, collect_rows, query_duckdb
from tests.sample_tables import write_tables

REVIEWS_SQL = """
SELECT product_id, product_description, product_grade, product_sentiment FROM products_replica
"""


def test_sentiment_model_assigns_splits_and_predicts_consistently(spark, data_dir):
    reviews = sorted(query_duckdb(data_dir, REVIEWS_SQL))
    actual = sorted(product_sentiment_model(spark, data_dir).collect())
    prediction_by_features = {}
    for (key, description, grade, label), row in zip(reviews, actual, strict=True):
        split = (
            "unlabelled" if label not in SENTIMENTS else "train" if key % 5 else "test"
        )
        assert row[:2] == (key, split) and row.predicted_sentiment in SENTIMENTS
        assert prediction_by_features.setdefault((description, grade), row[2]) == row[2]


def test_sentiment_model_beats_per_grade_majority_baseline(spark, shop_dir, tmp_path):
    labelled = [
        review
        for review in query_duckdb(shop_dir, REVIEWS_SQL)
        if review[3] in SENTIMENTS
    ]
    train_counts = Counter(
        (grade, label) for key, _, grade, label in labelled if key % 5
    )
    held_out = [
        (key, grade, label) for key, _, grade, label in labelled if key % 5 == 0
    ]
    baseline_correct = [
        label == max(SENTIMENTS, key=lambda s: train_counts[grade, s])
        for _, grade, label in held_out
    ]

    actual = product_sentiment_model(spark, shop_dir, str(tmp_path)).collect()

    predictions = {row.product_id: row.predicted_sentiment for row in actual}
    accuracy = np.mean([predictions[key] == label for key, _, label in held_out])
    assert accuracy > np.mean(baseline_correct)
    metrics = json.loads((tmp_path / "quality.json").read_text())
    assert metrics == {"test_rows": len(held_out), "accuracy": pytest.approx(accuracy)}


def test_held_out_labels_do_not_leak_into_sentiment_model(spark, shop_dir, tmp_path):
    products = query_duckdb(shop_dir, "SELECT * FROM products_replica")
    relabelled = [row if row[0] % 5 else (*row[:-1], "negative") for row in products]
    actual = product_sentiment_model(
        spark, write_tables(tmp_path, products_replica=relabelled)
    )
    assert_rows_equal(
        actual.drop("role"),
        collect_rows(product_sentiment_model(spark, shop_dir).drop("role")),
    )


def brute_force_recommendations(orders, order_items, catalog):
    """Score the full catalog and yield the top five unpurchased products for each customer."""
    customers = set(orders.values()) - {None}
    sales = Counter(product for _, product in order_items)
    purchased = defaultdict(set)
    rules = defaultdict(list)
    for order, product in order_items:
        purchased[orders.get(order)].add(product)
    for item, partner, pair_count, _ in brute_force_top_pairs(order_items, None, 1):
        boost = (pair_count - pair_count**0.5) / sales[item] - sales[partner] / len(
            orders
        )
        if partner in catalog and boost > 0:
            rules[item].append((partner, sales[partner] / len(customers) + boost))
    for customer in customers:
        scores = {product: sales[product] / len(customers) for product in catalog}
        for partner, score in (
            rule for item in purchased[customer] for rule in rules[item]
        ):
            scores[partner] = max(scores[partner], score)
        ranked = sorted(
            catalog - purchased[customer], key=lambda key: (-scores[key], key)
        )
        yield from (
            (customer, rank, key, scores[key])
            for rank, key in enumerate(ranked[:5], start=1)
        )


def test_recommendations_match_brute_force(spark, data_dir):
    orders = dict(
        query_duckdb(data_dir, "SELECT order_id, order_customer_id FROM retail_orders")
    )
    order_items = query_duckdb(
        data_dir, "SELECT order_item_order_id, order_item_product_id FROM order_items"
    )
    catalog = {
        key for (key,) in query_duckdb(data_dir, "SELECT product_id FROM products")
    }
    expected = brute_force_recommendations(orders, order_items, catalog)
    assert_rows_equal(product_recommendations(spark, data_dir), expected)


def test_recommendations_beat_popularity_baseline_on_held_out_purchases(
    spark, shop_dir
):
    orders = load(spark, shop_dir, "retail_orders").selectExpr(
        "order_id", "order_customer_id AS customer_id"
    )
    purchases = join_items_to_orders(
        load(spark, shop_dir, "order_items"), orders
    ).selectExpr("order_id", "customer_id", "order_item_product_id AS product_id")
    train_df = purchases.where("pmod(hash(customer_id, product_id), 5) != 0").drop(
        "customer_id"
    )

    def count_hits(affinity):
        recommended = recommend(
            orders, train_df, load(spark, shop_dir, "products"), 5, affinity
        )
        return recommended.join(
            purchases, ["customer_id", "product_id"], "left_semi"
        ).count()

    assert count_hits(affinity=1) > 1.25 * count_hits(affinity=0)


def test_lowest_ranked_neighbour_can_be_recommended(spark):
    # Product 0 co-occurs with products 1-30, least often with 30. Customer 1 bought all but 30.
    baskets = [
        [0, partner]
        for partner in range(1, 31)
        for _ in range(9 if partner == 30 else 10)
    ]
    customer_baskets = [[product] for product in range(30)]
    orders = dict.fromkeys(range(len(customer_baskets)), 1) | {
        key: key for key in range(30, 5000)
    }
    order_items = [
        (order, product)
        for order, basket in enumerate([*customer_baskets, *baskets, *[[99]] * 20])
        for product in basket
    ]
    recommended = recommend(
        spark.createDataFrame(orders.items(), ["order_id", "customer_id"]),
        spark.createDataFrame(order_items, ["order_id", "product_id"]),
        spark.range(100).toDF("product_id"),
        k=2,
    )
    actual = recommended.where("customer_id = 1").select(
        "suggestion_rank", "product_id"
    )
    assert_rows_equal(actual, [(1, 30), (2, 99)])


def make_clustered_orders():
    """Generate one order per customer, each with 4 products from one of 20 clusters of 30."""
    rng = random.Random(0)
    orders = {key: key for key in range(3000)}
    order_items = [
        (key, key % 20 * 30 + n) for key in orders for n in rng.sample(range(30), 4)
    ]
    return orders, order_items


def assert_top_five_match(spark, orders, order_items):
    recommended = recommend(
        spark.createDataFrame(orders.items(), ["order_id", "customer_id"]),
        spark.createDataFrame(order_items, ["order_id", "product_id"]),
        spark.range(600).toDF("product_id"),
        k=5,
    )
    assert_rows_equal(
        recommended, brute_force_recommendations(orders, order_items, set(range(600)))
    )


def test_intermediate_rows_per_purchase_are_bounded(spark, monkeypatch):
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path, **options):
        original_write(writer, path, **options)
        row_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    orders, order_items = make_clustered_orders()
    assert_top_five_match(spark, orders, order_items)
    assert max(row_counts) < 3 * len(order_items)


@pytest.mark.parametrize("piece_size", [3, 100])
def test_chunking_large_purchase_histories_preserves_results(
    spark, monkeypatch, piece_size
):
    monkeypatch.setattr(recommendations, "PIECE_SIZE", piece_size)
    orders, order_items = make_clustered_orders()
    # Customers 0, 1 and 2 buy half the catalog, all but three products, and every product.
    for customer, products in enumerate([range(0, 600, 2), range(597), range(600)]):
        for product in products:
            order_items.append((len(orders), product))
            orders[len(orders)] = customer
    assert_top_five_match(spark, orders, order_items)
