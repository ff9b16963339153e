"""Product sentiment classification based on grade and description text.

The model is naive Bayes. The grade gives the prior odds of each sentiment, and every significant
word in the description updates them. Training uses two aggregations and prediction uses a join.
"""

import json
import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
    struct,
    when,
)

from lakeload.operators.joins import skew_join
from lakeload.sources import filesystem
from lakeload.sources.formats import Folder
from lakeload.sources.tables import load
from lakeload.workspace import scratch_path

log = logging.getLogger(__name__)

SENTIMENTS = ("negative", "neutral", "positive")

# Products whose ID is a multiple of this are held out for model evaluation.
HOLDOUT_MODULUS = 5

# A word is significant if its chi-square statistic exceeds this (p = 0.001, two degrees of freedom).
WORD_SIGNIFICANCE_THRESHOLD = 13.8

# Log odds are stored as fixed-point integers so that their sum doesn't depend on row order.
WEIGHT_SCALE = 1_000_000


def _words(products: DataFrame, *keep_columns: str) -> DataFrame:
    words = regexp_extract_all(lower("product_description"), lit(r"[\p{L}\p{N}]+"), 0)
    return products.select(*keep_columns, explode(words).alias("word"))


def _counts_per_sentiment() -> list[Column]:
    return [
        count_if(col("product_sentiment") == label).alias(label) for label in SENTIMENTS
    ]


def _log_weight_sql(odds_sql: str, alias: str) -> str:
    return f"bigint(ln({odds_sql}) * {WEIGHT_SCALE}) AS {alias}"


def _compute_word_weights(train_df: DataFrame) -> DataFrame:
    """Compute the log ratio of observed to expected counts per significant word and sentiment."""
    words = _words(train_df, "product_sentiment")
    label_counts = words.agg(*_counts_per_sentiment()).first()
    smoothed_totals = {label: label_counts[label] + 1 for label in SENTIMENTS}
    chi_square_terms, weight_exprs = [], []
    for label, total in smoothed_totals.items():
        expected = (
            f"(({' + '.join(SENTIMENTS)}) * {total / sum(smoothed_totals.values())}D)"
        )
        chi_square_terms.append(f"pow({label} - {expected}, 2) / {expected}")
        weight_exprs.append(_log_weight_sql(f"({label} + 1) / ({expected} + 1)", label))
    word_counts = words.groupBy("word").agg(*_counts_per_sentiment())
    return word_counts.where(
        f"{' + '.join(chi_square_terms)} > {WORD_SIGNIFICANCE_THRESHOLD}"
    ).selectExpr("word", *weight_exprs)


def predict_sentiment(train_df: DataFrame, products: DataFrame) -> DataFrame:
    """Train on ``train_df`` and return ``products`` with a ``predicted_sentiment`` column."""
    word_scores = (
        skew_join(
            _words(products, "product_id"), _compute_word_weights(train_df), ["word"]
        )
        .groupBy("product_id")
        .agg(*[F.sum(label).alias(f"{label}_words") for label in SENTIMENTS])
    )
    # Wrap the grade in a struct to make the join null-safe.
    grade_key = struct("product_grade").alias("grade")
    priors = (
        train_df.groupBy(grade_key)
        .agg(*_counts_per_sentiment())
        .selectExpr(
            "grade",
            *[
                _log_weight_sql(f"{label} + 1", f"{label}_prior")
                for label in SENTIMENTS
            ],
        )
    )
    scores_sql = ", ".join(
        f"struct(-zeroifnull({label}_prior) - zeroifnull({label}_words) AS doubt, '{label}' AS label)"
        for label in SENTIMENTS
    )
    features = products.select("*", grade_key).join(word_scores, "product_id", "left")
    return skew_join(features, priors, ["grade"], "left").selectExpr(
        *products.columns, f"least({scores_sql}).label AS predicted_sentiment"
    )


def product_sentiment_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict the sentiment of every product and evaluate accuracy on the holdout set.

    ``role`` is ``train``, ``test``, or ``unlabelled`` if the product has no valid label.
    The predictions are saved to ``target/predictions`` and the accuracy to ``target/quality.json``.
    """
    root = target or scratch_path(spark, "product_sentiment")
    has_label = col("product_sentiment").isin(*SENTIMENTS)
    role = (
        when(has_label & (col("product_id") % HOLDOUT_MODULUS == 0), "test")
        .when(has_label, "train")
        .otherwise("unlabelled")
    )
    products = load(spark, data_dir, "products_replica").withColumn("role", role)
    metrics = Observation()
    is_test = col("role") == "test"
    is_correct = expr("int(predicted_sentiment = product_sentiment)")
    predictions = predict_sentiment(products.where("role = 'train'"), products).observe(
        metrics,
        count_if(is_test).alias("test_rows"),
        avg(when(is_test, is_correct)).alias("accuracy"),
    )
    folder = Folder(f"{root}/predictions")
    written_folder = folder.write(
        predictions.select("product_id", "role", "predicted_sentiment")
    )
    filesystem.create_text(spark, f"{root}/quality.json", json.dumps(metrics.get))
    log.info(
        "sentiment accuracy is %(accuracy)s on %(test_rows)d held-out products",
        metrics.get,
    )
    return written_folder.read(spark)
