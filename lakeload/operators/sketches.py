"""One-pass estimates from mergeable sketches of bounded size.

Each task builds a partial sketch. Sketches are merged in two levels, so that no single task has to
merge all the sketches of a very large scan.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode,
    spark_partition_id,
)

from lakeload.functions.names import column, quote_identifier

MERGE_GROUPS = 256

# A KLL sketch of this size has a rank error of at most about 0.02%.
QUANTILE_SKETCH_SIZE = 16_384


def _group_by_merge_bucket(df: DataFrame) -> GroupedData:
    return df.withColumn("_merge", spark_partition_id() % MERGE_GROUPS).groupBy(
        "_merge"
    )


def quantile_cuts(df: DataFrame, columns: Sequence[str], num_buckets: int) -> DataFrame:
    """Estimate the quantiles that split each integer column into ``num_buckets`` equal-size buckets.

    Returns ``column_name``, ``cut_no``, the exact ``value_count`` and ``cut_value``, an actual value
    from the column. A KLL sketch preserves 64-bit keys, whereas ``percentile_approx`` would round
    them to doubles. A column with no non-null values produces no rows.
    """
    values = df.select([column(name).cast("long") for name in columns])
    sketches = [
        kll_sketch_agg_bigint(column(name), QUANTILE_SKETCH_SIZE).alias(name)
        for name in columns
    ]
    partial = _group_by_merge_bucket(values).agg(*sketches)
    merged = (
        partial.unpivot([], list(map(column, columns)), "column_name", "sketch")
        .groupBy("column_name")
        .agg(kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .withColumn("value_count", kll_sketch_get_n_bigint("sketch"))
        .where("value_count > 0")
    )
    probabilities = lit([i / num_buckets for i in range(1, num_buckets)])
    quantiles = posexplode(kll_sketch_get_quantile_bigint("sketch", probabilities))
    return merged.select(
        "column_name", "value_count", quantiles.alias("cut", "cut_value")
    ).selectExpr("column_name", "cut + 1 AS cut_no", "value_count", "cut_value")


def heavy_hitters(
    df: DataFrame, col_name: str, min_support: float, max_error: float
) -> DataFrame:
    """Find the values that make up at least a ``min_support`` fraction of a column's non-null rows.

    Returns ``value``, its count ``estimate`` and the exact ``total``. Each estimate is off by less
    than ``max_error * total``, and no value with support below ``min_support - max_error`` is
    reported.
    """
    if not 0 < max_error < min_support <= 1:
        raise ValueError("expected 0 < error < share <= 1")
    k = math.ceil(1 / (min_support - max_error))
    # A frequent-items sketch is off by at most 3.5 / size of the total; size it for max_error / 2.
    size = max(math.ceil(7 / max_error), k)
    partial = _group_by_merge_bucket(df.where(column(col_name).isNotNull())).agg(
        expr(f"approx_top_k_accumulate({quote_identifier(col_name)}, {size})").alias(
            "sketch"
        ),
        count("*").alias("total"),
    )
    # Group by a constant so that empty input yields no rows; merging zero sketches is an error.
    merged = partial.groupBy(lit(col_name)).agg(
        expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {size}), {k})").alias(
            "top"
        ),
        F.sum("total").alias("total"),
    )
    estimates = merged.selectExpr("inline(top) AS (value, estimate)", "total")
    return estimates.where(
        col("estimate") >= col("total") * (min_support - max_error / 2)
    )
