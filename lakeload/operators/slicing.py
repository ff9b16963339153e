"""Split hot groups into ordered slices, so that order-dependent operations can run in parallel.

Spark sorts a window partition or a list in one task. A bounded sample detects the groups that are
too large for that, and only their rows go through the more expensive range shuffle. Sampling
affects load balancing only, never the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast, col, count, spark_partition_id

from lakeload.functions.names import column
from lakeload.functions.ordering import SortKey, to_sort_columns
from lakeload.operators.joins import null_safe_semi_join, null_safe_anti_join
from lakeload.session import get_shuffle_partitions
from lakeload.workspace import checkpoint

# Up to this size, sorting a group in one task is faster than slicing it.
MIN_HOT_ROWS = 20_000

# Expected number of sampled rows for a group exactly at the hot-group threshold.
SAMPLES_AT_THRESHOLD = 100


def slice_hot_groups(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[SortKey],
    hot_rows: int | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular-group rows and hot-group rows (``None`` if no group is hot).

    A group is hot at about ``hot_rows`` rows or more, by default half a shuffle partition. Hot rows
    get a ``_slice`` column that is non-decreasing in the group's sort order. Slice boundaries are
    resampled in every query, so materialize the result before reusing it. ``df`` is scanned several
    times.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    row_count = df.count()
    threshold = hot_rows or max(row_count // (2 * num_partitions), MIN_HOT_ROWS)
    if row_count <= threshold:
        return df, None
    if group_by:
        hot_groups = _find_hot_groups(df, group_by, threshold)
        if hot_groups is None:
            return df, None
        regular_df = null_safe_anti_join(df, hot_groups, group_by)
        hot_df = null_safe_semi_join(df, hot_groups, group_by)
    else:
        regular_df, hot_df = df.limit(0), df

    # The input partition ID spreads identical rows and, unlike a random salt, is stable on retry.
    keys = [*map(column, group_by), *to_sort_columns(order_by), "_origin"]
    sliced = hot_df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        num_partitions, *keys
    )
    return regular_df, sliced.drop("_origin").withColumn("_slice", spark_partition_id())


def _find_hot_groups(
    df: DataFrame, group_by: Sequence[str], threshold: int
) -> DataFrame | None:
    """Return the groups with about ``threshold`` rows or more, or ``None`` if there are none.

    The default threshold yields at most about two groups per shuffle partition.
    """
    min_samples = min(SAMPLES_AT_THRESHOLD, threshold)
    sample = df.select(*map(column, group_by)).sample(min_samples / threshold, seed=0)
    sample_counts = sample.groupBy(*map(column, group_by)).agg(
        count("*").alias("_sampled")
    )
    observation = Observation()
    hot_groups = sample_counts.where(col("_sampled") >= min_samples)
    checkpointed = checkpoint(
        hot_groups.observe(observation, count("*").alias("groups"))
    )
    return broadcast(checkpointed) if observation.get["groups"] else None
