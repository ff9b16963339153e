"""Ranks, top-k and ordered lists per group, without sorting a hot group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from lakeload.functions.names import column, sql_string_literal
from lakeload.functions.ordering import SortKey, to_sort_columns
from lakeload.operators.slicing import slice_hot_groups
from lakeload.workspace import materialize


def rank_within(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[SortKey],
    tie_break: Sequence[SortKey] = (),
    *,
    rank: str | None = None,
    dense_rank: str | None = None,
    position: str | None = None,
    hot_rows: int | None = None,
) -> DataFrame:
    """Add a 64-bit ranking column for each of ``rank``, ``dense_rank`` and ``position`` given.

    ``rank`` and ``dense_rank`` follow ``order_by``; ``position`` is the 1-based row number within
    the group and also uses ``tie_break``. Regular groups use a plain window. Hot groups are ranked
    per slice, and each slice's ranks are then offset by the preceding slices.
    """
    regular_df, hot_df = slice_hot_groups(
        df, group_by, [*order_by, *tie_break], hot_rows
    )
    ranked = _rank_locally(regular_df, group_by, order_by, tie_break)
    if hot_df is not None:
        slices = materialize(
            _rank_locally(hot_df, [*group_by, "_slice"], order_by, tie_break)
        )
        ranked = ranked.unionByName(_merge_slice_ranks(slices, group_by, order_by))
    aliases = {"_rank": rank, "_dense_rank": dense_rank, "_position": position}
    rank_cols = [col(name).alias(alias) for name, alias in aliases.items() if alias]
    return ranked.select(*map(column, df.columns), *rank_cols)


def _rank_locally(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[SortKey],
    tie_break: Sequence[SortKey],
) -> DataFrame:
    window = Window.partitionBy(*map(column, partition_by))
    rank_window = window.orderBy(to_sort_columns(order_by))
    # Apply the window with tie-breakers first, so that one sort serves both windows.
    position = row_number().over(
        window.orderBy(to_sort_columns([*order_by, *tie_break]))
    )
    return df.withColumn("_position", position.cast("long")).withColumns(
        {
            "_rank": F.rank().over(rank_window).cast("long"),
            "_dense_rank": F.dense_rank().over(rank_window).cast("long"),
        }
    )


def _merge_slice_ranks(
    slices: DataFrame, group_by: Sequence[str], order_by: Sequence[SortKey]
) -> DataFrame:
    """Convert per-slice ranks to per-group ranks, handling ties that span several slices."""
    keyed = slices.withColumn("_owner", struct(*map(column, group_by)))
    sort_value = struct(*[column(key.name) for key in order_by])
    slice_stats = keyed.groupBy("_owner", "_slice").agg(
        count("*").alias("size"),
        F.max("_rank").alias("last_rank"),
        F.max("_dense_rank").alias("value_count"),
        min_by(sort_value, "_position").alias("first_value"),
        max_by(sort_value, "_position").alias("last_value"),
    )
    window_sql = "OVER (PARTITION BY _owner ORDER BY _slice)"
    offsets = (
        slice_stats.selectExpr(
            "*",
            f"first_value <=> lag(last_value) {window_sql} AS _continues_tie",
            f"sum(size) {window_sql} - size AS _rows_before",
        )
        .selectExpr(
            "*",
            f"sum(value_count - int(_continues_tie)) {window_sql} - value_count AS _values_before",
            # A slice that only continues a tie starts no new rank.
            f"max(if(_continues_tie AND last_rank = 1, null, _rows_before + last_rank)) {window_sql}"
            " AS closing_rank",
        )
        .selectExpr(
            "_owner",
            "_slice",
            "_rows_before",
            "_values_before",
            f"if(_continues_tie, lag(closing_rank) {window_sql}, null) AS _tied_rank",
        )
    )
    group_ranks = {
        "_position": expr("_rows_before + _position"),
        "_rank": expr(
            "coalesce(if(_rank = 1, _tied_rank, null), _rows_before + _rank)"
        ),
        "_dense_rank": expr("_values_before + _dense_rank"),
    }
    # Safe to broadcast: one row per shuffle partition, plus at most one per hot group.
    joined = keyed.join(broadcast(offsets), ["_owner", "_slice"])
    return joined.withColumns(group_ranks).drop(*offsets.columns)


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[SortKey],
    k: int,
    rank_col: str = "rank",
    *,
    ties: bool = False,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their rank in ``rank_col``.

    With ``ties``, tied rows share a rank and all rows ranked up to ``k`` are kept.

    Spark applies a small rank limit in each task before the shuffle, so only a hot group's local
    top rows are ranked together, with tied rows reduced to a count. A larger ``k`` falls back to
    :func:`rank_within`.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if k > threshold:
        ranked = rank_within(
            df, group_by, order_by, **{"rank" if ties else "position": rank_col}
        )
        return ranked.where(column(rank_col) <= k).withColumn(
            rank_col, column(rank_col).cast("int")
        )
    if ties:
        return _top_with_ties(df, group_by, order_by, k, rank_col)
    window = Window.partitionBy(*map(column, group_by)).orderBy(
        to_sort_columns(order_by)
    )
    return df.withColumn(rank_col, row_number().over(window)).where(
        column(rank_col) <= k
    )


def _top_with_ties(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[SortKey],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Keep each input partition's top rows, rank their distinct values, and join the ranks back."""
    group_cols = list(map(column, group_by))
    sort_cols = to_sort_columns(order_by)
    candidates = materialize(
        df.withColumn("_origin", spark_partition_id())
        .withColumn(
            "_rank",
            F.rank().over(
                Window.partitionBy(*group_cols, "_origin").orderBy(sort_cols)
            ),
        )
        .where(col("_rank") <= k)
        .drop("_origin", "_rank")
    )
    keys = list(
        map(column, dict.fromkeys([*group_by, *(key.name for key in order_by)]))
    )
    value_counts = candidates.groupBy(*keys).agg(count("*").alias("_tied"))
    rows_before = F.sum("_tied").over(
        Window.partitionBy(*group_cols).orderBy(sort_cols)
    ) - col("_tied")
    ranks = (
        top_per_group(value_counts, group_by, order_by, k, "_place")
        .select(struct(*keys).alias("_value"), (rows_before + 1).alias("_rank"))
        .where(col("_rank") <= k)
    )
    ranked = candidates.withColumn("_value", struct(*keys)).join(ranks, "_value")
    return ranked.withColumn(rank_col, col("_rank").cast("int")).drop("_value", "_rank")


def concat_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[SortKey],
    entry: Column,
    separator: str = ",",
    hot_rows: int | None = None,
) -> DataFrame:
    """Concatenate each group's non-null ``entry`` values in order.

    Returns ``entry_count`` and ``entries`` per group. The final string must fit in one row, but hot
    groups are sorted and concatenated per slice, so only the partial strings are merged.
    """
    group_cols = list(map(column, group_by))

    def build_listagg(value_col: str, order_sql: str) -> Column:
        sql = f"listagg({value_col}, {sql_string_literal(separator)}) WITHIN GROUP (ORDER BY {order_sql})"
        return expr(sql).alias("entries")

    def concat_entries(subset_df: DataFrame, *extra_keys: str) -> DataFrame:
        grouped = subset_df.withColumn("_entry", entry).groupBy(
            *group_cols, *extra_keys
        )
        order_sql = ", ".join(key.sql() for key in order_by)
        return grouped.agg(
            count("_entry").alias("entry_count"), build_listagg("_entry", order_sql)
        )

    regular_df, hot_df = slice_hot_groups(df, group_by, order_by, hot_rows)
    if hot_df is None:
        return concat_entries(regular_df)
    total = F.sum("entry_count").alias("entry_count")
    merged = (
        concat_entries(hot_df, "_slice")
        .groupBy(*group_cols)
        .agg(total, build_listagg("entries", "_slice"))
    )
    return concat_entries(regular_df).union(merged)
