"""Joins that stay balanced when the join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lakeload.functions.names import column, quote_identifier


def skew_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Compute ``facts.join(lookup, keys, how)`` so that Spark can split a hot key across tasks.

    Adaptive execution splits a skewed join only if both sides come directly from a shuffle and
    nothing downstream relies on its partitioning. That fails when a side was just grouped by the
    join key, or the result is grouped by it next. A redundant hash key gives the join its own
    partitioning. A small ``lookup`` is still broadcast, at no extra cost.
    """
    key_hash = F.hash(*map(column, keys))
    facts, lookup = (df.withColumn("_digest", key_hash) for df in (facts, lookup))
    return facts.join(lookup, [*keys, "_digest"], how).drop("_digest")


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows of ``left`` with a matching key in ``right``, treating nulls as equal."""
    return left.join(*_prepare_join_keys(right, keys), "left_semi")


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows of ``left`` with no matching key in ``right``, treating nulls as equal."""
    return left.join(*_prepare_join_keys(right, keys), "left_anti")


def _prepare_join_keys(
    right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return the aliased key columns of ``right`` and a null-safe join condition on them."""
    keys_by_alias = {f"_other{i}": quote_identifier(key) for i, key in enumerate(keys)}
    condition = " AND ".join(
        f"{key} <=> {alias}" for alias, key in keys_by_alias.items()
    )
    select_exprs = [f"{key} AS {alias}" for alias, key in keys_by_alias.items()]
    return right.selectExpr(*select_exprs), expr(condition)
