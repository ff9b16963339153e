"""Item co-occurrence counts across baskets, and each item's most frequent partners.

A single exact plan handles all inputs. Each basket is split into chunks of bounded size (most fit
in one), and each pair of chunks forms a tile. A tile emits each of its unordered item pairs once,
and tasks pre-aggregate the counts before the shuffle. This spreads a very large basket over many
tasks. Popular items are spread too, because counts are shuffled by pair.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    expr,
    greatest,
    least,
    max_by,
    min_by,
)

from lakeload.functions.ordering import asc, desc
from lakeload.operators.joins import skew_join
from lakeload.operators.ranking import top_per_group
from lakeload.session import get_shuffle_partitions
from lakeload.workspace import materialize

PIECE_SIZE = 256
PARTNER_SORT_ORDER = [desc("shared"), asc("partner")]


def count_cooccurrences(
    basket_items: DataFrame, min_shared: int = 1, chunk_size: int = PIECE_SIZE
) -> DataFrame:
    """Count the baskets shared by each item pair, keeping counts of at least ``min_shared``.

    ``basket_items`` has the columns ``basket`` and ``item``; duplicates and nulls are ignored.
    Returns ``item``, ``partner`` and ``shared``, with each pair in both directions.
    """
    counts = (
        _build_basket_tiles(_drop_null_entries(basket_items), chunk_size)
        .selectExpr("explode(items) AS one", "others", "same_piece")
        .selectExpr("one", "explode(others) AS other", "same_piece")
        .where("one < other OR NOT same_piece")
        .groupBy(
            least("one", "other").alias("low"), greatest("one", "other").alias("high")
        )
        .agg(count("*").alias("shared"))
        .where(col("shared") >= min_shared)
    )
    return counts.selectExpr(
        "stack(2, low, high, high, low) AS (item, partner)", "shared"
    )


def _drop_null_entries(basket_items: DataFrame) -> DataFrame:
    return basket_items.select("basket", "item").where(
        "basket IS NOT NULL AND item IS NOT NULL"
    )


def _build_basket_tiles(basket_items: DataFrame, chunk_size: int) -> DataFrame:
    """Split baskets into chunks and pair each chunk with itself and with every later chunk."""
    chunk_counts = basket_items.groupBy("basket").agg(
        ceil(count("*") / chunk_size).alias("cuts")
    )
    chunks = (
        basket_items.join(materialize(chunk_counts.where("cuts > 1")), "basket", "left")
        .fillna(1, "cuts")
        .groupBy("basket", "cuts", expr("pmod(hash(item), cuts) AS piece"))
        .agg(collect_set("item").alias("items"))
    )
    replicated = chunks.selectExpr(
        "*", "explode(sequence(0, cuts - 1)) AS mate"
    ).withColumn("tile", expr("least(piece, mate) * cuts + greatest(piece, mate)"))
    # Tiles are expensive relative to their size in bytes, so these partitions must not be coalesced.
    return (
        replicated.repartition(
            get_shuffle_partitions(basket_items.sparkSession), "basket", "tile"
        )
        .groupBy("basket", "tile")
        .agg(
            min_by("items", "piece").alias("items"),
            max_by("items", "piece").alias("others"),
            expr("bool_or(piece = mate) AS same_piece"),
            count("*").alias("pieces"),
        )
        .where("same_piece OR pieces = 2")
    )


def top_partners(
    basket_items: DataFrame, k: int, min_shared: int = 1, chunk_size: int = PIECE_SIZE
) -> DataFrame:
    """Return the top ``k`` rows of :func:`count_cooccurrences` per item, ranked in ``place``.

    Partners are ordered by shared baskets descending, then by partner ascending. Among items that
    occur in exactly the same baskets, the ``k + 1``-th and all later ones have the same top
    partners, so the later ones skip pair generation and reuse its result.
    """
    deduplicated = materialize(_drop_null_entries(basket_items).distinct())
    equivalent_items = materialize(_find_excess_equivalent_items(deduplicated, k + 1))
    pruned = deduplicated.join(
        equivalent_items.where("item > stand_in"), "item", "left_anti"
    )
    counts = count_cooccurrences(pruned, min_shared, chunk_size).withColumnRenamed(
        "item", "stand_in"
    )
    top_k = top_per_group(counts, ["stand_in"], PARTNER_SORT_ORDER, k, "place")
    expanded = top_k.join(equivalent_items, "stand_in", "left")
    return expanded.selectExpr(
        "coalesce(item, stand_in) AS item", "partner", "shared", "place"
    )


def _find_excess_equivalent_items(basket_items: DataFrame, n: int) -> DataFrame:
    """Group items by identical basket sets and return each ``item`` from the ``n``-th onward.

    ``stand_in`` is the group's ``n``-th item, which serves as their representative.
    """
    digest = expr(
        "struct(bit_xor(xxhash64(basket)), bit_xor(xxhash64(1, basket))) AS baskets"
    )
    items = basket_items.groupBy("item").agg(digest)
    first_n = top_per_group(items, ["baskets"], [asc("item")], n)
    representatives = first_n.where(col("rank") == n).selectExpr(
        "baskets", "item AS stand_in"
    )
    return (
        skew_join(items, representatives, ["baskets"])
        .where("item >= stand_in")
        .drop("baskets")
    )
