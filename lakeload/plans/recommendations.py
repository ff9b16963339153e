"""Item-based product recommendations from purchase history.

A product's score for a customer is its popularity (sales per customer) plus the largest boost from
any product the customer has purchased. The boost measures how much more often than by chance the
two products appear in the same order. All positive boosts are retained.

The result is the exact top k over the whole catalog, although most customer-product scores are
never computed. Each product has a neighbor list of the products it boosts, sorted by descending
score. A list is scanned only while it can still outrank candidates from the customer's other lists.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_first,
    expr,
    lag,
    lit,
    row_number,
    when,
)

from lakeload.functions.ordering import asc, desc, to_sort_columns
from lakeload.operators.cooccurrence import count_cooccurrences
from lakeload.operators.joins import skew_join
from lakeload.operators.ranking import rank_within, top_per_group
from lakeload.operators.slicing import SAMPLES_AT_THRESHOLD
from lakeload.session import bounded_task_settings, map_concurrently, session_settings
from lakeload.sources.tables import load
from lakeload.workspace import Materializer, materialize, temporary_tables

# Size of a neighbor list's first page, and the factor by which each page's end position grows.
INITIAL_PAGE_SIZE = 2
PAGE_GROWTH_FACTOR = 4

# Customers with more purchased products than this have their candidates ranked across several tasks.
PIECE_SIZE = 20_000

SCORE_SORT_ORDER = [desc("score"), asc("product_id")]


def recommend(
    orders: DataFrame,
    lines: DataFrame,
    catalog: DataFrame,
    k: int,
    affinity: float = 1.0,
) -> DataFrame:
    """Return up to ``k`` top-scoring catalog products that each customer hasn't purchased.

    ``orders`` has ``order_id`` and ``customer_id``, ``lines`` has ``order_id`` and ``product_id``,
    and ``catalog`` has one row per available ``product_id``. ``affinity`` weights the boosts relative
    to popularity. Returns ``customer_id``, ``suggestion_rank``, ``product_id`` and ``score``.
    """
    spark = orders.sparkSession
    customer_orders = orders.where("customer_id IS NOT NULL")
    customer_products = (
        lines.join(customer_orders, "order_id")
        .select("customer_id", "product_id")
        .dropna()
        .distinct()
    )
    with session_settings(spark, bounded_task_settings(lines)), temporary_tables(
        spark
    ) as store:
        purchases, scores = map_concurrently(
            spark,
            store,
            [
                customer_products,
                _compute_item_scores(orders, lines, catalog, affinity, store),
            ],
        )
        neighbor_lists = store(
            rank_within(scores, ["item"], SCORE_SORT_ORDER, position="place")
        )
        all_customers = customer_orders.selectExpr("customer_id", "null").distinct()
        customer_lists = purchases.union(all_customers).toDF("customer_id", "list")

        candidates = _generate_candidates(
            customer_lists, neighbor_lists, purchases, k, store
        )
        top_candidates = top_per_group(
            candidates, ["customer_id"], SCORE_SORT_ORDER, k, "suggestion_rank"
        )
        return materialize(
            top_candidates.select(
                "customer_id", "suggestion_rank", "product_id", "score"
            )
        )


def _compute_item_scores(
    orders: DataFrame,
    lines: DataFrame,
    catalog: DataFrame,
    affinity: float,
    store: Materializer,
) -> DataFrame:
    """Compute the ``score`` of each ``product_id`` for a customer who purchased ``item``.

    Rows with a null ``item`` hold the popularity baseline, which applies to every customer.
    Co-occurrence counts are reduced by one standard deviation, so a single co-occurrence gives no
    boost and products sold only once can be excluded from pair generation.
    """
    order_count, customer_count = orders.agg(
        count("*"), count_distinct("customer_id")
    ).first()
    sales = store(lines.groupBy("product_id").agg(count("*").alias("sales")))
    baseline_scores = catalog.join(sales, "product_id", "left").selectExpr(
        "product_id",
        f"zeroifnull(sales) / {max(customer_count, 1)} AS popularity",
        f"zeroifnull(sales) / {max(order_count, 1)} AS chance",
    )
    eligible_lines = lines.join(
        store(sales.where("sales = 1")), "product_id", "left_anti"
    )
    pairs = count_cooccurrences(
        eligible_lines.selectExpr("order_id AS basket", "product_id AS item"), 2
    )
    boosted_scores = (
        pairs.join(sales.toDF("item", "sales"), "item")
        .join(baseline_scores, expr("partner = product_id"))
        .withColumn(
            "boost", expr("(shared - sqrt(shared)) / sales - chance") * affinity
        )
        .where("boost > 0")
        .selectExpr("item", "product_id", "popularity + boost AS score")
    )
    return boosted_scores.union(
        baseline_scores.selectExpr("null", "product_id", "popularity")
    )


def _generate_candidates(
    readers: DataFrame,
    neighbor_lists: DataFrame,
    purchases: DataFrame,
    k: int,
    store: Materializer,
) -> DataFrame:
    """Generate distinct, unpurchased candidates that include each customer's top ``k`` products.

    ``readers`` pairs each customer with the neighbor lists to scan, in pages of increasing size.
    A scan stops once the customer has ``k`` candidates that the rest of the list cannot outrank, so
    most purchases produce only the short first page of rows. Later pages are filtered to scores of
    at least ``bar``, the ``k``-th best score so far.
    """
    skewed_customers = store(_find_skewed_customers(purchases))
    carryover = purchases.withColumn("score", lit(None).cast("double"))
    readers = readers.withColumn("bar", lit(None).cast("double"))
    candidate_dfs = []
    page_start, page_end = 1, INITIAL_PAGE_SIZE
    while True:
        page = neighbor_lists.where(col("place").between(page_start, page_end))
        page_candidates = readers.join(
            page, expr("list <=> item AND (bar IS NULL OR score >= bar)")
        )
        candidates = page_candidates.selectExpr(
            *carryover.columns,
            f"place = {page_end} AS ends_page",
            f"if(place = {page_end}, item, null) AS list",
        ).unionByName(carryover, allowMissingColumns=True)
        pruned = store(
            _prune_candidates(
                skew_join(candidates, skewed_customers, ["customer_id"], "left"), k
            )
        )
        readers = pruned.where("reads_on").select("customer_id", "list", "bar")
        if readers.isEmpty():
            return reduce(
                DataFrame.union, candidate_dfs, pruned.where("is_offer")
            ).select(carryover.columns)
        candidate_dfs.append(pruned.where("is_offer AND is_settled"))
        carryover = pruned.where(
            "NOT is_settled AND (is_offer OR score IS NULL)"
        ).select(carryover.columns)
        page_start = page_end + 1
        page_end = page_end * PAGE_GROWTH_FACTOR


def _find_skewed_customers(purchases: DataFrame) -> DataFrame:
    """Find customers with too many purchases for one task, with their salt bucket count (``cuts``).

    Sampling affects only load balancing, never the recommendations.
    """
    sample = purchases.sample(min(SAMPLES_AT_THRESHOLD / PIECE_SIZE, 1.0), seed=0)
    num_buckets = ceil(count("*") / min(SAMPLES_AT_THRESHOLD, PIECE_SIZE)).alias("cuts")
    return sample.groupBy("customer_id").agg(num_buckets).where("cuts > 1")


def _prune_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Keep each customer's top ``k`` candidates, plus the page-end rows of lists still to scan.

    A null ``score`` marks a purchased product; that row is retained until ``is_settled`` marks the
    customer's candidates as final. Skewed customers are salted into buckets by product. Each bucket
    keeps its own top ``k`` and is never marked final, since a list that another bucket is still
    scanning may add candidates to it.
    """
    bucket_window = Window.partitionBy("customer_id", "piece")
    dedup_window = bucket_window.orderBy("product_id", desc_nulls_first("score"))
    is_duplicate = lag("product_id").over(dedup_window).eqNullSafe(col("product_id"))
    is_first_for_product = (row_number().over(dedup_window) == 1) | ~is_duplicate
    return (
        candidates.withColumn("piece", expr("pmod(hash(product_id), cuts)"))
        .withColumn("is_offer", is_first_for_product & col("score").isNotNull())
        .withColumn(
            "so_far",
            count_if("is_offer").over(
                bucket_window.orderBy(to_sort_columns(SCORE_SORT_ORDER))
            ),
        )
        .withColumn("is_offer", expr(f"is_offer AND so_far <= {k}"))
        .withColumn("reads_on", expr(f"ends_page IS TRUE AND so_far < {k}"))
        .where("is_offer OR reads_on OR score IS NULL")
        .select(
            "*",
            F.max(expr(f"if(is_offer AND so_far = {k}, score, null)"))
            .over(bucket_window)
            .alias("bar"),
            (col("piece").isNull() & ~bool_or("reads_on").over(bucket_window)).alias(
                "is_settled"
            ),
        )
        .where("is_offer OR NOT is_settled")
        .withColumns(
            {name: when(col("reads_on"), col(name)) for name in ("list", "bar")}
        )
        .drop("cuts", "piece", "ends_page", "so_far")
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Recommend ``k`` unpurchased catalog products to each customer with at least one order."""
    orders = load(spark, data_dir, "retail_orders").selectExpr(
        "order_id", "order_customer_id AS customer_id"
    )
    lines = load(spark, data_dir, "order_items").selectExpr(
        "order_item_order_id AS order_id", "order_item_product_id AS product_id"
    )
    return recommend(orders, lines, load(spark, data_dir, "products"), k)
