"""Exact top-k inner product search using the no-random-access (NRA) algorithm.

Candidates are hash-partitioned into shards, each with one sorted list per dimension. The lists are
scanned inwards from both ends, where the largest terms of any query lie. Unread values fall between
the last values read, which gives every score a lower and an upper bound. A query terminates once no
candidate outside its top k has an upper bound that reaches the k-th lower bound (Fagin, Lotem and
Naor, 2003). Exact scores are then computed for the top k only.

Early termination depends on the data: sparse or heavy-tailed vectors need only a small fraction of
each list, while dense, evenly distributed vectors need most of it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, transform, when

from lakeload.functions.ordering import asc, desc
from lakeload.llm.arrays import flatten_list_array
from lakeload.llm.corpus import load_embeddings
from lakeload.llm.workers import ddl_to_arrow_schema, prepare_workers
from lakeload.operators.ranking import top_per_group
from lakeload.session import get_shuffle_partitions

HITS_SCHEMA = "query_id long, vec_id long, score long"

# Cumulative fraction of each list scanned at each update of the score bounds.
SCAN_FRACTIONS = (1 / 16, 1 / 4, 3 / 4, 15 / 16, 1)

# Maximum number of queries whose score bounds for a shard are held in memory at once.
QUERY_BATCH_SIZE = 128


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if that is null, infinite or NaN."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < math.inf, floor(scaled))

    return transform(vector, quantize_component)


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = 8192,
    query_rows: int = 1024,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Each tile
    pairs a shard of about ``shard_rows`` candidates with a block of about ``query_rows`` queries
    and is searched by one task. Nothing is broadcast, so both inputs can be arbitrarily large.

    A query never matches a candidate with its own id, and returns all the others if there are fewer
    than ``k``. Ties go to the smaller id. Shorter vectors are zero-padded. A row is dropped if its
    id, vector or any component is null, or if its squared norm overflows 64 bits, since its scores
    could too. Duplicate candidates are ranked separately. Identical queries are deduplicated, and
    queries with the same id share one ranking. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be 1 or more")
    spark = queries.sparkSession
    prepare_workers(spark)
    arrow_schema = ddl_to_arrow_schema(HITS_SCHEMA)
    num_blocks = max(1, math.ceil(queries.count() / query_rows))
    num_shards = max(1, math.ceil(candidates.count() / shard_rows))

    def search_tile(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        if not query_block or not shard:
            return arrow_schema.empty_table()
        return pa.table(
            _search_shard(query_block, shard.sort_by("vec_id"), k), schema=arrow_schema
        )

    def partition_by_tile(df: DataFrame, block_expr: str, shard_expr: str) -> DataFrame:
        assigned = df.selectExpr(
            "*", f"{block_expr} AS block", f"{shard_expr} AS shard"
        )
        tiles = assigned.selectExpr(
            "vec_id", "vector", f"block * {num_shards}L + shard AS tile"
        )
        # Tiles are compute-heavy for their byte size, so these partitions must not be coalesced.
        return tiles.repartition(get_shuffle_partitions(spark), "tile")

    hash_expr = "pmod(xxhash64(vec_id, vector), {})"
    replicate_expr = "explode(sequence(0, {} - 1))"
    query_tiles = partition_by_tile(
        _filter_valid_vectors(queries).distinct(),
        hash_expr.format(num_blocks),
        replicate_expr.format(num_shards),
    )
    candidate_tiles = partition_by_tile(
        _filter_valid_vectors(candidates),
        replicate_expr.format(num_blocks),
        hash_expr.format(num_shards),
    )
    hits = (
        query_tiles.groupBy("tile")
        .cogroup(candidate_tiles.groupBy("tile"))
        .applyInArrow(search_tile, HITS_SCHEMA)
    )
    top_hits = top_per_group(hits, ["query_id"], [desc("score"), asc("vec_id")], k)
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.selectExpr(
        "bigint(vec_id) AS vec_id", "vector::array<long> AS vector"
    )
    norm_in_range = "aggregate(vector, 0D, (sum, x) -> sum + double(x) * x) < 9.2e18"
    return typed_df.where(f"vec_id IS NOT NULL AND {norm_in_range}")


@dataclass(frozen=True)
class _ScanState:
    """Shard scan progress: values read, a mask of unread entries, and each list's unread range."""

    values: np.ndarray
    gaps: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper score bounds for each (query, candidate) pair."""
        min_terms = np.minimum(queries * self.lowest, queries * self.highest)
        max_terms = np.maximum(queries * self.lowest, queries * self.highest)
        partial_scores = queries @ self.values
        return (
            partial_scores + min_terms @ self.gaps,
            partial_scores + max_terms @ self.gaps,
        )


def _scan_sorted_lists(vectors: np.ndarray) -> Iterator[_ScanState]:
    """Sort each dimension and scan inwards from both ends, yielding the state after each step."""
    sort_indices = np.argsort(vectors.T, axis=1)
    sorted_lists = np.take_along_axis(vectors.T, sort_indices, axis=1)
    values = np.zeros_like(sorted_lists)
    unread_mask = np.ones_like(sorted_lists)
    length, prev_depth = len(vectors), 0
    for fraction in SCAN_FRACTIONS:
        depth = math.ceil(fraction * length / 2)
        for scan_slice in (
            slice(prev_depth, depth),
            slice(length - depth, length - prev_depth),
        ):
            np.put_along_axis(
                values, sort_indices[:, scan_slice], sorted_lists[:, scan_slice], axis=1
            )
            np.put_along_axis(unread_mask, sort_indices[:, scan_slice], 0, axis=1)
        prev_depth = depth
        yield _ScanState(
            values,
            unread_mask,
            sorted_lists[:, depth - 1],
            sorted_lists[:, length - depth],
        )


def _search_shard(query_block: pa.Table, shard: pa.Table, k: int) -> list[np.ndarray]:
    """Return each query's top ``k`` as ``HITS_SCHEMA`` columns. The shard must be sorted by id."""
    query_ids = query_block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    matrix = _to_padded_matrix(
        pa.chunked_array([*query_block["vector"].chunks, *shard["vector"].chunks])
    )
    queries = matrix[: len(query_block)]
    vectors = matrix[len(query_block) :]
    dtype = _choose_exact_dtype(queries, vectors)

    pending, hits = np.arange(len(queries)), []
    scan_states = _scan_sorted_lists(vectors.astype(dtype))
    while len(pending):
        state, unresolved = next(scan_states), []
        for batch in np.array_split(
            pending, math.ceil(len(pending) / QUERY_BATCH_SIZE)
        ):
            lower, upper = state.bounds(queries[batch].astype(dtype))
            resolved, rows, columns = _resolve_top_k(
                lower, upper, query_ids[batch, None] == candidate_ids, k
            )
            scores = (queries[batch[rows]] * vectors[columns]).sum(axis=1)
            hits.append((query_ids[batch[rows]], candidate_ids[columns], scores))
            unresolved.append(batch[~resolved])
        pending = np.concatenate(unresolved)
    return [np.concatenate(column) for column in zip(*hits)]


def _resolve_top_k(
    lower: np.ndarray, upper: np.ndarray, is_self_match: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a mask of resolved queries and the (query, candidate) indices of their top ``k``.

    If more than ``k`` candidates remain but all scores are exact, it is a tie and the query resolves.
    """
    lower[is_self_match] = -math.inf
    kth_index = max(lower.shape[1] - k, 0)
    eligible = (
        upper >= np.partition(lower, kth_index, axis=1)[:, kth_index, None]
    ) & ~is_self_match
    resolved = (np.count_nonzero(eligible, axis=1) <= k) | ~(
        eligible & (lower < upper)
    ).any(1)
    eligible[~resolved] = False
    rows, columns = np.divmod(np.flatnonzero(eligible), lower.shape[1])
    order = np.argsort(-lower[rows, columns], kind="stable")
    order = order[np.argsort(rows[order], kind="stable")]
    top_indices = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return resolved, rows[top_indices], columns[top_indices]


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    components, lengths = flatten_list_array(vectors)
    matrix = np.zeros((len(lengths), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = components
    return matrix


def _choose_exact_dtype(queries: np.ndarray, vectors: np.ndarray) -> type:
    """Return the fastest dtype that represents every score bound exactly."""
    max_bound = (np.abs(queries) @ np.abs(vectors).max(axis=0).astype(float)).max()
    return (
        np.float32 if max_bound < 2**23 else np.float64 if max_bound < 2**52 else object
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matches for every 20th embedding, quantized to steps of 1/64."""
    vector = quantize(col("embedding"), 64).alias("vector")
    vectors = load_embeddings(spark, data_dir).select("vec_id", vector)
    return top_k_search(vectors.where("vec_id % 20 = 0"), vectors, 20)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 20
"""
