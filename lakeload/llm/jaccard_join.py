"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate documents with identical shingle sets (*copies*), keeping one representative.
2. Count shingles across the corpus, sort each set by ascending frequency and choose an adaptive
   prefix. Most sets have too many unique shingles to match another and are pruned here.
3. Partition the remaining sets into bounded-size *cells* that co-locate likely matches.
4. Form a *tile* from each cell and from each pair of cells whose prefixes share enough shingles. A
   task generates a tile's candidate pairs by prefix filtering and verifies them on the full sets.

Two documents are compared in at most one tile, so their edge is counted once. A tile emits a
spanning forest and edge counts rather than pairs, and a large near-duplicate cluster is spread over
many tiles. The cluster's *core* holds the members so close to its leader that any two must match,
so comparisons within the core are skipped.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    floor,
    greatest,
    isnull,
    lit,
    min_by,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from lakeload.llm.arrays import lengths_to_offsets
from lakeload.llm.corpus import document_id, load_documents
from lakeload.llm.jaccard_sets import (
    adaptive_prefix,
    find_component_roots,
    find_similar_pairs,
    shingle_sets,
)
from lakeload.llm.ngram_tables import (
    Block,
    choose_bucket_count,
    count_words,
    explode_ngrams,
    join_counts,
    map_blocks,
    lookup_corpus_counts,
    build_word_blocks,
)
from lakeload.llm.workers import Columns, ddl_to_arrow_schema
from lakeload.operators.graph import connected_components
from lakeload.operators.joins import skew_join
from lakeload.session import get_shuffle_partitions
from lakeload.workspace import materialize, temporary_tables, unique_name

MEMBERS_SCHEMA = "doc_id long, block long, node long, n_shingles long, digest binary"
SHINGLE_SETS_SCHEMA = (
    "node long, copies long, size long, matches int, prefix int, shingles array<long>"
)
SPANNING_FOREST_SCHEMA = "node long, root long, links long"

# Approximate maximum documents and shingles per cell, and the minimum documents when splitting.
CELL_DOCS = 512
CELL_SHINGLES = 512 << 10
LEAST_CELL_DOCS = 32


def jaccard_components(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Find connected components of documents with exact Jaccard similarity >= ``threshold``.

    Shingles are ``words`` words long, and ASCII letters are lowercased first. Returns one row per
    input row: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the component,
    including the row's own) and ``n_links`` (the number of other rows it matches directly).

    A text with fewer words forms one shingle. A text that is null or has no words matches nothing,
    and long texts are not truncated. Duplicate rows are separate documents that match each other.
    ``component_id`` ignores null ids, so it is null only if every id in the component is. Empty
    input gives empty output. Other columns are ignored.
    """
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError("words must be 1 or more, and threshold above 0 and at most 1")
    least = Fraction(threshold).limit_denominator(1_000_000)
    with temporary_tables(docs.sparkSession) as store:
        blocks = store(build_word_blocks(docs, _lower))
        members = store(_build_members(blocks, words))
        representatives = store(
            members.where("n_shingles > 0")
            .groupBy("digest")
            .agg(*map(F.min, ["block", "node", "doc_id"]), count("*"))
            .toDF("digest", "block", "node", "first_id", "copies")
        )
        frequencies = store(_shingle_frequencies(blocks, words))
        sets = store(
            _build_prefixed_sets(blocks, representatives, frequencies, words, least)
        )
        cell_sets = store(_assign_cells(sets, store(_find_leaders(sets)), least))
        verified = _verify_candidates(
            cell_sets, store(_find_candidate_cell_pairs(cell_sets, least)), least
        )
        forest = store(verified.union(_build_core_edges(cell_sets)))
        return materialize(_label_components(members, representatives, forest))


def _lower(texts: pa.Array) -> pa.Array:
    return pc.ascii_lower(texts)


def _build_members(blocks: DataFrame, words: int) -> DataFrame:
    """Assign each document a unique ``node`` id and compute its shingle set's size and digest."""

    def summarize_block(block: Block) -> Columns:
        sets = shingle_sets(block, words)
        return {
            "doc_id": block.doc_ids,
            "block": np.full(len(sets), block.number),
            "node": block.number + np.arange(len(sets)),
            "n_shingles": list(map(len, sets)),
            "digest": list(map(xxh3_128_digest, sets)),
        }

    return map_blocks(blocks, summarize_block, MEMBERS_SCHEMA)


def _shingle_frequencies(blocks: DataFrame, words: int) -> DataFrame:
    def extract_shingles(block: Block) -> np.ndarray:
        return np.concatenate(shingle_sets(block, words))

    return join_counts(
        explode_ngrams(
            blocks, extract_shingles, choose_bucket_count(blocks, count_words(blocks))
        )
    )


def _build_prefixed_sets(
    blocks: DataFrame,
    representatives: DataFrame,
    frequencies: DataFrame,
    words: int,
    least: Fraction,
) -> DataFrame:
    """Build frequency-sorted sets and prefixes for the representatives that could match another."""
    arrow_schema = ddl_to_arrow_schema(SHINGLE_SETS_SCHEMA)

    def build_prefixes(block_rows: pa.Table, block_frequencies: pa.Table) -> pa.Table:
        if not block_rows:
            return arrow_schema.empty_table()
        block, records = Block.of(block_rows), []
        sets = shingle_sets(block, words)
        corpus_counts, _ = lookup_corpus_counts(np.concatenate(sets), block_frequencies)
        offsets = lengths_to_offsets(list(map(len, sets)))
        for representative in block_rows["originals"][0].as_py():
            i = representative["node"] - block.number
            other_counts = (
                corpus_counts[offsets[i] : offsets[i + 1]] - representative["copies"]
            )
            if prefixed_set := adaptive_prefix(sets[i], other_counts, least):
                records.append(representative | prefixed_set)
        return pa.Table.from_pylist(records, arrow_schema)

    node_list = collect_list(struct("node", "copies")).alias("originals")
    selected_blocks = blocks.join(
        representatives.groupBy("block").agg(node_list).hint("shuffle_hash"), "block"
    )
    return (
        selected_blocks.groupBy("block")
        .cogroup(frequencies.groupBy("block"))
        .applyInArrow(build_prefixes, SHINGLE_SETS_SCHEMA)
    )


def _build_postings(sets: DataFrame, *columns: str) -> DataFrame:
    return sets.selectExpr("explode(slice(shingles, 1, prefix)) AS shingle", *columns)


def _find_leaders(sets: DataFrame) -> DataFrame:
    """For each set that shares a prefix shingle, find the minimum node in its posting lists."""
    postings = _build_postings(sets, "node", "size")
    heads = postings.groupBy("shingle").agg(
        F.min("node").alias("head"), count("*").alias("sets")
    )
    shared_postings = skew_join(postings, heads.where("sets > 1"), ["shingle"])
    return shared_postings.groupBy("node", "size").agg(F.min("head").alias("leader"))


def _assign_cells(sets: DataFrame, leaders: DataFrame, least: Fraction) -> DataFrame:
    """Partition each leader's sets into cells. This affects the join's cost, never its result.

    Large clusters are also split finely enough to spread their tiles across all tasks. A set is in
    the core if its symmetric difference with the leader is at most ``(1 - t) / (1 + t)`` of its
    size, so by the triangle inequality all core pairs meet threshold ``t``. Each core is one
    ``unit``, as is each non-core cell.
    """
    splits_for_parallelism = math.isqrt(4 * get_shuffle_partitions(sets.sparkSession))
    num_splits = greatest(
        ceil(F.sum("size") / CELL_SHINGLES),
        ceil(count("*") / CELL_DOCS),
        F.least(floor(count("*") / LEAST_CELL_DOCS), lit(splits_for_parallelism)),
    )
    large_clusters = (
        leaders.groupBy("leader").agg(num_splits.alias("cuts")).where("cuts > 1")
    )
    centres = large_clusters.join(
        sets.selectExpr("node AS leader", "shingles AS centre"), "leader"
    )
    distance = "size + size(centre) - 2 * size(array_intersect(shingles, centre))"
    radius = (1 - least) / (1 + least)
    in_core = f"cuts IS NOT NULL AND ({distance}) * {radius.denominator} <= size * {radius.numerator}"
    return (
        sets.join(leaders.drop("size"), "node")
        .join(materialize(centres), "leader", "left")
        .withColumn("in_core", expr(in_core))
        .withColumn(
            "cell", expr("xxhash64(leader, in_core, pmod(xxhash64(node), cuts))")
        )
        .selectExpr(
            *sets.columns,
            "in_core",
            "cell",
            "if(in_core, xxhash64(leader), cell) AS unit",
        )
    )


def _build_core_edges(cell_sets: DataFrame) -> DataFrame:
    """Build ``SPANNING_FOREST_SCHEMA`` rows for the edges within each core."""
    core_nodes = cell_sets.where("in_core").select("unit", "node", "copies")
    cores = core_nodes.groupBy("unit").agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    return skew_join(core_nodes, cores, ["unit"]).selectExpr(
        "node", "root", "total - copies"
    )


def _find_candidate_cell_pairs(cell_sets: DataFrame, least: Fraction) -> DataFrame:
    """Return the cell pairs whose units pass the size and prefix-overlap filters."""
    bounds = [
        "min(size) AS smallest",
        "max(size) AS largest",
        "min(matches) AS matches",
    ]
    postings = _build_postings(cell_sets, "unit", "size", "matches")
    inverted_index = postings.groupBy("shingle", "unit").agg(*map(expr, bounds))
    left, right = (
        inverted_index.selectExpr(
            "shingle", f"struct(unit, smallest, largest, matches) AS {side}"
        )
        for side in ("one", "other")
    )
    cells = cell_sets.select("unit", "cell").distinct()
    return (
        left.join(right, "shingle")
        .where("one.unit < other.unit")
        .where(
            f"one.largest * {least.denominator} >= other.smallest * {least.numerator}"
        )
        .where(
            f"other.largest * {least.denominator} >= one.smallest * {least.numerator}"
        )
        .groupBy(
            col("one.unit").alias("low_unit"), col("other.unit").alias("high_unit")
        )
        .agg(expr("count(*) >= min(least(one.matches, other.matches)) AS enough"))
        .where("enough")
        .join(cells.toDF("low_unit", "low"), "low_unit")
        .join(cells.toDF("high_unit", "high"), "high_unit")
        .select("low", "high")
    )


def _verify_candidates(
    cell_sets: DataFrame, cell_pairs: DataFrame, least: Fraction
) -> DataFrame:
    """Return each matched node's component ``root`` and edge count (``links``) within each tile."""
    arrow_schema = ddl_to_arrow_schema(SPANNING_FOREST_SCHEMA)

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        src, dst = find_similar_pairs(tile, least)
        degrees = np.bincount(src, copies[dst], len(tile))
        degrees += np.bincount(dst, copies[src], len(tile))
        roots = nodes[find_component_roots(src, dst, len(tile))]
        columns = [
            column[degrees > 0] for column in (nodes, roots, degrees.astype(np.int64))
        ]
        return pa.table(columns, schema=arrow_schema)

    tile_cells = cell_pairs.selectExpr(
        "low", "high", "explode(array(low, high)) AS cell"
    )
    single_cell_tiles = cell_sets.where("NOT in_core").selectExpr(
        "*", "cell AS low", "cell AS high"
    )
    tiles = single_cell_tiles.unionByName(cell_sets.join(tile_cells, "cell"))
    return tiles.groupBy("low", "high").applyInArrow(
        verify_tile, SPANNING_FOREST_SCHEMA
    )


def _label_components(
    members: DataFrame, representatives: DataFrame, forest: DataFrame
) -> DataFrame:
    """Merge per-tile forests into components and propagate the results to exact duplicates."""
    components = connected_components(
        forest.select("node"), forest.select("node", "root")
    )
    degrees = forest.groupBy("node").agg(F.sum("links").alias("links"))
    matched = materialize(
        representatives.join(components.join(degrees, "node"), "node", "left")
        .selectExpr(
            "digest",
            "first_id",
            "coalesce(component, node) AS component",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
        .where("n_links > 0")
    )
    component_ids = matched.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labelled = skew_join(matched, component_ids, ["component"])
    return members.join(labelled, "digest", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of :func:`jaccard_components`.

    The row with the lowest id is kept, with nulls last and ties broken by a hash of the text. Rows
    are keyed on both id and text, so dissimilar texts with a shared or null id are all kept, and
    such an id does not become a hot key. Rows with the same id and text are deduplicated even if
    they have no words. Empty input gives empty output.
    """
    fingerprint = xxhash64(document_id(), "text")
    key_expr = concat_ws(":", document_id(), fingerprint)
    key_col = unique_name("key")
    components = jaccard_components(
        docs.withColumn("doc_id", fingerprint), words, threshold
    )
    matched = components.where("n_links > 0").selectExpr(
        "doc_id AS fingerprint", "component_id"
    )
    ids = docs.select(
        document_id(), fingerprint.alias("fingerprint"), key_expr.alias(key_col)
    )
    members = materialize(ids.distinct().join(matched.distinct(), "fingerprint"))

    sort_key = struct(isnull("doc_id"), "doc_id", "fingerprint")
    keys_to_keep = members.groupBy("component_id").agg(
        min_by(key_col, sort_key).alias(key_col)
    )
    keys_to_drop = materialize(
        members.select(key_col).join(keys_to_keep, key_col, "left_anti")
    )
    distinct_docs = docs.withColumn(key_col, key_expr).dropDuplicates([key_col])
    return distinct_docs.join(keys_to_drop, key_col, "left_anti").drop(key_col)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all documents using three-word shingles and a Jaccard threshold of 0.9."""
    return jaccard_components(load_documents(spark, data_dir), words=3, threshold=0.9)
