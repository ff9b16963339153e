"""Mix corpus sources to target weights, interleaved so the weights hold throughout the output.

Each source's documents are shuffled, concatenated, repeated if needed to reach its target, and split
into blocks with a fixed word count. Output slots are assigned to sources by mapping the van der
Corput sequence through their cumulative weights. A source's n-th slot gets its n-th block.

Everything except the plan, which has one row per source, is a DataFrame operation. Each source is
distributed across many tasks, and the mix is deterministic for a given input and seed.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, cycle

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    expr,
    from_json,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
    try_element_at,
    xxhash64,
)

from lakeload.functions.names import column
from lakeload.llm.corpus import (
    WORD_PATTERN,
    document_id,
    load_documents,
    sanitized_text,
)
from lakeload.llm.workers import ddl_to_arrow_schema
from lakeload.session import get_shuffle_partitions
from lakeload.workspace import materialize, unique_name

# Limits the size of the plan, which is collected to the driver and broadcast.
MAX_SOURCES = 100_000

# Maximum output positions one task fills with the same row. Keys above this are treated as hot keys.
HOT_REPEATS = 10_000

PLAN_SCHEMA = (
    "source_no int, planned string, source_size long, target double, goal long"
)

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a source mix.

    ``weights`` is either a mapping by source, where missing sources get weight 0, or a sequence
    cycled over the sources in code point order, nulls last. The total word budget is ``scale`` times
    the corpus word count, and each source is capped at ``max_epochs`` times its own word count.
    """

    weights: Weights = (5, 2, 1)
    scale: float = 1.5
    max_epochs: int = 2
    block_words: int = 1024
    seed: int = 0

    def targets(self, sizes: Mapping[str | None, int]) -> dict[str | None, Fraction]:
        """Return target word counts in source order, redistributing capped sources' shortfall."""
        sources = sorted(sizes, key=lambda source: (source is None, source))
        if isinstance(self.weights, Mapping):
            weights = {
                source: Fraction(self.weights.get(source, 0)) for source in sources
            }
        else:
            weights = dict(zip(sources, cycle(map(Fraction, self.weights))))
        if (
            min([self.scale, self.max_epochs, self.block_words - 1, *weights.values()])
            < 0
        ):
            raise ValueError(
                "nothing in a recipe may be negative, and a block needs a word"
            )
        targets = dict.fromkeys(sources, Fraction(0))
        remaining_words = Fraction(self.scale) * sum(sizes.values())
        remaining_weight = sum(weights.values())
        # Process sources in the order they would hit their cap, so a single pass is enough.
        for source in sorted(
            filter(weights.get, sources), key=lambda s: sizes[s] / weights[s]
        ):
            max_words = Fraction(self.max_epochs * sizes[source])
            targets[source] = min(
                remaining_words * weights[source] / remaining_weight, max_words
            )
            remaining_words = remaining_words - targets[source]
            remaining_weight = remaining_weight - weights[source]
        return targets


@dataclass(frozen=True)
class MixPlan:
    """A planned mix of documents, each identified by ``row``.

    ``documents`` holds each document's ``doc_id`` and ``size`` in words, plus its source's
    ``source_size`` and ``target``. Each ``schedule`` row assigns ``words`` words of a document,
    starting at ``first_word``, to word offset ``position`` of ``slot`` for the given ``epoch``.
    """

    documents: DataFrame
    schedule: DataFrame

    def words_taken(self) -> DataFrame:
        """Return every document with ``taken``, its word count in the mix across all epochs."""
        word_counts = self.schedule.groupBy("row").agg(F.sum("words").alias("taken"))
        return self.documents.join(word_counts, "row", "left").selectExpr(
            "doc_id", "size", "source_size", "target", "coalesce(taken, 0) AS taken"
        )


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> MixPlan:
    """Plan a mix of ``docs`` in which each ``source`` contributes its rounded target word count.

    Null is treated as a separate source. Text that is null or has no words has size 0 and is not
    scheduled; long text spans as many slots as needed. Duplicate rows and rows with null ids count
    as separate documents. Empty input gives an empty mix. Other columns are ignored.
    """
    spark = docs.sparkSession
    doc_sizes = materialize(
        docs.select(
            monotonically_increasing_id().alias("row"),
            document_id(),
            col("source").cast("string"),
            _digest().alias("digest"),
            regexp_count(sanitized_text(), lit(WORD_PATTERN))
            .cast("long")
            .alias("size"),
        )
    )
    source_sizes = dict(doc_sizes.groupBy("source").sum("size").take(MAX_SOURCES + 1))
    if len(source_sizes) > MAX_SOURCES:
        raise ValueError(f"a mix can weigh {MAX_SOURCES} sources at most")
    targets = config.targets(source_sizes)
    rounded_targets = [round(target) for target in targets.values()]
    columns = [
        range(len(rounded_targets)),
        targets,
        map(source_sizes.get, targets),
        map(float, targets.values()),
    ]
    plan = pa.table(
        [*map(list, columns), rounded_targets], schema=ddl_to_arrow_schema(PLAN_SCHEMA)
    )
    documents = doc_sizes.join(
        broadcast(spark.createDataFrame(plan)), expr("source <=> planned")
    )

    slots = _assign_slots(
        spark, [math.ceil(target / config.block_words) for target in rounded_targets]
    )
    schedule = _build_block_segments(documents, config).join(
        slots, ["source_no", "block"]
    )
    return MixPlan(documents, schedule.drop("source_no", "block"))


def _digest() -> Column:
    return xxhash64(document_id(), col("source").cast("string"), sanitized_text())


def _num_buckets(spark: SparkSession) -> int:
    return 4 * get_shuffle_partitions(spark)


def _with_offsets(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``offset``, each source's exclusive prefix sum of ``size`` by ``lane``, then ``order_by``.

    Each ``lane`` is a bucket sorted by one task; only bucket totals are combined across a source.
    """
    bucket_totals = df.groupBy("source_no", "lane").agg(F.sum("size").alias("size"))
    bucket_offsets = bucket_totals.selectExpr(
        "source_no",
        "lane",
        "sum(size) OVER (PARTITION BY source_no ORDER BY lane) - size AS base",
    )
    bucket_window = Window.partitionBy("source_no", "lane").orderBy(*order_by)
    running_total = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = col("base") + running_total - col("size")
    return df.join(bucket_offsets, ["source_no", "lane"]).withColumn("offset", offset)


def _assign_slots(spark: SparkSession, quotas: Sequence[int]) -> DataFrame:
    """Assign each ``slot`` a ``source_no`` and a ``block``, its rank among that source's slots.

    A slot's van der Corput point is its bit-reversed index. With a power-of-two slot count, the
    points are a permutation of the indices, so each source gets exactly its quota. Slots whose
    points fall outside the total quota are left unassigned.
    """
    total = sum(quotas)
    bits = max(total - 1, 1).bit_length()
    active_sources = [source_no for source_no, quota in enumerate(quotas) if quota]
    points = spark.range(
        1 << bits, numPartitions=get_shuffle_partitions(spark)
    ).selectExpr(
        "id AS slot",
        f"double(conv(reverse(lpad(bin(id), {bits}, '0')), 2, 10)) AS point",
        f"id DIV {math.ceil((1 << bits) / _num_buckets(spark))} AS lane",
        "1L AS size",
    )
    splits = [
        -math.inf,
        *accumulate((quotas[source_no] for source_no in active_sources), initial=0),
        math.inf,
    ]
    bucketized = Bucketizer(
        splits=splits, inputCol="point", outputCol="share"
    ).transform(points)
    source_numbers = from_json(lit(str(active_sources)), "array<int>")
    assigned_slots = bucketized.where(col("point") < total).withColumn(
        "source_no", try_element_at(source_numbers, col("share").cast("int"))
    )
    return _with_offsets(assigned_slots, ["slot"]).selectExpr(
        "slot", "source_no", "offset AS block"
    )


def _build_block_segments(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Split documents into the segments that fill each source's blocks, up to ``goal`` words."""
    num_buckets = _num_buckets(documents.sparkSession)
    block_size = config.block_words
    shuffled = (
        documents.where("size > 0 AND goal > 0")
        .withColumn("epoch", expr("explode(sequence(0L, (goal - 1) DIV source_size))"))
        .withColumn("lot", xxhash64("digest", "epoch", lit(config.seed)))
        .withColumn(
            "lane", expr(f"((epoch << 32) + (lot >> 32)) * {num_buckets} >> 32")
        )
    )
    return (
        _with_offsets(shuffled, ["lot", "doc_id", "row"])
        .where("offset < goal")
        .withColumn("end", expr("least(offset + size, goal)"))
        .selectExpr(
            "*",
            f"explode(sequence(offset DIV {block_size}, (end - 1) DIV {block_size})) AS block",
        )
        .withColumn("start", expr(f"greatest(offset, block * {block_size})"))
        .selectExpr(
            *[
                "source_no",
                "block",
                "row",
                "doc_id",
                "source",
                "digest",
                "size",
                "epoch",
            ],
            f"start - block * {block_size} AS position",
            "start - offset AS first_word",
            f"least(end, (block + 1) * {block_size}) - start AS words",
        )
    )


def mix_documents(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return the rows of ``docs``, with all columns, sampled and ordered according to the mix plan.

    Texts are never truncated. The document that crosses a source's target is included if at least
    half of it is scheduled. Rows with the same id, source and text are interchangeable and may make
    up any fraction of the input. Nulls, empty texts and empty input behave as in :func:`plan_mix`.
    """
    join_key = unique_name("key")
    position_col = unique_name("places")
    first_position = F.min(struct("slot", "position")).alias("place")
    positions = (
        plan_mix(docs, config)
        .schedule.groupBy("row", "epoch", "doc_id", "digest", "size")
        .agg(F.sum("words").alias("words"), first_position)
        .where("2 * words >= size")
        .select(
            concat_ws(":", "doc_id", "digest").alias(join_key),
            col("place").alias(position_col),
        )
    )
    # Use a string join key: a struct key would be cast, causing a second shuffle of the texts.
    keyed_docs = docs.withColumn(join_key, concat_ws(":", document_id(), _digest()))
    mixed = _join_positions_to_rows(materialize(positions), keyed_docs, join_key)
    return mixed.orderBy(position_col).select(*map(column, docs.columns))


def _join_positions_to_rows(positions: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Join the materialized ``positions`` to ``df``, deduplicated on ``key``.

    The deduplication and join share one shuffle, whose skewed partitions Spark can't split. Rows
    with hot keys are materialized first so their positions stay distributed across many tasks.
    """
    hot_keys = materialize(
        positions.groupBy(key).count().where(col("count") > HOT_REPEATS).select(key)
    )
    deduplicated = df.dropDuplicates([key])
    if hot_keys.isEmpty():
        return deduplicated.join(positions, key)
    hot_rows = materialize(df.join(hot_keys, key, "left_semi").dropDuplicates([key]))
    non_hot_joined = deduplicated.join(positions.join(hot_keys, key, "left_anti"), key)
    return non_hot_joined.unionByName(positions.join(hot_rows, key))


def source_mix_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes under the default :class:`MixConfig`."""
    return plan_mix(load_documents(spark, data_dir)).words_taken()
