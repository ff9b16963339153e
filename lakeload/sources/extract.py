"""Parallel JDBC reads of a database table, partitioned by key range.

The ranges cover every row exactly once, including rows with null keys. Filters and projections are
pushed down to the database, so only the requested rows and columns are transferred.
"""

import datetime
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from itertools import islice, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, spark_partition_id
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from lakeload.functions.names import column
from lakeload.sources.database import (
    KeyValue,
    Table,
    combine_predicates,
    parse_key,
    sql_literal,
)
from lakeload.workspace import materialize_sequentially

TIMESTAMP_TYPES = (TimestampNTZType, TimestampType)
SPLITTABLE_TYPES = (IntegralType, DecimalType, DateType, *TIMESTAMP_TYPES)

MICROSECOND = datetime.timedelta(microseconds=1)


@dataclass(frozen=True)
class SplitConfig:
    """Configuration for partitioning a read across parallel readers.

    Attributes:
        readers: The number of equal-width key ranges.
        column: The split column. Defaults to the first column of the primary key.
        max_width: The maximum number of keys (or days) per range. Ranges are added as needed, one
            task each. They are read eagerly in batches, and gaps between keys are skipped.
        bounds: The inclusive lower and upper key bounds. Other rows are excluded, and the database
            is not queried for its minimum and maximum.
        boundary_query: A query whose first row contains the ``bounds``.
        cut_points: Keys at which a new range starts, instead of equal-width ranges. Use quantiles
            to balance readers over sparse keys. A hot key that spans several quantiles gets one
            reader per occurrence, with its range's rows bucketed by an integer primary key.
        fall_back_to_one: Use a single reader instead of raising if there is no usable split column.
        tag: The name of an extra column containing each row's zero-based range index.
    """

    readers: int = 4
    column: str | None = None
    max_width: int | None = None
    bounds: tuple[KeyValue, KeyValue] | None = None
    boundary_query: str | None = None
    cut_points: Sequence[KeyValue] | None = None
    fall_back_to_one: bool = False
    tag: str | None = None

    def __post_init__(self) -> None:
        if self.readers < 1 or (self.max_width is not None and self.max_width < 1):
            raise ValueError("readers and max_width must be at least 1")
        if self.bounds and self.boundary_query:
            raise ValueError("give bounds or a boundary query, not both")
        if self.max_width and self.cut_points is not None:
            raise ValueError("give a width limit or cut points, not both")


@dataclass(frozen=True)
class KeyRange:
    """The half-open key range ``[start, end)``; ``None`` leaves that side unbounded.

    ``share`` is a SQL predicate selecting one reader's bucket when the range has several readers.
    """

    number: int = 0
    start: KeyValue | None = None
    end: KeyValue | None = None
    share: str | None = None

    def condition(self, key: str) -> str | None:
        """Build the range's SQL predicate. A range with no lower bound also matches null keys."""
        upper_predicate = (
            None if self.end is None else f"{key} < {sql_literal(self.end)}"
        )
        if self.start is None:
            return upper_predicate and f"{upper_predicate} OR {key} IS NULL"
        return combine_predicates(
            f"{key} >= {sql_literal(self.start)}", upper_predicate, self.share
        )


@dataclass(frozen=True)
class Extract:
    """An extracted DataFrame and its number of key ranges, including empty ones."""

    rows: DataFrame
    range_count: int


def extract(
    table: Table,
    *,
    columns: Sequence[str] | None = None,
    where: str | None = None,
    equals: Mapping[str, object] | None = None,
    split: SplitConfig = SplitConfig(),
) -> Extract:
    """Scan a table in parallel.

    ``where`` is a predicate in the database's SQL dialect and uses the database's collation.
    ``equals`` maps columns to values that must match exactly, regardless of collation.
    """
    projection = [
        column(table.field(name).name) for name in columns or table.schema.names
    ]
    key = _resolve_split_column(table, split)
    ranges, range_count, sql_key = [KeyRange()], 1, None
    if key is not None:
        sql_key = table.sql_column(key.name)
        bounds = _get_configured_bounds(table, key, split)
        if bounds:
            lower, upper = map(sql_literal, bounds)
            where = combine_predicates(where, f"{sql_key} BETWEEN {lower} AND {upper}")
        ranges, range_count = _plan_key_ranges(table, key, split, bounds, where)

    def scan(batch: Sequence[KeyRange]) -> DataFrame:
        predicates = [combine_predicates(where, r.condition(sql_key)) for r in batch]
        df = table.database.read(table.sql_name, predicates)
        for name, value in (equals or {}).items():
            df = df.where(_matches_exactly(table.field(name), value))
        if not split.tag:
            return df.select(projection)
        range_indices = expr(f"array({', '.join(f'{r.number}L' for r in batch)})")
        return df.select(
            *projection, range_indices[spark_partition_id()].alias(split.tag)
        )

    max_connections = table.database.max_connections
    if split.max_width:
        return Extract(
            materialize_sequentially(map(scan, _batch_ranges(ranges, max_connections))),
            range_count,
        )
    return Extract(scan(ranges).coalesce(max_connections), range_count)


def _batch_ranges(
    ranges: Iterable[KeyRange], batch_size: int
) -> Iterator[list[KeyRange]]:
    remaining = iter(ranges)
    while batch := list(islice(remaining, batch_size)):
        yield batch


def _matches_exactly(field: StructField, value: object) -> Column:
    """Build an exact-match filter: the database prefilters, then Spark compares string bytes."""
    col = column(field.name)
    if value is None:
        return col.isNull()
    if isinstance(field.dataType, StringType):
        # Use BETWEEN: with an equality, the optimizer would constant-fold the binary comparison.
        return col.between(value, value) & (
            col.cast("binary") == lit(value).cast("binary")
        )
    return col == value


def _resolve_split_column(table: Table, split: SplitConfig) -> StructField | None:
    """Return the split column, or ``None`` if a single reader should be used."""
    needs_key = any(
        [split.max_width, split.bounds, split.boundary_query, split.cut_points]
    )
    name = split.column or next(iter(table.primary_key), None)
    key = table.field(name) if name else None
    if key is None or not isinstance(key.dataType, SPLITTABLE_TYPES):
        if needs_key or not (split.readers == 1 or split.fall_back_to_one):
            raise ValueError(
                f"{table.name} has no primary key or split column of a number, date or time type; "
                "name one, use one reader or allow the fall-back"
            )
        return None
    if split.max_width and not isinstance(key.dataType, (IntegralType, DateType)):
        raise ValueError(
            f"a width limit needs an integer or date column, and {key.name} is neither"
        )
    return key if needs_key or split.readers > 1 else None


def _get_configured_bounds(
    table: Table, key: StructField, split: SplitConfig
) -> tuple[KeyValue, KeyValue] | None:
    if split.boundary_query is None:
        return split.bounds
    row = table.database.first_row(split.boundary_query)
    if len(row) != 2 or None in row:
        raise ValueError(
            "a boundary query must return the smallest and the greatest key to read"
        )
    return parse_key(row[0], key.dataType), parse_key(row[1], key.dataType)


def _plan_key_ranges(
    table: Table,
    key: StructField,
    split: SplitConfig,
    bounds: tuple[KeyValue, KeyValue] | None,
    where: str | None,
) -> tuple[Iterable[KeyRange], int]:
    """Return the key ranges to read and the total range count, including empty ranges."""
    if split.cut_points is not None:
        ranges = _ranges_from_cut_points(table, split.cut_points)
        return ranges, len(ranges)
    bounds = bounds or table.bounds(key.name, where)
    if bounds is None or bounds[0] > bounds[1]:
        return [KeyRange()], split.readers
    even_ranges = EvenRanges.covering(
        key.dataType, bounds, split.readers, split.max_width
    )
    if split.max_width:
        return (
            _skip_empty_ranges(table, key.name, even_ranges, where),
            even_ranges.count,
        )
    return [
        even_ranges.range(index) for index in range(even_ranges.count)
    ], even_ranges.count


def _ranges_from_cut_points(
    table: Table, cut_points: Sequence[KeyValue]
) -> list[KeyRange]:
    counts = Counter(cut_points)
    key_fields = map(table.field, table.primary_key)
    id_column = next(
        (f.name for f in key_fields if isinstance(f.dataType, IntegralType)), None
    )
    ranges = []
    for start, end in pairwise([None, *sorted(counts), None]):
        bucket_predicates = [None]
        if id_column and counts[start] > 1:
            bucket_expr = f"{{fn MOD({table.sql_column(id_column)}, {counts[start]})}}"
            bucket_predicates = [
                f"{bucket_expr} IN ({i}, {-i})" for i in range(counts[start])
            ]
        for predicate in bucket_predicates:
            ranges.append(KeyRange(len(ranges), start, end, predicate))
    return ranges


def _skip_empty_ranges(
    table: Table, name: str, ranges: "EvenRanges", where: str | None
) -> Iterator[KeyRange]:
    """Yield the first range and each later non-empty range, so key gaps don't create empty tasks.

    Finding the next key takes one index seek, and only one range is held in memory at a time.
    """
    key_range = ranges.range(0)
    yield key_range
    while key_range.end is not None:
        seek_predicate = f"{table.sql_column(name)} >= {sql_literal(key_range.end)}"
        if (
            next_key := table.least(name, combine_predicates(where, seek_predicate))
        ) is None:
            return
        key_range = ranges.range(min(ranges.number_of(next_key), ranges.count - 1))
        yield key_range


@dataclass(frozen=True)
class EvenRanges:
    """``count`` equal-width ranges spanning ``width`` key ordinals, starting at ``first``."""

    data_type: DataType
    first: int
    width: int
    count: int

    @classmethod
    def covering(
        cls,
        data_type: DataType,
        bounds: tuple[KeyValue, KeyValue],
        min_count: int,
        max_width: int | None = None,
    ) -> "EvenRanges":
        """Split ``bounds`` into the fewest ranges that satisfy ``min_count`` and ``max_width``."""
        first, last = (_key_to_ordinal(bound, data_type) for bound in bounds)
        width = last - first + 1
        required_count = -(-width // max_width) if max_width else 1
        return cls(data_type, first, width, max(min_count, required_count))

    def number_of(self, key: KeyValue) -> int:
        """Return the index of the range containing ``key``."""
        return (
            (_key_to_ordinal(key, self.data_type) - self.first)
            * self.count
            // self.width
        )

    def range(self, index: int) -> KeyRange:
        """Return a range by index. The outer ranges are open-ended to cover concurrent inserts."""
        return KeyRange(index, self._edge(index), self._edge(index + 1))

    def _edge(self, index: int) -> KeyValue | None:
        if index in (0, self.count):
            return None
        return _ordinal_to_key(
            self.first - (-index * self.width // self.count), self.data_type
        )


def _key_to_ordinal(key: KeyValue, data_type: DataType) -> int:
    """Convert a key to an integer in its type's smallest unit, so range arithmetic is exact."""
    if isinstance(data_type, TIMESTAMP_TYPES):
        return (key - datetime.datetime.min) // MICROSECOND
    if isinstance(data_type, DateType):
        return key.toordinal()
    if isinstance(data_type, DecimalType):
        return int(Fraction(key) * 10**data_type.scale)
    return int(key)


def _ordinal_to_key(ordinal: int, data_type: DataType) -> KeyValue:
    if isinstance(data_type, TIMESTAMP_TYPES):
        return datetime.datetime.min + ordinal * MICROSECOND
    if isinstance(data_type, DateType):
        return datetime.date.fromordinal(ordinal)
    if isinstance(data_type, DecimalType):
        return Decimal(f"{ordinal}e-{data_type.scale}")
    return ordinal
