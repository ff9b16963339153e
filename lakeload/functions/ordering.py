"""Sort specifications that expose their column names to operators."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column

from lakeload.functions.names import column, quote_identifier


@dataclass(frozen=True)
class SortKey:
    """One column of a sort order. Build it with :func:`asc` or :func:`desc`."""

    name: str
    descending: bool
    nulls_last: bool

    def sort_order(self) -> Column:
        """Return the key as a sort expression for ``orderBy``."""
        col = column(self.name)
        if self.descending:
            return col.desc_nulls_last() if self.nulls_last else col.desc_nulls_first()
        return col.asc_nulls_last() if self.nulls_last else col.asc_nulls_first()

    def sql(self) -> str:
        """Return the key as a SQL ``ORDER BY`` expression."""
        direction = "DESC" if self.descending else "ASC"
        return f"{quote_identifier(self.name)} {direction} NULLS {'LAST' if self.nulls_last else 'FIRST'}"


def asc(name: str, nulls_last: bool = False) -> SortKey:
    """Create an ascending sort key. As in Spark, nulls sort first by default."""
    return SortKey(name, descending=False, nulls_last=nulls_last)


def desc(name: str, nulls_last: bool = True) -> SortKey:
    """Create a descending sort key. As in Spark, nulls sort last by default."""
    return SortKey(name, descending=True, nulls_last=nulls_last)


def to_sort_columns(keys: Sequence[SortKey]) -> list[Column]:
    """Convert ``keys`` to sort expressions for ``orderBy``."""
    return [key.sort_order() for key in keys]
