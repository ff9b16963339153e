"""Safe handling of externally supplied column names and strings."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StructType


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier, so dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return a column reference, treating ``name`` literally."""
    return col(quote_identifier(name))


def sql_string_literal(text: str) -> str:
    """Quote and escape ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def resolve_name(requested: str, names: Iterable[str], kind: str) -> str:
    """Resolve ``requested`` in ``names`` by exact match, then by unique case-insensitive match."""
    names = list(names)
    if requested in names:
        return requested
    matches = [name for name in names if name.lower() == requested.lower()]
    if len(matches) != 1:
        reason = "ambiguous" if matches else "unknown"
        raise ValueError(
            f"{reason} {kind} {requested!r}; found {', '.join(names) or 'none'}"
        )
    return matches[0]


def get_column_type(schema: StructType, name: str) -> DataType:
    """Return a column's data type, even if the database changed the case of its name."""
    return schema[resolve_name(name, schema.names, "column")].dataType
