"""Expressions for serializing and parsing the fields of delimited text records."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    date_format,
    explode,
    lit,
    replace,
    split,
    unhex,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StructType,
    TimestampType,
)

# Line readers strip the BOM from the start of a file.
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def split_fields(record: Column, separator: str, limit: int = -1) -> Column:
    """Split a record on a literal separator, preserving empty fields, including trailing ones.

    With a ``limit``, the last field contains the rest of the record.
    """
    return split(record, re.escape(separator), limit)


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator expression so downstream filters don't re-evaluate it.

    Spark otherwise inlines an expression into every predicate that references its result.
    """
    return explode(array(value))


def escape(text: Column, separator: str) -> Column:
    """Replace backslashes, separators and line breaks in ``text`` with escape sequences."""
    for character, sequence in _escape_sequences(separator):
        text = replace(text, lit(character), lit(sequence))
    return text


def unescape(field: Column, separator: str) -> Column:
    """Decode the escape sequences produced by :func:`escape`."""
    text = field
    for character, sequence in reversed(_escape_sequences(separator)):
        text = replace(text, lit(sequence), lit(character))
    return when(field.contains("\\"), text).otherwise(field)


def _escape_sequences(separator: str) -> list[tuple[str, str]]:
    """Return a (character, escape sequence) pair for each special character.

    No sequence contains the separator or ends in a backslash, so a record can be split first and
    its fields unescaped afterwards by plain string replacement.
    """
    octal_escapes = [
        (character, "".join(f"\\{byte:03o}" for byte in character.encode()))
        for character in ("\\", separator, BYTE_ORDER_MARK)
    ]
    return [*octal_escapes, ("\n", "\\n"), ("\r", "\\r")]


def to_text(value: Column, data_type: DataType) -> Column:
    """Serialize a scalar to text that round-trips through :func:`from_text` in any session."""
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        raise TypeError(f"a text field cannot hold {data_type.simpleString()}")
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    if isinstance(data_type, TimestampType):
        return date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX")
    return value.cast("string")


def from_text(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is invalid."""
    return (
        unhex(text) if isinstance(data_type, BinaryType) else text.try_cast(data_type)
    )
