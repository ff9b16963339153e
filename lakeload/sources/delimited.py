"""Formats that store each row as a delimited record: text files and SequenceFiles.

Records are serialized and parsed with column expressions rather than the CSV source, for two
reasons. First, string and non-string columns have separate null tokens. Second, special
characters are escaped instead of quoted, so a record never spans lines and large files remain
splittable.

These readers expect well-formed input and fail on malformed records. For files from other systems,
see :mod:`lakeload.sources.raw_text`.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, Self, get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    raise_error,
    size,
    translate,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from lakeload.functions.fields import (
    evaluate_once,
    escape,
    from_text,
    split_fields,
    to_text,
    unescape,
)
from lakeload.functions.names import column
from lakeload.sources import hadoop_pairs
from lakeload.sources.formats import FileFormat, WriteMode

EscapeMode = Literal["escape", "blank", "none"]

# Escaping never produces this token, so nulls cannot collide with string values.
NULL_MARKER = "\\N"

# Non-alphanumeric characters that occur in numbers, dates and timestamps.
NUMBER_PUNCTUATION = "+-.: "


@dataclass(frozen=True, kw_only=True)
class RecordFormat(FileFormat):
    """Base class for formats that delimit fields with a single-character separator.

    ``protection`` controls how separators and line breaks inside a value are handled:

    * ``escape`` writes them as backslash sequences, which are unescaped on read.
    * ``blank`` replaces each with a space, for consumers that don't support escaping.
    * ``none`` writes values unchanged. The last field may contain separators; a value that would
      shift the fields or split the record fails the write.

    A value that equals its column's null token reads back as null, unless the schema declares the
    column non-nullable. Use :meth:`lossless` to avoid this.
    """

    embeds_schema = False

    separator: str = ","
    null_string: str = "null"
    null_other: str = "null"
    protection: EscapeMode = "escape"

    def __post_init__(self) -> None:
        super().__post_init__()
        if (
            len(self.separator) != 1
            or self.separator.isalnum()
            or self.separator in "\\\r\n"
        ):
            raise ValueError(f"{self.separator!r} cannot separate fields")
        if set(self.null_string + self.null_other) & {self.separator, "\r", "\n"}:
            raise ValueError("a null token cannot hold the separator or a line break")
        if self.protection not in get_args(EscapeMode):
            raise ValueError(f"unknown protection {self.protection!r}")

    @classmethod
    def lossless(cls, **options: str) -> Self:
        """Create a variant of this format in which every value round-trips unchanged."""
        null_tokens = {"null_string": NULL_MARKER, "null_other": NULL_MARKER}
        return cls(protection="escape", **null_tokens, **options)

    def render(self, schema: StructType) -> Column:
        """Build an expression that serializes a row of ``schema`` as a delimited record."""
        last_field = schema.fields[-1]
        fields = [
            self._render_field(field, is_last=field is last_field) for field in schema
        ]
        return concat_ws(self.separator, *fields)

    def parse(
        self,
        df: DataFrame,
        schema: StructType | None,
        passthrough_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Parse the ``value`` column into typed columns, followed by ``passthrough_columns``."""
        if schema is None:
            raise ValueError(f"{type(self).__name__} files hold no schema; declare one")
        limit = len(schema) if self.protection == "none" else -1
        split_expr = split_fields(col("value"), self.separator, limit)
        fields = col("fields")
        error_message = concat(lit(f"expected {len(schema)} fields in: "), "value")
        values = [
            self._parse_field(get(fields, i), field) for i, field in enumerate(schema)
        ]
        return (
            df.withColumn("fields", evaluate_once(split_expr))
            .where(assert_true(size(fields) == len(schema), error_message).isNull())
            .select(*values, *passthrough_columns)
        )

    def _render_field(self, field: StructField, is_last: bool) -> Column:
        text = to_text(column(field.name), field.dataType)
        escape_mode = self._protection_of(field)
        if escape_mode == "escape":
            text = escape(text, self.separator)
        elif escape_mode == "blank":
            text = translate(text, self.separator + "\r\n", "   ")
        elif escape_mode == "none" and not is_last:
            error_expr = raise_error(f"a value of {field.name} holds the separator")
            text = when(text.contains(self.separator), error_expr).otherwise(text)
        return coalesce(text, lit(self._null_token_of(field)))

    def _parse_field(self, text: Column, field: StructField) -> Column:
        value = (
            unescape(text, self.separator)
            if self._protection_of(field) == "escape"
            else text
        )
        if not isinstance(field.dataType, StringType):
            error_expr = raise_error(concat(lit(f"unreadable {field.name}: "), text))
            value = coalesce(from_text(value, field.dataType), error_expr)
        if field.nullable:
            value = when(text != self._null_token_of(field), value)
        return value.alias(field.name)

    def _protection_of(self, field: StructField) -> EscapeMode | None:
        is_unsafe = (
            isinstance(field.dataType, StringType)
            or self.separator in NUMBER_PUNCTUATION
        )
        return self.protection if is_unsafe else None

    def _null_token_of(self, field: StructField) -> str:
        return (
            self.null_string
            if isinstance(field.dataType, StringType)
            else self.null_other
        )


@dataclass(frozen=True, kw_only=True)
class Delimited(RecordFormat):
    """Headerless UTF-8 text with one record per line."""

    line_ending: str = "\n"

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.line_ending not in ("\n", "\r\n", "\r"):
            raise ValueError(f"{self.line_ending!r} is not a line ending")

    def read(
        self, spark: SparkSession, path: str, schema: StructType | None
    ) -> DataFrame:
        return self.parse(spark.read.text(path), schema)

    def write(self, df: DataFrame, path: str, mode: WriteMode) -> None:
        line = self.render(df.schema)
        if self.protection == "none":
            error_expr = raise_error("a value holds a line break")
            line = when(line.rlike("[\r\n]"), error_expr).otherwise(line)
        lines_df = df.select(line.alias("value"))
        lines_df.write.mode(mode).text(
            path, compression=self.codec, lineSep=self.line_ending
        )


@dataclass(frozen=True, kw_only=True)
class PlainText(Delimited):
    """Delimited text that treats backslashes literally, for compatibility with other systems."""

    protection: EscapeMode = "none"


@dataclass(frozen=True, kw_only=True)
class SequenceFile(RecordFormat):
    """Hadoop text key-value pairs: the key is a row's first field and the value is the full record.

    Writes must target a new folder; append and overwrite are not supported.
    """

    codecs = tuple(hadoop_pairs.CODECS)

    separator: str = "\t"
    protection: EscapeMode = "none"

    def read_pairs(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the raw ``key`` and ``value`` strings."""
        return hadoop_pairs.read(spark, path)

    def read(
        self, spark: SparkSession, path: str, schema: StructType | None
    ) -> DataFrame:
        return self.parse(self.read_pairs(spark, path), schema)

    def write(self, df: DataFrame, path: str, mode: WriteMode) -> None:
        if mode != "errorifexists":
            raise ValueError("a SequenceFile can only be written to a new folder")
        key = self.render(df.schema[:1])
        pairs_df = df.select(key.alias("key"), self.render(df.schema).alias("value"))
        hadoop_pairs.write(pairs_df, path, self.codec)
