"""Immutable file format definitions, and :class:`Folder`, which pairs a path with its format.

Each format defines its own codec and options, so no job depends on a session-wide codec setting.
The formats here are Spark data sources and can also back a catalog table; delimited record
formats are in :mod:`lakeload.sources.delimited`.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from typing import ClassVar, Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from lakeload.functions.dates import with_epoch_millis
from lakeload.sources import filesystem

WriteMode = Literal["errorifexists", "overwrite", "append"]

TEXT_CODECS = ("none", "gzip", "snappy", "bzip2", "deflate", "lz4")

# Spark's default timestamp formats only have millisecond precision.
MICROSECOND_PATTERNS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True, kw_only=True)
class FileFormat(ABC):
    """Base class for formats that store a DataFrame as a folder of part files."""

    codecs: ClassVar[tuple[str, ...]] = TEXT_CODECS
    embeds_schema: ClassVar[bool] = True

    codec: str = "none"

    def __post_init__(self) -> None:
        if self.codec not in self.codecs:
            raise ValueError(
                f"unknown codec {self.codec!r} for {type(self).__name__}; "
                f"choose from {', '.join(self.codecs)}"
            )

    def as_stored(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with its columns converted to this format's storage types."""
        return df

    @abstractmethod
    def read(
        self, spark: SparkSession, path: str, schema: StructType | None
    ) -> DataFrame:
        """Read a folder, inferring the schema from the files if none is given."""

    @abstractmethod
    def write(self, df: DataFrame, path: str, mode: WriteMode) -> None:
        """Write one file per partition of ``df``, without a shuffle."""


@dataclass(frozen=True, kw_only=True)
class TableFormat(FileFormat):
    """A Spark data source format, which can also back a catalog table."""

    source: ClassVar[str]

    def options(self) -> dict[str, str]:
        """Return the data source options for this format's configuration."""
        return {"compression": "uncompressed" if self.codec == "none" else self.codec}

    def read(
        self, spark: SparkSession, path: str, schema: StructType | None
    ) -> DataFrame:
        return spark.read.load(path, self.source, schema, **self.options())

    def write(self, df: DataFrame, path: str, mode: WriteMode) -> None:
        df.write.options(**self.options()).save(path, self.source, mode)


@dataclass(frozen=True, kw_only=True)
class Parquet(TableFormat):
    """Columnar Parquet files."""

    source = "parquet"
    codecs = ("none", "snappy", "gzip", "zstd", "lz4")

    codec: str = "snappy"


@dataclass(frozen=True, kw_only=True)
class Orc(TableFormat):
    """Columnar ORC files."""

    source = "orc"
    codecs = ("none", "snappy", "zlib", "zstd", "lz4")

    codec: str = "snappy"


@dataclass(frozen=True, kw_only=True)
class Avro(TableFormat):
    """Avro container files. With ``epoch_millis``, timestamps are stored as plain longs."""

    # Use the class name, because the short name requires the optional Avro package.
    source = "org.apache.spark.sql.avro.AvroFileFormat"
    codecs = ("none", "snappy", "deflate", "bzip2", "xz", "zstandard")

    codec: str = "snappy"
    epoch_millis: bool = False

    def as_stored(self, df: DataFrame) -> DataFrame:
        return with_epoch_millis(df) if self.epoch_millis else df


@dataclass(frozen=True, kw_only=True)
class JsonLines(TableFormat):
    """One JSON object per line. Null fields are omitted, and a malformed line fails the read."""

    source = "json"

    def options(self) -> dict[str, str]:
        return {**super().options(), **MICROSECOND_PATTERNS, "mode": "FAILFAST"}

    def read(
        self, spark: SparkSession, path: str, schema: StructType | None
    ) -> DataFrame:
        # Omit the timestamp format so the reader accepts any precision.
        return spark.read.json(path, schema, mode="FAILFAST")


@dataclass(frozen=True, kw_only=True)
class QuotedText(TableFormat):
    """Headerless CSV with RFC 4180 double quoting.

    Quoted values may span lines, so files are not splittable; ``rows_per_file`` limits how much
    one task must read. Strings equal to ``null_token`` read back as null.
    """

    source = "csv"
    embeds_schema = False

    separator: str = ","
    null_token: str = "null"
    rows_per_file: int = 2_000_000

    def options(self) -> dict[str, str]:
        return {
            **super().options(),
            **MICROSECOND_PATTERNS,
            "sep": self.separator,
            "lineSep": "\n",
            "nullValue": self.null_token,
            "escape": '"',
            "multiLine": "true",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            "maxRecordsPerFile": str(self.rows_per_file),
            "mode": "FAILFAST",
        }


@dataclass(frozen=True)
class Folder:
    """A folder of part files. Text formats need a ``schema`` to be read; the others embed one."""

    path: str
    format: FileFormat = Parquet()
    schema: StructType | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the folder into a DataFrame."""
        return self.format.read(spark, self.path, self.schema)

    def write(
        self,
        df: DataFrame,
        mode: WriteMode = "errorifexists",
        origin: StructType | None = None,
    ) -> "Folder":
        """Write ``df`` and return a copy of this ``Folder`` with the output schema.

        Spark scans drop ``NOT NULL`` constraints. Pass the source schema as ``origin`` to preserve
        them, so that a key equal to the null token is not read back as null.
        """
        out_df = self.format.as_stored(df)
        self.format.write(out_df, self.path, mode)
        required = {field.name for field in origin or () if not field.nullable}
        fields = [
            StructField(f.name, f.dataType, f.name not in required)
            for f in out_df.schema
        ]
        return replace(self, schema=StructType(fields))

    def assuming(self, schema: StructType) -> "Folder":
        """Return this folder with ``schema``, unless it already has one or its files embed one."""
        has_schema = self.schema is not None or self.format.embeds_schema
        return self if has_schema else replace(self, schema=schema)

    def child(self, name: str) -> "Folder":
        """Return the subfolder ``name`` with the same format and schema."""
        return replace(self, path=f"{self.path}/{name}")


def read_avro_schema(spark: SparkSession, path: str) -> str:
    """Read the Avro schema, as JSON, from the header of the first file in a folder."""
    file_names = filesystem.list_names(spark, path)
    if not file_names:
        raise FileNotFoundError(f"no Avro file in {path}")
    avro = spark._jvm.org.apache.avro
    with filesystem.open_stream(spark, f"{path}/{file_names[0]}") as stream:
        reader = avro.file.DataFileStream(stream, avro.generic.GenericDatumReader())
        return reader.getSchema().toString()
