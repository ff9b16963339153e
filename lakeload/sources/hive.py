"""Publish external tables whose data files and DDL Hive can read without Spark.

Each table is a data directory under a root directory, with its DDL next to it in ``<table>.hql``.
Running that script in Hive creates the table; a session with a Hive catalog also runs the DDL.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat_ws, lit, replace
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    StringType,
    StructField,
    StructType,
)

from lakeload.functions.dates import with_epoch_millis
from lakeload.functions.names import column, quote_identifier, sql_string_literal
from lakeload.sources import filesystem
from lakeload.sources.formats import Avro

# Hive's default field delimiter and null marker, and the escape sequences of its text SerDe.
SEPARATOR, NULL = "\x01", "\\N"
ESCAPES = {"\\": "\\\\", SEPARATOR: f"\\{SEPARATOR}", "\n": "\\n", "\r": "\\r"}

TEXT_STORAGE = r"""
ROW FORMAT SERDE 'org.apache.hadoop.hive.serde2.lazy.LazySimpleSerDe'
WITH SERDEPROPERTIES (
  'field.delim' = '\001', 'escape.delim' = '\\',
  'serialization.null.format' = '\\N', 'serialization.escape.crlf' = 'true'
)
STORED AS TEXTFILE
""".strip()


@dataclass(frozen=True)
class HiveTable:
    """External table ``name`` in an existing ``database``, stored under ``root``."""

    database: str
    name: str
    root: str

    @property
    def path(self) -> str:
        """The table's data directory."""
        return f"{self.root}/{self.name}"

    def publish_text(self, df: DataFrame) -> None:
        """Write ``df`` as a new table of unquoted, escaped text with one line per row."""
        df.select(concat_ws(SEPARATOR, *map(_serialize_field, df.schema))).write.text(
            self.path
        )
        self._define(df.sparkSession, df.schema, TEXT_STORAGE)

    def publish_avro(self, df: DataFrame, partition_by: str) -> None:
        """Write ``df`` as a new partitioned Avro table, with its schema in ``<table>.avsc``.

        Timestamps are converted to epoch milliseconds, which all Hive versions read consistently.
        """
        spark, df = df.sparkSession, with_epoch_millis(df)
        rebalanced_df = df.hint("rebalance", column(partition_by))
        rebalanced_df.write.save(
            self.path, Avro.source, partitionBy=partition_by, **Avro().options()
        )
        data_schema = df.drop(partition_by).schema.toNullable()
        schema_file = filesystem.qualify_path(spark, f"{self.path}.avsc")
        filesystem.create_text(spark, schema_file, _avro_schema(spark, data_schema))
        self._define(
            spark,
            data_schema,
            f"PARTITIONED BY ({_column_ddl(df.schema[partition_by])})\nSTORED AS AVRO",
            f"TBLPROPERTIES ('avro.schema.url' = {sql_string_literal(schema_file)})",
            partitioned=True,
        )

    def _define(
        self,
        spark: SparkSession,
        schema: StructType,
        storage: str,
        properties: str = "",
        partitioned: bool = False,
    ) -> None:
        table = f"{quote_identifier(self.database)}.{quote_identifier(self.name)}"
        columns = ",\n".join(f"  {_column_ddl(field)}" for field in schema)
        location = (
            f"LOCATION {sql_string_literal(filesystem.qualify_path(spark, self.path))}"
        )
        clauses = [
            f"CREATE EXTERNAL TABLE {table} (",
            columns,
            ")",
            storage,
            location,
            properties,
        ]
        statements = ["\n".join(filter(None, clauses))]
        if partitioned:
            statements.append(f"MSCK REPAIR TABLE {table}")
        script = "".join(f"{statement};\n" for statement in statements)
        filesystem.create_text(spark, f"{self.path}.hql", script)
        if spark.conf.get("spark.sql.catalogImplementation") == "hive":
            for statement in statements:
                spark.sql(statement)


def _column_ddl(field: StructField) -> str:
    return f"{quote_identifier(field.name)} {field.dataType.simpleString().removesuffix('_ntz')}"


def _serialize_field(field: StructField) -> Column:
    if not isinstance(field.dataType, AtomicType) or isinstance(
        field.dataType, BinaryType
    ):
        raise TypeError(f"a text table cannot hold {field.dataType.simpleString()}")
    text = column(field.name).cast("string")
    if isinstance(field.dataType, StringType):
        for character, escape_sequence in ESCAPES.items():
            text = replace(text, lit(character), lit(escape_sequence))
    return coalesce(text, lit(NULL))


def _avro_schema(spark: SparkSession, schema: StructType) -> str:
    """Return the Avro schema JSON that Spark uses for ``schema``, even if no files are written."""
    converters = spark._jvm.org.apache.spark.sql.avro.SchemaConverters
    jvm_schema = spark._jsparkSession.parseDataType(schema.json())
    return converters.toAvroType(jvm_schema, False, "topLevelRecord", "").toString(True)
