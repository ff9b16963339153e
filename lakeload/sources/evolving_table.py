"""An external Avro table that supports additive schema evolution.

The table is defined by a single schema file, which also lists the folder of each load. Avro
resolves each file's columns against that schema by name and applies a default only when the file
lacks the column, so files are never rewritten and stored nulls are preserved.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType

from lakeload.functions.names import sql_string_literal
from lakeload.sources import filesystem
from lakeload.sources.catalog import create_table, get_table_location
from lakeload.sources.formats import Avro, read_avro_schema

LOAD_COLUMN = "load_no"


class SchemaChangeError(ValueError):
    """Raised when a load's schema is incompatible with the table schema."""


@dataclass(frozen=True)
class EvolvingTable:
    """A catalog table with one partition per load, keyed by ``load_no`` starting at 1."""

    spark: SparkSession
    name: str
    schema_file: str

    def add_load(
        self, path: str, defaults: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Register a folder of Avro files as the next partition and return the full table.

        The first load creates the schema file. Columns added by later loads need ``defaults`` for
        the older files; ``None`` is a valid default. A load that drops a column or changes its type
        is rejected without modifying the table. Adding the same load again only re-registers the
        table, so an interrupted call can be completed by retrying it.
        """
        spark = self.spark
        path = filesystem.qualify_path(self.spark, path)
        writer_schema = json.loads(read_avro_schema(spark, path))
        if (
            spark.catalog.tableExists(self.name)
            and get_table_location(spark, self.name) != self._home
        ):
            raise FileExistsError(
                f"{self.name} exists, and {self.schema_file} doesn't define it"
            )
        if filesystem.exists(spark, self.schema_file):
            schema = json.loads(filesystem.read_text(spark, self.schema_file))
        else:
            schema = writer_schema | {"loads": []}

        if path not in schema["loads"]:
            existing_names = {f["name"] for f in schema["fields"]}
            new_fields = [
                f for f in writer_schema["fields"] if f["name"] not in existing_names
            ]
            fields = schema["fields"] + [
                _with_default(f, defaults or {}) for f in new_fields
            ]
            schema |= {"fields": fields, "loads": [*schema["loads"], path]}
            self._require_readable(schema, writer_schema)
            filesystem.replace_text(
                spark, self.schema_file, json.dumps(schema, indent=2)
            )
        return self._declare(schema["loads"])

    @property
    def _home(self) -> str:
        """The table's root location, which stays empty because each load has its own folder."""
        return filesystem.qualify_path(self.spark, f"{self.schema_file}.table")

    def _require_readable(self, schema: dict, writer_schema: dict) -> None:
        table, load = (
            self._columns(avroSchema=json.dumps(s)) for s in (schema, writer_schema)
        )
        if incompatible_columns := set(table.dtypes) - set(load.dtypes):
            details = ", ".join(
                " ".join(column) for column in sorted(incompatible_columns)
            )
            raise SchemaChangeError(
                f"the load lacks or has retyped these columns: {details}"
            )

    def _columns(self, **options: str) -> DataFrame:
        return self.spark.read.load([], Avro.source, **options)

    def _declare(self, load_paths: list[str]) -> DataFrame:
        """Recreate the external table, keeping its files, since Spark can't add Avro columns."""
        spark = self.spark
        options = {"avroSchemaUrl": self.schema_file}
        schema = self._columns(**options).schema.add(LOAD_COLUMN, IntegerType())
        filesystem.create_folder(spark, self._home)
        spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        table_kwargs = {
            "partition_by": LOAD_COLUMN,
            "location": self._home,
            "options": options,
        }
        create_table(spark, self.name, schema, Avro(), **table_kwargs)
        partitions = " ".join(
            f"PARTITION ({LOAD_COLUMN} = {load_no}) LOCATION {sql_string_literal(path)}"
            for load_no, path in enumerate(load_paths, 1)
        )
        spark.sql(f"ALTER TABLE {self.name} ADD {partitions}")
        return spark.table(self.name)


def _with_default(field: dict, defaults: Mapping[str, object]) -> dict:
    """Return ``field`` with its default. Avro requires the default's type first in the union."""
    if field["name"] not in defaults:
        raise SchemaChangeError(
            f"older files need a default for the new column {field['name']}"
        )
    default = defaults[field["name"]]
    types = field["type"]
    non_null_types = [
        t for t in (types if isinstance(types, list) else [types]) if t != "null"
    ]
    union_types = (
        ["null", *non_null_types] if default is None else [*non_null_types, "null"]
    )
    return field | {"type": union_types, "default": default}
