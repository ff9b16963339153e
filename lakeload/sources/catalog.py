"""Catalog databases and tables. These are data source tables, so no Hive support is needed."""

import json
import threading
import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, struct
from pyspark.sql.types import StructType

from lakeload.functions.names import column, quote_identifier, sql_string_literal
from lakeload.session import session_settings
from lakeload.sources import filesystem
from lakeload.sources.formats import (
    Avro,
    Parquet,
    TableFormat,
    WriteMode,
    read_avro_schema,
)
from lakeload.workspace import scratch_root, unique_name

# insertInto ignores the writer option of the same name and uses only this session setting. The
# lock prevents one thread from restoring the setting while another still depends on it.
DYNAMIC_OVERWRITE = {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
_overwrite_lock = threading.Lock()

# The manifest marks a replacement as fully staged; the marker file shows a later run committed it.
STAGED_PARTITIONS = "partitions.json"
APPLIED = "applied"


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database if it doesn't exist, at ``location`` or in the warehouse directory."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} {_location_clause(spark, location)}"
    )


def _location_clause(spark: SparkSession, location: str | None) -> str:
    """Build a ``LOCATION`` clause, or return an empty string if no location is given.

    The path is fully qualified because the catalog resolves relative paths against the warehouse.
    """
    return (
        f"LOCATION {sql_string_literal(filesystem.qualify_path(spark, location))}"
        if location
        else ""
    )


def scratch_database(spark: SparkSession, purpose: str = "results") -> str:
    """Return the name of this application's database for ``purpose``.

    The database is created in the scratch directory if it doesn't exist.
    """
    root = scratch_root(spark)
    name = f"scratch_{uuid.uuid5(uuid.NAMESPACE_URL, f'{root} {purpose}').hex[:16]}"
    create_database(spark, name, f"{root}/{name}")
    return name


def scratch_table(spark: SparkSession, label: str) -> str:
    """Return a unique, qualified table name for output with no explicit destination."""
    return f"{scratch_database(spark)}.{unique_name(label)}"


def create_table(
    spark: SparkSession,
    name: str,
    schema: StructType | None,
    table_format: TableFormat = Parquet(),
    *,
    partition_by: str | None = None,
    location: str | None = None,
    options: Mapping[str, str] | None = None,
    exist_ok: bool = False,
) -> None:
    """Create a table. With a ``location`` it is external, so dropping it keeps the data files."""
    clauses = [f"CREATE TABLE {'IF NOT EXISTS' if exist_ok else ''} {name}"]
    if schema is not None:
        column_defs = (
            f"{quote_identifier(field.name)} {field.dataType.simpleString()}"
            for field in schema
        )
        clauses.append(f"({', '.join(column_defs)})")
    table_options = {**table_format.options(), **(options or {})}
    options_sql = ", ".join(
        f"{sql_string_literal(key)} {sql_string_literal(value)}"
        for key, value in table_options.items()
    )
    clauses.append(f"USING {table_format.source} OPTIONS ({options_sql})")
    if partition_by:
        clauses.append(f"PARTITIONED BY ({quote_identifier(partition_by)})")
    spark.sql(" ".join([*clauses, _location_clause(spark, location)]))


def create_avro_table(
    spark: SparkSession, name: str, path: str, schema_file: str
) -> None:
    """Register a directory of Avro files as an external table defined by a schema file.

    If the schema file doesn't exist, it is created from the schema in the Avro file header.
    """
    if not filesystem.exists(spark, schema_file):
        filesystem.create_text(spark, schema_file, read_avro_schema(spark, path))
    create_table(
        spark, name, None, Avro(), location=path, options={"avroSchemaUrl": schema_file}
    )


def save_table(
    df: DataFrame,
    name: str,
    table_format: TableFormat = Parquet(),
    mode: WriteMode = "errorifexists",
) -> DataFrame:
    """Save ``df`` as a managed table and return a DataFrame that reads from it."""
    output_df = table_format.as_stored(df)
    output_df.write.options(**table_format.options()).saveAsTable(
        name, table_format.source, mode
    )
    return df.sparkSession.table(name)


def overwrite_partitions(
    df: DataFrame, name: str, partition_by: str, table_format: TableFormat = Parquet()
) -> set[object]:
    """Overwrite the partitions present in ``df`` and return their partition values.

    The table is created in ``table_format`` if it doesn't exist; other partitions are unchanged.
    Rebalancing writes one file per small partition and spreads large ones across multiple tasks.
    """
    spark = df.sparkSession
    df = table_format.as_stored(df)
    create_table(
        spark, name, df.schema, table_format, partition_by=partition_by, exist_ok=True
    )
    observation = Observation()
    partition_values = collect_set(struct(column(partition_by))).alias("values")
    rebalanced_df = df.hint("rebalance", column(partition_by)).observe(
        observation, partition_values
    )
    insert_partitions(rebalanced_df, name, partition_by)
    return {value for (value,) in observation.get["values"]}


def insert_partitions(df: DataFrame, name: str, partition_by: str) -> None:
    """Write ``df`` to an existing table using dynamic partition overwrite, without a shuffle."""
    spark = df.sparkSession
    # Overwriting a table with different partitioning would delete unrelated rows.
    if _get_partition_columns(spark, name) != [partition_by]:
        raise ValueError(f"{name} is not partitioned by {partition_by} alone")
    aligned_df = df.select(
        [column(column_name) for column_name in spark.table(name).columns]
    )
    with _overwrite_lock, session_settings(spark, DYNAMIC_OVERWRITE):
        aligned_df.write.insertInto(name, overwrite=True)


def _get_partition_columns(spark: SparkSession, name: str) -> list[str]:
    col_names = [row.col_name for row in spark.sql(f"DESCRIBE TABLE {name}").collect()]
    return (
        col_names[col_names.index("# col_name") + 1 :]
        if "# col_name" in col_names
        else []
    )


def replace_rows(
    name: str, partition_by: str, delete_keys: DataFrame, new_rows: DataFrame
) -> list[object]:
    """Delete the table rows that match ``delete_keys`` on all its columns and insert ``new_rows``.

    Only the affected partitions are rewritten, and their values are returned. Partitions left empty
    are dropped. The call is idempotent if every new row matches ``delete_keys``.

    The rewritten partitions are first staged in full under the table's directory. If the job is
    interrupted during the overwrite, the next call completes it from the staged data.
    """
    spark = new_rows.sparkSession
    table = recover_and_read_table(spark, name)
    rows_to_delete = table.join(delete_keys, delete_keys.columns, "left_semi")
    partition_values = rows_to_delete.select(column(partition_by)).union(
        new_rows.select(column(partition_by))
    )
    affected_partitions = [value for (value,) in partition_values.distinct().collect()]
    if not affected_partitions:
        return []
    retained_rows = table.where(in_partitions(partition_by, affected_partitions)).join(
        delete_keys, delete_keys.columns, "left_anti"
    )
    staging_dir = f"{_staging_root(spark, name)}/{unique_name('replacement')}"
    retained_rows.unionByName(new_rows).to(table.schema).write.parquet(
        f"{staging_dir}/rows"
    )
    manifest = json.dumps(
        {"column": partition_by, "values": _to_strings(affected_partitions)}
    )
    filesystem.create_text(spark, f"{staging_dir}/{STAGED_PARTITIONS}", manifest)
    _commit_staged_partitions(spark, name, staging_dir)
    # Delete the manifest first so a partially deleted directory isn't mistaken for a pending commit.
    filesystem.remove_now(spark, f"{staging_dir}/{STAGED_PARTITIONS}")
    filesystem.remove_now(spark, staging_dir)
    return affected_partitions


def recover_and_read_table(spark: SparkSession, name: str) -> DataFrame:
    """Complete any interrupted :func:`replace_rows` call on a table, then read the table."""
    root = _staging_root(spark, name)
    for entry in filesystem.list_names(spark, root):
        files = filesystem.list_names(spark, f"{root}/{entry}")
        if STAGED_PARTITIONS in files and APPLIED not in files:
            _commit_staged_partitions(spark, name, f"{root}/{entry}")
            filesystem.create_text(spark, f"{root}/{entry}/{APPLIED}", "")
    return spark.table(name)


def get_table_location(spark: SparkSession, name: str) -> str:
    """Return the fully qualified path of a table's directory."""
    details = dict(
        row[:2] for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    )
    return filesystem.qualify_path(spark, details["Location"])


def _staging_root(spark: SparkSession, name: str) -> str:
    return f"{get_table_location(spark, name)}/_staging"


def _commit_staged_partitions(spark: SparkSession, name: str, staging_dir: str) -> None:
    manifest = json.loads(
        filesystem.read_text(spark, f"{staging_dir}/{STAGED_PARTITIONS}")
    )
    staged_df = spark.read.schema(spark.table(name).schema).parquet(
        f"{staging_dir}/rows"
    )
    written_partitions = overwrite_partitions(staged_df, name, manifest["column"])
    for value in set(manifest["values"]) - set(_to_strings(written_partitions)):
        partition_spec = f"{quote_identifier(manifest['column'])} = {'null' if value is None else sql_string_literal(value)}"
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({partition_spec})")


def _to_strings(values: Iterable[object]) -> list[str | None]:
    return [None if value is None else str(value) for value in values]


def in_partitions(partition_by: str, values: Sequence[object]) -> Column:
    """Build a filter for the given partition values, where ``None`` matches the null partition."""
    partition_col = column(partition_by)
    in_values = partition_col.isin([value for value in values if value is not None])
    return (
        partition_col.isNull() | in_values
        if None in values
        else partition_col.isNotNull() & in_values
    )


def run_sql(
    spark: SparkSession,
    query: str,
    datasets: Mapping[str, DataFrame],
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a SQL query that can reference the DataFrames in ``datasets`` by name.

    The names are CTEs scoped to this query, so no table or view is replaced or left behind.
    ``parameters`` are bound to the query's ``:name`` markers.
    """
    sql_args = dict(parameters or {})
    if not datasets:
        return spark.sql(query, sql_args)
    dfs_by_placeholder = {
        f"dataset{index}": df for index, df in enumerate(datasets.values())
    }
    ctes = (
        f"{quote_identifier(name)} AS (TABLE {{{placeholder}}})"
        for name, placeholder in zip(datasets, dfs_by_placeholder)
    )
    escaped_query = query.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(
        f"WITH {', '.join(ctes)} (\n{escaped_query}\n)", sql_args, **dfs_by_placeholder
    )
