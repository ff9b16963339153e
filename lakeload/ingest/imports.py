"""Imports from a database into folders and catalog tables.

An import is a single Spark stage: each reader streams its key range into its own file, without a
shuffle. A failed task re-reads its range on retry, and its partial output is discarded.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from lakeload.functions.names import quote_identifier
from lakeload.ingest.convert import fan_out
from lakeload.operators.sketches import quantile_cuts
from lakeload.session import map_concurrently
from lakeload.sources import filesystem
from lakeload.sources.catalog import create_database, save_table
from lakeload.sources.database import Database
from lakeload.sources.extract import SplitConfig, extract
from lakeload.sources.formats import Folder, QuotedText, TableFormat, WriteMode
from lakeload.workspace import materialize

# Full-database imports may include tables without a usable split key.
FALLBACK_SPLIT = SplitConfig(fall_back_to_one=True)


@dataclass(frozen=True)
class ImportResult:
    """The output folder (with its schema), row count and key range count of an import."""

    folder: Folder
    row_count: int
    range_count: int


def import_table(
    database: Database,
    table: str,
    target: Folder,
    *,
    columns: Sequence[str] | None = None,
    where: str | None = None,
    equals: Mapping[str, object] | None = None,
    split: SplitConfig = SplitConfig(),
    mode: WriteMode = "errorifexists",
) -> ImportResult:
    """Import a table, or a subset of its rows and columns, into a folder.

    Fails if the target exists, unless ``mode`` is ``overwrite`` or ``append``.
    See :func:`lakeload.sources.extract.extract` for the other arguments.
    """
    source = database.table(table)
    scan = extract(source, columns=columns, where=where, equals=equals, split=split)
    observation = Observation()
    observed_df = scan.rows.observe(observation, count("*").alias("rows"))
    folder = target.write(observed_df, mode, source.schema)
    return ImportResult(folder, observation.get["rows"], scan.range_count)


def compute_balanced_split(
    previous_df: DataFrame, column: str, readers: int
) -> SplitConfig:
    """Compute key ranges with roughly equal row counts, based on a previous load of the table.

    Equal-width ranges leave most readers idle when an integer key is sparse or skewed. The
    quantiles are computed from the data lake copy, so they add no load to the database.
    """
    quantiles = (
        quantile_cuts(previous_df, [column], readers).collect() if readers > 1 else []
    )
    return SplitConfig(readers, column, cut_points=[row.cut_value for row in quantiles])


def import_query(
    database: Database,
    sql: str,
    target: Folder,
    mode: WriteMode = "errorifexists",
    split: SplitConfig = SplitConfig(readers=1),
) -> Folder:
    """Run a query on the database and write its result to ``target``.

    For parallel reads, ``split`` must name a result column. The database is queried for that
    column's bounds, and then runs the query once per range.
    """
    return target.write(extract(database.result_of(sql), split=split).rows, mode)


def import_to_targets(
    database: Database,
    table: str,
    targets: Sequence[Folder],
    split: SplitConfig = SplitConfig(),
) -> list[Folder]:
    """Import a table in several formats. The source is read once, so all copies are consistent."""
    source = database.table(table)
    return fan_out(
        materialize(extract(source, split=split).rows), targets, origin=source.schema
    )


def import_all_tables(
    database: Database,
    root: Folder,
    *,
    exclude: Collection[str] = (),
    split: SplitConfig = FALLBACK_SPLIT,
    mode: WriteMode = "errorifexists",
) -> dict[str, ImportResult]:
    """Import each table into a subfolder of ``root`` named after the lowercased table name."""
    tables = tables_by_target_name(database, exclude)
    if mode == "errorifexists":
        existing = sorted(
            tables.keys() & set(filesystem.list_names(database.spark, root.path))
        )
        if existing:
            raise FileExistsError(f"{root.path} already holds {', '.join(existing)}")

    def load_table(name: str) -> ImportResult:
        return import_table(
            database, tables[name], root.child(name), split=split, mode=mode
        )

    return dict(zip(tables, map_concurrently(database.spark, load_table, tables)))


def import_all_to_catalog(
    database: Database,
    catalog_database: str,
    *,
    location: str | None = None,
    table_format: TableFormat = QuotedText(),
    exclude: Collection[str] = (),
    split: SplitConfig = FALLBACK_SPLIT,
) -> dict[str, str]:
    """Create a catalog database and load each source table into a new table in it.

    Returns the qualified name of each table. Nothing is loaded if any target table already exists.
    """
    spark = database.spark
    tables = tables_by_target_name(database, exclude)
    targets = {name: f"{catalog_database}.{quote_identifier(name)}" for name in tables}
    create_database(spark, catalog_database, location)
    existing = [
        name for name, target in targets.items() if spark.catalog.tableExists(target)
    ]
    if existing:
        raise FileExistsError(f"{catalog_database} already holds {', '.join(existing)}")

    def load_table(name: str) -> None:
        df = extract(database.table(tables[name]), split=split).rows
        save_table(df, targets[name], table_format)

    map_concurrently(spark, load_table, tables)
    return targets


def tables_by_target_name(
    database: Database, exclude: Collection[str]
) -> dict[str, str]:
    """Map lowercase target names to source table names."""
    excluded = {name.lower() for name in exclude}
    names = [name for name in database.table_names() if name.lower() not in excluded]
    tables = {name.lower(): name for name in names}
    if len(tables) < len(names):
        raise ValueError(
            "some table names differ only in case; import those one by one"
        )
    unsafe = [name for name in names if "/" in name or name.startswith(".")]
    if unsafe:
        raise ValueError(
            f"no folder can be named after {', '.join(unsafe)}; exclude these tables"
        )
    return tables
