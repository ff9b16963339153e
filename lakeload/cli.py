"""Command-line interface with one subcommand per job, for schedulers and spark-submit."""

import argparse
import dataclasses
import importlib
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from lakeload.ingest import imports, incremental
from lakeload.ingest.compaction import compact_folder
from lakeload.ingest.convert import convert
from lakeload.ingest.database_sync import DatabaseSync, SyncSettings
from lakeload.ingest.exports import export_folder, export_raw_text
from lakeload.ingest.merges import merge_folders
from lakeload.ingest.reconcile import reconcile_counts
from lakeload.ingest.saved_jobs import CatalogTarget, SavedJobs, TextTarget
from lakeload.session import build_session
from lakeload.sources.database import Database, parse_key
from lakeload.sources.delimited import Delimited, PlainText, SequenceFile
from lakeload.sources.evolving_table import EvolvingTable
from lakeload.sources.extract import SplitConfig
from lakeload.sources.formats import (
    Avro,
    FileFormat,
    Folder,
    JsonLines,
    Orc,
    Parquet,
    QuotedText,
)
from lakeload.sources.raw_text import RawText

Arguments = argparse.Namespace
Parser = argparse.ArgumentParser

FORMATS = {
    "avro": Avro,
    "csv": QuotedText,
    "escaped": Delimited,
    "json": JsonLines,
    "orc": Orc,
    "parquet": Parquet,
    "raw": RawText,
    "sequence": SequenceFile,
    "text": PlainText,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("lakeload").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"lakeload {args.command}")
    return args.run(spark, args) or 0


def parse_format(text: str) -> FileFormat:
    r"""Parse a file format name and its options, such as ``text separator=\t codec=gzip``."""
    name, *options = text.split()
    if name not in FORMATS:
        raise argparse.ArgumentTypeError(f"choose a format from {', '.join(FORMATS)}")
    types = {field.name: field.type for field in dataclasses.fields(FORMATS[name])}
    parsers = {bool: {"true": True, "false": False}.__getitem__, int: int}
    try:
        pairs = dict(option.split("=", 1) for option in options)
        values = {
            key: parsers.get(types[key], _unescape_option)(value)
            for key, value in pairs.items()
        }
        return FORMATS[name](**values)
    except (KeyError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(
            f"{error}; {name} takes {', '.join(types)}"
        ) from error


def _unescape_option(value: str) -> str:
    return value.replace(r"\t", "\t").replace(r"\r", "\r").replace(r"\n", "\n")


def _build_database(spark: SparkSession, args: Arguments) -> Database:
    lines = args.properties.read_text().splitlines() if args.properties else []
    pairs = (
        line.split("=", 1) for line in lines if "=" in line and not line.startswith("#")
    )
    properties = {key.strip(): value.lstrip() for key, value in pairs}
    return Database(spark, args.url, properties, args.max_connections)


def _build_input_folder(path: str, args: Arguments) -> Folder:
    return Folder(path, args.format, args.schema and StructType.fromDDL(args.schema))


def _build_split(args: Arguments) -> SplitConfig:
    return SplitConfig(
        args.readers,
        args.split_by,
        args.max_width,
        boundary_query=args.boundary_query,
        fall_back_to_one=args.fall_back_to_one,
    )


def _build_fallback_split(args: Arguments) -> SplitConfig:
    return SplitConfig(args.readers, fall_back_to_one=True)


def list_tables(spark: SparkSession, args: Arguments) -> None:
    """List the tables of a database."""
    print("\n".join(_build_database(spark, args).table_names()))


def import_table(spark: SparkSession, args: Arguments) -> None:
    """Import a table, or a subset of its rows and columns, into a folder."""
    result = imports.import_table(
        _build_database(spark, args),
        args.table,
        Folder(args.target, args.to),
        columns=args.columns,
        where=args.where,
        split=_build_split(args),
        mode=args.mode,
    )
    print(f"imported {result.row_count} rows")


def import_increment(spark: SparkSession, args: Arguments) -> None:
    """Append rows incrementally from a watermark, and print the next watermark."""
    database = _build_database(spark, args)
    data_type = database.table(args.table).field(args.check_column).dataType
    import_fn = (
        incremental.import_modified if args.since else incremental.import_appended
    )
    result = import_fn(
        database,
        args.table,
        Folder(args.target, args.to),
        args.check_column,
        parse_key(args.since or args.after, data_type),
        split=_build_split(args),
    )
    print(result.next_last_value)


def import_query(spark: SparkSession, args: Arguments) -> None:
    """Run a query on the database and import its result."""
    target = Folder(args.target, args.to)
    split = SplitConfig(args.readers, args.split_by)
    imports.import_query(
        _build_database(spark, args), args.sql, target, args.mode, split
    )


def import_all(spark: SparkSession, args: Arguments) -> None:
    """Import each table into its own folder."""
    database = _build_database(spark, args)
    root = Folder(args.target, args.to)
    results = imports.import_all_tables(
        database,
        root,
        exclude=args.exclude,
        split=_build_fallback_split(args),
        mode=args.mode,
    )
    for name, result in results.items():
        print(f"imported {result.row_count} rows of {name}")


def load_warehouse(spark: SparkSession, args: Arguments) -> None:
    """Load each source table into a new table in a catalog database."""
    tables = imports.import_all_to_catalog(
        _build_database(spark, args),
        args.name,
        location=args.location,
        exclude=args.exclude,
        split=_build_fallback_split(args),
    )
    print("\n".join(tables.values()))


def reconcile(spark: SparkSession, args: Arguments) -> int:
    """Compare the row counts of a table and its imported folder; exit with 1 if they differ."""
    database = _build_database(spark, args)
    folder = _build_input_folder(args.source, args)
    counts = reconcile_counts(database, args.table, folder, args.where).first()
    print(
        f"source has {counts.source_rows} rows, {counts.file_count} files {counts.landed_rows}"
    )
    return 0 if counts.counts_match else 1


def export(spark: SparkSession, args: Arguments) -> None:
    """Insert or upsert a folder's rows into an existing table."""
    affected_rows = export_folder(
        _build_input_folder(args.source, args),
        _build_database(spark, args),
        args.table,
        columns=args.columns,
        update_key=args.update_key,
        insert_missing=not args.update_only,
        writers=args.writers,
    )
    print(f"exported {affected_rows} rows")


def export_raw(spark: SparkSession, args: Arguments) -> None:
    """Insert raw text records from an external system into a table, quarantining invalid ones."""
    result = export_raw_text(
        args.source,
        args.separator,
        _build_database(spark, args),
        args.table,
        args.quarantine,
        ids=args.ids,
        writers=args.writers,
    )
    for outcome, line_count in sorted(
        result.lines.groupBy("outcome").count().collect()
    ):
        print(f"{outcome}: {line_count} lines")


def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact a folder's text files into files of bounded size."""
    print(f"compacted {compact_folder(spark, args.folder, args.max_bytes)} lines")


def add_load(spark: SparkSession, args: Arguments) -> None:
    """Add a folder of Avro files to an external table, evolving its schema with any new columns."""
    table = EvolvingTable(spark, args.name, args.schema_file)
    print("\n".join(table.add_load(args.source, args.defaults).columns))


def convert_folder(spark: SparkSession, args: Arguments) -> None:
    """Rewrite a folder in another format or codec."""
    source = _build_input_folder(args.source, args)
    target = Folder(args.target, args.to)
    convert(spark, source, target, fields=args.columns, mode=args.mode)


def merge(spark: SparkSession, args: Arguments) -> None:
    """Merge a newer folder with an older one by key, writing the result to a third folder."""
    old = _build_input_folder(args.onto, args)
    new = _build_input_folder(args.source, args)
    target = Folder(args.target, args.to)
    merge_folders(spark, old, new, target, args.key, args.mode, args.version_by)


def create_job(spark: SparkSession, args: Arguments) -> None:
    """Save a named incremental import job."""
    table = args.catalog_table
    target = CatalogTarget(*table.rsplit(".", 1)) if table else TextTarget(args.target)
    SavedJobs(spark, args.store).create(
        args.name,
        args.table,
        args.check_column,
        target,
        args.after,
        args.readers,
    )


def run_job(spark: SparkSession, args: Arguments) -> None:
    """Run a saved incremental import job."""
    run_no = SavedJobs(spark, args.store).run(args.name, _build_database(spark, args))
    print("nothing new" if run_no is None else f"landed run {run_no}")


def delete_job(spark: SparkSession, args: Arguments) -> None:
    """Delete a saved import job, keeping the data it imported."""
    SavedJobs(spark, args.store).delete(args.name)


def create_sync(spark: SparkSession, args: Arguments) -> None:
    """Save a job that syncs all source tables to the catalog."""
    field_names = [field.name for field in dataclasses.fields(SyncSettings)]
    settings = SyncSettings(**{name: getattr(args, name) for name in field_names})
    DatabaseSync(spark, args.store, args.name).create(settings)


def run_sync(spark: SparkSession, args: Arguments) -> None:
    """Append each source table's new rows to its catalog table."""
    job = DatabaseSync(spark, args.store, args.name)
    for table, run_no in job.run(_build_database(spark, args)):
        print(f"{table}: {'nothing new' if run_no is None else f'landed run {run_no}'}")


def report(spark: SparkSession, args: Arguments) -> None:
    """Run a report from lakeload.plans and save its result."""
    module_name, _, function_name = args.name.partition(".")
    report_fn = getattr(
        importlib.import_module(f"lakeload.plans.{module_name}"), function_name
    )
    Folder(args.target, args.to).write(report_fn(spark, args.data_dir), args.mode)


def _add_connection_options(parser: Parser) -> None:
    parser.add_argument("--url", required=True, help="JDBC URL")
    parser.add_argument(
        "--properties", type=Path, help="file of user=, password= and other lines"
    )
    _add_max_connections_option(parser)


def _add_max_connections_option(parser: Parser) -> None:
    default = Database.max_connections
    parser.add_argument(
        "--max-connections", type=int, default=default, help="limit per transfer"
    )


def _add_readers_option(parser: Parser) -> None:
    parser.add_argument(
        "--readers", type=int, default=4, help="number of parallel key ranges"
    )


def _add_writers_option(parser: Parser) -> None:
    parser.add_argument(
        "--writers", type=int, default=4, help="number of parallel inserts"
    )


def _add_table_options(parser: Parser) -> None:
    parser.add_argument("--table", required=True, help="table in the database")


def _add_split_options(parser: Parser) -> None:
    _add_readers_option(parser)
    parser.add_argument("--split-by", help="column to split on, if not the primary key")
    parser.add_argument(
        "--max-width", type=int, help="most keys that one range may span"
    )
    parser.add_argument(
        "--boundary-query", help="query for the lowest and highest key to read"
    )
    parser.add_argument(
        "--fall-back-to-one", action="store_true", help="one reader without a key"
    )


def _add_input_options(parser: Parser) -> None:
    parser.add_argument("--source", required=True, help="folder to read")
    parser.add_argument(
        "--format", type=parse_format, default="parquet", help="its format"
    )
    parser.add_argument(
        "--schema", help="columns of a text format, such as 'id long, name string'"
    )


def _add_output_options(parser: Parser) -> None:
    parser.add_argument("--target", required=True, help="folder to write")
    parser.add_argument(
        "--to", type=parse_format, default="parquet", help="e.g. 'text codec=gzip'"
    )


def _add_replace_options(parser: Parser) -> None:
    parser.set_defaults(mode="errorifexists")
    parser.add_argument(
        "--replace",
        dest="mode",
        action="store_const",
        const="overwrite",
        help="replace the target",
    )


def _add_job_options(parser: Parser) -> None:
    parser.add_argument("name")
    parser.add_argument(
        "--store", required=True, help="shared folder that holds the jobs' state"
    )


def build_parser() -> Parser:
    """Build the argument parser. Each subcommand sets ``run`` to its handler."""
    parser = Parser(prog="lakeload", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *option_sets: Callable[[Parser], None]
    ) -> Parser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_sets:
            add_options(subparser)
        return subparser

    table_opts = (_add_connection_options, _add_table_options)
    output_opts = (_add_output_options, _add_replace_options)

    add_command("tables", list_tables, _add_connection_options)
    sub = add_command(
        "import", import_table, *table_opts, *output_opts, _add_split_options
    )
    sub.add_argument("--columns", nargs="+", help="columns to import, in order")
    sub.add_argument("--where", help="condition in the database's own SQL")
    sub = add_command(
        "import-increment",
        import_increment,
        *table_opts,
        _add_output_options,
        _add_split_options,
    )
    sub.add_argument("--check-column", required=True)
    watermark_group = sub.add_mutually_exclusive_group()
    watermark_group.add_argument("--after", help="last value of a rising key, excluded")
    watermark_group.add_argument("--since", help="last modification time, included")
    sub = add_command(
        "import-query", import_query, _add_connection_options, *output_opts
    )
    sub.add_argument("--sql", required=True)
    sub.add_argument("--readers", type=int, default=1, help="number of parallel ranges")
    sub.add_argument(
        "--split-by", help="column of the result that several readers split on"
    )
    sub = add_command(
        "import-all",
        import_all,
        _add_connection_options,
        *output_opts,
        _add_readers_option,
    )
    sub.add_argument("--exclude", nargs="+", default=())
    sub = add_command(
        "load-warehouse", load_warehouse, _add_connection_options, _add_readers_option
    )
    sub.add_argument("name", help="catalog database")
    sub.add_argument("--location", help="folder of the catalog database")
    sub.add_argument("--exclude", nargs="+", default=())
    sub = add_command("reconcile", reconcile, *table_opts, _add_input_options)
    sub.add_argument("--where", help="condition that the import had")

    sub = add_command(
        "export", export, *table_opts, _add_input_options, _add_writers_option
    )
    sub.add_argument(
        "--columns", nargs="+", help="target columns, in the order of the fields"
    )
    sub.add_argument(
        "--update-key", nargs="+", default=(), help="update rows that match on these"
    )
    sub.add_argument(
        "--update-only", action="store_true", help="don't insert rows without a match"
    )
    sub = add_command("export-raw", export_raw, *table_opts, _add_writers_option)
    sub.add_argument("--source", required=True, help="folder of text files")
    sub.add_argument("--separator", type=_unescape_option, default=",")
    sub.add_argument("--quarantine", required=True, help="folder for the refused lines")
    sub.add_argument(
        "--ids", nargs="+", default=(), help="number columns that can't be negative"
    )
    sub = add_command("compact", compact)
    sub.add_argument("folder")
    sub.add_argument(
        "--max-bytes", type=int, default=1 << 30, help="size limit of a new file"
    )
    sub = add_command("add-load", add_load)
    sub.add_argument("name", help="database.table")
    sub.add_argument("--schema-file", required=True)
    sub.add_argument("--source", required=True, help="folder of Avro files")
    sub.add_argument(
        "--defaults", type=json.loads, help="JSON object with a value per new column"
    )
    sub = add_command("convert", convert_folder, _add_input_options, *output_opts)
    sub.add_argument("--columns", nargs="+", help="columns to keep, in order")
    sub = add_command("merge", merge, _add_input_options, *output_opts)
    sub.add_argument("--onto", required=True, help="older folder, in the same format")
    sub.add_argument("--key", nargs="+", required=True)
    sub.add_argument(
        "--version-by", nargs="+", default=(), help="picks a key's latest row"
    )

    sub = add_command(
        "create-job",
        create_job,
        _add_job_options,
        _add_table_options,
        _add_readers_option,
    )
    sub.add_argument("--check-column", required=True)
    sub.add_argument("--after", help="value to start after")
    target_group = sub.add_mutually_exclusive_group(required=True)
    target_group.add_argument("--target", help="folder of comma-separated text")
    target_group.add_argument("--catalog-table", help="database.table")
    add_command("run-job", run_job, _add_job_options, _add_connection_options)
    add_command("delete-job", delete_job, _add_job_options)
    sub = add_command(
        "create-sync",
        create_sync,
        _add_job_options,
        _add_readers_option,
        _add_max_connections_option,
    )
    sub.add_argument("--catalog-database", required=True)
    sub.add_argument("--location", help="folder of the catalog database")
    sub.add_argument("--exclude", nargs="+", default=())
    add_command("run-sync", run_sync, _add_job_options, _add_connection_options)

    sub = add_command("report", report, *output_opts)
    sub.add_argument(
        "name", help="module and function, such as revenue.daily_revenue_report"
    )
    sub.add_argument(
        "--data-dir", required=True, help="folder with one <table>.parquet per table"
    )
    return parser
