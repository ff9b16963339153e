"""Row count reconciliation between source tables and imported files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, input_file_name

from lakeload.sources.database import Database
from lakeload.sources.formats import Folder


def count_records_per_file(df: DataFrame) -> DataFrame:
    """Return the ``file_name`` and ``records`` count of each non-empty input file."""
    file_names_df = df.select(input_file_name().alias("file_name"))
    return file_names_df.groupBy("file_name").agg(count("*").alias("records"))


def reconcile_counts(
    database: Database, table: str, folder: Folder, where: str | None = None
) -> DataFrame:
    """Compare the row count reported by the database with the record count of a folder's files.

    Returns one row with ``source_rows``, ``landed_rows``, ``file_count`` and ``counts_match``.
    """
    source = database.table(table)
    imported_df = folder.assuming(source.schema).read(database.spark)
    return count_records_per_file(imported_df).selectExpr(
        f"{source.count(where)}L AS source_rows",
        "zeroifnull(sum(records)) AS landed_rows",
        "count(*) AS file_count",
        "source_rows = landed_rows AS counts_match",
    )
