"""Write a globally sorted table and read it back with row numbers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, zeroifnull

from lakeload.functions.ordering import SortKey, to_sort_columns
from lakeload.session import get_shuffle_partitions
from lakeload.sources.formats import Folder, Parquet

# Spark pads part-file numbers to five digits; more files would sort out of order.
MAX_FILES = 100_000


def write_sorted(df: DataFrame, order_by: Sequence[SortKey], path: str) -> Folder:
    """Write ``df`` as Parquet files that are globally sorted when read in file name order.

    Rows are range-partitioned on all the sort keys, so a hot leading key spans many files.
    """
    sort_cols = to_sort_columns(order_by)
    if get_shuffle_partitions(df.sparkSession) <= MAX_FILES:
        sorted_df = df.orderBy(*sort_cols)
    else:
        sorted_df = df.repartitionByRange(MAX_FILES, *sort_cols).sortWithinPartitions(
            *sort_cols
        )
    sorted_df.write.option("maxRecordsPerFile", 0).parquet(path)
    return Folder(path, Parquet(), df.schema)


def read_with_position(
    spark: SparkSession, folder: Folder, name: str = "position"
) -> DataFrame:
    """Read the output of :func:`write_sorted` and add 1-based row numbers without re-sorting.

    Each row number is the row's position in its file plus the row count of all preceding files.
    """
    df = folder.read(spark).selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _index"
    )
    # The unpartitioned window is safe: it sees one row per file, so at most MAX_FILES rows.
    preceding_files = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    rows_before = zeroifnull(F.sum("count").over(preceding_files)).alias("_before")
    offsets = df.groupBy("_file").count().select("_file", rows_before)
    return (
        df.join(broadcast(offsets), "_file")
        .withColumn(name, expr("_before + _index + 1"))
        .drop("_file", "_index", "_before")
    )
