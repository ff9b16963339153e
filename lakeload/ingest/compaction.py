"""Compact a folder of unevenly sized text files into files of bounded size.

New files are staged and their line count verified in a sibling ``_compactions`` folder, then
swapped in with two renames. Nothing is deleted: the old files remain there for a retention job. If
a run is interrupted between the renames, the next run completes the swap. The file system must
support atomic folder renames, as HDFS does, and there must be no concurrent writers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lakeload.sources import filesystem
from lakeload.workspace import materialize, unique_name

VERIFIED_MARKER = "verified"


def compact_folder(spark: SparkSession, path: str, max_bytes: int) -> int:
    """Rewrite a folder as uncompressed files, and return its line count.

    No file is empty, and none exceeds ``max_bytes`` unless it is a single line. The file count is
    at most twice the minimum for the total size, and close to the minimum for typical line lengths.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be at least 1")
    parent, _, name = (path := filesystem.qualify_path(spark, path)).rpartition("/")
    staging_dir = f"{parent}/_compactions/{name}"
    _finish_swap(spark, staging_dir, path)
    if filesystem.has_subfolders(spark, path):
        raise ValueError(f"{path} has subfolders; compact them one by one")
    source_files = filesystem.list_names(spark, path)
    df = spark.read.text(path)
    if not (line_count := df.count()):
        return 0

    attempt_dir = f"{staging_dir}/{unique_name('attempt')}"
    _in_files(df, max_bytes).write.option("maxRecordsPerFile", 0).text(
        f"{attempt_dir}/new", "none"
    )
    if spark.read.text(f"{attempt_dir}/new").count() != line_count:
        raise RuntimeError(
            f"the new files don't hold all lines of {path}, which stays as it is"
        )
    if filesystem.list_names(spark, path) != source_files:
        raise RuntimeError(f"{path} changed during its compaction, and stays as it is")
    filesystem.create_text(spark, f"{attempt_dir}/{VERIFIED_MARKER}", str(line_count))
    filesystem.rename(spark, path, f"{attempt_dir}/old")
    _finish_swap(spark, staging_dir, path)
    return line_count


def _finish_swap(spark: SparkSession, staging_dir: str, path: str) -> None:
    """Move staged files into place for a verified attempt that has archived the old files."""
    for name in filesystem.list_names(spark, staging_dir):
        if {"old", "new", VERIFIED_MARKER} <= set(
            filesystem.list_names(spark, f"{staging_dir}/{name}")
        ):
            filesystem.rename(spark, f"{staging_dir}/{name}/new", path)


def _in_files(text: DataFrame, max_bytes: int) -> DataFrame:
    """Repartition lines by global byte offset, with one partition per output file.

    Each file gets the lines that start in its byte range, which leaves headroom for the longest
    line. If that would waste over half of the limit, an overflowing line gets its own file instead.
    """
    lines_df = materialize(
        text.selectExpr(
            "value",
            "octet_length(value) + 1L AS size",
            "spark_partition_id() AS split",
            "monotonically_increasing_id() AS place",
        )
    )
    total_bytes, max_line_bytes = lines_df.agg(F.sum("size"), F.max("size")).first()
    range_bytes = (
        max_bytes - max_line_bytes + 1 if 2 * max_line_bytes <= max_bytes else max_bytes
    )
    # One row per input partition.
    sizes_df = lines_df.groupBy("split").agg(F.sum("size").alias("size"))
    base_offsets_df = sizes_df.selectExpr(
        "split", "sum(size) OVER (ORDER BY split) - size AS base"
    )
    offset_expr = (
        "base + sum(size) OVER (PARTITION BY split ORDER BY place) - size AS start"
    )
    overflow_expr = (
        f"start % {range_bytes} > 0 AND start % {range_bytes} + size > {max_bytes}"
    )
    partition_id = expr(f"int(2 * (start DIV {range_bytes}) + int({overflow_expr}))")
    offsets_df = lines_df.join(base_offsets_df, "split").selectExpr(
        "value", "size", offset_expr
    )
    return offsets_df.repartitionById(
        2 * (total_bytes // range_bytes + 1), partition_id
    ).select("value")
