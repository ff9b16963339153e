"""Scratch space on shared storage, for intermediate results that must survive executor loss.

Each application stores all of its scratch data in its own directory under
``spark.checkpoint.dir``, so a retention policy on that location expires it as a unit.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lakeload.session import bounded_task_settings, session_settings
from lakeload.sources import filesystem

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# By default, Parquet buffers 100 rows before its first size check.
WIDE_ROW_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
}

Materializer = Callable[[DataFrame], DataFrame]


def scratch_root(spark: SparkSession) -> str:
    """Return this application's scratch directory under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        if not shared_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="lakeload-"))
    return sc.getCheckpointDir()


def unique_name(prefix: str) -> str:
    """Generate a unique directory, table or database name that starts with ``prefix``."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the scratch directory."""
    return f"{scratch_root(spark)}/{unique_name(prefix)}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly compute ``rows`` and truncate the lineage with a reliable checkpoint."""
    scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a scan of it.

    Unlike a checkpoint, the table has size statistics and supports column pruning, so Spark
    broadcasts it in a join exactly when it is small enough. It is removed on application exit.
    """
    return materialize_sequentially([rows])


def materialize_sequentially(dfs: Iterable[DataFrame]) -> DataFrame:
    """Like :func:`materialize`, for the union of one or more DataFrames written sequentially."""
    first_df = next(dfs := iter(dfs))
    spark = first_df.sparkSession
    path = scratch_path(spark, "table")
    first_df.write.parquet(path, mode="errorifexists")
    filesystem.remove_at_exit(spark, path)
    for df in dfs:
        df.write.parquet(path, mode="append")
    return spark.read.schema(first_df.schema).parquet(path)


def compute_in_bounded_tasks(rows: DataFrame, source_df: DataFrame) -> DataFrame:
    """Compute ``rows`` with task memory that doesn't grow with ``source_df``, the largest input.

    The settings must be active when the job runs, so a result that needs any is materialized
    eagerly.
    """
    settings = bounded_task_settings(source_df)
    with session_settings(rows.sparkSession, settings):
        return materialize(rows) if settings else rows


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose tables are deleted when the block exits.

    A table's shuffle files are cleaned up as soon as it is written, so a multi-step job only needs
    enough local disk for its largest step. Rows of several megabytes are supported.
    """
    temp_dir = scratch_path(spark, "tables")

    def materialize_temp_table(rows: DataFrame) -> DataFrame:
        path = f"{temp_dir}/{unique_name('table')}"
        rows.write.options(**WIDE_ROW_OPTIONS).parquet(path, mode="errorifexists")
        return spark.read.schema(rows.schema).parquet(path)

    try:
        with session_settings(spark, {SHUFFLE_CLEANUP_SETTING: "true"}):
            yield materialize_temp_table
    finally:
        filesystem.remove_now(spark, temp_dir)
