"""Helpers for running this package's Arrow functions in the executors' Python workers."""

import threading
import zipfile
from collections.abc import Callable, Mapping
from pathlib import Path

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeload.workspace import unique_name

# Spark's default of 64 MB of text per batch would make a worker hold gigabytes of per-word arrays.
BATCH_BYTES = 4 << 20
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

PACKAGE_DIR = Path(__file__).parents[1]
ARCHIVE_NAME = "lakeload-workers.zip"

Columns = Mapping[str, object]

_archive_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors once, and cap the Arrow batch size unless already set."""
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))
    with _archive_lock:
        shipped = any(
            name.endswith(ARCHIVE_NAME) for name in spark.sparkContext.listFiles
        )
        # If the package isn't a directory, it came from an archive Spark has already distributed.
        if PACKAGE_DIR.is_dir() and not shipped:
            spark.sparkContext.addPyFile(_write_archive())


def _write_archive() -> str:
    """Zip the package under the SparkFiles root, which Spark serves and cleans up on shutdown."""
    archive_dir = Path(SparkFiles.getRootDirectory(), unique_name("code"))
    archive_dir.mkdir()
    with zipfile.ZipFile(
        archive_dir / ARCHIVE_NAME, "w", strict_timestamps=False
    ) as archive:
        for module in PACKAGE_DIR.rglob("*.py"):
            archive.write(module, module.relative_to(PACKAGE_DIR.parent))
    return str(archive_dir / ARCHIVE_NAME)


def release_memory() -> None:
    """Release unused memory to the OS; the Arrow and NumPy allocators otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema to Arrow. Requires an active session, so call it on the driver."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def with_arrow_columns(
    df: DataFrame, batch_fn: Callable[..., Columns], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns that ``batch_fn`` computes from Arrow batches of ``inputs``.

    Existing columns with the same names are overwritten. All others stay in the JVM, unchanged.
    """
    prepare_workers(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def compute(*arrays: pa.Array) -> pa.Array:
        results = pa.record_batch(batch_fn(*arrays), schema=arrow_schema)
        release_memory()
        return results.to_struct_array()

    # Mark the UDF nondeterministic so Spark doesn't evaluate it again for a filter on its output.
    udf = arrow_udf(compute, f"struct<{schema}>").asNondeterministic()
    struct_col = unique_name("results")
    fields = {name: col(struct_col)[name] for name in arrow_schema.names}
    return df.withColumn(struct_col, udf(*inputs)).withColumns(fields).drop(struct_col)
