"""File sources, triggers and sinks shared by the streaming jobs.

A job's checkpoint is stored inside its output directory, so the two can't get out of sync.
Restarting a job with the same arguments resumes it from that checkpoint.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from lakeload.session import session_settings
from lakeload.sources import filesystem
from lakeload.sources.keyed_table import KeyedTable

# State that never expires must be stored on executor disks rather than on the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# An entry in a checkpoint's file source log; timestamp is the modification time in milliseconds.
FILE_LOG_SCHEMA = "path string, timestamp long"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger, file source and state settings for a streaming job.

    Attributes:
        interval: Processing-time trigger interval, such as ``"1 minute"``. By default the job
            processes all available files and then stops.
        max_batch_bytes: Maximum input size of one micro-batch when processing a backlog.
        state_partitions: Number of state partitions, fixed when the job first starts. Defaults to
            the session's number of shuffle partitions.
        max_file_age: How long processed files are tracked, relative to the newest file's
            modification time. If older files are pending at startup, the limit is extended to
            backfill them in that run. Older files that arrive during a run are loaded on the next
            start, and :func:`list_pending_files` lists them until then.
    """

    interval: str | None = None
    max_batch_bytes: int = 256 * 2**30
    state_partitions: int | None = None
    max_file_age: str = "365d"

    def read(
        self,
        spark: SparkSession,
        path: str,
        file_format: str,
        schema: StructType | None = None,
        outputs: Sequence[str] = (),
    ) -> DataFrame:
        """Stream files from a directory, backfilling any not yet processed for ``outputs``.

        The checkpoint logs every file permanently, so raising ``maxFileAge`` never reloads one.
        """
        java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
        backfill_ages_ms = [_backfill_age_ms(spark, path, output) for output in outputs]
        max_age_ms = max(
            [java_utils.timeStringAsMs(self.max_file_age), *backfill_ages_ms]
        )
        options = {
            "maxBytesPerTrigger": self.max_batch_bytes,
            "maxFileAge": f"{max_age_ms}ms",
        }
        return spark.readStream.load(path, file_format, schema, **options)

    def schedule(self, writer: DataStreamWriter, output_path: str) -> DataStreamWriter:
        """Configure ``writer`` with this trigger and a checkpoint under ``output_path``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return writer.trigger(**trigger).option(
            "checkpointLocation", f"{output_path}/_checkpoint"
        )


def list_pending_files(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Return ``path`` and ``modified_at`` of each file not yet processed for ``output_path``."""
    files_df = spark.read.load(input_path, "binaryFile").select(
        _normalize_file_uri("_metadata.file_path"),
        col("modificationTime").alias("modified_at"),
    )
    return files_df.join(_read_processed_files(spark, output_path), "path", "anti")


def _normalize_file_uri(column_name: str) -> Column:
    """Normalize ``file:///a`` to ``file:/a``, since Spark uses both forms for the same file."""
    return regexp_replace(column_name, "^([^/]+:)///", "$1/").alias("path")


def _file_log_path(output_path: str) -> str:
    return f"{output_path}/_checkpoint/sources/0"


def _read_processed_files(spark: SparkSession, output_path: str) -> DataFrame:
    if not filesystem.exists(spark, _file_log_path(output_path)):
        return spark.createDataFrame([], FILE_LOG_SCHEMA)
    # Each log file starts with a version header, which is not JSON and parses to a null path.
    log_df = spark.read.json(_file_log_path(output_path), FILE_LOG_SCHEMA).where(
        "path IS NOT NULL"
    )
    return log_df.select(_normalize_file_uri("path"), "timestamp")


def _backfill_age_ms(spark: SparkSession, input_path: str, output_path: str) -> int:
    """Return the oldest pending file's age in ms, relative to the newest processed file."""
    if not filesystem.exists(spark, _file_log_path(output_path)):
        return 0
    try:
        pending_df = list_pending_files(spark, input_path, output_path)
    except AnalysisException as error:
        # Unlike a batch read, a stream accepts a glob pattern that currently matches no files.
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0
    oldest_df = pending_df.selectExpr("unix_millis(min(modified_at)) AS oldest")
    newest_df = _read_processed_files(spark, output_path).selectExpr(
        "max(timestamp) AS newest"
    )
    return (
        oldest_df.crossJoin(newest_df)
        .selectExpr("greatest(newest - oldest, 0)")
        .first()[0]
    )


def start_upsert_stream(
    updates_df: DataFrame,
    table: KeyedTable,
    trigger: TriggerConfig,
    apply_batch: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Start a query that upserts the changed rows of each micro-batch into ``table``.

    Micro-batches are numbered from 1, after the table's initial snapshot, and the table skips a
    replay of its last batch. ``apply_batch`` overrides the default upsert when a batch needs
    additional processing.
    """

    def upsert_batch(batch_df: DataFrame, batch_number: int) -> None:
        if not table.upsert(batch_df, batch_number):
            # Force evaluation: Spark updates streaming state only when the batch is computed.
            batch_df.write.save(format="noop", mode="overwrite")

    write_batch = apply_batch or upsert_batch
    writer = updates_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: write_batch(batch_df, batch_id + 1)
    )
    settings = dict(ROCKSDB_STATE_SETTINGS)
    if trigger.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(trigger.state_partitions)
    with session_settings(updates_df.sparkSession, settings):
        return trigger.schedule(writer, table.path).start()
