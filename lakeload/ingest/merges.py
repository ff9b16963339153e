"""Jobs that upsert newly imported data into existing data by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeload.ingest.convert import require_apart
from lakeload.operators.joins import null_safe_semi_join, null_safe_anti_join
from lakeload.operators.merge import (
    latest_per_key,
    merge_by_key,
    one_row_per_key,
    unusable_keys,
)
from lakeload.sources.formats import Folder, WriteMode
from lakeload.sources.keyed_table import KeyedTable
from lakeload.workspace import materialize


def merge_folders(
    spark: SparkSession,
    old: Folder,
    new: Folder,
    target: Folder,
    keys: Sequence[str],
    mode: WriteMode = "errorifexists",
    version_by: Sequence[str] = (),
) -> Folder:
    """Merge two folders into ``target`` with one row per key; new rows fully replace old ones.

    Neither input is modified. Each is deduplicated: exact duplicates are dropped, and the row with
    the highest ``version_by`` is kept per key, such as when incremental imports have appended
    several versions. Null keys are rejected, as are conflicts that neither ``version_by`` nor a
    new row resolves.
    """
    require_apart(spark, [old, new], [target])

    def deduplicate(df: DataFrame) -> DataFrame:
        return one_row_per_key(
            latest_per_key(df, keys, version_by) if version_by else df, keys
        )

    new_df = deduplicate(new.read(spark))
    unmatched_df = null_safe_anti_join(old.read(spark), new_df, keys)
    # The old folder may be much larger, so shuffle only its keys and the few duplicate rows.
    invalid_keys_df = materialize(unusable_keys(unmatched_df, keys))
    deduped_df = deduplicate(
        null_safe_semi_join(unmatched_df, invalid_keys_df, keys)
    ).unionByName(new_df)
    return target.write(
        null_safe_anti_join(unmatched_df, invalid_keys_df, keys).union(deduped_df),
        mode,
        old.schema,
    )


def merge_change_batches(
    dataset: KeyedTable, changes_df: DataFrame, batch_col: str
) -> None:
    """Upsert numbered batches of changed rows into a stored dataset, by the dataset's key.

    Equivalent to merging the batches in ascending order, but the dataset is rewritten only once,
    as a new snapshot. Each row retains its ``batch_col``, so replaying an older batch is a no-op.
    A batch with a null key or conflicting rows is rejected.
    """
    if batch_col not in dataset.schema.names:
        raise ValueError(
            f"the dataset needs column {batch_col} to recognise an old pull"
        )
    versions_df = one_row_per_key(changes_df, [*dataset.keys, batch_col])
    latest_df = latest_per_key(versions_df, dataset.keys, [batch_col]).select(
        dataset.schema.names
    )
    dataset.replace(merge_by_key(dataset.read(), latest_df, dataset.keys, [batch_col]))
