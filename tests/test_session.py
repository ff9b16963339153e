from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr

from lakeload.session import map_concurrently, session_settings
from lakeload.sources import filesystem
from lakeload.workspace import (
    CHECKPOINT_DIR_SETTING,
    checkpoint,
    materialize,
    scratch_root,
)
from tests.comparison import assert_rows_equal, collect_rows


def mock_session_without_checkpoint_dir(master, settings):
    """Return a mock SparkSession that records the checkpoint directory set on it."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_scratch_root_requires_shared_directory_on_cluster():
    configured_session = mock_session_without_checkpoint_dir(
        "yarn", {CHECKPOINT_DIR_SETTING: "hdfs:///scratch"}
    )
    assert scratch_root(configured_session) == "hdfs:///scratch"
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
            scratch_root(mock_session_without_checkpoint_dir(master, {}))
    assert scratch_root(mock_session_without_checkpoint_dir("local[2]", {}))


@pytest.mark.parametrize("freeze", [checkpoint, materialize])
def test_materialized_nondeterministic_values_are_stable(spark, freeze):
    tokens_df = spark.range(5).select(
        expr("reflect('java.util.UUID', 'randomUUID') AS token")
    )
    materialized_df = freeze(tokens_df)
    assert_rows_equal(materialized_df.select("token"), collect_rows(materialized_df))


def test_session_settings_are_restored_after_exception(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "1",
    }
    original_values = [spark.conf.get(name, None) for name in overrides]
    with pytest.raises(ZeroDivisionError), session_settings(spark, overrides):
        raise ZeroDivisionError
    assert [spark.conf.get(name, None) for name in overrides] == original_values


def test_map_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert map_concurrently(
        spark, lambda size: spark.range(size).count(), [9, 0, 4]
    ) == [9, 0, 4]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda size: 1 / size, [9, 0, 4])


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = f"{tmp_path}/state/1.json"
    filesystem.create_text(spark, path, "café")
    with pytest.raises(FileExistsError):
        filesystem.create_text(spark, path, "other")
    assert filesystem.read_text(spark, path) == "café"
    assert filesystem.list_names(spark, f"{tmp_path}/state") == ["1.json"]
