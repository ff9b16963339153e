from dataclasses import replace

import pytest

from lakeload.ingest.merges import merge_folders
from lakeload.sources.delimited import Delimited
from lakeload.sources.formats import Folder
from lakeload.sources.tables import INT, LONG, TEXT, build_schema
from tests.comparison import assert_rows_equal

SCHEMA = build_schema(id=LONG, name=TEXT, version=INT)


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA)


def test_merge_writes_to_separate_target_without_modifying_inputs(
    spark, frame, tmp_path
):
    root = Folder(
        str(tmp_path), Delimited(separator="*", null_string="NA", null_other="-1000")
    )
    base = root.child("old").write(frame((1, "a*b", 1), (2, "old", 1)))
    updates = root.child("new").write(
        frame((2, None, None), (2, None, None), (3, "", 2))
    )
    merged = merge_folders(spark, base, updates, root.child("merged"), ["id"])
    assert_rows_equal(merged.read(spark), [(1, "a*b", 1), (2, None, None), (3, "", 2)])
    with pytest.raises(ValueError, match="overlaps"):
        merge_folders(spark, base, updates, base, ["id"], "overwrite")
    assert_rows_equal(base.read(spark), [(1, "a*b", 1), (2, "old", 1)])
