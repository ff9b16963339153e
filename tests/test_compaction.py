import math
import random
from pathlib import Path

import pytest

from lakeload.ingest import compaction
from lakeload.ingest.compaction import compact_folder
from lakeload.sources import filesystem


def landed(tmp_path, max_line_bytes):
    """Write uneven files of empty, duplicate and non-ASCII lines; return (folder, sorted lines)."""
    rng = random.Random(max_line_bytes)
    folder = tmp_path / "orders"
    lines = []
    folder.mkdir()
    for index, count in enumerate([0, 1, 2, 3, 5, 150]):
        part_lines = [
            "é" * rng.choice([0, 1, rng.randrange(max_line_bytes // 2)])
            for _ in range(count)
        ]
        (folder / f"part-{index}").write_text(
            "".join(f"{line}\n" for line in part_lines)
        )
        lines += part_lines
    return folder, sorted(lines)


def read_part_files(folder):
    return [path.read_bytes() for path in Path(folder).glob("part-*")]


def read_sorted_lines(folder):
    return sorted(b"".join(read_part_files(folder)).decode().splitlines())


@pytest.mark.parametrize("longest", [20, 280, 900])
def test_compaction_preserves_lines_and_limits_file_size_and_count(
    spark, tmp_path, longest
):
    folder, lines = landed(tmp_path, longest)
    assert compact_folder(spark, str(folder), 300) == len(lines)
    files = read_part_files(folder)
    assert read_sorted_lines(folder) == lines
    assert all(0 < len(file) <= 300 or file.count(b"\n") == 1 for file in files)
    assert len(files) <= 2 * math.ceil(sum(map(len, files)) / 300)
    [backup_dir] = tmp_path.glob("_compactions/orders/*/old")
    assert read_sorted_lines(backup_dir) == lines


@pytest.mark.parametrize("fatal_target", ["/verified", "/old", "/orders"])
def test_retry_after_failure_keeps_lines_exactly_once(
    spark, tmp_path, monkeypatch, fatal_target
):
    folder, lines = landed(tmp_path, 20)
    original_rename = filesystem.rename

    def failing_rename(session, source, target):
        if target.endswith(fatal_target):
            raise OSError("made-up failure")
        original_rename(session, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(filesystem, "rename", failing_rename)
        compact_folder(spark, str(folder), 10_000)
    compact_folder(spark, str(folder), 10_000)
    assert read_sorted_lines(folder) == lines and len(read_part_files(folder)) == 1


def test_incomplete_output_does_not_replace_original_files(
    spark, tmp_path, monkeypatch
):
    folder, lines = landed(tmp_path, 20)
    monkeypatch.setattr(compaction, "_in_files", lambda df, _: df.limit(len(lines) - 1))
    with pytest.raises(RuntimeError, match="stays as it is"):
        compact_folder(spark, str(folder), 10_000)
    assert read_sorted_lines(folder) == lines
