import gzip
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.orc
import pyarrow.parquet
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import RDD
from pyspark.sql.types import StructType
from lakeload.session import session_settings
from lakeload.sources.delimited import Delimited, SequenceFile
from lakeload.sources.formats import Avro, Folder, JsonLines, Orc, Parquet, QuotedText
from tests.comparison import assert_rows_equal, collect_rows
from tests.sample_tables import EDGE_CASE_STRINGS

LOSSLESS_FORMATS = [
    Parquet(),
    Orc(),
    Avro(),
    JsonLines(codec="gzip"),
    QuotedText(null_token="<null>"),
    SequenceFile.lossless(codec="snappy"),
    Delimited.lossless(line_ending="\r\n", codec="snappy"),
    *[Delimited.lossless(separator=separator) for separator in "\t|*^\x01 -§"],
]
ALL_TYPES_SCHEMA = (
    "first string, id long, amount decimal(18,2), ratio double, flag boolean, day date, "
    "local timestamp_ntz, instant timestamp, last string"
)


def get_single_file(folder: Folder) -> Path:
    [path] = Path(folder.path).glob("part-*")
    return path


def write_rows(spark, tmp_path, file_format, rows, schema) -> Folder:
    df = spark.createDataFrame(rows, schema).coalesce(1)
    return Folder(f"{tmp_path}/out", file_format).write(df, origin=df.schema)


@pytest.mark.parametrize(
    "file_format", LOSSLESS_FORMATS, ids=lambda fmt: type(fmt).__name__
)
def test_lossless_formats_round_trip_all_types(spark, tmp_path, file_format):
    naive_ts = datetime(2013, 3, 10, 2, 30, 0, 1)
    values = (Decimal("-0.05"), 1e-300, True, date(1969, 12, 31), naive_ts)
    utc_ts = datetime(2013, 11, 3, 9, 30, 0, 999_999, UTC)
    rows = [
        (text, 2**63 - 1, *values, utc_ts, text)
        for text in [*EDGE_CASE_STRINGS, "x" * 100_000]
    ]
    df = spark.createDataFrame([*rows, (None,) * 9], ALL_TYPES_SCHEMA)
    assert_rows_equal(
        Folder(f"{tmp_path}/all", file_format).write(df).read(spark), collect_rows(df)
    )
    assert_rows_equal(
        Folder(f"{tmp_path}/none", file_format).write(df.limit(0)).read(spark), []
    )


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.sampled_from(",|\t"),
    st.lists(st.none() | st.text(",|\t\r\n\\Nnr013457") | st.text(), min_size=30),
)
def test_render_and_parse_round_trip_arbitrary_text(spark, separator, texts):
    text_format = Delimited.lossless(separator=separator)
    rows = [(text, text.encode() if text else None) for text in texts]
    df = spark.createDataFrame(rows, "text string, bytes binary")
    records = df.select(text_format.render(df.schema).alias("value"))
    assert collect_rows(text_format.parse(records, df.schema)) == rows


def test_escaped_text_is_splittable(spark, tmp_path):
    rows = [(key, "line\nbreak, " * 5) for key in range(500)]
    folder = write_rows(spark, tmp_path, Delimited(), rows, "id long, text string")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        assert folder.read(spark).rdd.getNumPartitions() > 5
        assert_rows_equal(folder.read(spark), rows)


def test_string_and_non_string_columns_use_separate_null_tokens(spark, tmp_path):
    text_format = Delimited(separator="|", null_string="NOT-AVAILABLE", null_other="-1")
    rows = [
        (-1, None, None, None),
        (2, "NOT-AVAILABLE", -1, Decimal(-1)),
        (3, "-1", 0, Decimal(0.5)),
    ]
    schema = "id long not null, name string, grade int, price decimal(18,2)"
    folder = write_rows(spark, tmp_path, text_format, rows, schema)
    assert get_single_file(folder).read_text().splitlines() == [
        "-1|NOT-AVAILABLE|-1|-1",
        "2|NOT-AVAILABLE|-1|-1.00",
        "3|-1|0|0.50",
    ]
    assert collect_rows(folder.read(spark)) == [
        rows[0],
        (2, None, None, Decimal(-1)),
        rows[2],
    ]


def test_blank_protection_preserves_field_count(spark, tmp_path):
    text_format = Delimited(separator="\t", codec="gzip", protection="blank")
    folder = write_rows(
        spark, tmp_path, text_format, [("a\tb\r\n\\", None)], "a string, b string"
    )
    assert gzip.decompress(get_single_file(folder).read_bytes()) == b"a b  \\\tnull\n"


@pytest.mark.parametrize(
    "row, message", [(("a,b", "c"), "separator"), (("a", "b\nc"), "line break")]
)
def test_unescaped_text_rejects_embedded_separators_and_newlines(
    spark, tmp_path, row, message
):
    with pytest.raises(Exception, match=message):
        write_rows(
            spark, tmp_path, Delimited(protection="none"), [row], "a string, b string"
        )


def test_sequence_file_stores_text_pairs_with_unescaped_last_field(spark, tmp_path):
    rows = [(7, None, "tab\there\n\\054")]
    folder = write_rows(
        spark, tmp_path, SequenceFile(), rows, "id long, at long, status string"
    )
    assert get_single_file(folder).read_bytes().count(b"org.apache.hadoop.io.Text") == 2
    pairs = SequenceFile().read_pairs(spark, folder.path)
    assert collect_rows(pairs) == [("7", f"7\tnull\t{rows[0][2]}")]
    assert collect_rows(folder.read(spark)) == rows


@pytest.mark.parametrize(
    "line, message",
    [("1", "expected 2 fields"), ("1,a,b", "expected 2"), ("x,a", "unreadable id")],
)
def test_read_fails_on_malformed_record(spark, tmp_path, line, message):
    # The malformed records are synthetic test data.
    (tmp_path / "part-0").write_text(line)
    folder = Folder(
        str(tmp_path), Delimited(), StructType.fromDDL("id long, name string")
    )
    with pytest.raises(Exception, match=message):
        folder.read(spark).collect()


def parquet_codec(path: Path) -> str:
    return pyarrow.parquet.ParquetFile(path).metadata.row_group(0).column(0).compression


@pytest.mark.parametrize(
    "file_format, carries_codec",
    [
        (Parquet(codec="none"), lambda path: parquet_codec(path) == "UNCOMPRESSED"),
        (Parquet(codec="snappy"), lambda path: parquet_codec(path) == "SNAPPY"),
        (
            Orc(codec="zlib"),
            lambda path: pyarrow.orc.ORCFile(path).compression == "ZLIB",
        ),
        (
            Avro(codec="snappy"),
            lambda path: b"avro.codec\x0csnappy" in path.read_bytes(),
        ),
        (Avro(codec="none"), lambda path: b"avro.codec\x08null" in path.read_bytes()),
        (JsonLines(), lambda path: path.read_bytes() == b'{"id":1}\n'),
        (
            JsonLines(codec="gzip"),
            lambda path: gzip.decompress(path.read_bytes()) == b'{"id":1}\n',
        ),
        (
            Delimited(codec="gzip"),
            lambda path: gzip.decompress(path.read_bytes()) == b"1\n",
        ),
        (Delimited(codec="snappy"), lambda path: path.suffix == ".snappy"),
        (Delimited(line_ending="\r\n"), lambda path: path.read_bytes() == b"1\r\n"),
        (SequenceFile(codec="bzip2"), lambda path: b"BZip2Codec" in path.read_bytes()),
    ],
)
def test_files_use_requested_codec(spark, tmp_path, file_format, carries_codec):
    assert carries_codec(
        get_single_file(write_rows(spark, tmp_path, file_format, [(1,)], "id long"))
    )


@pytest.mark.parametrize(
    "kind", [Parquet, Orc, Avro, JsonLines, QuotedText, Delimited, SequenceFile]
)
def test_supported_codecs_round_trip_and_unknown_codec_is_rejected(
    spark, tmp_path, kind
):
    for codec in kind.codecs:
        folder = Folder(f"{tmp_path}/{codec}", kind(codec=codec)).write(
            spark.range(0, 2, 1, 1)
        )
        assert_rows_equal(folder.read(spark), [(0,), (1,)])
    with pytest.raises(ValueError, match="unknown codec"):
        kind(codec="uncompress")


@pytest.mark.parametrize(
    "options",
    [
        {"separator": "||"},
        {"separator": "n"},
        {"separator": "\\"},
        {"null_string": "a,b"},
        {"line_ending": ";"},
        {"protection": "quote"},
    ],
)
def test_delimited_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        Delimited(**options)


def test_sequence_file_io_avoids_python_rdds(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(RDD, "__init__")
    df = Folder(f"{tmp_path}/pairs", SequenceFile()).write(spark.range(3)).read(spark)
    assert_rows_equal(df, [(0,), (1,), (2,)])
    assert "PythonRDD" not in df._jdf.rdd().toDebugString()
