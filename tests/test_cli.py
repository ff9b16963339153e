import shlex

import pytest

from lakeload.cli import main, parse_format
from lakeload.sources.delimited import Delimited
from lakeload.sources.formats import Avro
from lakeload.workspace import unique_name
from tests.comparison import assert_rows_equal
from tests.sample_database import create, insert

GOODS = [(1, "a|b"), (2, None), (3, "")]


@pytest.fixture
def lakeload(database, tmp_path, capsys):
    """Run a CLI command and return stdout. DB expands to connection options, DIR to tmp_path."""
    create(database, "goods", "id BIGINT PRIMARY KEY, name VARCHAR(9)", GOODS)
    # Dummy credentials for testing.
    (tmp_path / "db.properties").write_text("# shop\nuser = app\npassword = made=up\n")
    connection_args = f"--url {database.url} --properties DIR/db.properties"

    def run_cli(command, status=0):
        argv = shlex.split(
            command.replace("DB", connection_args).replace("DIR", str(tmp_path))
        )
        assert main(argv) == status
        return capsys.readouterr().out.strip()

    return run_cli


def test_parse_format_accepts_name_and_options():
    text = Delimited(separator="\t", null_string="\\N")
    avro = Avro(epoch_millis=True, codec="none")
    assert parse_format(r"escaped separator=\t null_string=\N") == text
    assert parse_format("avro epoch_millis=true codec=none") == avro


@pytest.mark.parametrize(
    "spelling", ["xml", "text colour=red", "text codec=zip", "avro x", "raw"]
)
def test_invalid_format_raises_usage_error(spelling):
    with pytest.raises(SystemExit):
        main(["convert", "--source", "a", "--target", "b", "--to", spelling])


def test_import_merge_convert_and_export(database, lakeload):
    fmt = "'text separator=|'"
    schema = "--schema 'id long, name string'"
    assert lakeload("tables DB") == "GOODS"
    for name, where in [("old", "id <= 2"), ("new", "id >= 2")]:
        output = lakeload(
            f"import DB --table goods --where '{where}' --target DIR/{name} --to {fmt}"
        )
        assert output == "imported 2 rows"
    lakeload(f"reconcile DB --table goods --source DIR/old --format {fmt}", status=1)
    lakeload(
        f"merge --onto DIR/old --source DIR/new --format {fmt} {schema} --key id --target DIR/all"
    )
    lakeload("convert --source DIR/all --target DIR/avro --to avro")
    lakeload("reconcile DB --table goods --source DIR/avro --format avro")
    create(database, "copies", "id BIGINT PRIMARY KEY, name VARCHAR(9)", [(1, "stale")])
    lakeload("export DB --table copies --source DIR/avro --format avro --update-key id")
    assert_rows_equal(database.query("SELECT * FROM copies"), GOODS)


def test_incremental_import_and_saved_jobs(lakeload):
    watermark = lakeload(
        "import-increment DB --table goods --check-column id --after 1 --target DIR/i"
    )
    assert watermark == "3"
    lakeload(
        "create-job daily --store DIR/jobs --table goods --check-column id --target DIR/daily"
    )
    assert lakeload("run-job daily --store DIR/jobs DB") == "landed run 1"
    assert lakeload("run-job daily --store DIR/jobs DB") == "nothing new"
    lakeload("delete-job daily --store DIR/jobs")


def test_database_import_query_import_and_report(spark, lakeload, tmp_path, shop_dir):
    assert lakeload("import-all DB --target DIR/stage") == "imported 3 rows of goods"
    table = lakeload(
        f"load-warehouse {unique_name('shop')} DB --location DIR/warehouse"
    )
    assert_rows_equal(spark.table(table), GOODS)
    lakeload(
        "import-query DB --sql 'SELECT MAX(id) AS top FROM goods' --target DIR/out"
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out"), [(3,)])
    lakeload(
        f"report table_audits.foreign_key_audit --data-dir {shop_dir} --target DIR/out --replace"
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 5


def test_export_preserves_backslashes_in_external_files(
    spark, database, lakeload, tmp_path
):
    create(database, "paths", "id INT PRIMARY KEY, path VARCHAR(20)")
    commands = [
        "export --format text",
        "export --format 'raw quarantine=DIR/bad1' --writers 2",
        "export-raw --quarantine DIR/bad2 --max-connections 1",
    ]
    for key, command in enumerate(commands):
        # Add a synthetic malformed line for the commands that use a quarantine.
        (tmp_path / f"{key}.txt").write_text(
            f"{key},C:\\new\\reports\n" + "cut off\n" * bool(key)
        )
        lakeload(f"{command} DB --table paths --source DIR/{key}.txt")
    assert_rows_equal(
        database.query("SELECT path FROM paths"), [(r"C:\new\reports",)] * 3
    )
    for quarantine in ("bad1", "bad2"):
        assert_rows_equal(
            spark.read.parquet(f"{tmp_path}/{quarantine}").select("line"),
            [("cut off",)],
        )


def test_readers_option_applies_to_import_commands(lakeload, tmp_path):
    lakeload("import-all DB --target DIR/all --readers 3")
    lakeload(
        "import-query DB --sql 'SELECT * FROM goods' --split-by id --readers 3 --target DIR/q"
    )
    lakeload("import DB --table goods --target DIR/few --readers 3 --max-connections 1")
    job_args = "nightly --store DIR/jobs"
    lakeload(
        f"create-job {job_args} --table goods --check-column id --target DIR/j --readers 2"
    )
    lakeload(f"run-job {job_args} DB")
    file_counts = [
        len(list((tmp_path / name).rglob("part-*")))
        for name in ("all", "q", "few", "j")
    ]
    assert file_counts == [3, 3, 1, 2]


def test_compact_and_add_load_commands(spark, lakeload):
    lakeload("import DB --table goods --target DIR/text --to escaped")
    assert lakeload("compact DIR/text --max-bytes 100") == "compacted 3 lines"
    lakeload("import DB --table goods --target DIR/avro --to avro")
    table = unique_name("goods")
    lakeload(f"add-load {table} --schema-file DIR/goods.avsc --source DIR/avro")
    assert_rows_equal(spark.table(table), [(*row, 1) for row in GOODS])
