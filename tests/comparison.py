"""Helpers for comparing a DataFrame with expected rows or a DuckDB query result."""

import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as ClassicFrame

# Maps DuckDB type names to Spark type names for the column types used in reports.
SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``df`` has the expected rows, in any order and within a float tolerance."""
    actual_rows = sorted(collect_rows(df), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        rows_match = (
            got == want or len(got) == len(want) and all(map(_values_match, got, want))
        )
        assert rows_match, f"got {got}, expected {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as a DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        expected_dtypes = list(
            zip(result.columns, (SPARK_TYPES[str(dtype)] for dtype in result.types))
        )
        assert (
            df.dtypes == expected_dtypes
        ), f"got {df.dtypes}, expected {expected_dtypes}"
        assert_rows_equal(df, result.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the current physical plan of ``df``."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


@contextmanager
def capture_plans() -> Iterator[list[str]]:
    """Capture the plan of every DataFrame written, checkpointed or collected in the block."""
    plans = []

    def with_plan_capture(action: Callable) -> Callable:
        def wrapper(df: DataFrame, *args, **kwargs):
            plans.append(get_physical_plan(df))
            return action(df, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            ClassicFrame, "write", property(with_plan_capture(ClassicFrame.write.fget))
        )
        for name in ("checkpoint", "collect", "count", "isEmpty", "toArrow"):
            patch.setattr(
                ClassicFrame, name, with_plan_capture(getattr(ClassicFrame, name))
            )
        yield plans


def assert_no_cross_join_or_python(plans: Iterable[str]) -> None:
    """Assert that no plan contains a Cartesian product, nested loop join or Python UDF."""
    for plan in plans:
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|Python|Pandas|Arrow", plan
        ), plan


def _sort_key(row: tuple) -> tuple[str, list[tuple]]:
    """Sort by non-float values first, so that rounding differences can't reorder rows."""
    exact = [0.0 if isinstance(value, float) else value for value in row]
    doubles = [value for value in row if isinstance(value, float)]
    return repr(exact), [
        (1, 0) if math.isnan(value) else (0, value) for value in doubles
    ]


def _values_match(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        both_nan = math.isnan(got) and math.isnan(want)
        return both_nan or math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want
