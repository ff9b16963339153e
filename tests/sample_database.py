"""Helpers for seeding the embedded test database with synthetic rows."""

from collections.abc import Iterable, Sequence

from lakeload.sources.database import Database, sql_literal


def create(
    database: Database, table: str, columns: str, rows: Iterable[Sequence] = ()
) -> None:
    """Create a table from its column definitions and insert ``rows``."""
    database.execute(f"CREATE TABLE {table} ({columns})")
    insert(database, table, rows)


def insert(database: Database, table: str, rows: Iterable[Sequence]) -> None:
    """Insert rows of numeric, string, date, timestamp and null values."""
    values = [f"({', '.join(map(_literal, row))})" for row in rows]
    if values:
        database.execute(f"INSERT INTO {table} VALUES {', '.join(values)}")


def _literal(value: object) -> str:
    if value is None:
        return "NULL"
    return (
        "'" + value.replace("'", "''") + "'"
        if isinstance(value, str)
        else sql_literal(value)
    )
