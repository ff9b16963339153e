"""JDBC access to a relational database.

Table data is always transferred between the database and the executors through Spark's JDBC source.
Metadata lookups, key bound queries and set-based statements use a short-lived connection from the
driver JVM. All JVMs must run in UTC, as configured by :func:`lakeload.session.build_session`.
"""

import datetime
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from decimal import Decimal
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lakeload.functions.names import resolve_name

KeyValue = int | Decimal | datetime.date | datetime.datetime

TRANSFER_OPTIONS = {
    "fetchsize": "10000",
    "batchsize": "10000",
    "preferTimestampNTZ": "true",
}


@dataclass(frozen=True)
class Database:
    """A client for the tables in the default schema of a JDBC URL.

    ``properties`` are passed to the connection (``user``, ``password``) and to Spark's JDBC source.
    Each transfer uses at most ``max_connections`` connections, regardless of cluster size.
    """

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 64

    def table_names(self, include_views: bool = False) -> list[str]:
        """Return the user table names exactly as they appear in the database catalog."""
        types = {
            "TABLE",
            "BASE TABLE",
            "PARTITIONED TABLE",
            *(["VIEW"] if include_views else []),
        }
        with self._connect() as conn:
            result = conn.getMetaData().getTables(
                *_get_catalog_and_schema(conn), "%", None
            )
            tables = _fetch_rows(result, "TABLE_NAME", "TABLE_TYPE")
        return sorted(name for name, table_type in tables if table_type in types)

    def table(self, name: str) -> "Table":
        """Look up a table or view by name. Raise ``ValueError`` if it does not exist."""
        name = resolve_name(name, self.table_names(include_views=True), "table")
        with self._connect() as conn:
            metadata = conn.getMetaData()
            scope = _get_catalog_and_schema(conn)
            pk_rows = _fetch_rows(
                metadata.getPrimaryKeys(*scope, name), "KEY_SEQ", "COLUMN_NAME"
            )
            columns = metadata.getColumns(*scope, name, "%")
            nullability = _fetch_rows(
                columns, "TABLE_NAME", "COLUMN_NAME", "IS_NULLABLE"
            )
        fields = [
            StructField(f.name, f.dataType, (name, f.name, "NO") not in nullability)
            for f in self.read(self.quote(name)).schema
        ]
        pk_rows.sort(key=lambda row: int(row[0]))
        return Table(
            self, name, StructType(fields), tuple(column for _, column in pk_rows)
        )

    def result_of(self, sql: str) -> "Table":
        """Wrap a query as a table with no primary key, so the database can run it per key range."""
        relation = f"({sql.strip().rstrip(';')}\n) query_result"
        return Table(self, "the query", self.read(relation).schema, (), relation)

    def read(self, relation: str, predicates: Sequence[str] | None = None) -> DataFrame:
        """Scan a table with one query per predicate, or with a single query if there are none."""
        reader = self.spark.read
        return reader.jdbc(
            self.url, relation, predicates=predicates, properties=self._options
        )

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and read only its result."""
        return self.spark.read.load(
            format="jdbc", url=self.url, query=sql, **self._options
        )

    def first_row(self, sql: str) -> tuple[str | None, ...]:
        """Fetch a query's first row as strings, or ``()`` if it has none, without a Spark job."""
        with self._connect() as conn, closing(conn.createStatement()) as statement:
            statement.setMaxRows(1)
            result = statement.executeQuery(sql)
            rows = _fetch_rows(
                result, *range(1, result.getMetaData().getColumnCount() + 1)
            )
        return rows[0] if rows else ()

    def write(
        self, df: DataFrame, relation: str, mode: str, writers: int, **options: str
    ) -> None:
        """Insert ``df`` from the executors in up to ``writers`` partitions, one transaction each.

        Repartitioning adds a shuffle, which preserves the parallelism of upstream stages.
        """
        repartitioned_df = df.repartition(min(writers, self.max_connections))
        repartitioned_df.write.jdbc(
            self.url, relation, mode, {**self._options, **options}
        )

    def execute(self, *statements: str) -> list[int]:
        """Run statements in one transaction and return the affected row count for each."""
        with self._connect() as conn, closing(conn.createStatement()) as statement:
            conn.setAutoCommit(False)
            try:
                update_counts = [statement.executeUpdate(sql) for sql in statements]
                conn.commit()
            except BaseException:
                conn.rollback()
                raise
        return update_counts

    def quote(self, name: str) -> str:
        """Quote ``name`` as an identifier in this database's SQL dialect."""
        quote_char = self._quote_mark
        return quote_char + name.replace(quote_char, quote_char * 2) + quote_char

    @cached_property
    def product(self) -> str:
        """The database product name, in lowercase."""
        with self._connect() as conn:
            return conn.getMetaData().getDatabaseProductName().lower()

    @cached_property
    def _quote_mark(self) -> str:
        with self._connect() as conn:
            return conn.getMetaData().getIdentifierQuoteString().strip()

    @property
    def _options(self) -> dict[str, str]:
        return {**TRANSFER_OPTIONS, **self.properties}

    @contextmanager
    def _connect(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        if class_name := self.properties.get("driver"):
            # JDBC drivers added with --jars are only visible to Spark's class loader.
            loader = java.lang.Thread.currentThread().getContextClassLoader()
            conn = (
                loader.loadClass(class_name).newInstance().connect(self.url, properties)
            )
        else:
            conn = java.sql.DriverManager.getConnection(self.url, properties)
        with closing(conn):
            yield conn


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key whose ``columns`` reference ``parent_columns`` in the ``parent`` table."""

    parent: str
    columns: tuple[str, ...]
    parent_columns: tuple[str, ...]


@dataclass(frozen=True)
class Table:
    """A database table and its catalog metadata. ``primary_key`` is empty if it has none."""

    database: Database
    name: str
    schema: StructType
    primary_key: tuple[str, ...]
    subquery: str | None = None

    @property
    def sql_name(self) -> str:
        """The quoted table name or subquery to use in a ``FROM`` clause."""
        return self.subquery or self.database.quote(self.name)

    def foreign_keys(self) -> list[ForeignKey]:
        """Return the foreign keys to tables in the same schema, excluding self-references."""
        labels = [
            "FK_NAME",
            "PKTABLE_SCHEM",
            "PKTABLE_NAME",
            "FKCOLUMN_NAME",
            "PKCOLUMN_NAME",
        ]
        pairs = defaultdict(list)
        with self.database._connect() as conn:
            result = conn.getMetaData().getImportedKeys(
                *_get_catalog_and_schema(conn), self.name
            )
            for constraint, schema, parent, *pair in _fetch_rows(result, *labels):
                if schema == conn.getSchema() and parent != self.name:
                    pairs[constraint, parent].append(pair)
        return [
            ForeignKey(parent, *zip(*columns)) for (_, parent), columns in pairs.items()
        ]

    def text_widths(self) -> dict[str, int]:
        """Return the maximum character length of each string column that has a limit."""
        string_columns = {
            f.name for f in self.schema if isinstance(f.dataType, StringType)
        }
        with self.database._connect() as conn:
            result = conn.getMetaData().getColumns(
                *_get_catalog_and_schema(conn), self.name, "%"
            )
            rows = _fetch_rows(result, "TABLE_NAME", "COLUMN_NAME", "COLUMN_SIZE")
        sizes = (
            (name, int(size or 0)) for table, name, size in rows if table == self.name
        )
        return {
            name: size for name, size in sizes if name in string_columns and size > 0
        }

    def field(self, name: str) -> StructField:
        """Return a column's schema field. Raise ``ValueError`` if it does not exist."""
        return self.schema[resolve_name(name, self.schema.names, "column")]

    def sql_column(self, name: str) -> str:
        """Return the column name as a quoted SQL identifier."""
        return self.database.quote(self.field(name).name)

    def count(self, where: str | None = None) -> int:
        """Return the row count, computed by the database."""
        return int(self._summary("COUNT(*)", where)[0])

    def least(self, name: str, where: str | None = None) -> KeyValue | None:
        """Return a column's minimum, or ``None`` if it has no non-null values."""
        [min_value] = self._summary(f"MIN({self.sql_column(name)})", where)
        return parse_key(min_value, self.field(name).dataType)

    def greatest(self, name: str, where: str | None = None) -> KeyValue | None:
        """Return a column's maximum, or ``None`` if it has no non-null values."""
        [max_value] = self._summary(f"MAX({self.sql_column(name)})", where)
        return parse_key(max_value, self.field(name).dataType)

    def bounds(
        self, name: str, where: str | None = None
    ) -> tuple[KeyValue, KeyValue] | None:
        """Return a column's minimum and maximum, or ``None`` if it has no non-null values."""
        key = self.field(name)
        sql_key = self.sql_column(name)
        if key.name in self.primary_key[:1]:
            # Separate MIN and MAX queries are index seeks; some databases scan if they're combined.
            row = self._summary(f"MIN({sql_key})", where) + self._summary(
                f"MAX({sql_key})", where
            )
        else:
            row = self._summary(f"MIN({sql_key}), MAX({sql_key})", where)
        min_value, max_value = (parse_key(bound, key.dataType) for bound in row)
        return None if None in row else (min_value, max_value)

    def _summary(self, aggregates: str, where: str | None) -> tuple[str | None, ...]:
        sql = f"SELECT {aggregates} FROM {self.sql_name} WHERE {combine_predicates(where)}"
        return self.database.first_row(sql)


def combine_predicates(*predicates: str | None) -> str:
    """Combine the non-empty SQL predicates with ``AND``, or return ``1 = 1`` if there are none."""
    return (
        " AND ".join(f"({predicate})" for predicate in predicates if predicate)
        or "1 = 1"
    )


def sql_literal(value: KeyValue) -> str:
    """Format a key as a SQL literal. Dates and timestamps use the portable JDBC escape syntax."""
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.UTC).replace(tzinfo=None)
        return f"{{ts '{value.isoformat(' ', 'microseconds')}'}}"
    if isinstance(value, datetime.date):
        return f"{{d '{value.isoformat()}'}}"
    if isinstance(value, (int, Decimal)):
        return format(Decimal(value), "f")
    raise TypeError(
        f"a key must be a whole number, a decimal, a date or a time, not {value!r}"
    )


def parse_key(text: str | None, data_type: DataType) -> KeyValue | None:
    """Parse ``text`` into a key value of the given data type."""
    if text is None:
        return None
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        return datetime.datetime.fromisoformat(text)
    if isinstance(data_type, DateType):
        return datetime.date.fromisoformat(text)
    return int(text) if isinstance(data_type, IntegralType) else Decimal(text)


def _get_catalog_and_schema(conn: JavaObject) -> tuple[str | None, str | None]:
    return conn.getCatalog(), conn.getSchema()


def _fetch_rows(
    result: JavaObject, *columns: str | int
) -> list[tuple[str | None, ...]]:
    rows = []
    with closing(result):
        while result.next():
            rows.append(tuple(result.getString(name) for name in columns))
    return rows
