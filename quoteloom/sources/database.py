"""JDBC reads and atomic writes for relational tables.

Spark commits JDBC writes per task, so a retried task may write duplicates. Rows are therefore
written to a staging table first, then moved to the target table in a single transaction.

Timestamps are stored as epoch microseconds. JDBC passes timestamps in the JVM's local time, which
is ambiguous during the repeated hour at the end of daylight saving time.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext, suppress
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.session import is_local_mode, get_settings_by_prefix

SETTING_PREFIX = "spark.quoteloom.jdbc."

# SQL type for each logical column type. A "label" is short ASCII text that can be part of a key.
_STANDARD_TYPES = {
    "label": "VARCHAR(64)",
    "string": "TEXT",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "date": "DATE",
    "timestamp": "BIGINT",
}
_VENDOR_TYPES = {
    "derby": {"string": "VARCHAR(32672)"},
    "mysql": {"string": "TEXT CHARACTER SET utf8mb4"},
}
# On Derby, Spark binds null strings as CLOBs, which no other column type accepts.
_STAGING_TYPES = {"derby": {"string": "CLOB"}}
_NO_DERBY_LOG = "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"


@dataclass(frozen=True)
class TableDefinition:
    """A database table's name, logical column types and primary key."""

    name: str
    columns: Mapping[str, str]
    key: Sequence[str]

    @property
    def instants(self) -> list[str]:
        return [
            column
            for column, data_type in self.columns.items()
            if data_type == "timestamp"
        ]


@dataclass(frozen=True)
class Database:
    """A database at a JDBC ``url``, with ``properties`` such as ``user`` and ``password``."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def configured(cls, spark: SparkSession) -> Database | None:
        """Return the database set by ``spark.quoteloom.jdbc.*``, or None if ``url`` is unset."""
        settings = get_settings_by_prefix(spark, SETTING_PREFIX)
        if "url" not in settings:
            return None
        url = settings.pop("url")
        connections = settings.pop("connections", cls.connections)
        return cls(spark, url, settings, int(connections))

    @classmethod
    @contextmanager
    def embedded(cls, spark: SparkSession) -> Iterator[Database]:
        """Yield an in-memory Derby database, visible only to this process and dropped on exit."""
        if not is_local_mode(spark):
            raise ValueError(
                f"on a cluster, set {SETTING_PREFIX}url to a database that all reach"
            )
        java = spark._jvm.java
        url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
        java.lang.System.setProperty(*_NO_DERBY_LOG)
        try:
            yield cls(spark, f"{url};create=true")
        finally:
            with suppress(
                Py4JJavaError
            ):  # Derby reports a successful drop as an exception
                java.sql.DriverManager.getConnection(f"{url};drop=true")

    @classmethod
    def configured_or_embedded(
        cls, spark: SparkSession
    ) -> AbstractContextManager[Database]:
        database = cls.configured(spark)
        return nullcontext(database) if database else cls.embedded(spark)

    def create(self, table: TableDefinition) -> None:
        """Create the table if it does not exist."""
        if not self._exists(table.name):
            columns = _column_definitions(table, self._types)
            key = ", ".join(table.key)
            self._transact(
                f"CREATE TABLE {table.name} ({columns}, PRIMARY KEY ({key}))"
            )

    def append(self, df: DataFrame, table: TableDefinition) -> None:
        """Insert rows whose key does not already exist, creating the table if needed."""
        with self._staged(df, table) as staging:
            self._transact(self._insert_absent(table, staging))

    def upsert(self, df: DataFrame, table: TableDefinition) -> None:
        """Update rows with a matching key and insert the rest, creating the table if needed."""
        with self._staged(df, table) as staging:
            self._transact(
                f"CREATE INDEX {staging}_key ON {staging} ({', '.join(table.key)})"
            )
            self._transact(
                self._update(table, staging), self._insert_absent(table, staging)
            )

    def read(self, table: TableDefinition, hash_column: str) -> DataFrame:
        """Read a full table in parallel, range-partitioned on a hexadecimal hash column."""
        splits = [
            f"{16**4 * i // self.connections:04x}" for i in range(1, self.connections)
        ]
        bounds = pairwise(["0", *splits, "g"])
        predicates = [
            f"{hash_column} >= '{low}' AND {hash_column} < '{high}'"
            for low, high in bounds
        ]
        return self._select(table, "1 = 1", predicates=predicates)

    def range_after(
        self, table: TableDefinition, column: str, after: int | None = None
    ) -> range:
        """Return the range spanning ``column`` values greater than ``after``; empty if none."""
        if not self._exists(table.name):
            return range(0)
        condition = "1 = 1" if after is None else f"{column} > {after:d}"
        query = (
            f"SELECT MIN({column}), MAX({column}) FROM {table.name} WHERE {condition}"
        )
        with self._connection() as connection:
            result_set = connection.createStatement().executeQuery(query)
            result_set.next()
            low = result_set.getObject(1)
            high = result_set.getObject(2)
        return range(0) if low is None else range(low, high + 1)

    def read_range(
        self, table: TableDefinition, column: str, value_range: range
    ) -> DataFrame:
        """Read the rows whose ``column`` is within ``value_range``, using parallel connections."""
        return self._select(
            table,
            f"{column} BETWEEN {value_range[0]:d} AND {value_range[-1]:d}",
            column=column,
            lowerBound=value_range[0],
            upperBound=value_range[-1],
            numPartitions=self.connections,
        )

    def read_zoneless(
        self, name: str, columns: Sequence[str], time_columns: Sequence[str]
    ) -> DataFrame:
        """Read an external table, with ``time_columns`` as strings to avoid time zone conversion.

        The table may have no ID column, so the read is partitioned on the last digit of the
        seconds in the final time column.
        """
        casts = [f"CAST({column} AS CHAR(29)) AS {column}" for column in time_columns]
        seconds_digit = f"COALESCE(SUBSTR({time_columns[-1]}, 19, 1), ' ')"
        predicates = [f"{seconds_digit} = '{value}'" for value in string.digits[1:]]
        query = f"SELECT {', '.join([*columns, *casts])} FROM {name}"
        df = self._query(
            query, predicates=[*predicates, f"NOT ({' OR '.join(predicates)})"]
        )
        return df.coalesce(self.connections).toDF(*columns, *time_columns)

    def _select(
        self, table: TableDefinition, condition: str, **partitioning
    ) -> DataFrame:
        query = f"SELECT {', '.join(table.columns)} FROM {table.name} WHERE {condition}"
        df = self._query(query, **partitioning).toDF(*table.columns)
        return df.withColumns(
            {column: F.timestamp_micros(column) for column in table.instants}
        )

    def _query(self, query: str, **partitioning) -> DataFrame:
        options = {
            "properties": {"fetchsize": "10000", **self.properties},
            **partitioning,
        }
        return self.spark.read.jdbc(self.url, f"({query}) selected", **options)

    @contextmanager
    def _staged(self, df: DataFrame, table: TableDefinition) -> Iterator[str]:
        """Create the target if needed and load ``df`` into a staging table, dropped on exit."""
        staging = f"{table.name}_{uuid.uuid4().hex[:16]}"
        df = df.withColumns(
            {column: F.unix_micros(column) for column in table.instants}
        )
        self.create(table)
        self._transact(
            f"CREATE TABLE {staging} ({_column_definitions(table, self._staging_types)})"
        )
        try:
            writer = df.select(*table.columns).write.mode("append")
            writer = writer.options(numPartitions=self.connections, batchsize=10_000)
            writer.jdbc(self.url, staging, properties=dict(self.properties))
            yield staging
        finally:
            self._transact(f"DROP TABLE {staging}")

    def _insert_absent(self, table: TableDefinition, staging: str) -> str:
        values = ", ".join(
            self._staged_value(table, column) for column in table.columns
        )
        return (
            f"INSERT INTO {table.name} ({', '.join(table.columns)}) "
            f"SELECT DISTINCT {values} FROM {staging} staged "
            f"WHERE NOT EXISTS (SELECT 1 FROM {table.name} WHERE {_key_match_condition(table)})"
        )

    def _update(self, table: TableDefinition, staging: str) -> str:
        match_clause = f"FROM {staging} staged WHERE {_key_match_condition(table)}"
        assignments = ", ".join(
            f"{column} = (SELECT MAX({self._staged_value(table, column)}) {match_clause})"
            for column in table.columns
            if column not in table.key
        )
        return f"UPDATE {table.name} SET {assignments} WHERE EXISTS (SELECT 1 {match_clause})"

    def _staged_value(self, table: TableDefinition, column: str) -> str:
        data_type = table.columns[column]
        if self._staging_types[data_type] == self._types[data_type]:
            return f"staged.{column}"
        return f"CAST(staged.{column} AS {self._types[data_type]})"

    def _exists(self, name: str) -> bool:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            identifier = name.upper() if metadata.storesUpperCaseIdentifiers() else name
            namespace = connection.getCatalog(), connection.getSchema()
            return metadata.getTables(*namespace, identifier, None).next()

    def _transact(self, *statements: str) -> None:
        with self._connection() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()

    @contextmanager
    def _connection(self):
        """Yield a JDBC connection, rolling back uncommitted changes on exit."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()

    @property
    def _vendor(self) -> str:
        return self.url.split(":")[1]

    @property
    def _types(self) -> dict[str, str]:
        return _STANDARD_TYPES | _VENDOR_TYPES.get(self._vendor, {})

    @property
    def _staging_types(self) -> dict[str, str]:
        return self._types | _STAGING_TYPES.get(self._vendor, {})


def _column_definitions(table: TableDefinition, sql_types: Mapping[str, str]) -> str:
    return ", ".join(
        f"{column} {sql_types[data_type]}{' NOT NULL' if column in table.key else ''}"
        for column, data_type in table.columns.items()
    )


def _key_match_condition(table: TableDefinition) -> str:
    return " AND ".join(
        f"{table.name}.{column} = staged.{column}" for column in table.key
    )
