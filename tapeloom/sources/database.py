"""Read and write SQL database tables over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import (
    AbstractContextManager,
    closing,
    contextmanager,
    nullcontext,
    suppress,
)
from dataclasses import dataclass, field
from datetime import date, datetime
from itertools import pairwise

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tapeloom.storage.scratch import materialize

JDBC_URL_CONFIG_KEY = "spark.tapeloom.jdbc.url"

_MAX_LOAD_ATTEMPTS = 3
_UNLIMITED = 2**31 - 1


class IncompleteLoadError(RuntimeError):
    """Raised when a table's row count doesn't match the number of rows written to it."""


@dataclass(frozen=True)
class JdbcDatabase:
    """A JDBC database, defined by its URL, connection properties and maximum concurrent connections per job.

    Spark quotes the column names it creates, so SQL that references them must quote them too.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def of_session(cls, spark: SparkSession) -> AbstractContextManager[JdbcDatabase]:
        """Return a context manager for the database at ``spark.tapeloom.jdbc.url``.

        In local mode, fall back to an ``embedded`` database if the URL is not set.
        """
        url = spark.conf.get(JDBC_URL_CONFIG_KEY, None)
        if url:
            return nullcontext(cls(spark, url))
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {JDBC_URL_CONFIG_KEY}: executors can't share an embedded database"
            )
        return cls.embedded(spark)

    @classmethod
    @contextmanager
    def embedded(cls, spark: SparkSession) -> Iterator[JdbcDatabase]:
        """Create an in-memory Derby database in this process and drop it on exit. Local mode only."""
        url = f"jdbc:derby:memory:tapeloom_{uuid.uuid4().hex}"
        cls(spark, f"{url};create=true")._connect().close()
        try:
            yield cls(spark, url)
        finally:
            # Derby reports a successful drop as an error.
            with suppress(Py4JJavaError):
                cls(spark, f"{url};drop=true")._connect()

    def append(self, df: DataFrame, table: str, batch_size: int = 10_000) -> int:
        """Append ``df`` to a table, creating the table if needed, and return the number of rows written.

        Each task commits independently, so a task retried after its commit would duplicate rows.
        Tasks therefore only write to an empty table, which can be validated and reloaded. If the
        target is not empty, they write to a staging table that is then copied in one transaction.
        """
        self._write(df.limit(0), table, batch_size)
        if self.count(table) == 0:
            return self._fill(df, table, batch_size)
        staging_table = f"tapeloom_{uuid.uuid4().hex[:16]}"
        self._write(df.limit(0), staging_table, batch_size)
        try:
            n_rows = self._fill(df, staging_table, batch_size)
            columns = ", ".join(self.quoted(name) for name in df.columns)
            self.execute(
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}"
            )
        finally:
            self.execute(f"DROP TABLE {staging_table}")
        return n_rows

    def query(
        self,
        sql: str,
        params: Sequence[object] = (),
        split_on: str | None = None,
        fetch_size: int = 1000,
    ) -> DataFrame:
        """Run a query in the database and return its result, fetching ``fetch_size`` rows at a time.

        ``split_on`` is a numeric, date or timestamp column used to partition the read, one range per
        connection. The first and last ranges are unbounded and the first includes nulls, so no row is lost.

        ``params`` are bound to the ``?`` placeholders. Spark's JDBC reader can't bind parameters, so the
        result of a parameterized query goes to a staging table, which is copied to scratch space and dropped.
        """
        if params:
            with self._staged(sql, params) as staging_table:
                return materialize(
                    self.query(
                        f"SELECT * FROM {staging_table}", (), split_on, fetch_size
                    )
                )
        options = {
            **self.properties,
            "fetchsize": str(fetch_size),
            "preferTimestampNTZ": "true",
        }
        predicates = self._ranges(sql, self.quoted(split_on)) if split_on else None
        return self.spark.read.jdbc(
            self.url, f"({sql}) answer", predicates=predicates, properties=options
        )

    def count(self, table: str) -> int:
        """Return the number of rows in a table."""
        return int(self.query(f"SELECT COUNT(*) AS n FROM {table}").first()[0])

    def execute(self, statement: str, *params: object) -> int:
        """Execute and commit a statement, binding its ``?`` placeholders, and return the affected row count."""
        with closing(self._connect()) as connection:
            return self._prepare(connection, statement, params).executeUpdate()

    def quoted(self, column: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return dialect.quoteIdentifier(column)

    def _fill(self, df: DataFrame, empty_table: str, batch_size: int) -> int:
        """Load ``df`` into an empty table, retrying on a row count mismatch. Leave the table empty on failure."""
        expected_count = df.count()
        for _ in range(_MAX_LOAD_ATTEMPTS):
            actual_count = None
            try:
                self._write(df, empty_table, batch_size)
                actual_count = self.count(empty_table)
            finally:
                if actual_count != expected_count:
                    self.execute(f"DELETE FROM {empty_table}")
            if actual_count == expected_count:
                return expected_count
        raise IncompleteLoadError(
            f"sent {expected_count} rows to {empty_table}, but {actual_count} arrived"
        )

    def _write(self, df: DataFrame, table: str, batch_size: int) -> None:
        options = self._options(
            dbtable=table, batchsize=batch_size, numPartitions=self.connections
        )
        df.write.format("jdbc").options(**options).mode("append").save()

    def _ranges(self, sql: str, column: str) -> list[str] | None:
        bounds_sql = f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM ({sql}) whole"
        lower_bound, upper_bound = self.query(bounds_sql).first()
        if lower_bound == upper_bound or self.connections == 1:
            return None
        steps = range(1, self.connections)
        boundaries = sorted(
            {
                lower_bound + (upper_bound - lower_bound) * step // self.connections
                for step in steps
            }
        )
        literals = [
            f"'{value}'" if isinstance(value, date) else str(value)
            for value in boundaries
        ]
        return [
            f"{column} < {literals[0]} OR {column} IS NULL",
            *(
                f"{column} >= {low} AND {column} < {high}"
                for low, high in pairwise(literals)
            ),
            f"{column} >= {literals[-1]}",
        ]

    def _options(self, **overrides: object) -> dict[str, object]:
        return {**self.properties, "url": self.url, **overrides}

    @contextmanager
    def _staged(self, sql: str, params: Sequence[object]) -> Iterator[str]:
        """Write the query result to a staging table, yield the table name, and drop the table on exit."""
        with closing(self._connect()) as connection:
            metadata = self._prepare(connection, sql, params).getMetaData()
            positions = range(1, metadata.getColumnCount() + 1)
            columns = ", ".join(
                f"{self.quoted(metadata.getColumnLabel(i))} {_get_column_ddl_type(metadata, i)}"
                for i in positions
            )
        staging_table = f"tapeloom_{uuid.uuid4().hex[:16]}"
        self.execute(f"CREATE TABLE {staging_table} ({columns})")
        try:
            self.execute(f"INSERT INTO {staging_table} {sql}", *params)
            yield staging_table
        finally:
            self.execute(f"DROP TABLE {staging_table}")

    def _prepare(
        self, connection: JavaObject, statement: str, params: Sequence[object]
    ) -> JavaObject:
        prepared = connection.prepareStatement(statement)
        java_sql = self.spark._jvm.java.sql
        for position, value in enumerate(params, 1):
            if isinstance(value, date):
                value = (
                    java_sql.Timestamp if isinstance(value, datetime) else java_sql.Date
                ).valueOf(str(value))
            prepared.setObject(position, value)
        return prepared

    def _connect(self) -> JavaObject:
        """Open a connection through Spark's connection factory, so that drivers in added JARs are found."""
        jvm = self.spark._jvm
        scala_options = jvm.PythonUtils.toScalaMap(self._options(dbtable="unused"))
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            scala_options
        )
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return dialect.createConnectionFactory(options).apply(-1)


def _get_column_ddl_type(metadata: JavaObject, position: int) -> str:
    """Return the database's DDL type for a result set column."""
    type_name = metadata.getColumnTypeName(position)
    precision = metadata.getPrecision(position)
    if precision and type_name.upper() in ("DECIMAL", "NUMERIC"):
        return f"{type_name}({precision}, {metadata.getScale(position)})"
    return (
        f"{type_name}({precision})"
        if 0 < precision < _UNLIMITED and type_name.upper().endswith("CHAR")
        else type_name
    )
