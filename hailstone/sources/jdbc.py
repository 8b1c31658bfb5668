"""Parallel JDBC reads and writes for a relational data warehouse."""

import logging
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, length, raise_error, when
from pyspark.sql.types import StringType, StructField

from hailstone.functions.numbers import is_finite
from hailstone.schemas import LABEL_COLUMNS, SUNRISE, SUNSET
from hailstone.sources.workspace import is_local_mode

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.hailstone.jdbc."
_INSERT_BATCH_ROWS = 10_000
_PRIMARY_KEY = "NOT NULL PRIMARY KEY"


@dataclass(frozen=True)
class Dialect:
    """Database-specific SQL types and capabilities.

    `label` is a string type of up to `label_length` characters. Unlike unbounded `text`, it can be
    grouped, compared and indexed in every database. `stages_text` means Spark can write null strings
    only to unbounded columns, so other columns are loaded through a staging table.
    """

    text: str
    label: str = "VARCHAR"
    label_length: int = 32_672
    timestamp: str = "TIMESTAMP"
    boolean: str = "BOOLEAN"
    identity: str = "GENERATED ALWAYS AS IDENTITY"
    holds_nan: bool = False
    stages_text: bool = False
    write_properties: Mapping[str, str] = field(default_factory=dict)

    def type_of(self, column: StructField, loose: bool = False) -> str:
        """Return the SQL type. Unless `loose`, labels are bounded and sunrise/sunset map to TIME."""
        sql_types = {
            "string": self.text,
            "timestamp_ntz": self.timestamp,
            "boolean": self.boolean,
            "date": "DATE",
            "double": "DOUBLE PRECISION",
            "bigint": "BIGINT",
            "int": "INTEGER",
        }
        if isinstance(column.dataType, StringType) and not loose:
            if column.name in LABEL_COLUMNS:
                return f"{self.label}({self.label_length})"
            if column.name in (SUNRISE, SUNSET):
                return "TIME"
        return sql_types[column.dataType.simpleString()]

    def column(
        self, column: StructField, constraint: str = "", loose: bool = False
    ) -> str:
        return f'"{column.name}" {self.type_of(column, loose)} {constraint}'.strip()

    def columns(
        self, df: DataFrame, key: str | None = None, loose: bool = False
    ) -> list[str]:
        return [
            self.column(c, _PRIMARY_KEY if c.name == key else "", loose)
            for c in df.schema
        ]


# Keyed by JDBC subprotocol (the part of the URL after "jdbc:").
DIALECTS = {
    "derby": Dialect(text="CLOB", stages_text=True),
    "postgresql": Dialect(
        text="TEXT", holds_nan=True, write_properties={"stringtype": "unspecified"}
    ),
    "sqlserver": Dialect(
        text="NVARCHAR(MAX)",
        label="NVARCHAR",
        label_length=4000,
        timestamp="DATETIME2",
        boolean="BIT",
        identity="IDENTITY(1,1)",
    ),
}


@dataclass(frozen=True)
class Database:
    """Connection settings. URL and properties may hold credentials, so the `repr` omits both."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @property
    def dialect(self) -> Dialect:
        subprotocol = self.url.split(":")[1]
        if subprotocol not in DIALECTS:
            raise ValueError(
                f"cannot create tables in {subprotocol}; known: {', '.join(DIALECTS)}"
            )
        return DIALECTS[subprotocol]

    def has_table(self, spark: SparkSession, table: str) -> bool:
        with self._statement(spark) as statement:
            try:
                statement.executeQuery(f"SELECT 1 FROM {table} WHERE 1 = 0").close()
            except Py4JJavaError:
                return False
        return True

    def read(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a table, in parallel if `split_by` names an integer partition column.

        Column names are lowercased and TIME values are returned as `HH:mm:ss` strings.
        """
        subquery = self._readable(spark, table)
        if split_by:
            bounds_query = f'SELECT MIN("{split_by}") AS low, MAX("{split_by}") AS high FROM {subquery}'
            lower_bound, upper_bound = (
                self._reader(spark).option("query", bounds_query).load().first()
            )
            if lower_bound is not None:
                return self._read_split(
                    spark, subquery, split_by, lower_bound, upper_bound
                )
        return self._reader(spark).load(dbtable=subquery)

    def storable(self, df: DataFrame) -> DataFrame:
        """Replace NaN and infinity with null if the database does not support them."""
        return df.withColumns(
            {
                name: when(is_finite(col(name)), col(name))
                for name in self._finite_only(df)
            }
        )

    def append(self, df: DataFrame, table: str) -> None:
        """Insert rows in batches, one transaction per connection. Labels are never truncated."""
        if not self.dialect.stages_text:
            self._write(df, table)
            return
        with self._staged(df, table) as staging_table:
            self._in_transaction(df.sparkSession, self._copy(df, staging_table, table))

    def create_if_absent(
        self, spark: SparkSession, table: str, column_defs: Sequence[str]
    ) -> None:
        """Create the table if absent, using DDL because Spark's writer cannot declare a primary key."""
        if not self.has_table(spark, table):
            self._in_transaction(spark, _create_table_sql(table, column_defs))

    def create_from(self, df: DataFrame, table: str, key: str | None = None) -> None:
        """Create and populate a table in one transaction, so it is never partially loaded."""
        with self._staged(df, table) as staging_table:
            create_sql = _create_table_sql(table, self.dialect.columns(df, key))
            self._in_transaction(
                df.sparkSession, create_sql, self._copy(df, staging_table, table)
            )

    def append_missing(self, df: DataFrame, table: str, key: str) -> None:
        """Insert rows whose `key` is not in the table, creating it with that primary key if absent.

        Only keys within the range of `df` are queried, so the database can use an index range scan.
        """
        spark = df.sparkSession
        self.create_if_absent(spark, table, self.dialect.columns(df, key))
        lower_bound, upper_bound = df.agg(F.min(key), F.max(key)).first()
        if lower_bound is None:
            return
        existing_keys_df = self._read_split(
            spark, table, key, lower_bound, upper_bound
        ).select(key)
        existing_keys_df = existing_keys_df.filter(
            col(key).between(lower_bound, upper_bound)
        )
        # The shuffle ensures the table scan finishes before the first insert acquires a lock, and
        # gives each connection a disjoint range of the primary key index.
        missing_df = df.join(existing_keys_df, key, "anti").repartitionByRange(
            self.max_connections, key
        )
        self.append(missing_df.sortWithinPartitions(key), table)

    def replace(self, df: DataFrame, table: str) -> None:
        """Atomically overwrite a table with `df`, creating the table if absent.

        Executors load a new staging table, which is then copied to the target in one transaction.
        Readers never see partial results, failures roll back, and grants and indexes are preserved.
        """
        spark = df.sparkSession
        self.create_if_absent(spark, table, self.dialect.columns(df))
        with self._staged(df, table) as staging_table:
            self._in_transaction(
                spark, f"DELETE FROM {table}", self._copy(df, staging_table, table)
            )

    def merge(
        self, df: DataFrame, deleted_keys_df: DataFrame, table: str, key: str
    ) -> None:
        """Upsert `df` by `key` and delete the keys in `deleted_keys_df`, all in one transaction."""
        with self._staged(df, table, key) as upserts, self._staged(
            deleted_keys_df, table, key
        ) as deletes:
            match_clause = f'FROM {upserts} WHERE {upserts}."{key}" = {table}."{key}"'
            value_fields = (c for c in df.schema if c.name != key)
            set_clause = ", ".join(
                f'"{c.name}" = (SELECT {self._cast(c)} {match_clause})'
                for c in value_fields
            )
            exists_query = (
                f'SELECT 1 FROM {table} WHERE {table}."{key}" = {upserts}."{key}"'
            )
            self._in_transaction(
                df.sparkSession,
                f'DELETE FROM {table} WHERE "{key}" IN (SELECT "{key}" FROM {deletes})',
                f'UPDATE {table} SET {set_clause} WHERE "{key}" IN (SELECT "{key}" FROM {upserts})',
                f"{self._copy(df, upserts, table)} WHERE NOT EXISTS ({exists_query})",
            )

    @contextmanager
    def _staged(
        self, df: DataFrame, target_table: str, key: str | None = None
    ) -> Iterator[str]:
        """Load `df` into a new staging table, yield its name, and drop it on exit."""
        spark = df.sparkSession
        staging_table = f"{target_table}_{uuid.uuid4().hex[:12]}"
        self._in_transaction(
            spark,
            _create_table_sql(staging_table, self.dialect.columns(df, key, loose=True)),
        )
        try:
            self._write(df, staging_table)
            yield staging_table
        finally:
            self._in_transaction(spark, f"DROP TABLE {staging_table}")

    def _cast(self, column: StructField) -> str:
        """Build the SQL cast of a staged column to its target type. Only bounded text casts to TIME."""
        target_type = self.dialect.type_of(column)
        source_expr = (
            f'CAST("{column.name}" AS VARCHAR(16))'
            if target_type == "TIME"
            else f'"{column.name}"'
        )
        return f"CAST({source_expr} AS {target_type})"

    def _copy(self, df: DataFrame, staging_table: str, table: str) -> str:
        column_list = ", ".join(f'"{name}"' for name in df.columns)
        select_list = ", ".join(map(self._cast, df.schema))
        return f"INSERT INTO {table} ({column_list}) SELECT {select_list} FROM {staging_table}"

    def _finite_only(self, df: DataFrame) -> list[str]:
        return (
            []
            if self.dialect.holds_nan
            else [name for name, dtype in df.dtypes if dtype == "double"]
        )

    def _write(self, df: DataFrame, table: str) -> None:
        def validate_length(name: str) -> Column:
            max_length = self.dialect.label_length
            length_error = raise_error(f"{name} exceeds {max_length} characters")
            return when(length(name) > max_length, length_error).otherwise(col(name))

        if double_cols := self._finite_only(df):
            counts = df.agg(
                *(count_if(~is_finite(col(name))) for name in double_cols)
            ).first()
            if non_finite_counts := {
                name: count for name, count in zip(double_cols, counts) if count
            }:
                log.warning(
                    "%s cannot hold NaN or infinity; stored as null: %s",
                    table,
                    non_finite_counts,
                )
        validated_df = df.withColumns(
            {name: validate_length(name) for name in LABEL_COLUMNS & set(df.columns)}
        )
        writer = self.storable(validated_df).write.options(
            batchsize=_INSERT_BATCH_ROWS, numPartitions=self.max_connections
        )
        writer.jdbc(
            self.url,
            table,
            "append",
            {**self.dialect.write_properties, **self.properties},
        )

    def _readable(self, spark: SparkSession, table: str) -> str:
        """Build a subquery that lowercases column names and casts TIME columns to strings.

        Spark would otherwise read TIME values as timestamps in 1970.
        """
        with self._statement(spark) as statement:
            metadata = statement.executeQuery(
                f"SELECT * FROM {table} WHERE 1 = 0"
            ).getMetaData()
            column_indexes = range(1, metadata.getColumnCount() + 1)
            column_types = {
                metadata.getColumnName(i): metadata.getColumnTypeName(i)
                for i in column_indexes
            }
        select_exprs = (
            (
                f'CAST("{name}" AS VARCHAR(8))'
                if sql_type.upper() == "TIME"
                else f'"{name}"'
            )
            + f' AS "{name.lower()}"'
            for name, sql_type in column_types.items()
        )
        return f"(SELECT {', '.join(select_exprs)} FROM {table}) readable"

    def _read_split(
        self,
        spark: SparkSession,
        table: str,
        partition_col: str,
        lower_bound: int,
        upper_bound: int,
    ) -> DataFrame:
        """Read the whole table in parallel. The bounds set the partition stride and filter no rows."""
        return self._reader(spark).load(
            dbtable=table,
            partitionColumn=partition_col,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=self.max_connections,
        )

    def _in_transaction(self, spark: SparkSession, *commands: str) -> None:
        with self._statement(spark) as statement:
            connection = statement.getConnection()
            connection.setAutoCommit(False)
            try:
                for command in commands:
                    statement.executeUpdate(command)
                connection.commit()
            except Py4JJavaError:
                connection.rollback()
                raise

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        defaults = {"preferTimestampNTZ": "true", "fetchsize": "10000"}
        return spark.read.format("jdbc").options(
            url=self.url, **{**defaults, **self.properties}
        )

    @contextmanager
    def _statement(self, spark: SparkSession) -> Iterator[Any]:
        """Yield a JDBC statement, using Spark's connection factory so `--jars` drivers are found."""
        jvm = spark._jvm
        scala_properties = jvm.PythonUtils.toScalaMap(dict(self.properties))
        sql = jvm.org.apache.spark.sql
        options = sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "unused", scala_properties
        )
        connection = (
            sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(options)
            .apply(-1)
        )
        try:
            yield connection.createStatement()
        finally:
            connection.close()


def get_session_database(spark: SparkSession, trial: bool = False) -> Database:
    """The database that the settings `spark.hailstone.jdbc.url`, `.user` and `.password` name.

    `.maxConnections` limits how many tasks use it at once; the others go to the JDBC connector.
    Without them, a `trial` in a single-process session gets a new embedded database, which no later
    run will find again.
    """
    jdbc_conf = {
        name.removeprefix(SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTINGS_PREFIX)
    }
    if "url" in jdbc_conf:
        max_connections = int(jdbc_conf.pop("maxConnections", Database.max_connections))
        return Database(jdbc_conf.pop("url"), jdbc_conf, max_connections)
    if not (trial and is_local_mode(spark)):
        raise RuntimeError(
            f"set {SETTINGS_PREFIX}url to a database that every executor can reach"
        )
    # Embedded Derby has one latch per page, so more connections only add contention.
    temp_dir = tempfile.mkdtemp(prefix="hailstone-")
    return Database(f"jdbc:derby:{temp_dir}/warehouse;create=true", max_connections=4)


def _create_table_sql(table: str, column_defs: Sequence[str]) -> str:
    return f"CREATE TABLE {table} ({', '.join(column_defs)})"
