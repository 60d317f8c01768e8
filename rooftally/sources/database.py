"""A data mart stored in a SQL database and accessed over JDBC."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from urllib.parse import urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, percentile, when
from pyspark.sql.types import DoubleType

from rooftally.functions.measures import is_finite
from rooftally.runtime import is_local, make_unique_name, make_workspace_path
from rooftally.schema import MART_SCHEMA, require_schema

# Session settings with this prefix are JDBC options: url, user, password and so on.
SETTINGS_PREFIX = "spark.rooftally.jdbc."

# Bucket width of the ID histogram used to balance read partitions.
ID_BLOCK_SIZE = 1024

UPLOAD_ATTEMPTS = 3

# Non-unique indexes: house_id for lookups and parallel reads, square for ranking.
INDEXES = {"house_id": "ASC", "square": "DESC"}

# Spark-only options. Some databases reject them as connection properties.
SPARK_OPTIONS = {
    "batchsize",
    "createtablecolumntypes",
    "createtableoptions",
    "driver",
    "fetchsize",
    "isolationlevel",
    "querytimeout",
    "sessioninitstatement",
}


@dataclass(frozen=True)
class DatabaseMart:
    """A mart backed by ``table`` at the JDBC ``url``, using at most ``connections`` connections.

    ``options`` are passed through to Spark's JDBC source: credentials, ``batchsize``, or the
    ``createTableOptions`` that set a new table's engine and sort key. If Spark does not support
    the database's column types, create the mart manually and provide a ``clone_statement`` that
    creates an empty copy of it, such as ``CREATE TABLE {copy} AS {table}``.
    """

    spark: SparkSession
    url: str = field(repr=False)
    table: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    clone_statement: str | None = None

    @classmethod
    def from_settings(cls, spark: SparkSession, table: str) -> DatabaseMart | None:
        """Build a mart from ``spark.rooftally.jdbc.*``, or return None if no URL is set."""
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        url = options.pop("url", None)
        connections = int(options.pop("numPartitions", cls.connections))
        clone_statement = options.pop("cloneStatement", None)
        return (
            cls(spark, url, table, options, connections, clone_statement)
            if url
            else None
        )

    @classmethod
    def embedded(cls, spark: SparkSession, table: str) -> DatabaseMart:
        """Build a mart in a new Derby database embedded in the driver JVM, for experimentation.

        Derby ships with Spark. Other processes cannot access the database, so it needs local mode.
        """
        if not is_local(spark):
            raise RuntimeError(f"on a cluster, name a database in {SETTINGS_PREFIX}url")
        folder = urlparse(make_workspace_path(spark, "database")).path
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.file", f"{folder}.log"
        )
        return cls(spark, f"jdbc:derby:{folder};create=true", table, connections=4)

    def create_if_absent(self) -> None:
        """Create the table if missing. Spark derives the column types and NOT NULL for the ID.

        A new table is indexed unless ``createTableOptions`` defines its layout.
        """
        columns = (
            expr("NULL" if column.nullable else "id")
            .cast(column.dataType)
            .alias(column.name)
            for column in MART_SCHEMA
        )
        try:
            self._write(
                self.spark.range(0).select(*columns), self.table, "errorifexists"
            )
        except AnalysisException as error:
            if "already exists" not in str(error):
                raise
            return
        if "createtableoptions" not in map(str.lower, self.options):
            quoted_columns = self._quoted_columns(self.table)
            for name, order in INDEXES.items():
                key = f"{quoted_columns[name]} {order}"
                self._execute(
                    f"CREATE INDEX {make_unique_name(name)} ON {self.table} ({key})"
                )

    def append(self, listings_df: DataFrame) -> None:
        """Append rows atomically. NaN and infinities become null, as some databases lack them.

        Tasks commit independently, so a retried task may write duplicates. Rows are therefore
        loaded into a staging table, validated by count, and inserted with a single statement.
        """
        self.create_if_absent()
        double_columns = [
            column.name for column in MART_SCHEMA if column.dataType == DoubleType()
        ]
        sanitized_df = (
            require_schema(listings_df, MART_SCHEMA)
            .withColumns(
                {name: when(is_finite(name), col(name)) for name in double_columns}
            )
            .select(*self._scan(self.table).columns)
        )
        for _ in range(UPLOAD_ATTEMPTS):
            with self._upload_table(sanitized_df) as staging_table:
                expected, actual = self._upload(sanitized_df, staging_table)
                if expected == actual:
                    self._execute(
                        f"INSERT INTO {self.table} SELECT * FROM {staging_table}"
                    )
                    return
        raise RuntimeError(
            f"sent {expected} rows and values for {self.table}, but found {actual}"
        )

    def read(self) -> DataFrame:
        """Read balanced ID ranges in parallel. Filters are pushed down to the database."""
        df = self._scan(self.table, self._id_ranges())
        return df.select(
            *(col(c.name).cast(c.dataType).alias(c.name) for c in MART_SCHEMA)
        )

    def count(self) -> int:
        return int(
            self._scan(f"(SELECT COUNT(*) AS n FROM {self.table}) counted").first()[0]
        )

    def contenders(self, limit: int, min_square: float) -> DataFrame:
        """Return the top ``limit`` rows by area plus ties, applying the cutoff in the database."""
        square = self._quoted_columns(self.table)["square"]
        areas = self._first_values(
            f"SELECT {square} FROM {self.table} WHERE {square} > {float(min_square):.17e}"
            f" ORDER BY {square} DESC",
            max(limit, 1),
        )
        df = self._scan(self.table).filter(
            col("square") >= areas[-1] if areas else lit(False)
        )
        return df.select(col("address").alias("address"), col("square").alias("square"))

    @contextmanager
    def _upload_table(self, df: DataFrame) -> Iterator[str]:
        staging_table = make_unique_name(f"{self.table}_load")
        if self.clone_statement:
            self._execute(
                self.clone_statement.format(copy=staging_table, table=self.table)
            )
        else:
            self._write(df.limit(0), staging_table, "errorifexists")
        try:
            yield staging_table
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def _upload(self, df: DataFrame, table: str) -> tuple[list[int], list[int]]:
        """Write ``df`` and return the row and per-column non-null counts, as sent and as stored.

        The per-column counts detect databases that replace nulls with default values.
        """
        observation = Observation()
        counts = array(F.count("*"), *map(F.count, df.columns)).alias("counts")
        self._write(
            df.repartition(self.connections).observe(observation, counts),
            table,
            "append",
        )
        columns = ["*", *self._quoted_columns(table).values()]
        counts_sql = ", ".join(
            f"COUNT({column}) AS n{i}" for i, column in enumerate(columns)
        )
        stored_counts = self._scan(
            f"(SELECT {counts_sql} FROM {table}) counted"
        ).first()
        return list(observation.get["counts"]), list(stored_counts)

    def _quoted_columns(self, table: str) -> dict[str, str]:
        """Map lowercase column names to quoted SQL identifiers in the database's own casing."""
        # Scan before connecting, since this also registers any JDBC driver shipped with the job.
        names = self._scan(table).columns
        with closing(self._connect()) as connection:
            quote = connection.getMetaData().getIdentifierQuoteString().strip()
        return {name.lower(): f"{quote}{name}{quote}" for name in names}

    def _id_ranges(self) -> list[str] | None:
        """Build predicates that partition the table evenly despite a skewed ID distribution."""
        key = self._quoted_columns(self.table)["house_id"]
        buckets_df = self._scan(
            f"(SELECT id_run, COUNT(*) AS n FROM"
            f" (SELECT {key} - MOD({key}, {ID_BLOCK_SIZE}) AS id_run FROM {self.table}) ids"
            f" GROUP BY id_run) runs"
        )
        fractions = [i / self.connections for i in range(1, self.connections + 1)]
        quantiles = percentile(
            col("id_run").cast("long"), fractions, col("n").cast("long")
        )
        bounds = sorted(
            {int(q) for q in (buckets_df.select(quantiles).first()[0] or [])[:-1]}
        )
        if not bounds:
            return None
        inner_predicates = (
            f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(bounds)
        )
        return [
            f"{key} < {bounds[0]} OR {key} IS NULL",
            *inner_predicates,
            f"{key} >= {bounds[-1]}",
        ]

    def _scan(self, source: str, predicates: list[str] | None = None) -> DataFrame:
        options = {"fetchsize": "10000", **self.options}
        return self.spark.read.jdbc(
            self.url, source, predicates=predicates, properties=options
        )

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        df.write.jdbc(self.url, table, mode, {"batchsize": "10000", **self.options})

    def _first_values(self, query: str, limit: int) -> list[float]:
        """Fetch a query's first ``limit`` doubles. ``setMaxRows`` covers dialects without LIMIT."""
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        if dialect.getLimitClause(limit).startswith("LIMIT"):
            query = f"{query} LIMIT {limit}"
        with closing(self._connect()) as connection:
            with closing(connection.createStatement()) as statement:
                statement.setMaxRows(limit)
                result_set = statement.executeQuery(query)
                return [result_set.getDouble(1) for _ in iter(result_set.next, False)]

    def _execute(self, sql: str) -> None:
        with closing(self._connect()) as connection:
            with closing(connection.createStatement()) as statement:
                statement.executeUpdate(sql)

    def _connect(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.options.items():
            if key.lower() not in SPARK_OPTIONS:
                properties.setProperty(key, value)
        return java.sql.DriverManager.getConnection(self.url, properties)
