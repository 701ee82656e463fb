"""Parallel JDBC reads and writes for relational databases."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F

from playledger.functions.numbers import finite_or_null
from playledger.runtime import is_single_process

URL_SETTING = "spark.playledger.jdbc.url"
CONNECTIONS_SETTING = "spark.playledger.jdbc.connections"
BATCH_ROWS = 5000
READ_SLOT = "read_slot"
NON_FINITE_SUFFIX = "_non_finite"

_DEFAULT_CONNECTIONS = 8
_MAX_LOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC database, defined by a URL, connection ``options`` and a per-table limit on concurrent connections."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = _DEFAULT_CONNECTIONS

    @classmethod
    def for_session(cls, spark: SparkSession, url: str | None = None) -> "Database":
        """Return the database at ``url`` or the configured URL, falling back to a new embedded one in local mode."""
        url = url or spark.conf.get(URL_SETTING, None)
        if not url:
            if not is_single_process(spark):
                raise RuntimeError(
                    f"Executors can't reach an embedded database: set {URL_SETTING}."
                )
            # Derby would otherwise leave a log file in the working directory.
            spark._jvm.System.setProperty(
                "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
            )
            url = f"jdbc:derby:memory:playledger_{uuid.uuid4().hex};create=true"
        return cls(
            url,
            max_connections=int(
                spark.conf.get(CONNECTIONS_SETTING, str(_DEFAULT_CONNECTIONS))
            ),
        )

    def replace_table(
        self, table: str, df: DataFrame, split_by: str = READ_SLOT
    ) -> list[str]:
        """Recreate a table from ``df`` with batched inserts and return predicates for evenly partitioned reads.

        Partitions are ranges of the integer column ``split_by``, which gets an index. By default a uniformly
        distributed ``read_slot`` column is added for this. SQL has no NaN or infinity, so those are written as null,
        and the affected rows are also saved to ``<table>_non_finite`` with their doubles cast to strings.
        """
        double_columns = {
            name: F.col(name) for name, dtype in df.dtypes if dtype == "double"
        }
        if double_columns:
            non_finite_df = df.filter(
                reduce(
                    or_,
                    (
                        ~finite_or_null(value).eqNullSafe(value)
                        for value in double_columns.values()
                    ),
                )
            )
            stringified_df = non_finite_df.withColumns(
                {name: value.cast("string") for name, value in double_columns.items()}
            )
            self._load(
                table + NON_FINITE_SUFFIX, stringified_df, stringified_df.count()
            )
        sanitized_df = df.withColumns(
            {name: finite_or_null(value) for name, value in double_columns.items()}
        )
        if split_by == READ_SLOT:
            sanitized_df = sanitized_df.withColumn(
                READ_SLOT, F.hash(F.monotonically_increasing_id())
            )
        probabilities = [i / self.max_connections for i in range(self.max_connections)]
        row_count, quantiles = sanitized_df.agg(
            F.count("*"), F.percentile_approx(split_by, probabilities)
        ).first()
        self._load(table, sanitized_df, row_count)

        column = self._dialect(df.sparkSession).quoteIdentifier(split_by)
        self._execute(
            df.sparkSession,
            f"CREATE INDEX {table.replace('.', '_')}_shares ON {table} ({column})",
        )
        if not (bounds := sorted(set((quantiles or [])[1:]))):
            return []
        range_predicates = [
            f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
        ]
        return [
            f"{column} < {bounds[0]} OR {column} IS NULL",
            *range_predicates,
            f"{column} >= {bounds[-1]}",
        ]

    def read_table(
        self, spark: SparkSession, table: str, predicates: Sequence[str] = ()
    ) -> DataFrame:
        """Read a table using one connection for each of the ``predicates`` returned by ``replace_table``."""
        return (
            self._reader(spark)
            .jdbc(self.url, table, predicates=list(predicates) or None)
            .drop(READ_SLOT)
        )

    def read_query(self, spark: SparkSession, query: str, split_by: str) -> DataFrame:
        """Read a typed query result, range-partitioned on an integer column. Nulls go to the first partition."""
        subquery = f"({query}) fetched"
        column = self._dialect(spark).quoteIdentifier(split_by)
        lower_bound, upper_bound = self._first_row(
            spark, f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {subquery}"
        )
        partition_args = (
            ()
            if lower_bound is None
            else (split_by, int(lower_bound), int(upper_bound), self.max_connections)
        )
        return self._reader(spark).jdbc(self.url, subquery, *partition_args)

    def _load(self, table: str, df: DataFrame, expected_count: int) -> None:
        """Overwrite a table, retrying on a row count mismatch.

        A task lost right after its commit is rerun and inserts duplicate rows.
        """
        writer = df.write.options(
            **self.options, batchsize=BATCH_ROWS, numPartitions=self.max_connections
        )
        for _ in range(_MAX_LOAD_ATTEMPTS):
            writer.jdbc(self.url, table, mode="overwrite")
            (actual_count,) = self._first_row(
                df.sparkSession, f"SELECT COUNT(*) AS stored_rows FROM {table}"
            )
            if actual_count == expected_count:
                return
        raise RuntimeError(
            f"{table} holds {actual_count} rows although {expected_count} were sent."
        )

    def _dialect(self, spark: SparkSession):
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _execute(self, spark: SparkSession, statement: str) -> None:
        """Execute a statement with no result set, using Spark's JDBC connection factory."""
        scala_options = spark._jvm.PythonUtils.toScalaMap(dict(self.options))
        jdbc_options = (
            spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
                self.url, "unused", scala_options
            )
        )
        connection = (
            self._dialect(spark).createConnectionFactory(jdbc_options).apply(-1)
        )
        try:
            connection.createStatement().execute(statement)
        finally:
            connection.close()

    def _first_row(self, spark: SparkSession, query: str) -> Row:
        return self._reader(spark).jdbc(self.url, f"({query}) answer").first()

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        # Disable predicate pushdown because many databases ignore case or trailing spaces in string comparisons.
        reader = spark.read.option("pushDownPredicate", False)
        return reader.options(
            fetchsize=BATCH_ROWS, preferTimestampNTZ=True, **self.options
        )
