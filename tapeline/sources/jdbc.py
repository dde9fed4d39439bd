"""Parallel reads of relational database tables. Requires the database's JDBC driver."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.sources.tables import Schema, to_struct_type

# Without a fetch size, PostgreSQL returns a task's entire result set at once.
_FETCH_SIZE = 10_000


@dataclass(frozen=True)
class Database:
    """A JDBC URL and connection properties. Both may contain secrets, so ``repr`` omits them."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def read(
        self, spark: SparkSession, table: str, schema: Schema, partition_col: str
    ) -> DataFrame:
        """Read a table and cast it to ``schema``, using one connection per range partition.

        ``partition_col`` must be a numeric, date or timestamp column.
        """
        bounds_query = f"SELECT min({partition_col}) AS low, max({partition_col}) AS high FROM {table}"
        bounds = self._load(spark, query=bounds_query).selectExpr(
            "string(low)", "string(high)"
        )
        lower_bound, upper_bound = bounds.first()
        partition_options = {
            "partitionColumn": partition_col,
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
            "numPartitions": self.connections,
        }
        df = self._load(
            spark, dbtable=table, **({} if lower_bound is None else partition_options)
        )
        return df.select(
            *(F.col(f.name).cast(f.dataType) for f in to_struct_type(schema))
        )

    def _load(self, spark: SparkSession, **options: str | int) -> DataFrame:
        reader = spark.read.format("jdbc").options(url=self.url, fetchsize=_FETCH_SIZE)
        return reader.options(**self.properties).options(**options).load()
