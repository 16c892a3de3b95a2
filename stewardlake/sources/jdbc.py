"""JDBC source for operational tables and secondary sink for the warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


@dataclass(frozen=True)
class Database:
    """A database accessed over JDBC. `properties` holds the user, password and other connection options."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 16

    def read(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a table with predicate pushdown and column pruning.

        `split_by` is a numeric or date column used to range-partition the read across parallel connections. Omit it
        only for small lookup tables, which are then read over a single connection.
        """
        reader = spark.read.format("jdbc").options(url=self.url, **self.properties)
        if split_by:
            bounds_query = f"(SELECT min({split_by}) AS lowest, max({split_by}) AS highest FROM {table}) bounds"
            lower_bound, upper_bound = reader.load(dbtable=bounds_query).first()
            if lower_bound is not None:
                reader = reader.options(
                    partitionColumn=split_by,
                    lowerBound=lower_bound,
                    upperBound=upper_bound,
                    numPartitions=self.max_connections,
                )
        return reader.load(dbtable=table)

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows, matching columns by name and creating the table if it does not exist."""
        self._writer(table, df).save(mode="append")

    def replace_rows(self, table: str, df: DataFrame) -> None:
        """Truncate and reload a table, preserving its definition.

        Each connection commits independently, so readers may see a partially loaded table. Rerun after a failure.
        """
        self._writer(table, df).save(mode="overwrite", truncate=True)

    def _writer(self, table: str, df: DataFrame) -> DataFrameWriter:
        return df.write.format("jdbc").options(
            url=self.url,
            dbtable=table,
            numPartitions=self.max_connections,
            **self.properties,
        )
