"""Readers for the input tables, stored as NAME.parquet in one directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stewardlake.schemas import TABLES


@dataclass(frozen=True)
class Tables:
    """Input tables by name. `Tables(spark, folder)["treatments"]` lazily reads that table with its declared schema."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the table's path, which may be a file or a directory."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name]).parquet(self.path(name))


def get_code_list(code_lists: DataFrame, name: str) -> DataFrame:
    """Return (id, code, label) for one code list: diagnosis, indication, antimicrobial, subtype or subregion."""
    return code_lists.filter(col("list_name") == name).drop("list_name")


def subregions(code_lists: DataFrame) -> DataFrame:
    """Return the subregion code list as (sub_region_code, sub_region_name)."""
    return get_code_list(code_lists, "subregion").selectExpr(
        "code AS sub_region_code", "label AS sub_region_name"
    )
