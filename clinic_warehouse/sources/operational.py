"""Readers for the operational tables the warehouse is built from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinic_warehouse.schemas import OPERATIONAL
from clinic_warehouse.session import size_shuffles

TABLES = tuple(OPERATIONAL)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One operational table stored as ``<data_dir>/<name>.parquet``.

    The declared schema is applied on read, so a file with a wider or
    reordered schema is read by column name with the types the jobs expect.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    size_shuffles(spark, path)
    return spark.read.schema(OPERATIONAL[name]).parquet(path)


class OperationalTables:
    """Lazy access to the operational tables of one folder, read once each."""

    def __init__(self, spark: SparkSession, data_dir: str, overrides: dict | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def with_table(self, name: str, df: DataFrame) -> "OperationalTables":
        out = OperationalTables(self.spark, self.data_dir, dict(self._cache))
        out._cache[name] = df
        return out


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 8,
              properties: dict | None = None) -> DataFrame:
    """An operational table from a database, read in parallel ranges of a column."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower)
            .option("upperBound", upper)
            .option("numPartitions", partitions)
        )
    return reader.load()
