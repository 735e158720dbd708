"""Access to the raw Parquet deliveries.

A source root holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of files).  Order headers and lines carry ``year``, the
yearly delivery folder a row arrived in; when a dataset is laid out as
``year=YYYY`` folders Spark discovers the same column from the paths, and a
filter on it prunes whole folders.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The eight raw tables of the point-of-sale workload, with the database each
# belongs to and whether it is delivered in yearly folders.
RAW_TABLES = [
    ("country", "raw_pos", False),
    ("franchise", "raw_pos", False),
    ("locations", "raw_pos", False),
    ("menu", "raw_pos", False),
    ("truck", "raw_pos", False),
    ("order_header", "raw_pos", True),
    ("order_detail", "raw_pos", True),
    ("customer_loyalty", "raw_customer", False),
]



def source_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with the schema stored in its files."""
    return spark.read.parquet(source_path(root, name))


def year_filter(years: Iterable[int]) -> Column:
    """Rows delivered in one of ``years``; a NULL year never matches."""
    return F.col("year").isin([int(y) for y in years])


def scan_year_partitions(
    spark: SparkSession, root: str, name: str, years: Iterable[int]
) -> DataFrame:
    """Rows of a yearly-delivered table whose delivery year is in ``years``.

    The predicate reaches the Parquet scan (row-group statistics, or folder
    pruning when the data is laid out by ``year=``).
    """
    return read_source(spark, root, name).where(year_filter(years))


class Sources:
    """Lazily read raw tables of one source root, each read once per object."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.root, name)
        return self._cache[name]
