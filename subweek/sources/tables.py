"""Reading the input tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subweek import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the data folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one input table with its declared schema (no inference).

    Column pruning and filter pushdown reach the Parquet scan, so callers
    should select and filter right after reading.
    """
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> tuple[DataFrame, ...]:
    """Several tables at once, in the order asked."""
    return tuple(read_table(spark, root, n) for n in names)
