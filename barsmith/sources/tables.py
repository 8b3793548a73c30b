"""Reading the raw input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of a raw table below a data folder (one Parquet set per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """The same location for a stream, whether the table is one file or a folder of part files.

    Spark takes a plain stream path for a folder.  A pattern that only the table's
    own name matches allows both.
    """
    path = table_path(root, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (never inferred)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))
