"""Reading tables kept as one Parquet file or folder per table under a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table of a tables folder; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))
