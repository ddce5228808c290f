"""Parquet tables of a data folder, read by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def is_missing_path(error: Exception) -> bool:
    return "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or no rows while there is none."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema  # resolves the path now
        return df
    except Exception as error:
        if not is_missing_path(error):
            raise
        return spark.createDataFrame([], schema)
