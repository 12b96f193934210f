"""Parquet table readers.

Tables are read lazily so that Catalyst can push filters and column pruning into the
Parquet scan; ``read_clean`` additionally turns NaN into NULL in floating columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tabsight.functions.cleaning import clean_doubles


def table_location(base_dir: str, name: str) -> str:
    """``<base_dir>/<name>.parquet`` when it exists, else ``<base_dir>/<name>``."""
    path = os.path.join(base_dir, f"{name}.parquet")
    if "://" in base_dir or os.path.exists(path):
        return path
    return os.path.join(base_dir, name)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_location(base_dir, name))


def read_clean(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table with NaN replaced by NULL in every floating column."""
    return clean_doubles(read_table(spark, base_dir, name))
