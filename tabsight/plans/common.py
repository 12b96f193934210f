"""Helpers shared by the jobs: writing result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabsight.session import new_run_dir


def run_folder(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return new_run_dir(spark, name, out_dir)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a path that must not exist yet, and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
