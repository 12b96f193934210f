"""Streams that keep a stored table up to date."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tabsight.operators.upserts import StoredTable


def stream_source(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet file stream over a folder, or over a single file through a one-file glob."""
    if path.endswith(".parquet") and os.path.isfile(path):
        path = path[:-1] + "[" + path[-1] + "]"
    return spark.readStream.schema(schema).parquet(path)


def upsert_stream(rows: DataFrame, table: StoredTable) -> None:
    """Upsert all rows that have arrived since the last run into ``table``, then stop.

    The checkpoint lies beside the table. A micro-batch that was cut off is applied again, which changes nothing when
    it had already reached the table. No state grows with the stream.
    """
    (rows.writeStream.foreachBatch(lambda batch, _: table.upsert(batch))
     .option("checkpointLocation", f"{table.root}/checkpoint").trigger(availableNow=True).start().awaitTermination())
