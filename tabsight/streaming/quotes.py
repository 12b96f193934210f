"""Streaming job over arriving price quotes: the running loss rate per ticker."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsight.operators.upserts import StoredTable
from tabsight.plans.common import run_folder
from tabsight.sources.tables import table_location
from tabsight.streaming.tables import stream_source, upsert_stream


def quotes_table(root: str) -> StoredTable:
    """The distinct quotes with, per ticker, the number of rows and of loss rows (change below 0)."""
    loss = (F.col("chg_pct") < 0) & ~F.isnan("chg_pct")
    return StoredTable(root, DataFrame.distinct, [F.col("ticker")],
                       [F.count(F.lit(1)).alias("n_rows"), F.count_if(loss).alias("n_loss")])


def stream_quote_loss_rate(spark, tables_dir, out_dir=None) -> DataFrame:
    """Stream the quotes and keep per ticker the share of loss sessions, repeats counted once."""
    source = table_location(tables_dir, "quotes")
    like = spark.read.parquet(source)
    table = quotes_table(run_folder(spark, "quote_loss_stream", out_dir))
    upsert_stream(stream_source(spark, source, like.schema), table)
    return table.summary(like).withColumn("probability", F.col("n_loss") / F.col("n_rows"))
