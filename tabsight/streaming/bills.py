"""Streaming jobs over arriving bills: the current bills, their labels, and totals per customer and day.

Each job upserts every micro-batch into a stored table keyed by bill_id, where the latest load of a bill wins. So a
correction moves its bill's amounts, however late it comes, and a re-sent row changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.functions.cleaning import clean_doubles
from tabsight.functions.labels import threshold_label
from tabsight.operators.upserts import StoredTable
from tabsight.plans.bills import PAYMENT, RICH_THRESHOLD, current_bills
from tabsight.plans.common import run_folder
from tabsight.sources.tables import table_location
from tabsight.streaming.tables import stream_source, upsert_stream

LATE_AFTER = "INTERVAL 24 HOURS"


def bills_table(root: str) -> StoredTable:
    """The current bills: one row per bill_id."""
    return StoredTable(root, current_bills)


def customer_table(root: str) -> StoredTable:
    """Current bills with, per customer, n_bills, total_payment (NULL if none is present) and n_rich."""
    return StoredTable(root, current_bills, [F.col("customer_code")], [
        F.count(F.lit(1)).alias("n_bills"), F.sum(PAYMENT).alias("total_payment"),
        F.count_if(F.col(PAYMENT) > RICH_THRESHOLD).alias("n_rich")])


def daily_table(root: str) -> StoredTable:
    """Current bills with, per billing date, n_bills, total_payment and n_late (loaded over 24 h later)."""
    late = F.col("loaded_at") > F.col("billed_at") + F.expr(LATE_AFTER)
    return StoredTable(root, current_bills, [F.to_date("billed_at").alias("bill_date")], [
        F.count(F.lit(1)).alias("n_bills"), F.sum(PAYMENT).alias("total_payment"), F.count_if(late).alias("n_late")])


def arriving_bills(spark: SparkSession, source: str) -> DataFrame:
    """The stream of bills at ``source``, NaN turned into NULL."""
    return clean_doubles(stream_source(spark, source, spark.read.parquet(source).schema))


def _like(rows: DataFrame) -> DataFrame:
    return rows.sparkSession.createDataFrame([], rows.schema)


def bill_stream_ingest(spark, tables_dir, out_dir=None) -> DataFrame:
    """Stream the bills into the current bills table (one row per bill_id, latest load wins)."""
    table = bills_table(run_folder(spark, "bill_stream", out_dir))
    rows = arriving_bills(spark, table_location(tables_dir, "bills"))
    upsert_stream(rows, table)
    return table.rows(_like(rows))


def stream_customer_spend(spark, tables_dir, out_dir=None) -> DataFrame:
    """Stream the bills and keep per customer the current bills' count, total and RICH count."""
    table = customer_table(run_folder(spark, "customer_spend_stream", out_dir))
    rows = arriving_bills(spark, table_location(tables_dir, "bills"))
    upsert_stream(rows, table)
    return table.summary(_like(rows))


def stream_daily_bills(spark, tables_dir, out_dir=None) -> DataFrame:
    """Stream the bills and keep per billing day the current bills' count, total and late arrivals."""
    table = daily_table(run_folder(spark, "daily_bills_stream", out_dir))
    rows = arriving_bills(spark, table_location(tables_dir, "bills"))
    upsert_stream(rows, table)
    return table.summary(_like(rows))


def bill_label_stream(spark, tables_dir, out_dir=None) -> DataFrame:
    """Stream the bills and keep the labelled table, corrections replacing earlier labels."""
    table = bills_table(run_folder(spark, "bill_label_stream", out_dir))
    rows = arriving_bills(spark, table_location(tables_dir, "bills")).withColumn(
        "customer_category", threshold_label(PAYMENT, RICH_THRESHOLD))
    upsert_stream(rows, table)
    return table.rows(_like(rows)).select("bill_id", "customer_code", "loaded_at", PAYMENT, "customer_category")
