"""Jobs over daily price quotes per ticker (the price sheet).

Weekday and month labels arrive in mixed case and padded; they are compared after
trimming and case-folding and written as 'Wed', 'Apr'. A change (``chg_pct``) below 0
is a loss, above 0 a profit; 0, NULL and NaN are neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.functions.cleaning import title_label
from tabsight.operators import stats
from tabsight.operators.conditional import conditional_mean, conditional_probability, event_probability
from tabsight.operators.correlation import most_correlated
from tabsight.operators.dedupe import latest_per_key
from tabsight.operators.sequence import with_previous
from tabsight.plans.common import run_folder, write_table
from tabsight.sources.tables import read_clean

# a given change and the one computed from prices agree within this
CHANGE_TOLERANCE = 0.0001
QUOTE_COLUMNS = ["ticker", "trade_date", "day", "month", "price", "open", "high", "low", "volume", "chg_pct"]


def read_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes as loaded, NaN turned into NULL."""
    return read_clean(spark, tables_dir, "quotes")


def d(name: str):
    return F.col(name).cast("double")


def _is(col: str, value: str):
    return F.lower(F.trim(F.col(col))) == F.lit(value.lower())


def quote_dedupe(spark, tables_dir, out_dir=None) -> DataFrame:
    """One row per (ticker, trade_date) with normalised labels; writes the cleaned table.

    Among rows of one pair the largest volume wins, then price, then change.
    """
    quotes = read_quotes(spark, tables_dir)
    best = latest_per_key(quotes, ["ticker", "trade_date"], ["volume", "price", "chg_pct"], QUOTE_COLUMNS)
    clean = best.select("ticker", "trade_date", title_label("day").alias("day"), title_label("month").alias("month"),
                        "price", "open", "high", "low", "volume", "chg_pct")
    return write_table(clean, run_folder(spark, "clean_quotes", out_dir) + "/quotes")


def wednesday_april_quotes(spark, tables_dir, out_dir=None) -> DataFrame:
    """Every quote on a Wednesday in April, repeats included."""
    quotes = read_quotes(spark, tables_dir)
    return quotes.where(_is("day", "wed") & _is("month", "apr")).select(*QUOTE_COLUMNS)


def quote_loss_probability(spark, tables_dir, out_dir=None) -> DataFrame:
    """Share of each ticker's rows with a negative change (all rows in the denominator)."""
    quotes = read_quotes(spark, tables_dir)
    loss = F.col("chg_pct") < 0
    return quotes.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(loss).alias("n_loss"),
                                        event_probability(loss).alias("probability"))


def profit_given_weekday(spark, tables_dir, out_dir=None) -> DataFrame:
    """Per ticker and weekday: joint and conditional probability of a positive change."""
    quotes = read_quotes(spark, tables_dir).select("ticker", title_label("day").alias("day"), "chg_pct")
    per_day = quotes.groupBy("ticker", "day").agg(F.count(F.lit(1)).alias("n_day"),
                                                  F.count_if(F.col("chg_pct") > 0).alias("n_profit"))
    totals = per_day.groupBy("ticker").agg(F.sum("n_day").alias("_n"))
    out = per_day.where(F.col("day").isNotNull()).join(totals, "ticker")
    return out.select("ticker", "day", "n_day", "n_profit", F.try_divide(d("n_profit"), d("_n")).alias("joint"),
                      F.try_divide(d("n_profit"), d("n_day")).alias("conditional"))


def price_moments_by_ticker(spark, tables_dir, out_dir=None) -> DataFrame:
    """Mean, population variance and stddev of price per ticker."""
    return stats.moments(read_quotes(spark, tables_dir), ["price"], by=["ticker"])


def calendar_price_means(spark, tables_dir, out_dir=None) -> DataFrame:
    """Mean price per ticker for each weekday label and each month label.

    Each row is seen once with both of its labels (an ``inline`` of two structs), so a
    single aggregation serves both kinds.
    """
    quotes = read_quotes(spark, tables_dir)
    labels = quotes.select("ticker", "price", F.inline(F.array(
        F.struct(F.lit("day").alias("kind"), title_label("day").alias("label")),
        F.struct(F.lit("month").alias("kind"), title_label("month").alias("label")))))
    return (labels.where(F.col("label").isNotNull()).groupBy("ticker", "kind", "label")
            .agg(F.count("price").alias("n_values"), F.avg("price").alias("mean")))


def weekday_change_points(spark, tables_dir, out_dir=None) -> DataFrame:
    """Distinct (ticker, weekday, change) points of the scatter with their multiplicity."""
    quotes = read_quotes(spark, tables_dir)
    pts = quotes.where(F.col("chg_pct").isNotNull() & F.col("day").isNotNull())
    return pts.groupBy("ticker", title_label("day").alias("day"), "chg_pct").agg(F.count(F.lit(1)).alias("n"))


def price_histogram_by_ticker(spark, tables_dir, out_dir=None) -> DataFrame:
    """Ten equal-width price bins per ticker, empty bins included."""
    return stats.histogram(read_quotes(spark, tables_dir), "price", 10, by=["ticker"])


def stock_price_report(spark, tables_dir, out_dir=None) -> DataFrame:
    """Per ticker: price mean and variance, Wednesday and April means, loss and profit odds.

    Rows identical in every column count once. Writes the report table.
    """
    quotes = read_quotes(spark, tables_dir).distinct()
    wed, apr = _is("day", "wed"), _is("month", "apr")
    chg = F.col("chg_pct")
    report = quotes.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("price").alias("price_mean"), F.var_pop("price").alias("price_variance"),
        conditional_mean("price", wed).alias("wednesday_mean"), conditional_mean("price", apr).alias("april_mean"),
        event_probability(chg < 0).alias("loss_probability"), event_probability(wed & (chg > 0)).alias("profit_wednesday_joint"),
        conditional_probability(chg > 0, wed).alias("profit_given_wednesday"))
    return write_table(report, run_folder(spark, "stock_price_report", out_dir) + "/report")


def quote_change_repair(spark, tables_dir, out_dir=None) -> DataFrame:
    """Each quote's change checked against the ticker's previous price; missing changes are filled. Writes the result.

    A ticker is worked off in quarters that hand their last price on, however long its history is.
    """
    quotes = latest_per_key(read_quotes(spark, tables_dir), ["ticker", "trade_date"], ["price", "chg_pct"],
                            ["ticker", "trade_date", "price", "chg_pct"])
    rows = with_previous(quotes, ["ticker"], "trade_date", ["price"], F.date_trunc("quarter", "trade_date"))
    rows = rows.withColumn("computed", F.try_divide("price", "price_before") - 1)
    given, computed = F.col("chg_pct"), F.col("computed")
    status = (F.when(given.isNull() & computed.isNull(), "missing").when(given.isNull(), "filled")
              .when(F.abs(given - computed) > CHANGE_TOLERANCE, "differs").otherwise("ok"))
    repaired = rows.select("ticker", "trade_date", "price", F.coalesce(given, computed).alias("chg_pct"), status.alias("status"))
    return write_table(repaired, run_folder(spark, "quote_changes", out_dir) + "/quotes")


def similar_tickers(spark, tables_dir, out_dir=None, k: int = 5) -> DataFrame:
    """The k other tickers whose daily changes correlate most with each ticker's, over the dates both have."""
    changes = latest_per_key(read_quotes(spark, tables_dir), ["ticker", "trade_date"], ["chg_pct"], ["ticker", "trade_date", "chg_pct"])
    return most_correlated(changes, "ticker", "trade_date", "chg_pct", k).withColumnRenamed("other", "other_ticker")
