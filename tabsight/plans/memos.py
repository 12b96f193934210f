"""Jobs over free-text memos about customers: the most frequent letter.

A letter is one code point of Unicode category L; case matters and there is no
normalisation. Only per-(document, letter) counts leave the tasks, never the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsight.operators.counting import letter_histogram, top_letter, top_letter_by_group
from tabsight.sources.tables import read_table


def memo_top_letter(spark, tables_dir, out_dir=None) -> DataFrame:
    """Most frequent letter of every memo and its count (ties to the letter that gets there first)."""
    memos = read_table(spark, tables_dir, "memos")
    return top_letter(memos, "memo_id", "body")


def customer_top_letter(spark, tables_dir, out_dir=None) -> DataFrame:
    """Most frequent letter over each customer's memos read in time order.

    memo_id identifies a memo, so the memos are used as they are: no de-duplication
    shuffle of the memo text.
    """
    memos = read_table(spark, tables_dir, "memos")
    n_memos = memos.groupBy("customer_code").agg(F.count(F.lit(1)).alias("n_memos"))
    best = top_letter_by_group(memos.where(F.col("body").isNotNull()), "customer_code", ["written_at", "memo_id"], "body")
    return (n_memos.join(best, n_memos["customer_code"].eqNullSafe(best["customer_code"]), "left")
            .select(n_memos["customer_code"], "n_memos", "letter", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def memo_letter_histogram(spark, tables_dir, out_dir=None) -> DataFrame:
    """How often every letter occurs over all memos, in how many memos, and its share of all letters.

    The frequencies that the top-letter jobs pick from, over the whole memo table.
    """
    memos = read_table(spark, tables_dir, "memos")
    return letter_histogram(memos, "memo_id", "body", texts_col="n_memos")
