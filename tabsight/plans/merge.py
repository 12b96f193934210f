"""Merging bills into a current table batch by batch (one batch per ``loaded_at`` date).

A merge is an upsert by bill_id: a batch row replaces the target row only if it is
greater in the load order (later ``loaded_at``, then larger payment, quantities, note,
channel; NULL lowest). Because "greater wins" is a maximum, merging is idempotent
(re-applying a batch changes nothing) and the result does not depend on how dates are
grouped into merge steps; applying all pending dates in one step equals applying them
one by one, with one shuffle instead of one per date.

The table remembers the last merged date. That date is merged again by the next step, for rows
that arrived later on that day. A step writes about as much as its bills take.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsight.operators.upserts import StoredTable
from tabsight.plans.bills import current_bills, read_bills
from tabsight.plans.common import run_folder


def merged_bills(root: str) -> StoredTable:
    """The merged table below ``root``: one row per bill_id, the greater one wins."""
    return StoredTable(root, current_bills)


def merge_dates(rows: DataFrame, root: str, upto: datetime.date | None = None) -> DataFrame:
    """Merge every batch (loaded_at date) from the remembered last date on, up to ``upto``, in one step.

    Returns the target table after the merge.
    """
    table = merged_bills(root)
    last, day, batch = table.state(rows.sparkSession)[1], F.to_date("loaded_at"), rows
    if last is not None:
        batch = batch.where(day >= F.lit(last))
    if upto is not None:
        batch = batch.where(day <= F.lit(upto))
    newest = batch.agg(F.max(day)).first()[0]
    if newest is not None:
        table.upsert(batch, newest)
    return table.rows(rows)


def bill_upsert_merge(spark, tables_dir, out_dir=None) -> DataFrame:
    """Merge all bills, in date order, into a current table keyed by bill_id.

    With ``out_dir`` the table there is kept between runs, and a run merges what arrived since. A new table is begun
    with the older half of the dates, and the rest is merged into it.
    """
    root = f"{out_dir.rstrip('/')}/bill_merge" if out_dir else run_folder(spark, "bill_merge", None)
    bills = read_bills(spark, tables_dir)
    if merged_bills(root).state(spark)[1] is None:
        middle = bills.select(F.to_date("loaded_at").alias("day")).agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY unix_date(day))")).first()[0]
        if middle is not None:
            merge_dates(bills, root, upto=datetime.date(1970, 1, 1) + datetime.timedelta(days=int(middle)))
    return merge_dates(bills, root)
