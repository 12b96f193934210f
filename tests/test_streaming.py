"""Streams restart from their checkpoint without losing or doubling rows; merges are idempotent."""

from __future__ import annotations

import glob
import datetime
import os
import tempfile

from pyspark.sql import functions as F

from tabsight.operators.dedupe import latest_per_key
from tabsight.operators.upserts import StoredTable
from tabsight.plans import bills as batch_bills
from tabsight.plans import merge
from tabsight.streaming import bills as stream_bills
from tabsight.streaming import quotes as stream_quotes
from tabsight.streaming.tables import upsert_stream
from tests.compare import rows_equal


def _write_parts(df, folder, parts, key):
    """Write ``df`` as ``parts`` files, each a slice of the rows by ``key`` (arrival order)."""
    os.makedirs(folder, exist_ok=True)
    sliced = df.withColumn("_part", F.pmod(F.hash(key), F.lit(parts)))
    for p in range(parts):
        sliced.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part-{p}"))


def _deliver(staged, part, inbox):
    """Move the one data file of a staged part into the folder the stream reads."""
    (path,) = glob.glob(os.path.join(staged, part, "*.parquet"))
    os.rename(path, os.path.join(inbox, f"{part}.parquet"))


def test_bill_stream_restarts_without_loss_or_doubles(spark, data_root):
    tables = os.path.join(data_root, "odd")
    raw = spark.read.parquet(os.path.join(tables, "bills.parquet"))
    scratch = tempfile.mkdtemp(prefix="tabsight-stream-")
    staged = os.path.join(scratch, "staged")
    _write_parts(raw, staged, 3, "loaded_at")
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    state = os.path.join(scratch, "state")
    # first run sees one file, the second run the rest plus the first file again (a re-send)
    _deliver(staged, "part-0", inbox)
    table = stream_bills.customer_table(state)

    def run():
        upsert_stream(stream_bills.arriving_bills(spark, inbox), table)
        return table.state(spark)[0]

    assert run() == 1
    like = batch_bills.read_bills(spark, tables)
    assert table.summary(like).count() > 0
    for p in (1, 2):
        _deliver(staged, f"part-{p}", inbox)
    raw.where(F.pmod(F.hash("loaded_at"), F.lit(3)) == 0).coalesce(1).write.parquet(os.path.join(staged, "resent"))
    _deliver(staged, "resent", inbox)
    assert run() == 2
    assert run() == 2  # nothing new has arrived
    want = batch_bills.current_bills(like)
    ok, why = rows_equal([tuple(r) for r in table.rows(like).collect()], [tuple(r) for r in want.collect()])
    assert ok, why
    spend = want.groupBy("customer_code").agg(F.count(F.lit(1)), F.sum("payment_rs"), F.count_if(F.col("payment_rs") > 200))
    ok, why = rows_equal([tuple(r) for r in table.summary(like).collect()], [tuple(r) for r in spend.collect()])
    assert ok, why


def test_upserts_write_their_own_size_and_move_corrected_amounts(spark, tmp_path):
    table = StoredTable(str(tmp_path), lambda rows: latest_per_key(rows, ["id"], ["at"]), [F.col("who")],
                        [F.count(F.lit(1)).alias("n"), F.sum("paid").alias("paid")], fan_in=4)
    rows = lambda *x: spark.createDataFrame(list(x), "id long, at int, who string, paid double")
    totals = lambda: {x.who: (x.n, x.paid) for x in table.summary(rows()).collect()}
    assert table.rows(rows()).count() == table.summary(rows()).count() == 0 and table.unused(spark) == []
    table.upsert(rows())
    assert table.state(spark) == (0, None, [])
    table.upsert(rows(*((i, 1, "a" if i < 20 else "b", 1.0) for i in range(40))))
    assert totals() == {"a": (20, 20.0), "b": (20, 20.0)}
    for _ in range(2):  # the second time changes nothing
        table.upsert(rows((3, 2, "b", 5.0)))
        assert totals() == {"a": (19, 19.0), "b": (21, 25.0)}
    assert [x.n_rows for x in table.state(spark)[2]] == [40, 1, 1]
    for at in (3, 4):
        table.upsert(rows((3, at, "b", 6.0), (50 + at, 1, "b", 0.0)))
    # the four small layers have become one, the large one is as it was
    assert [x.n_rows for x in table.state(spark)[2]] == [40, 3] and len(table.unused(spark)) == 4
    before = totals()
    # A merge of layers that stopped before its file in the log leaves a folder that nothing names.
    rows((3, 99, "c", 1.0)).write.parquet(str(tmp_path / "v5-stopped" / "rows"))
    table.compact(spark, rows(), everything=True)
    assert [x.n_rows for x in table.state(spark)[2]] == [42] and totals() == before == {"a": (19, 19.0), "b": (23, 26.0)}


def test_quote_stream_counts_repeats_once(spark, data_root):
    tables = os.path.join(data_root, "odd")
    scratch = tempfile.mkdtemp(prefix="tabsight-quotes-")
    got = {r["ticker"]: r for r in stream_quotes.stream_quote_loss_rate(spark, tables, scratch).collect()}
    quotes = spark.read.parquet(os.path.join(tables, "quotes.parquet")).dropDuplicates(["ticker", "trade_date"])
    for r in quotes.groupBy("ticker").agg(F.count(F.lit(1)).alias("n")).collect():
        assert got[r["ticker"]]["n_rows"] == r["n"]


def test_merge_is_idempotent_and_order_free(spark, data_root):
    tables = os.path.join(data_root, "odd")
    bills = batch_bills.read_bills(spark, tables)
    root = tempfile.mkdtemp(prefix="tabsight-merge-")
    day = F.to_date("loaded_at")
    dates = sorted(r[0] for r in bills.select(day).distinct().collect())
    middle = dates[len(dates) // 2]
    merge.merge_dates(bills, root, upto=middle)
    version, last, _ = merge.merged_bills(root).state(spark)
    assert version == 1 and last == middle
    final = merge.merge_dates(bills, root)
    # re-applying a batch that is already merged changes nothing
    merge.merged_bills(root).upsert(bills.where(day == F.lit(middle)))
    replay = merge.merged_bills(root).rows(bills)
    ok, why = rows_equal([tuple(r) for r in replay.collect()], [tuple(r) for r in final.collect()])
    assert ok, why
    want = batch_bills.current_bills(bills)
    ok, why = rows_equal([tuple(r) for r in final.collect()], [tuple(r) for r in want.collect()])
    assert ok, why


def test_merge_takes_later_rows_of_a_merged_date_and_restarts(spark, tmp_path):
    columns = "bill_id long, customer_code string, shop_id long, billed_at timestamp_ntz, loaded_at timestamp_ntz, candies long, " \
              "mangoes_kg double, milk_packets long, payment_rs double, channel string, note string"
    at = lambda hour, day=1: datetime.datetime(2024, 5, day, hour)
    bill = lambda i, loaded, paid: (i, "c", 1, at(0), loaded, 1, 1.0, 1, paid, "till", None)
    first = [bill(1, at(8), 10.0), bill(2, at(9), 20.0)]
    merge.merge_dates(spark.createDataFrame(first, columns), str(tmp_path))
    # A run that stopped after writing the table and before the log leaves a folder that nothing names.
    spark.createDataFrame(first, columns).write.parquet(str(tmp_path / "v2-stopped" / "rows"))
    later = first + [bill(1, at(18), 11.0), bill(3, at(19), 30.0), bill(4, at(1, 2), 40.0)]
    found = merge.merge_dates(spark.createDataFrame(later, columns), str(tmp_path)).collect()
    assert {r.bill_id: r.payment_rs for r in found} == {1: 11.0, 2: 20.0, 3: 30.0, 4: 40.0}
    assert merge.merged_bills(str(tmp_path)).state(spark)[:2] == (2, datetime.date(2024, 5, 2))
