"""Stored tables that take upserts in small files and merge them when they are read.

An upsert writes only its own rows, as a new layer, and then one small file in the table's log
that names the layer. Reading brings all layers together and keeps one row per key. Now and then the
newest layers of similar size become one, so that a table has few layers although a row is
rewritten only a few times in its life; a large old layer stays as it is. A run that stops before its file in the log
leaves the table as it was. One writer at a time may use a table.

Merging must not depend on the order or number of layers, and doing it again must change nothing: keeping
the greatest row per key, or distinct rows, is such a rule. So a repeated or late batch does no harm.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG = "version long, folder string, n_rows long, replaces array<string>, mark date"


@dataclass(frozen=True)
class StoredTable:
    """A table below the folder ``root``.

    ``merge`` turns rows of any layers into one row per key. ``totals`` are aggregates per ``groups``, kept beside
    the rows while the table has one layer. ``fan_in`` layers of similar size are made one.
    """

    root: str
    merge: Callable[[DataFrame], DataFrame]
    groups: Sequence[Column] = ()
    totals: Sequence[Column] = ()
    fan_in: int = 8

    def state(self, spark: SparkSession) -> tuple[int, datetime.date | None, list]:
        """(number of upserts, greatest mark, log rows of the layers in use, oldest first); (0, None, []) at first."""
        try:
            log = spark.read.schema(_LOG).parquet(f"{self.root}/log").collect()  # one row per upsert or merge of layers
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, None, []
        gone = {folder for x in log for folder in x.replaces}
        layers = sorted((x for x in log if x.folder not in gone), key=lambda x: (x.version, x.folder))
        return max(x.version for x in log), max((x.mark for x in log if x.mark), default=None), layers

    def upsert(self, batch: DataFrame, mark: datetime.date | None = None) -> None:
        """Add the rows of ``batch``; ``mark`` is a date to remember, such as the last one merged."""
        version, _, layers = self.state(batch.sparkSession)
        if self._add(self.merge(batch), version + 1, [], mark, alone=not layers):
            self.compact(batch.sparkSession, batch)

    def compact(self, spark: SparkSession, like: DataFrame, everything: bool = False) -> None:
        """Make the newest layers of similar size one, if there are ``fan_in`` of them, or all layers."""
        version, _, layers = self.state(spark)
        newest, size = [], 0
        for x in reversed(layers):
            if newest and not everything and x.n_rows > self.fan_in * size:
                break
            newest.append(x)
            size += x.n_rows
        if len(newest) >= (2 if everything else self.fan_in):
            rows = self.merge(self._read(like, newest, "rows"))
            self._add(rows, version, [x.folder for x in newest], None, alone=len(newest) == len(layers))

    def rows(self, like: DataFrame) -> DataFrame:
        """The current rows, with the columns of ``like``."""
        layers = self.state(like.sparkSession)[2]
        found = self._read(like, layers, "rows")
        return self.merge(found) if len(layers) > 1 else found

    def summary(self, like: DataFrame) -> DataFrame:
        """The totals per group of the current rows; ``like`` has the columns of the rows."""
        layers = self.state(like.sparkSession)[2]
        if len(layers) == 1:
            return self._read(like.limit(0).groupBy(*self.groups).agg(*self.totals), layers, "totals")
        return self.rows(like).groupBy(*self.groups).agg(*self.totals)

    def unused(self, spark: SparkSession) -> list[str]:
        """Folders of layers that have become part of others: free to delete once no reader uses them."""
        try:
            replaced = spark.read.schema(_LOG).parquet(f"{self.root}/log").select(F.explode("replaces").alias("folder")).collect()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return [f"{self.root}/{x.folder}" for x in replaced]

    def _add(self, rows: DataFrame, version: int, replaces: list[str], mark: datetime.date | None, alone: bool) -> bool:
        """Write a layer and name it in the log; False, and no layer, when there are no rows."""
        spark, folder = rows.sparkSession, f"v{version}-{uuid.uuid4().hex[:12]}"
        rows.hint("rebalance").write.parquet(f"{self.root}/{folder}/rows")
        written = spark.read.schema(rows.schema).parquet(f"{self.root}/{folder}/rows")
        n = written.count()
        if not n:
            return False
        if self.totals and alone:
            written.groupBy(*self.groups).agg(*self.totals).write.parquet(f"{self.root}/{folder}/totals")
        spark.createDataFrame([(version, folder, n, replaces, mark)], _LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/log")
        return True

    def _read(self, like: DataFrame, layers: list, kind: str) -> DataFrame:
        paths = [f"{self.root}/{x.folder}/{kind}" for x in layers]
        return like.sparkSession.read.schema(like.schema).parquet(*paths) if paths else like.limit(0)
