"""Similarity of sets: how many members every two sets share.

Members are dealt to blocks of about ``BLOCK`` members. Within a block each set is a
bitmap with one bit per member, and the members that two sets share are the bits set in
both. A member in many sets so costs one bit per set, not one row per pair of sets, and
a block's memory is bounded by ``BLOCK`` bits per set.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsight.operators.reshape import qcol

BLOCK = 16_384


def binary_similarity(f11, f10, f01, f00) -> list:
    """Jaccard and simple matching coefficient of two 0/1 vectors from their match counts.

    ``f11`` counts the places where both are 1, ``f10`` and ``f01`` where only the first or the second is,
    ``f00`` where neither is. NULL on a zero denominator.
    """
    f11, f10, f01, f00 = [c.cast("double") for c in (f11, f10, f01, f00)]
    return [F.try_divide(f11, f11 + f10 + f01).alias("jaccard"),
            F.try_divide(f11 + f00, f11 + f10 + f01 + f00).alias("smc")]


def _shared_bits(block: pa.Table) -> pa.Table:
    """(a, b, n) for all a <= b of a block: members in both sets, where there are any."""
    member, owner = block["member"].combine_chunks().dictionary_encode(), block["owner"].combine_chunks().dictionary_encode()
    names = owner.dictionary.to_numpy(zero_copy_only=False)
    order = np.argsort(names, kind="stable")
    bits = np.zeros((len(names), len(member.dictionary)), dtype=bool)
    bits[np.argsort(order)[owner.indices.to_numpy()], member.indices.to_numpy()] = True
    maps = np.packbits(bits, axis=1)
    maps = np.pad(maps, ((0, 0), (0, -maps.shape[1] % 8))).view(np.uint64)
    first, second, shared = [], [], []
    for k in range(len(maps)):
        n = np.bitwise_count(maps[k] & maps[k:]).sum(axis=1, dtype=np.int64)
        found = np.flatnonzero(n)
        first.append(np.full(len(found), k))
        second.append(k + found)
        shared.append(n[found])
    first, second = (order[np.concatenate(x)] for x in (first, second))
    return pa.table({"a": owner.dictionary.take(pa.array(first)), "b": owner.dictionary.take(pa.array(second)),
                     "n": pa.array(np.concatenate(shared))})


def shared_members(rows: DataFrame, owner: str, member: str) -> DataFrame:
    """(a, b, n) with a <= b: the distinct members that the sets a and b share; a = b gives a set's size.

    ``owner`` must be a number. Pairs that share nothing have no row, nor do rows without owner or member.
    """
    pairs = rows.select(qcol(owner).alias("owner"), qcol(member).alias("member")).where("owner IS NOT NULL AND member IS NOT NULL").distinct()
    blocks = rows.agg(F.approx_count_distinct(qcol(member)).alias("n")).first()["n"] // BLOCK + 1
    dealt = pairs.withColumn("block", F.pmod(F.xxhash64("member"), F.lit(blocks)))
    kind = pairs.schema["owner"].dataType.simpleString()
    found = dealt.groupBy("block").applyInArrow(_shared_bits, f"a {kind}, b {kind}, n long")
    return found.groupBy("a", "b").agg(F.sum("n").alias("n"))


def set_similarity(rows: DataFrame, sets: DataFrame, owner: str, member: str) -> DataFrame:
    """Every two of ``sets`` (a column ``owner``, no value twice), a < b, with match counts, Jaccard and simple matching.

    The universe is all distinct members of ``rows``, also those in none of ``sets``. Empty sets are compared too.
    """
    shared = shared_members(rows, owner, member)
    total = rows.agg(F.count_distinct(qcol(member)).alias("n")).first()["n"]
    size = lambda name: (sets.select(qcol(owner).alias(name))
                         .join(shared.where("a = b").select(F.col("a").alias(name), F.col("n").alias(f"n_{name}")), name, "left"))
    a, b = size("a"), size("b")
    pairs = a.join(b, F.col("a") < F.col("b")).join(shared, ["a", "b"], "left")  # the result itself has a row per pair
    n = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long")
    counts = pairs.select("a", "b", n("n").alias("f11"), (n("n_a") - n("n")).alias("f10"), (n("n_b") - n("n")).alias("f01"),
                          (F.lit(total) - n("n_a") - n("n_b") + n("n")).alias("f00"))
    return counts.select("*", *binary_similarity(*[F.col(c) for c in ("f11", "f10", "f01", "f00")]))
