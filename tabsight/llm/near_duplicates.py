"""Near duplicates: an exact size-aware join of documents on the Jaccard similarity of 5-word shingles.

1. Documents with the same set form a class; classes stand for their documents from here on.
2. Two sets that are similar enough share at least an eighth of their size among the first three
   eighths of each, in any common order. An order with frequent shingles last finds the few classes
   that can have a partner.
3. For those, the exact number of classes per shingle gives the final order, rarest first. Small
   sets are then indexed by pairs of their first shingles, large ones by single shingles (inverted
   lists); the boundary is the size at which the counted costs of both ways are least.
4. In each list every class is compared with one hub, the set with the fewest shingles of its own.
   What this links is one component, so only pairs of classes in different components remain to
   be compared, and bitmaps of the sets rule out most of these. So a large group of near copies
   never yields all its pairs, yet no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsight.llm.components import connected_components
from tabsight.llm.text_codes import shingle_sets, text_slices
from tabsight.session import new_run_dir

#: Two documents are linked when 100 * shared >= PERCENT * union.
PERCENT = 75
_SKETCH_BITS = 17
_FILTER_BITS = 26
#: Text read at once: its shingles take several times its size in a worker, and as rows again in the executor.
_SLICE_BYTES = 3 << 20


def _needed(n: np.ndarray | int):
    """Fewest shingles that a set of n shares with any partner."""
    return -(-PERCENT * n // 100)


def _surplus(n: np.ndarray | int):
    """Shared shingles that a longer first part of a set must hold beyond one."""
    return n // 8


def _class_of(shingles: np.ndarray) -> int:
    """64-bit name of a set."""
    with np.errstate(over="ignore"):
        total = np.bitwise_xor.reduce(shingles * np.uint64(0x9E3779B97F4A7C15)) + shingles.sum() * np.uint64(0xC2B2AE3D27D4EB4F)
    return int(np.int64(np.uint64(total)))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[np.ndarray]]]:
    for batch in batches:
        for part in text_slices(batch, _SLICE_BYTES):
            yield part.column("doc_id").to_pylist(), shingle_sets(part.column("text"))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document, then the task's shingle counts by hash, in slices."""
    counts = np.zeros(1 << _SKETCH_BITS, dtype=np.int64)
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
    names = ["doc_id", "n", "class", "slice", "counts"]
    for ids, sets in _sets(batches):
        places = (np.concatenate(sets) >> np.uint64(64 - _SKETCH_BITS)).astype(np.int64)
        counts += np.bincount(places, minlength=len(counts))
        columns = [ids, [len(x) for x in sets], [_class_of(x) for x in sets], [None] * len(ids), [None] * len(ids)]
        yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds, strict=True)], names)
    slices = [x.tobytes() for x in counts.reshape(16, -1)]
    columns = [[None] * 16, [None] * 16, [None] * 16, list(range(16)), slices]
    yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds, strict=True)], names)


def _add(rows: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_buffer(), dtype=np.int64) for x in rows.column("counts"))
    return pa.table({"slice": rows.column("slice")[:1], "counts": pa.array([total.tobytes()], pa.binary())})


def _first_shingles(rarity: np.ndarray):
    """Rows (key, class, least) of the first part of each set, where rare shingles stand first; a class once per task.

    ``least`` is the number of these keys that a set shares when it has a partner, however small that is.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = set()
        for _, sets in _sets(batches):
            keys, classes, least = [], [], []
            for shingles in sets:
                n, name = len(shingles), _class_of(shingles)
                if n < 3 or name in done:  # smaller sets are linked with equal ones only
                    continue
                done.add(name)
                place = rarity[(shingles >> np.uint64(64 - _SKETCH_BITS)).astype(np.int64)] << np.uint64(58)
                first = n - _needed(n) + _surplus(n)
                keys.append(shingles[np.argpartition(place | (shingles & np.uint64((1 << 58) - 1)), first)[:first + 1]])
                classes.append(np.full(first + 1, name))
                least.append(np.full(first + 1, 1 + _surplus(_needed(n)), dtype=np.int32))
            if keys:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(classes)),
                                                  pa.array(np.concatenate(least))], ["key", "class", "least"])

    return emit


def _whole_sets(chosen):
    """Rows (key, class, n) of all shingles of the documents whose bit is set."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _sets(batches):
            names = np.array([_class_of(x) for x in sets], dtype=np.int64)
            bit = (names ^ np.array([i or 0 for i in ids], dtype=np.int64)) & ((1 << _FILTER_BITS) - 1)
            hit = np.flatnonzero((chosen.value[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1)
            hit = [k for k in hit.tolist() if len(sets[k])]
            if hit:
                sizes = [len(sets[k]) for k in hit]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([sets[k] for k in hit]).view(np.int64)), pa.array(np.repeat(names[hit], sizes)),
                     pa.array(np.repeat(sizes, sizes), pa.int32())], ["key", "class", "n"])

    return emit


def _bits(rows: DataFrame) -> np.ndarray:
    """A bitmap of fixed size (8 MB) with a bit per (doc_id, class); foreign documents may share a bit."""
    bit = F.col("class").bitwiseXOR(F.coalesce("doc_id", F.lit(0))).bitwiseAND((1 << _FILTER_BITS) - 1)
    words = (rows.select(bit.alias("bit")).groupBy(F.shiftright("bit", 5).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 31 as int))")).alias("bits")).toPandas())
    out = np.zeros(1 << (_FILTER_BITS - 5), dtype="<u4")
    out[words["word"].to_numpy(dtype=np.int64)] = words["bits"].to_numpy(dtype=np.int64)
    return out.view(np.uint8)


def _cost_boundary(sets: DataFrame) -> int:
    """Largest size up to which sets are cheaper to index by pairs than by lists, from the counted costs of each size.

    A pair costs one row. An entry of a list costs its part in sorting the list, which grows with the list's length.
    """
    pairs = F.col("first") * (F.col("first") + 1) / 2  # of one more than ``first`` shingles
    lists = F.aggregate(F.slice("keys", 1, F.col("first")), F.lit(0.0), lambda total, x: total + F.log2(x["df"] + 1.0))
    costs = sets.groupBy("n").agg(F.sum(pairs).alias("pairs"), F.sum(lists).alias("lists"))
    upto = Window.orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    best = costs.select("n", F.sum(F.col("pairs") - F.col("lists")).over(upto).alias("cost")).orderBy("cost", "n").first()
    return best.n if best and best.cost < 0 else 0


def _index(sets: DataFrame, boundary: int) -> DataFrame:
    """key, class, n, shared: pairs of first shingles of small sets, and single first shingles of the others.

    Sets below the boundary that are large enough to match one above it are in the lists as well.
    """
    named = ["class", "n", "shared"]
    keys = F.transform(F.slice("keys", 1, F.col("first") + 1), lambda x: x["key"])
    pairs = sets.where(F.col("n") <= boundary).withColumn("some", keys).withColumn("key", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(1), F.size("some")), lambda i: F.transform(
            F.slice("some", i + 1, F.size("some")), lambda x: F.xxhash64(F.element_at("some", i), x))))))
    lists = sets.where(F.col("n") >= int(_needed(boundary + 1))).withColumn(
        "key", F.explode(F.transform(F.slice("keys", 1, F.col("first")), lambda x: x["key"])))
    return pairs.select("key", *named).unionByName(lists.select("key", *named))


_BITMAP = [f"bits_{k}" for k in range(16)]


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """class and 1,024 bits of its shared shingles: each bit that differs is a shingle that only one of two sets has."""
    for batch in batches:
        keys = batch.column("keys")
        row = np.repeat(np.arange(batch.num_rows), np.diff(keys.offsets.to_numpy()))
        place = keys.flatten().to_numpy().view(np.uint64) & np.uint64(1023)
        bits = np.zeros((batch.num_rows, 16), dtype=np.uint64)
        np.bitwise_or.at(bits, (row, (place >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (place & np.uint64(63)))
        yield pa.RecordBatch.from_arrays([batch.column("class"), *(pa.array(x.copy()) for x in bits.view(np.int64).T)], ["class", *_BITMAP])


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of classes whose sets are similar enough, by their exact intersection."""
    held = sets.select("class", "n", F.transform("keys", lambda x: x["key"]).alias("keys"))
    left, right = (held.select(F.col("class").alias(x), F.col("n").alias(f"n_{x}"), F.col("keys").alias(f"keys_{x}")) for x in "ab")
    both = F.size(F.array_intersect("keys_a", "keys_b"))
    return pairs.join(left, "a").join(right, "b").where(100 * both >= PERCENT * (F.col("n_a") + F.col("n_b") - both)).select("a", "b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id of every document: the smallest doc_id that links lead to.

    Documents without words have no shingles and stay alone. Rows with equal doc_id are compared each by its own text.
    A null doc_id never names a component; where no other is there, component_id is null.
    """
    spark, root = docs.sparkSession, new_run_dir(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{root}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{root}/{name}")

    described = kept(texts.mapInArrow(_describe, "doc_id long, n long, class long, slice int, counts binary"), "described")
    rows = described.where("slice IS NULL").select("doc_id", "n", "class")
    counts = described.where("slice IS NOT NULL").groupBy("slice").applyInArrow(_add, "slice int, counts binary").collect()
    counts = np.concatenate([np.zeros(0, dtype=np.int64), *(np.frombuffer(x.counts, dtype=np.int64) for x in sorted(counts))])
    rarity = np.clip(2 * np.log2(np.maximum(counts, 1) / max(counts.mean(), 1) if len(counts) else counts + 1.0), 0, 63).astype(np.uint64)

    classes = kept(rows.where("n > 0").groupBy("class").agg(F.min("doc_id").alias("doc_id"), F.max("n").alias("n")), "classes")
    in_list = Window.partitionBy("key").orderBy("class")
    near = [f("class").over(in_list) for f in (F.lag, F.lead)]
    shared = (texts.mapInArrow(_first_shingles(rarity), "key long, class long, least int")
              .select("class", "least", near[0].alias("before"), near[1].alias("after"))
              .where("before <> class OR after <> class").groupBy("class").agg(F.count("*").alias("n_shared"), F.max("least").alias("least"))
              .where("n_shared >= least").select("class"))
    chosen = spark.sparkContext.broadcast(_bits(kept(classes.join(shared, "class"), "candidates")))

    members = texts.mapInArrow(_whole_sets(chosen), "key long, class long, n int").withColumn(
        "df", F.count("*").over(Window.partitionBy("key"))).where("df > 1")
    sets = members.groupBy("class", "n").agg(F.sort_array(F.collect_set(F.struct("df", "key"))).alias("keys"))
    sets = kept(sets.withColumn("shared", F.size("keys")).withColumn(
        "first", (F.col("shared") - F.ceil(F.col("n") * PERCENT / 100) + 1).cast("int")).where("first > 0"), "sets")
    index = kept(_index(sets, _cost_boundary(sets)), "index")

    fewest_own = Window.partitionBy("key").orderBy(F.col("n") - F.col("shared"), "class")
    hubs = index.select(F.col("class").alias("a"), F.first("class").over(fewest_own).alias("b")).where("a <> b")
    best = hubs.groupBy("a", "b").count().groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))
    links = kept(_linked(best, sets), "hub-links")
    joined = connected_components(links)

    placed = index.join(joined.withColumnRenamed("node", "class"), "class", "left").withColumn(
        "component", F.coalesce("component", "class"))
    every = Window.partitionBy("key")
    apart = placed.withColumn("one", F.min("component").over(every) == F.max("component").over(every)).where("NOT one").drop("one")
    bitmaps = (sets.join(apart.select("class").distinct(), "class", "left_semi")
               .select("class", F.transform("keys", lambda x: x["key"]).alias("keys"))
               .mapInArrow(_bitmaps, "class long, " + ", ".join(f"{x} long" for x in _BITMAP)))
    apart = kept(apart.join(bitmaps, "class"), "apart")
    a, b = (apart.select("key", *(F.col(c).alias(f"{c}_{x}") for c in ("class", "component", "n", "shared", *_BITMAP))) for x in "ab")
    both, own = F.col("n_a") + F.col("n_b"), F.col("n_a") - F.col("shared_a") + F.col("n_b") - F.col("shared_b")
    differing = sum((F.bit_count(F.col(f"{x}_a").bitwiseXOR(F.col(f"{x}_b"))) for x in _BITMAP), own)
    possible = (100 + PERCENT) * differing <= (100 - PERCENT) * both
    rest = (a.join(b, (a["key"] == b["key"]) & (F.col("component_a") < F.col("component_b")) & possible)
            .select(F.col("class_a").alias("a"), F.col("class_b").alias("b")).distinct())
    links = links.unionByName(kept(_linked(rest, sets), "other-links"))

    groups = connected_components(links).withColumnRenamed("node", "class").join(classes, "class")
    smallest = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = classes.join(groups.select("class", "component").join(smallest, "component"), "class", "left").select(
        "class", F.coalesce("component_id", "doc_id").alias("component_id"))
    return (rows.join(named, "class", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates, with all columns.

    A doc_id that repeats stays once; documents without a doc_id all stay.
    """
    root = new_run_dir(docs.sparkSession, "one-per-group")
    near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct().write.parquet(f"{root}/ids")
    ids = docs.sparkSession.read.parquet(f"{root}/ids")
    return docs.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns).union(docs.where("doc_id IS NULL"))


def near_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of near duplicates of every document."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
