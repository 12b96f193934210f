"""Mixing sources to target weights by Sainte-Lague apportionment of equal-token blocks.

The mix is a fixed number of blocks. Sources receive them one by one, always the source with the
highest quotient target / (2k + 1) next. A source is dealt into shards of bounded size by a
seeded hash of its documents, and its blocks are spread over the shards in proportion, as integer
quotas. In a shard the documents form one seeded sequence of words, cut into blocks: the quota
takes every block some whole number of times and one run of blocks, from a seeded start, once
more. All work is DataFrame expressions; only numbers are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsight.session import new_run_dir

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 64
SHARD_WORDS = 500_000
SEED = 11


def n_words(text) -> F.Column:
    """Number of words (runs without ASCII white space) of a text column; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE,
                   most: int = MOST_REPEATS) -> DataFrame:
    """source, source_size, target from (source, source_size).

    Sources in code point order, null last, take the weights in turn. Targets stop at ``most``
    times the source's size; the rest is shared by weight among the others.
    """
    listed = Window.orderBy(F.col("source").isNull(), F.col("source"))
    full = Window.orderBy("ratio", "place")
    before, after = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(0, Window.unboundedFollowing)
    total = Window.partitionBy()
    ranked = sizes.withColumn("place", F.row_number().over(listed)).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") - 1) % len(weights) + 1).cast("double"))
    # Sources fill up in the order of size / weight: the level is what the words left give to the weights left.
    levels = (ranked.withColumn("ratio", most * F.col("source_size") / F.col("weight"))
              .withColumn("level", (share * F.sum("source_size").over(total)
                                    - most * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
                          / F.sum("weight").over(after))
              .withColumn("final", F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "place", "level")))
                          .over(total)["level"]))
    cap = most * F.col("source_size").cast("double")
    return levels.select("source", "source_size",
                         F.least(cap, F.coalesce(F.col("final") * F.col("weight"), cap)).alias("target"))


def source_blocks(targets: DataFrame, block_words: int = BLOCK_WORDS, most: int = MOST_REPEATS) -> DataFrame:
    """Add ``blocks`` to (source, source_size, target): seats of the blocks by highest quotients.

    Rounding target / block_words to the nearest integer gives the seats for the divisor block_words. The
    difference to the number of blocks of the whole mix, at most half a seat per source, is then made up by the
    next highest quotients, or taken back from the lowest.
    """
    share = F.col("target") / block_words
    rounded = targets.withColumn("seats", F.floor(share + 0.5)).withColumn(
        "room", most * F.ceil(F.col("source_size") / block_words) - F.col("seats"))
    gap = int(rounded.agg(F.round(F.sum(share)) - F.sum("seats")).first()[0] or 0)
    if not gap:
        return rounded.withColumnRenamed("seats", "blocks").drop("room")
    free = F.least(F.lit(abs(gap)), F.col("room") if gap > 0 else F.col("seats"))
    next_seat = F.col("seats") + F.col("k") - 1 if gap > 0 else F.col("seats") - F.col("k")
    quotient = F.col("target") / (2 * next_seat + 1)
    moved = (rounded.where(free > 0).select("source", "target", "seats", F.explode(F.sequence(F.lit(1), free)).alias("k"))
             .withColumn("quotient", quotient)
             .orderBy(F.desc("quotient") if gap > 0 else F.asc("quotient"), "source", "k").limit(abs(gap))
             .groupBy(F.col("source").alias("named")).agg(F.count("*").alias("moved")))
    change = F.coalesce("moved", F.lit(0)) * (1 if gap > 0 else -1)
    return (rounded.join(moved, F.col("source").eqNullSafe(F.col("named")), "left")
            .withColumn("blocks", F.col("seats") + change).drop("named", "moved", "seats", "room"))


def _order_of(doc_id: str, text: str, seed: int) -> F.Column:
    return F.xxhash64(F.lit(seed), doc_id, text)


def _shard(seed: int) -> F.Column:
    return F.pmod(F.xxhash64(F.lit(seed + 1), "place"), F.ceil(F.col("source_size") / SHARD_WORDS))


def mix_words(docs: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most: int = MOST_REPEATS,
              block_words: int = BLOCK_WORDS, seed: int = SEED) -> DataFrame:
    """How many words of each document the mix takes.

    Returns doc_id, size, source, source_size, target, taken, and shard, place and rounds for further use. The
    mix holds ``share`` times all words; a document is taken at most ``most`` times. Documents without words take
    no part and have taken 0; rows with equal ids are documents of their own; a null source is a source.
    """
    spark = docs.sparkSession
    root = new_run_dir(spark, "mix")
    (docs.select("doc_id", "source", n_words(F.col("text")).alias("size"), _order_of("doc_id", "text", seed).alias("place"))
     .write.parquet(f"{root}/sizes"))
    sizes = spark.read.parquet(f"{root}/sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_targets(totals, weights, share, most).write.parquet(f"{root}/targets")
    quotas = source_blocks(spark.read.parquet(f"{root}/targets"), block_words, most)
    dealt = (sizes.join(quotas.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")))
             .withColumn("shard", F.coalesce(_shard(seed), F.lit(0))).drop("named"))
    by_shard = Window.partitionBy("source").orderBy("shard")
    ahead = F.col("blocks") * F.sum("shard_size").over(by_shard) / F.col("source_size")
    behind = F.col("blocks") * (F.sum("shard_size").over(by_shard) - F.col("shard_size")) / F.col("source_size")
    shards = (dealt.groupBy("source", "shard", "source_size", "blocks").agg(F.sum("size").alias("shard_size"))
              .withColumn("n", F.ceil(F.col("shard_size") / block_words))
              .withColumn("quota", F.least(F.floor(ahead + 0.5) - F.floor(behind + 0.5), most * F.col("n")))
              .where("n > 0")
              .withColumn("rounds", F.floor(F.col("quota") / F.col("n")))
              .withColumn("extra", F.col("quota") % F.col("n"))
              .withColumn("first", F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), F.col("n") - F.col("extra") + 1))
              .select(F.col("source").alias("named"), F.col("shard").alias("in_shard"), "rounds",
                      (F.col("first") * block_words).alias("begin"),
                      ((F.col("first") + F.col("extra")) * block_words).alias("end")))
    ordered = Window.partitionBy("source", "shard").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = dealt.withColumn("stop", F.sum("size").over(ordered))
    inside = F.greatest(F.lit(0), F.least("stop", "end") - F.greatest(F.col("stop") - F.col("size"), F.col("begin")))
    return (placed.join(shards, F.col("source").eqNullSafe(F.col("named")) & (F.col("shard") == F.col("in_shard")), "left")
            .select("doc_id", "size", "source", "source_size", "target",
                    F.coalesce(F.col("rounds") * F.col("size") + inside, F.lit(0)).cast("long").alias("taken"),
                    "shard", "place", F.coalesce("rounds", F.lit(0)).alias("rounds")))


def mix_documents(docs: DataFrame, seed: int = SEED, **settings) -> DataFrame:
    """The mix as documents: each row as many times as the mix takes it, rounded to whole documents.

    In a shard, the documents taken once more than the others are neighbours in the seeded order. So two bounds
    per shard state the choice. These few rows are sent to the texts, which stay where they are.
    """
    spark = docs.sparkSession
    root = new_run_dir(spark, "mix-choice")
    mix_words(docs, seed=seed, **settings).where("size > 0").write.parquet(f"{root}/words")
    words = spark.read.parquet(f"{root}/words")
    more = F.when(F.round(F.col("taken") / F.col("size")) > F.col("rounds"), F.col("place"))
    sources = words.groupBy("source").agg(F.max("source_size").alias("source_size"))
    shards = words.groupBy("source", "shard", "rounds").agg(F.min(more).alias("low"), F.max(more).alias("high"))
    shards = shards.withColumnsRenamed({"source": "named", "shard": "in_shard"})
    rows = docs.select(F.struct("*").alias("doc"), _order_of("doc.doc_id", "doc.text", seed).alias("place"))
    copies = F.col("rounds") + F.coalesce(F.col("place").between(F.col("low"), F.col("high")), F.lit(False)).cast("long")
    return (rows.where(F.col("doc.text").rlike(r"[^\x20\x09-\x0D]"))
            .join(F.broadcast(sources), F.col("doc.source").eqNullSafe(F.col("source")))
            .join(F.broadcast(shards), F.col("doc.source").eqNullSafe(F.col("named")) & (_shard(seed) == F.col("in_shard")))
            .where(copies > 0).select("doc", F.explode(F.sequence(F.lit(1), copies)).alias("copy")).select("doc.*"))


def mix_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mix takes from every document."""
    return mix_words(spark.read.parquet(f"{sf_dir}/documents.parquet"))
