"""Conversations from messages that quote each other.

Lines that begin with ">" are quoted, one level per mark. The text of a quoted line, normalised and
hashed, leads to the latest earlier message that wrote it. A message answers the one that most of
its first-level quotes come from. Where none of these is known, as when the message answered is
missing, the next deeper level that leads to a message counts. Messages that answer each other are
one conversation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabsight.session import new_run_dir

_QUOTED = r"^\s*((?:>\s*)+)(.*)$"
#: Message ids that are looked through together; splits passages that very many messages share.
_SPAN = 4096


def parse_lines(messages: DataFrame) -> DataFrame:
    """message_id, place, level, line, passage: every line with its quote level and normalised hash.

    Level 0 is the message's own text. A line without letters or digits has no passage.
    """
    lines = messages.select("message_id", F.posexplode(F.split("text", r"\r?\n")).alias("place", "raw"))
    marks = F.regexp_extract("raw", _QUOTED, 1)
    plain = F.trim(F.regexp_replace(F.lower("line"), r"[^\p{L}\p{N}]+", " "))
    return (lines.withColumn("level", F.length(F.regexp_replace(marks, r"[^>]", "")))
            .withColumn("line", F.when(F.col("level") > 0, F.regexp_extract("raw", _QUOTED, 2)).otherwise(F.col("raw")))
            .select("message_id", "place", "level", "line", F.when(plain != "", F.xxhash64(plain)).alias("passage")))


def _latest_writers(lines: DataFrame) -> DataFrame:
    """message_id, level, writer for each quoted line: the latest earlier message with that line of its own.

    Messages are looked through in spans of ids, so one frequent passage is many small groups; of each span only
    the last writer is carried on to later ones.
    """
    rows = lines.where("passage IS NOT NULL").withColumn("span", F.floor(F.col("message_id") / _SPAN))
    writer = F.when(F.col("level") == 0, F.col("message_id"))
    inside = Window.partitionBy("passage", "span").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("passage").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = rows.groupBy("passage", "span").agg(F.max(writer).alias("last")).select(
        "passage", "span", F.max("last").over(earlier).alias("carried"))
    found = rows.withColumn("near", F.max(writer).over(inside)).where("level > 0").join(spans, ["passage", "span"])
    return found.select("message_id", "level", F.coalesce("near", "carried").alias("writer")).where("writer IS NOT NULL")


def _first_messages(answers: DataFrame, root: str) -> DataFrame:
    """message_id, first: the message that began the conversation of each answer.

    Every message answers one earlier message at most, so each round doubles the steps taken towards the first one and
    gives one row per answer.
    """
    now, k = answers.select("message_id", F.col("answers").alias("first")), 0
    while True:
        further = now.select(F.col("message_id").alias("first"), F.col("first").alias("next"))
        (now.join(further, "first", "left").select("message_id", F.coalesce("next", "first").alias("first"), F.expr("next IS NOT NULL").alias("moved"))
         .write.parquet(f"{root}/first-{k}"))
        now, k = answers.sparkSession.read.parquet(f"{root}/first-{k}"), k + 1
        if not now.where("moved").head(1):
            return now.select("message_id", "first")


def link_quotations(messages: DataFrame) -> DataFrame:
    """conversation_id, message_id, answers, quote_levels, text: messages without their quotes, by conversation.

    ``messages`` has message_id, which grows with time, and text. In the order of message_id every message follows the
    one it answers; the first message's id names the conversation. Null texts count as empty, messages without an id
    are left out, rows with the same id count once. A message whose quotes lead nowhere begins a conversation.
    """
    spark, root = messages.sparkSession, new_run_dir(messages.sparkSession, "quotations")
    known = messages.where("message_id IS NOT NULL").groupBy("message_id").agg(F.coalesce(F.max("text"), F.lit("")).alias("text"))
    parse_lines(known).write.parquet(f"{root}/lines")
    lines = spark.read.parquet(f"{root}/lines")
    votes = _latest_writers(lines).groupBy("message_id", "level", "writer").count()
    votes.groupBy("message_id").agg(F.max_by("writer", F.struct(-F.col("level"), "count", "writer")).alias("answers")).write.parquet(f"{root}/answers")
    answers = spark.read.parquet(f"{root}/answers")
    firsts = _first_messages(answers, root)
    own = F.transform(F.array_sort(F.collect_list(F.when(F.col("level") == 0, F.struct("place", "line")))), lambda x: x["line"])
    texts = lines.groupBy("message_id").agg(F.trim(F.array_join(own, "\n")).alias("text"), F.max("level").alias("quote_levels"))
    return (texts.join(answers, "message_id", "left").join(firsts, "message_id", "left")
            .select(F.coalesce("first", "message_id").alias("conversation_id"), "message_id", "answers", "quote_levels", "text"))
