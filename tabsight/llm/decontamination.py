"""Benchmark decontamination: exact occurrences of benchmark passages in documents.

An item's passages are its windows of 10 consecutive words. A document can only contain a passage
when it contains the passage's rarest word, so that one word is the passage's necessary prefix:
passages are indexed by it, and a document's words are looked up in this index. Where the word
stands in the passage tells where the passage would begin; it must lie inside the document, and
then its words are compared one by one. Rarity comes from the counts of the benchmark's words
over all documents.

The benchmark is broadcast in blocks of bounded size; each block takes one pass over the documents.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 10
#: Characters of benchmark text whose passages are looked for together.
BLOCK_BYTES = 2 << 20

#: A-Z become a-z; digits, letters and all bytes of non-ASCII characters stay; the rest separates words.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


def _windows(words: list[bytes]) -> list[tuple[bytes, ...]]:
    """All windows of ``WINDOW`` words; fewer words, but not none, are one window."""
    return [tuple(words[i:i + WINDOW]) for i in range(max(1, len(words) - WINDOW + 1))] if words else []


def _word_counts(docs: DataFrame, vocabulary: set[bytes]) -> Counter:
    """In how many documents each word of ``vocabulary`` occurs."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                found.update(shared.value.intersection(words_of(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())],
                                         ["word", "n"])

    rows = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return Counter({bytes(r.word): r.n for r in rows.toLocalIterator()})


def _index(items: list[tuple[object, str]], counts: Counter) -> dict[bytes, list]:
    """Rarest word -> [(its place in the passage, passage, items that have the passage)]."""
    owners = defaultdict(set)
    for item_id, text in items:
        for window in _windows(words_of(text)):
            owners[window] |= set() if item_id is None else {str(item_id)}
    index = defaultdict(list)
    for window, ids in owners.items():
        place = min(range(len(window)), key=lambda k: (counts[window[k]], window[k]))
        index[window[place]].append((place, window, tuple(sorted(ids))))
    return dict(index)


def _matches(words: list[bytes], index: dict[bytes, list]) -> tuple[list[tuple[int, int]], set[str]]:
    """(spans of words inside occurring passages, items that own them)."""
    spans, owners = [], set()
    if index.keys().isdisjoint(words):
        return spans, owners
    for at, word in enumerate(words):
        for place, window, ids in index.get(word, ()):
            start = at - place
            if start >= 0 and start + len(window) <= len(words) and tuple(words[start:start + len(window)]) == window:
                spans.append((start, start + len(window)))
                owners.update(ids)
    return spans, owners


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[object, str]]]:
    """The items in blocks of bounded size, so that a large benchmark never lies in memory whole."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where("text IS NOT NULL").toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text)
        if size >= block_bytes:
            yield block
            block, size = [], 0
    yield block


def find_contamination(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """doc_id, n_words, n_hit, n_items, items_sha256, contaminated for every document.

    A word is hit when it lies in an occurring passage; overlapping passages count it once. Null and empty texts
    have no words. Passages of items without an id are hit too, but such items are neither counted nor listed; rows with equal doc_id are looked at each by
    itself. An empty benchmark hits nothing.
    """
    context = docs.sparkSession.sparkContext
    rows = docs.select("doc_id", "text", F.expr("cast(array() as array<int>)").alias("spans"),
                       F.expr("cast(array() as array<string>)").alias("items"))
    for items in _blocks(benchmark, block_bytes):
        counts = _word_counts(docs, {word for _, text in items for word in words_of(text)})
        rows = rows.mapInArrow(_look(context.broadcast(_index(items, counts))),
                               "doc_id long, text string, spans array<int>, items array<string>")
    return rows.mapInArrow(_digest, "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, "
                                    "contaminated boolean")


def _look(index):
    """Add the spans and items that one block of the benchmark finds in each text."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, items = batch.column("spans").to_pylist(), batch.column("items").to_pylist()
            for k, text in enumerate(batch.column("text")):
                found, owners = _matches(words_of(text.as_py()), index.value)
                if found:
                    spans[k] = spans[k] + [x for span in found for x in span]
                    items[k] = sorted({*items[k], *owners})
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), batch.column("text"), pa.array(spans, pa.list_(pa.int32())),
                 pa.array(items, pa.list_(pa.string()))], ["doc_id", "text", "spans", "items"])

    return look


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_words = np.array([len(words_of(x.as_py())) for x in batch.column("text")], dtype=np.int64)
        n_hit = np.zeros(len(n_words), dtype=np.int64)
        spans, items = batch.column("spans").to_pylist(), batch.column("items").to_pylist()
        for k, flat in enumerate(spans):
            if flat:
                depth = np.zeros(n_words[k] + 1, dtype=np.int64)
                np.add.at(depth, flat[0::2], 1)
                np.add.at(depth, flat[1::2], -1)
                n_hit[k] = (np.cumsum(depth) > 0).sum()
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n_words), pa.array(n_hit), pa.array([len(x) for x in items], pa.int64()),
             pa.array([hashlib.sha256(",".join(x).encode()).hexdigest() for x in items]), pa.array(n_hit > 0)],
            ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents without any benchmark passage, with all their columns."""
    context = docs.sparkSession.sparkContext
    for items in _blocks(benchmark, block_bytes):
        counts = _word_counts(docs, {word for _, text in items for word in words_of(text)})
        index = context.broadcast(_index(items, counts))

        def keep(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not _matches(words_of(x.as_py()), index.value)[0]
                                             for x in batch.column("text")], pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages found in every document."""
    return find_contamination(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                              spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
