"""Language-model scores from a trigram trie that is built and asked in shards, and never in one place.

Map tasks cut whole texts into slices and send the distinct word triples of each slice, sorted and
packed, to the shards of their middle words. A shard makes one compact trie of the triples of the
training texts (see ``ngram_trie``), looks up all triples it was sent, and returns the probabilities
to their slices, where the scores of the texts are added up. No machine holds the model or needs
files of another one; a lost task is run again from the texts.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.llm.ngram_trie import ALL, Shard, build_shard, probability
from tabsight.llm.text_codes import text_slices, word_codes

#: Characters of text per shard of the trie.
SHARD_CHARS = 12_000_000
#: Bytes of text in a slice.
SLICE_BYTES = 8 << 20
FOLDS = 5

#: Hashes of the marks before the first word and after the last.
_START, _END = np.uint64(0x51A7E5EED0000001), np.uint64(0xE4D0FE4D0FE4D002)

_MESSAGE = "shard int, slice long, words binary, triples binary, texts binary"
_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def fold_of(doc_id: str) -> F.Column:
    """Remainder of the crc32 of doc_id as text; a null id counts as an empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % FOLDS


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays of numbers as compressed bytes: first the lowest byte of every number, then the next ones."""
    planes = b"".join(x.view(np.uint8).reshape(len(x), x.itemsize).T.tobytes() for x in map(np.ascontiguousarray, arrays))
    return struct.pack(f"<{len(arrays)}Q", *map(len, arrays)) + pa.Codec("zstd", 1).compress(planes, asbytes=True)


def unpack(data: bytes, *kinds: str) -> list[np.ndarray]:
    """The arrays that ``pack`` was given; ``kinds`` are their types."""
    lengths, widths = struct.unpack_from(f"<{len(kinds)}Q", data), [np.dtype(x).itemsize for x in kinds]
    size = sum(n * width for n, width in zip(lengths, widths, strict=True))
    planes = np.frombuffer(pa.Codec("zstd").decompress(data[8 * len(kinds):], size), dtype=np.uint8)
    out, at = [], 0
    for n, width, kind in zip(lengths, widths, kinds, strict=True):
        out.append(np.ascontiguousarray(planes[at:at + n * width].reshape(width, n).T).reshape(-1).view(kind))
        at += n * width
    return out


def _triples(c: np.ndarray, sizes: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct triples (a, b, c) of texts, sorted by b, a and c: (b, a, c, place of each token's triple, order of tokens).

    ``c`` are the tokens of all texts, ``sizes`` their numbers per text, ``start`` stands before each text.
    """
    first = np.cumsum(sizes) - sizes
    b = np.concatenate([[start], c])[:-1]
    b[first] = start
    a = np.concatenate([[start], b])[:-1]
    a[first] = start
    key = b << 32 | a
    order = np.lexsort((c, key))
    key, c = key[order], c[order]
    new = np.concatenate([[True], (key[1:] != key[:-1]) | (c[1:] != c[:-1])])
    return key[new] >> 32, key[new] & 0xFFFFFFFF, c[new], np.cumsum(new) - 1, order


def _slice_messages(part: pa.RecordBatch, number: int, bits: int) -> Iterator[tuple]:
    """What a slice sends: its triples to the shards of their middle words, and its texts as numbers to any shard."""
    hashes, words, sizes = word_codes(part.column("text"))
    used = np.bincount(words, minlength=len(hashes)) > 0  # white space at an end leaves an unused code
    words = (np.cumsum(used) - 1)[words]
    hashes = np.concatenate([hashes[used], [_START, _END]])
    by_hash = np.argsort(hashes)  # triples sorted by such numbers are sorted by shard
    rank = np.empty(len(hashes), dtype=np.int64)
    rank[by_hash] = np.arange(len(hashes))
    hashes, (start, end) = hashes[by_hash], rank[-2:]
    tokens = np.insert(rank[words], np.cumsum(sizes), end)
    sizes = sizes + 1
    b, a, c, place, order = _triples(tokens, sizes, start)
    trained = np.repeat(part.column("train").to_numpy(zero_copy_only=False).astype(bool), sizes)[order]
    times = np.bincount(place[trained], minlength=len(b)).astype("<u4")
    high = (hashes >> np.uint64(32)).astype("<u4")
    shards = (hashes[b] >> np.uint64(64 - bits)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(shards, prepend=-1, append=-1))
    for i, j in zip(cuts[:-1], cuts[1:], strict=True):
        middle, runs = np.unique(b[i:j], return_counts=True)
        steps = np.diff(high[a[i:j]], prepend=np.uint32(0))  # small numbers: a rises below each b
        seen = np.add.reduceat(times[i:j], np.cumsum(runs) - runs, dtype=np.uint64)
        yield (int(shards[i]), number, pack(np.diff(hashes[middle], prepend=np.uint64(0)), runs.astype("<u4"), seen),
               pack(steps, high[c[i:j]], times[i:j]), None)
    ids = part.column("doc_id").cast(pa.int64())
    texts = pack(np.array([start, end]), tokens.astype("<u4"), sizes.astype("<u4"), ids.fill_null(0).to_numpy().astype("<i8"),
                 ids.is_valid().to_numpy(zero_copy_only=False), part.column("train").to_numpy(zero_copy_only=False).astype(bool))
    yield number % (1 << bits), number, None, None, texts


def _send(bits: int):
    kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 3]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in text_slices(batch, SLICE_BYTES):
                rows = zip(*_slice_messages(part, number, bits), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(rows, kinds, strict=True)],
                                                 ["shard", "slice", "words", "triples", "texts"])
                number += 1

    return send


def _words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of middle words, their triples, and how often training texts hold them."""
    steps, runs, seen = unpack(data, "<u8", "<u4", "<u8")
    return np.cumsum(steps, dtype=np.uint64), runs, seen


def _count_words(rows: pa.Table) -> pa.Table:
    """Tokens and distinct tokens of the training texts in one shard; the starts of texts stand for their ends."""
    found = [_words(x.as_py()) for x in rows.column("words").drop_null()]
    words = [middle[seen > 0] for middle, _, seen in found]
    return pa.table({"tokens": [sum(int(seen.sum()) for _, _, seen in found)],
                     "distinct": [len(np.unique(np.concatenate(words))) if words else 0]})


def _look_up(rows: pa.Table) -> pa.Table:
    """Build the trie of one shard and answer each slice, in the order of what it sent; texts pass through."""
    asked = rows.filter(rows.column("words").is_valid())
    middles = [_words(x.as_py()) for x in asked.column("words")]
    triples = []
    for x in asked.column("triples"):
        steps, c, times = unpack(x.as_py(), "<u4", "<u4", "<u4")
        triples.append((np.cumsum(steps, dtype=np.uint32), c, times))
    answers = []
    if triples:
        b = np.concatenate([np.repeat(middle, runs) for middle, runs, _ in middles])
        a, c, times = (np.concatenate(x) for x in zip(*triples, strict=True))
        seen = times > 0
        trie = Shard(np.frombuffer(build_shard(0, b[seen], a[seen], c[seen], times[seen]), dtype=np.uint8), 0)
        del b, a, c, times, seen
        for (middle, runs, _), (a, c, _) in zip(middles, triples, strict=True):
            place = trie.words.find(middle)
            known = place >= 0
            count, rest = np.zeros(len(place), "<u8"), np.full(len(place), ALL, np.uint8)
            count[known], rest[known] = trie.total[place[known]], trie.codes_by_level[0][place[known]]
            answers.append(pack(count, rest, runs, *trie.codes(np.repeat(place, runs), a.astype(np.uint64), c.astype(np.uint64))))
    texts = rows.filter(rows.column("texts").is_valid())
    return pa.table({"shard": pa.concat_arrays([*asked.column("shard").chunks, *texts.column("shard").chunks]),
                     "slice": pa.concat_arrays([*asked.column("slice").chunks, *texts.column("slice").chunks]),
                     "answer": pa.array(answers + [None] * len(texts), pa.binary()),
                     "texts": pa.array([None] * len(asked) + texts.column("texts").to_pylist(), pa.binary())})


def _add_up(rows: pa.Table) -> pa.Table:
    """Scores of the texts of one slice from the answers of all shards."""
    (start, end), tokens, sizes, ids, valid, train = unpack(
        rows.column("texts").drop_null()[0].as_py(), "<i8", "<u4", "<u4", "<i8", "?", "?")
    answers = rows.filter(rows.column("answer").is_valid()).sort_by("shard").column("answer")
    count, rest2, runs, p2, rest3, p3 = (np.concatenate(x) for x in zip(
        *(unpack(x.as_py(), "<u8", "u1", "<u4", "u1", "u1", "u1") for x in answers), strict=True))
    count = np.insert(count, end, count[start - (start > end)])  # all tokens but the end stand before another
    n, distinct = (rows.column("totals")[0].as_py()[x] for x in ("tokens", "distinct"))
    single = (count + 0.5) / (n + 0.5 * (distinct + 1))
    tokens = tokens.astype(np.int64)
    _, _, c, place, order = _triples(tokens, sizes, start)
    log = np.empty(len(tokens))
    log[order] = np.log10(probability(single[c], np.repeat(rest2, runs), p2, rest3, p3))[place]
    first = np.cumsum(sizes, dtype=np.int64) - sizes
    known, base, full = (np.add.reduceat(x, first) for x in ((count[tokens] > 0).astype(np.int64), np.log10(single)[tokens], log))
    return pa.table({"doc_id": pa.array(ids, mask=~valid), "held_out": ~train, "n_tokens": sizes.astype(np.int64), "n_known": known,
                     "train_tokens": np.full(len(sizes), n, dtype=np.int64), "base_score": base, "score": full})


def score_documents(docs: DataFrame) -> DataFrame:
    """Log10 probability of every text of ``docs`` under a trigram model of those whose column ``train`` is true.

    A null or empty text is the end token alone; a null in ``train`` counts as false. Repeated rows are scored
    each, and count each. Without training texts all tokens are equally unlikely.
    """
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = max(3, (chars // SHARD_CHARS).bit_length())
    sent = docs.select("doc_id", "text", F.coalesce("train", F.lit(False)).alias("train")).mapInArrow(_send(bits), _MESSAGE)
    # Both uses of what was sent read one shuffle.
    totals = sent.groupBy("shard").applyInArrow(_count_words, "tokens long, distinct long").agg(
        F.struct(F.sum("tokens").alias("tokens"), F.sum("distinct").alias("distinct")).alias("totals"))
    answers = sent.groupBy("shard").applyInArrow(_look_up, "shard int, slice long, answer binary, texts binary")
    return answers.withColumn("totals", totals.scalar()).groupBy("slice").applyInArrow(_add_up, _SCORES)


def score_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of every document under a trigram model of four fifths of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_documents(docs.withColumn("train", fold_of("doc_id") != 1))
