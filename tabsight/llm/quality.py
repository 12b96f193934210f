"""Quality rules: fixed limits on document statistics, then boosted trees over the same statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.llm.boosted_trees import BoostedTrees, fit_boosted_trees

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Inputs of the trees, and whether more of it may only raise (1) or lower (-1) the quality.
FEATURES = {"words": 0, "chars_per_word": 0, "symbols_per_word": -1, "repeated_lines": -1, "repeated_words": -1,
            "distinct_words": 0, "upper_case": -1, "marks": -1, "digits": 0}
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Labelled documents the trees learn from; more labels are left out, those with the lowest hash stay.
MAX_LABELLED = 20_000

_SYMBOLS = list(b"#*$%&|<>")
_BLANKS = list(b" \t\n\v\f\r")
_MARKS = list(b"!?#*$%&|<>=+~^@")
_MIX = np.random.default_rng(8).integers(1, 2 ** 63, WINDOW, dtype=np.int64) | 1


def _repeated_words(words: list[bytes]) -> int:
    """Words inside 8-word windows that occur twice or more."""
    if len(words) <= WINDOW:
        return 0
    hashes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words))
    n = len(words) - WINDOW + 1
    windows = np.zeros(n, dtype=np.int64)
    for k in range(WINDOW):
        windows += hashes[k:k + n] * _MIX[k]
    order = np.argsort(windows, kind="stable")
    same = np.diff(windows[order]) == 0
    if not same.any():
        return 0
    again = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    depth = np.zeros(len(words) + 1, dtype=np.int64)
    depth[order[again]] += 1
    depth[order[again] + WINDOW] -= 1
    return int((np.cumsum(depth) > 0).sum())


def _statistics(text: str | None) -> tuple[list[int], list[float]]:
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    n = len(words)
    bytes_of = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    chars = int(bytes_of[:128].sum() + bytes_of[192:].sum() - bytes_of[_BLANKS].sum())
    symbols = int(bytes_of[_SYMBOLS].sum())
    lines = [x for x in raw.split(b"\n") if x.strip()]
    again = len(lines) - len(set(lines))
    repeated = _repeated_words(words)
    some = max(n, 1)
    return ([n, chars, symbols, again, repeated],
            [np.log1p(n), chars / some, symbols / some, again / max(len(lines), 1), repeated / some,
             len(set(words)) / some, bytes_of[65:91].sum() / max(chars, 1), bytes_of[_MARKS].sum() / max(chars, 1),
             bytes_of[48:58].sum() / max(chars, 1)])


def _measure(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(counts, tree inputs), one row per text."""
    both = [_statistics(x.as_py()) for x in texts]
    return (np.array([a for a, _ in both], dtype=np.int64).reshape(-1, len(COUNTS)),
            np.array([b for _, b in both], dtype=np.float64).reshape(-1, len(FEATURES)))


def _base_failed(counts: np.ndarray) -> np.ndarray:
    return (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEATED_PERCENT * counts[:, 0])


def fit_quality_trees(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> BoostedTrees:
    """Trees fitted to labels (doc_id, quality 0/1) of documents that pass the fixed limits.

    At most ``max_labelled`` labelled documents are used, those with the lowest hash of doc_id. Null ids and
    null labels are left out; a doc_id labelled twice counts as good when any of its labels does.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, features = _measure(batch.column("text"))
            passed = ~_base_failed(counts)
            columns = [pa.array(x) for x in features[passed].T]
            yield pa.RecordBatch.from_arrays([batch.column("label").filter(pa.array(passed)), *columns],
                                             ["label", *FEATURES])

    chosen = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id")
              .agg(F.max("quality").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
    schema = "label int, " + ", ".join(f"{x} double" for x in FEATURES)
    table = rows.mapInArrow(measure, schema).toPandas().sort_values(["label", *FEATURES])
    return fit_boosted_trees(table[[*FEATURES]].to_numpy(), table["label"].to_numpy(), list(FEATURES.values()))


def quality_verdicts(docs: DataFrame, trees: BoostedTrees) -> DataFrame:
    """doc_id, the counts, base_failed, kept and the trees' score for every document.

    A null text has no words and fails; rows with equal or null doc_id are judged each by itself.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, features = _measure(batch.column("text"))
            failed, score = _base_failed(counts), trees.score(features)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), *(pa.array(x) for x in counts.T), pa.array(failed),
                 pa.array(~failed & (score >= 0.5)), pa.array(score)],
                ["doc_id", *COUNTS, "base_failed", "kept", "score"])

    schema = ("doc_id long, " + ", ".join(f"{x} long" for x in COUNTS)
              + ", base_failed boolean, kept boolean, score double")
    return docs.select("doc_id", "text").mapInArrow(judge, schema)


def keep_good_documents(docs: DataFrame, trees: BoostedTrees) -> DataFrame:
    """The documents that pass the fixed limits and the trees, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, features = _measure(batch.column("text"))
            yield batch.filter(pa.array(~_base_failed(counts) & (trees.score(features) >= 0.5)))

    return docs.mapInArrow(keep, docs.schema)


def judge_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics and quality verdict of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return quality_verdicts(docs, fit_quality_trees(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
