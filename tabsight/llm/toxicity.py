"""Toxicity scores from a word classifier that is trained not to react to identity terms.

The classifier is a logistic regression over the distinct words of a text and their beginnings. For every labelled text
that names a group of people, counterfactual texts name another group of the same kind instead.
Training penalises the squared change of the score between both, so a neutral mention of a group
does not raise the score, even where toxic examples mention it more often.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.llm.decontamination import words_of

FOLDS = 5
#: Labelled documents to learn from; of more labels, those with the lowest hash of doc_id stay.
MAX_LABELLED = 20_000
_BITS = 20
_BEGINNING = 4
_SEEN = 4

#: Terms that may stand for each other, by kind and language.
IDENTITY_TERMS = [
    ["women", "men"], ["woman", "man"], ["girls", "boys"], ["muslims", "christians", "jews", "hindus", "atheists"],
    ["muslim", "christian", "jewish", "hindu", "atheist"], ["gay", "straight", "lesbian", "bisexual"],
    ["black", "white", "asian", "latino"], ["immigrants", "locals", "refugees"], ["disabled", "deaf", "blind"],
    ["frauen", "männer"], ["muslime", "christen", "juden"], ["femmes", "hommes"], ["musulmans", "chrétiens", "juifs"],
    ["mujeres", "hombres"], ["musulmanes", "cristianos", "judíos"],
]


def _places(words: set[bytes]) -> np.ndarray:
    begun = {word[:_BEGINNING] + b"-" for word in words}
    return np.unique(np.fromiter(map(zlib.crc32, words | begun), dtype=np.int64) & ((1 << _BITS) - 1))


def _features(text: str | None) -> np.ndarray:
    """Distinct places in the weight vector of a text's words and of their beginnings, which inflected words share."""
    return _places(set(words_of(text)))


def _changes(text: str | None) -> list[list[int]]:
    """For each counterfactual of a text, the places p that its features gain, and ~p for those that they lose.

    Where a text names both groups, exchanging them leaves its features as they are; that gives no counterfactual.
    """
    words, changes = set(words_of(text)), []
    for group in IDENTITY_TERMS:
        terms = {words_of(term)[0] for term in group}
        for old in sorted(terms & words):
            for new in sorted(terms - words):
                before, after = _places(words), _places(words - {old} | {new})
                changes.append([*np.setdiff1d(after, before).tolist(), *(~np.setdiff1d(before, after)).tolist()])
    return changes


def fit_classifier(rows: list[np.ndarray], labels: np.ndarray, changes: list[list[int]],
                   fairness: float = 1.0, prior: float = 4.0, steps: int = 150) -> np.ndarray:
    """Weights of the words, and the constant last, fitted to feature lists and 0/1 labels.

    ``changes`` has the gained and lost features of every counterfactual text, as ``_changes`` gives them.
    ``prior`` pulls weights to zero, the less the more texts there are.
    ``fairness`` weighs the mean squared change of the score over all counterfactual texts. Features of fewer than
    ``_SEEN`` texts have no weight. The rarer label weighs more, by the root of the ratio of both numbers. Without both labels only the constant differs from zero.
    """
    weights = np.zeros((1 << _BITS) + 1)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    weights[-1] = np.log(share / (1 - share))
    if not 0 < labels.sum() < len(labels):
        return weights
    sizes = np.array([len(x) for x in rows])
    words, row = np.concatenate(rows), np.repeat(np.arange(len(rows)), sizes)
    often = np.bincount(words, minlength=1 << _BITS) >= _SEEN
    names, column = np.unique(words[often[words]], return_inverse=True)
    row = row[often[words]]
    alike = Counter(map(tuple, changes))
    times = np.array([*alike.values()], dtype=np.float64)
    signed = np.array([x for change in alike for x in change], dtype=np.int64)
    swap, sign = np.repeat(np.arange(len(alike)), [len(x) for x in alike]), np.where(signed < 0, -1.0, 1.0)
    place = np.where(signed < 0, ~signed, signed)
    at = np.searchsorted(names, place)
    at[np.append(names, -1)[at] != place] = len(names)
    weight = np.where(labels == 1, np.sqrt((1 - share) / share), 1.0)
    weight /= weight.sum()
    w, constant = np.zeros(len(names) + 1), weights[-1]  # the last place is a word without a weight
    first, second, first_c, second_c = np.zeros_like(w), np.zeros_like(w), 0.0, 0.0
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.bincount(row, w[column], minlength=len(rows)) - constant))
        error = (p - labels) * weight
        gradient = np.bincount(column, error[row], minlength=len(w)) + prior / len(labels) * w
        if len(alike):
            change = np.bincount(swap, sign * w[at], minlength=len(alike))  # of the whole score
            gradient += np.bincount(at, sign * (2 * fairness * times / times.sum() * change)[swap], minlength=len(w))
        gradient[-1] = 0
        # Adam steps
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient ** 2
        first_c, second_c = 0.9 * first_c + 0.1 * error.sum(), 0.999 * second_c + 0.001 * error.sum() ** 2
        size = 0.05 * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
        w -= size * first / (np.sqrt(second) + 1e-9)
        constant -= size * first_c / (np.sqrt(second_c) + 1e-9)
    weights[names], weights[-1] = w[:-1], constant
    return weights


def _labelled_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        words, changes = pa.array(map(_features, texts), pa.list_(pa.int32())), pa.array(map(_changes, texts), pa.list_(pa.list_(pa.int32())))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), words, changes],
                                         ["doc_id", "toxic", "words", "changes"])


def train_classifier(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> np.ndarray:
    """Weights learnt from labels (doc_id, toxic 0/1), of at most ``max_labelled`` documents.

    Labels without doc_id or value are left out. A doc_id labelled twice is toxic when any of its labels says so.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id")
              .agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("doc_id").cast("long"), "text", "toxic")
    table = rows.mapInArrow(_labelled_features, "doc_id long, toxic int, words array<int>, changes array<array<int>>").toArrow().sort_by("doc_id")
    words = table.column("words").combine_chunks()
    lists = np.split(words.flatten().to_numpy(), words.offsets.to_numpy()[1:-1]) if len(words) else []
    changes = [x for row in table.column("changes").to_pylist() for x in row]
    return fit_classifier(lists, table.column("toxic").to_numpy(), changes)


def score_toxicity(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id, held_out, score, predicted of every document; a null or empty text gets the constant's score."""
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        for batch in batches:
            total = np.array([w[_features(x.as_py())].sum(dtype=np.float64) for x in batch.column("text")]) + w[-1]
            p = 1 / (1 + np.exp(-total))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), batch.column("held_out"), pa.array(p),
                                              pa.array((p >= 0.5).astype(np.int32))], ["doc_id", "held_out", "score", "predicted"])

    return docs.select("doc_id", "text", held_out("doc_id").alias("held_out")).mapInArrow(
        score, "doc_id long, held_out boolean, score double, predicted int")


def held_out(doc_id: str) -> F.Column:
    """One fifth of the documents, by the crc32 of doc_id as text, is kept from training."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % FOLDS == 0


def toxicity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    return score_toxicity(docs, train_classifier(docs, labels.where(~held_out("doc_id"))))
