"""Texts as numpy arrays of word codes, without a Python call per word."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


def _return_free_memory() -> None:
    """Give the memory that nothing uses any more back to the system; allocators keep much of it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def text_slices(batch: pa.RecordBatch, most_bytes: int = 32 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``most_bytes`` of its column text, whole rows each.

    Work on a part leaves many times its size in free memory, which is returned before the next part.
    """
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + most_bytes, side="right")))
        # Copied, not sliced: Arrow's ascii_lower misreads large strings that begin inside a buffer.
        yield batch if to - at == batch.num_rows else batch.take(pa.array(np.arange(at, to)))
        _return_free_memory()
        at = to


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(64-bit hashes of the distinct words, code of every word, number of words per text).

    Words are runs without ASCII white space, with A-Z in lower case; a word's code is its place among the hashes. A
    null text has no words. Equal words have equal hashes in every process.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts.cast(pa.large_string()), "")))
    words, offsets = split.flatten(), split.offsets.to_numpy()
    coded = words.dictionary_encode()
    hashes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    real = pc.not_equal(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)  # white space at an end gives ""
    kept = np.concatenate([[0], np.cumsum(real)])
    offsets = offsets - offsets[0]
    return hashes, coded.indices.to_numpy()[real], kept[offsets[1:]] - kept[offsets[:-1]]


_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                               0x85EBCA77C2B2AE63)]
SHINGLE = len(_MIX)


def _scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Per text, the sorted 64-bit hashes of its distinct 5-word shingles.

    A text of fewer words has one shingle, its whole sequence; one without words has none.
    """
    hashes, codes, sizes = word_codes(texts)
    words = np.concatenate([hashes[codes], np.zeros(SHINGLE - 1, dtype=np.uint64)])
    n = len(codes)
    windows = np.zeros(n, dtype=np.uint64)
    for k, factor in enumerate(_MIX):
        windows += words[k:n + k] * factor
    windows = _scrambled(windows)
    out = []
    for end, size in zip(np.cumsum(sizes).tolist(), sizes.tolist(), strict=True):
        if size >= SHINGLE:
            out.append(np.unique(windows[end - size:end - SHINGLE + 1]))
        else:
            short = np.sum(words[end - size:end] * np.array(_MIX[:size], dtype=np.uint64), dtype=np.uint64)
            out.append(_scrambled(np.array([short] * (size > 0), dtype=np.uint64) + np.uint64(size)))
    return out
