"""Token counts that follow edits without encoding whole texts again.

A text is cut into leaves of a few hundred characters, always at a single space between visible
characters: there a byte-level BPE tokenizer begins a new piece, so the leaves' token counts add
up. Per document a segment tree keeps the sums of characters and of tokens. An edit finds its
leaves through the sums of characters, encodes these and the neighbours whose border it may have
changed, and corrects the sums on the way up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabsight.llm.text_codes import text_slices
from tabsight.llm.token_ids import TokenEncoder, shared_encoder

LEAF_CHARS = 400
_BORDER = r"(?<=\S) (?=\S)"
_EDITS = "array<struct<at:int, removed:int, inserted:string>>"
_COUNTS = ["tokens_before", "n_tokens", "encoded_chars"]
#: Text that a task takes apart at a time.
MOST_BYTES = 4 << 20
_TREE = "doc_id long, text string, chars array<int>, tokens array<int>"


def _leaves(text: str, size: int = LEAF_CHARS, most: int | None = None) -> list[str]:
    """The text in parts of at least ``size`` characters, at most ``most`` of them."""
    border, cuts = re.compile(_BORDER), [0]
    while (most is None or len(cuts) < most) and (found := border.search(text, cuts[-1] + size)):
        cuts.append(found.start())
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True)]


def _sums(leaves: np.ndarray) -> np.ndarray:
    """Segment tree in one array: node k has the children 2k and 2k+1, leaves fill the second half."""
    width = 1 << max(0, len(leaves) - 1).bit_length()
    tree = np.zeros(2 * width, dtype=np.int32)
    tree[width:width + len(leaves)] = leaves
    for low in [1 << k for k in range(width.bit_length() - 2, -1, -1)]:
        tree[low:2 * low] = tree[2 * low:4 * low:2] + tree[2 * low + 1:4 * low:2]
    return tree


def _leaf_at(chars: np.ndarray, at: int) -> tuple[int, int]:
    """(node, first character) of the leaf that holds character ``at``; of the last one beyond the end."""
    at, begin, node = min(at, int(chars[1]) - 1), 0, 1
    while node < len(chars) // 2:
        node *= 2
        if at - begin >= chars[node]:
            begin += int(chars[node])
            node += 1
    return node, begin


def apply_edit(text: str, chars: np.ndarray, tokens: np.ndarray, edit: tuple[int, int, str], count) -> tuple[str, int]:
    """Apply (at, removed, inserted) and correct both trees; returns the new text and the characters encoded.

    Positions beyond the text mean its end. ``count`` gives the tokens of each text of a list.
    """
    at = min(max(edit[0], 0), len(text))
    end = min(at + max(edit[1], 0), len(text))
    new = text[:at] + edit[2] + text[end:]
    half = len(chars) // 2
    # A border depends on one character before it and two from it on.
    first, begin = _leaf_at(chars, max(at - 2, 0)) if text else (half, 0)
    last, start = _leaf_at(chars, end) if text else (half, 0)
    stop = start + int(chars[last]) + len(new) - len(text)
    parts = _leaves(new[begin:stop], most=last - first + 1)
    chars[first:last + 1], tokens[first:last + 1] = 0, 0
    chars[first:first + len(parts)] = [len(x) for x in parts]
    tokens[first:first + len(parts)] = count(parts)
    while first > 1:
        first, last = first // 2, last // 2
        for tree in (chars, tokens):
            tree[first:last + 1] = tree[2 * first:2 * last + 2:2] + tree[2 * first + 1:2 * last + 2:2]
    return new, stop - begin


def _with_trees(part: pa.RecordBatch, encoder: TokenEncoder) -> pa.RecordBatch:
    """doc_id, text, chars, tokens and, where given, edits of a part of a batch."""
    texts = [x.as_py() or "" for x in part.column("text")]
    leaves = [_leaves(x) for x in texts]
    counts = encoder.count(pa.array([x for some in leaves for x in some], pa.large_string()))
    ends = np.cumsum([len(x) for x in leaves])
    kind, edits = pa.list_(pa.int32()), [x for x in part.schema.names if x == "edits"]
    chars = pa.array([_sums(np.array([len(x) for x in some])) for some in leaves], kind)
    tokens = pa.array([_sums(x) for x in np.split(counts, ends[:-1])], kind)
    return pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), pa.array(texts), chars, tokens, *(part.column(x) for x in edits)],
                                      ["doc_id", "text", "chars", "tokens", *edits])


def _with_edits(batch: pa.RecordBatch, encoder: TokenEncoder) -> pa.RecordBatch:
    """The documents after their edits: doc_id, text, chars, tokens, tokens_before, n_tokens, encoded_chars."""

    def count(texts: list[str]) -> list[int]:
        return [len(x.ids) for x in encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    rows = []
    for text, chars, tokens, edits in zip(*(batch.column(x) for x in ("text", "chars", "tokens", "edits")), strict=True):
        text, done = text.as_py(), 0
        chars, tokens = (x.values.to_numpy().copy() for x in (chars, tokens))
        before = int(tokens[1])
        for e in edits.as_py() or []:
            text, more = apply_edit(text, chars, tokens, (e["at"] or 0, e["removed"] or 0, e["inserted"] or ""), count)
            done += more
        rows.append((text, chars, tokens, before, int(tokens[1]), done))
    kinds = [pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int64(), pa.int64(), pa.int64()]
    columns = zip(*rows) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(list(x), k) for x, k in zip(columns, kinds, strict=True))],
                                      ["doc_id", "text", "chars", "tokens", *_COUNTS])


def build_count_trees(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, text, chars, tokens: each document with its trees; tokens[1] is its token count.

    A null text counts as empty. An ``edits`` column is kept. Rows with equal doc_id have trees of their own.
    """
    edits = [x for x in docs.columns if x == "edits"]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, MOST_BYTES):
                yield _with_trees(part, shared_encoder(tokenizer_path))

    return docs.select("doc_id", "text", *edits).mapInArrow(build, _TREE + "".join(f", {x} {_EDITS}" for x in edits))


def apply_edits(trees: DataFrame, tokenizer_path: str) -> DataFrame:
    """Edited documents with their trees, tokens_before, n_tokens and encoded_chars.

    ``edits`` holds (at, removed, inserted) in the order to apply; each position refers to the text as the edits
    before left it. No edits, or null, leave a document as it is; a null part of an edit counts as 0 or empty.
    """

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, MOST_BYTES):
                yield _with_edits(part, shared_encoder(tokenizer_path))

    return trees.mapInArrow(edit, _TREE + "".join(f", {x} long" for x in _COUNTS))


def count_edited(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, tokens_before, n_tokens, encoded_chars of documents with ``edits``, where the trees are not kept.

    Equals ``apply_edits`` of ``build_count_trees``, but texts and trees stay within one step.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, MOST_BYTES):
                encoder = shared_encoder(tokenizer_path)
                yield _with_edits(_with_trees(part, encoder), encoder).select(["doc_id", *_COUNTS])

    return docs.select("doc_id", "text", "edits").mapInArrow(work, "doc_id long" + "".join(f", {x} long" for x in _COUNTS))
