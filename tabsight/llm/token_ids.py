"""Token ids of whole texts, with every distinct word encoded once.

A byte-level BPE tokenizer splits a text into pieces before it merges bytes, and a single
space that has a visible character on at least one side always begins a new piece. So a text
can be cut at its spaces, the distinct parts encoded once, and the ids put together again:
the result equals encoding the whole text. Texts with a space inside a longer run of white
space are encoded whole. Ids of words are remembered for later batches, up to a fixed number,
by 64-bit hashes of the words (two of two million words share one in 1 of 9 million cases).
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_BLANK = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"
#: A space with white space on both sides (or white space before it and the end after it).
_INNER_SPACE = rf"{_BLANK} (?:{_BLANK}|\z)"
#: Texts that would not keep their ids between two tabs: white space at an end, a tab, a special token, no text.
_NOT_APART = rf"\A{_BLANK}|{_BLANK}\z|\t|<\||\A\z"
#: Distinct parts that go to the tokenizer as one string.
_JOINED = 200
#: Strings given to the tokenizer at once; its own results take many times the memory of the ids.
_TOGETHER = 8
#: Letters with punctuation after them: the punctuation begins a new piece.
_PUNCTUATED = r"^(?P<word>\p{L}+)(?P<mark>[!-/:-@\[-`{-~]+)$"
#: Distinct parts remembered by one encoder (about 40 bytes each); beyond that it starts anew.
_MOST_KNOWN = 2_000_000


class TokenEncoder:
    """Encodes Arrow string arrays with a byte-level BPE file of the ``tokenizers`` library.

    Inside, the ids of many texts are an Arrow array of lists; Arrow copies lists without an index entry per id.
    """

    def __init__(self, tokenizer_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per task; Spark spreads the work
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.vocabulary_size = max(vocabulary.values()) + 1
        self._begins_with_space = np.zeros(self.vocabulary_size, dtype=bool)
        self._begins_with_space[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        pieces = [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str("a\tb.\t c")]
        self._tab = vocabulary.get("ĉ") if pieces == ["a", "ĉ", "b", ".", "ĉ", "Ġc"] else None
        self._id_type = np.min_scalar_type(self.vocabulary_size)
        self._forget()

    def _forget(self) -> None:
        self._hashes, self._places = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int32)
        self._known = self._lists(np.zeros(0), np.zeros(1))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts one after the other, number of ids per text); a null text has none."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = pc.match_substring_regex(texts, _INNER_SPACE).to_numpy(zero_copy_only=False)
        parts = pc.split_pattern(pc.if_else(pa.array(whole), "", texts), " ")
        offsets = parts.offsets.to_numpy()
        coded = parts.flatten().dictionary_encode()
        part_of = coded.indices.to_numpy().astype(np.int64)
        distinct = coded.dictionary
        firsts, first_of = np.unique(part_of[offsets[:-1]], return_inverse=True)
        exact = texts.filter(pa.array(whole))
        places = self._space_led(distinct)
        pool = pa.concat_arrays([self._known.take(pa.array(places)), self._ids_apart(distinct.take(pa.array(firsts))),
                                 self._ids(exact.to_pylist())])
        part_of[offsets[:-1]] = len(distinct) + first_of
        part_of[offsets[:-1][whole]] = len(distinct) + len(firsts) + np.arange(len(exact))
        found = pool.take(pa.array(part_of))
        return found.values.to_numpy().astype(np.uint32), np.diff(found.offsets.to_numpy()[offsets].astype(np.int64))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of ids per text."""
        return self.encode(texts)[1]

    def _lists(self, ids: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(self._id_type)))

    def _ids(self, texts: list[str]) -> pa.ListArray:
        """Ids of texts that are each encoded by themselves."""
        ids, sizes = [np.zeros(0, dtype=self._id_type)], [0]
        for i in range(0, len(texts), _TOGETHER):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts[i:i + _TOGETHER], add_special_tokens=False)]
            sizes += map(len, found)
            ids.append(np.fromiter(chain.from_iterable(found), dtype=self._id_type))
        return self._lists(np.concatenate(ids), np.cumsum(sizes))

    def _ids_apart(self, texts: pa.Array, before: str = "") -> pa.ListArray:
        """As ``_ids``, with ``before`` in front of each text; most texts are joined by tabs, which are pieces of their own."""
        alone = pc.match_substring_regex(texts, _NOT_APART).to_numpy(zero_copy_only=False) | (self._tab is None)
        rest = [before + x for x in texts.filter(pa.array(~alone)).to_pylist()]
        ids = self._ids(["\t".join(rest[i:i + _JOINED]) + "\t" for i in range(0, len(rest), _JOINED)]).values.to_numpy()
        tabs = np.flatnonzero(ids == self._tab) if rest else np.zeros(0, dtype=np.int64)
        joined = self._lists(np.delete(ids, tabs), np.append(0, tabs - np.arange(len(tabs))))
        pool = pa.concat_arrays([joined, self._ids([before + x for x in texts.filter(pa.array(alone)).to_pylist()])])
        return pool.take(pa.array(np.where(alone, len(rest) + np.cumsum(alone), np.cumsum(~alone)) - 1))

    def _space_led(self, distinct: pa.Array) -> np.ndarray:
        """Place among the known parts of each distinct part with a space before it; unknown ones are encoded."""
        hashes = _hashes(distinct)
        places = self._find(hashes)
        new = np.flatnonzero(places < 0)
        if not len(new):
            return places
        if len(self._hashes) + len(new) > _MOST_KNOWN:
            self._forget()
            new = np.arange(len(distinct))
        self._learn(distinct.take(pa.array(new)))
        return self._find(hashes)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Place among the known parts of each hash, or -1."""
        if not len(self._hashes):
            return np.full(len(hashes), -1)
        order = np.argsort(hashes)  # neighbours are searched near each other
        hashes = hashes[order]
        at = np.minimum(np.searchsorted(self._hashes, hashes), len(self._hashes) - 1)
        places = np.empty(len(hashes), dtype=np.int64)
        places[order] = np.where(self._hashes[at] == hashes, self._places[at], -1)
        return places

    def _learn(self, parts: pa.Array) -> None:
        """Encode and remember distinct parts; those that only add punctuation to a word use the word's ids."""
        cut = pc.extract_regex(parts, _PUNCTUATED)
        marked = cut.is_valid()
        words, marks = cut.filter(marked).flatten()
        single = pc.unique(pa.concat_arrays([parts.filter(pc.invert(marked)), words]))
        self._remember(*self._encode_parts(single.filter(pa.array(self._find(_hashes(single)) < 0))))
        marks = marks.dictionary_encode()
        pool = pa.concat_arrays([self._known.take(pa.array(self._find(_hashes(words)))), self._ids(marks.dictionary.to_pylist())])
        both = pool.take(pa.array(np.column_stack([np.arange(len(words)), len(words) + marks.indices.to_numpy()]).reshape(-1)))
        self._remember(parts.filter(marked), self._lists(both.values.to_numpy(), both.offsets.to_numpy()[::2]))

    def _remember(self, parts: pa.Array, found: pa.ListArray) -> None:
        hashes = _hashes(parts)
        order = np.argsort(hashes)
        at = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, at, hashes[order])
        self._places = np.insert(self._places, at, len(self._known) + order)
        self._known = pa.concat_arrays([self._known, found])

    def _encode_parts(self, distinct: pa.Array) -> tuple[pa.Array, pa.ListArray]:
        """(parts in a new order, their ids with a space before each).

        Plain parts are joined to long strings: there, an id whose token begins with a space
        begins the next part.
        """
        odd = pc.or_(pc.match_substring_regex(distinct, _BLANK), pc.equal(pc.binary_length(distinct), 0))
        odd = pc.or_(odd, pc.match_substring(distinct, "<|"))
        plain, strange = distinct.filter(pc.invert(odd)), distinct.filter(odd)
        words = plain.to_pylist()
        ids = self._ids([" " + " ".join(words[i:i + _JOINED]) for i in range(0, len(words), _JOINED)]).values.to_numpy()
        bounds = np.append(np.flatnonzero(self._begins_with_space[ids]), len(ids))
        return pa.concat_arrays([plain, strange]), pa.concat_arrays([self._lists(ids, bounds), self._ids_apart(strange, " ")])


def _hashes(parts: pa.Array) -> np.ndarray:
    return pd.util.hash_array(parts.to_numpy(zero_copy_only=False).astype(object), categorize=False)


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_path: str) -> TokenEncoder:
    """The encoder of this process, so that later tasks find its words known."""
    return TokenEncoder(tokenizer_path)
