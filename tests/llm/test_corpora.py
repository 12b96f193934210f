"""Operators that compare texts of a whole corpus with each other. All texts are made up."""

import hashlib
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa

from tabsight.llm.components import connected_components
from tabsight.llm.decontamination import drop_contaminated, find_contamination
from tabsight.llm.language_model import pack, score_documents, unpack
from tabsight.llm.mixing import mix_documents, mix_words
from tabsight.llm.near_duplicates import _describe, keep_one_per_group, near_duplicates
from tabsight.llm.ngram_trie import LEVELS, Monotone, quantise
from tabsight.llm.quotations import link_quotations
from tabsight.llm.text_codes import text_slices, word_codes

DOCS = "doc_id long, text string, source string, key int"


def _copies(seed: int, originals: int = 12, copies: int = 14) -> list[tuple]:
    """Texts of 3 to 60 words, each with copies that differ in more and more words."""
    r, rows = random.Random(seed), []
    for _ in range(originals):
        words = [r.choice("abcdefghij") + str(r.randrange(30)) for _ in range(r.choice([3, 6, 12, 30, 60]))]
        for k in range(copies):
            changed = [w if r.random() > k * 0.006 else r.choice("xyz") for w in words]
            rows.append((len(rows), " ".join(changed), f"s{len(rows) % 3}", 1))
    return rows


def test_near_duplicates_equal_all_pairs(spark):
    rows = _copies(1) + [(900, None, None, 1), (901, "", "s", 1), (902, "One two", "s", 1), (903, "one  TWO", "s", 1), (None, "one two", "s", 1)]
    sets = {}
    for i, text, *_ in rows[:-1]:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert found.pop(None) == (1, 902)
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    assert {r.doc_id for r in keep_one_per_group(docs.unionByName(docs)).collect()} == {*group.values(), None}
    assert near_duplicates(docs.limit(0)).collect() == []


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 90), (5, 5), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 90, 90: 90}


def test_contamination_equals_plain_search(spark):
    r = random.Random(4)
    line = lambda n: [r.choice(["a", "b", "Été", "c1"]) for _ in range(n)]
    items = [(i, " ".join(line(n))) for i, n in enumerate([3, 9, 10, 14, 30])] + [(9, None), (None, "no id"), (10, "..."), (11, "dup dup"), (12, "dup dup")]
    docs = [(i, ", ".join(line(40)) + " " + (items[i % 5][1].upper() if i % 3 else ""), "s", 1) for i in range(30)]
    docs += [(50, None, "s", 1), (51, "", "s", 1), (52, "Dup dup dup", "s", 1), (53, "a, no id; b", "s", 1)]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = {}
    for i, text, *_ in docs:
        w, hit, owners = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            for k in range(max(1, len(p) - 9) if p else 0):
                window = p[k:k + 10]
                for at in range(len(w) - len(window) + 1):
                    if w[at:at + len(window)] == window:
                        hit |= {*range(at, at + len(window))}
                        owners |= {str(item)} - {"None"}
        want[i] = (len(w), len(hit), len(owners), hashlib.sha256(",".join(sorted(owners)).encode()).hexdigest(), bool(hit))
    table, benchmark = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")
    for size in (1 << 20, 20):  # one block, and a block for nearly every item
        assert {r.doc_id: tuple(r)[1:] for r in find_contamination(table, benchmark, size).collect()} == want
    assert {r.doc_id for r in drop_contaminated(table, benchmark).collect()} == {i for i, x in want.items() if not x[4]}
    assert not any(r.contaminated for r in find_contamination(table, benchmark.limit(0)).collect())


def test_mix_meets_targets_and_repeats(spark):
    r = random.Random(6)
    rows = [(i, " w" * r.choice([0, 1, 40, 300]), r.choice(["a", "b", "b", "b", None, "ä"]), 1) for i in range(600)]
    docs = spark.createDataFrame(rows, DOCS)
    found = mix_words(docs).collect()
    sizes = Counter()
    for _, text, source, _ in rows:
        sizes[source] += len(text.split())
    weights = dict(zip(["a", "b", "ä", None], [3, 1, 2, 3], strict=True))
    low, high = 0.0, 1e9
    for _ in range(200):  # the level at which the capped targets add up
        level = (low + high) / 2
        low, high = (level, high) if sum(min(2 * sizes[s], level * w) for s, w in weights.items()) < 1.5 * sum(sizes.values()) else (low, level)
    taken = Counter()
    for row in found:
        assert 0 <= row.taken <= 2 * row.size
        assert abs(row.target - min(2 * sizes[row.source], level * weights[row.source])) < 1e-3
        taken[row.source] += row.taken
    assert all(abs(taken[x.source] - x.target) <= 200 for x in found)
    again = {x.doc_id: x.taken for x in mix_words(docs.repartition(7)).collect()}
    assert again == {x.doc_id: x.taken for x in found}
    copies = Counter(x.doc_id for x in mix_documents(docs).collect())
    assert all(copies[x.doc_id] == round(x.taken / x.size + 1e-9) for x in found if x.size)
    assert mix_words(docs.limit(0)).collect() == []


def test_monotone_sequences_are_read_and_searched():
    values = np.sort(np.random.default_rng(2).integers(0, 10**9, 3000).astype(np.uint64))
    sequence, _ = Monotone.view(np.frombuffer(Monotone.encode(values), dtype=np.uint8), 0)
    assert (sequence.get(np.arange(3000)) == values).all()
    assert (values[sequence.find(values)] == values).all()
    assert (sequence.find(np.setdiff1d(np.arange(5000, dtype=np.uint64), values)) == -1).all()
    for few in ([], [7]):
        sequence, _ = Monotone.view(np.frombuffer(Monotone.encode(np.array(few, dtype=np.uint64)), dtype=np.uint8), 0)
        assert sequence.find(np.array([7, 2**64 - 1], dtype=np.uint64)).tolist() == [len(few) - 1, -1]


def test_packed_arrays_are_read_back():
    arrays = [np.arange(300, dtype="<u4") * 70_001, np.zeros(0, "<u8"), np.array([True, False]), np.array([-5], "<i8")]
    for x, y in zip(arrays, unpack(pack(*arrays), "<u4", "<u8", "?", "<i8"), strict=True):
        assert x.dtype == y.dtype and (x == y).all()


def test_trie_scores_equal_counted_probabilities(spark):
    r = random.Random(8)
    train = [(i, " ".join(r.choice("aabbbcdE") for _ in range(r.randrange(12))), "s", 1) for i in range(80)]
    other = [(200, "a b zz", "s", 1), (201, None, "s", 1), (202, " \t", "s", 1)]
    tokens = lambda t: [*(t or "").lower().split(), "</s>"]
    one, two, three, after, after2 = Counter(), Counter(), Counter(), Counter(), Counter()
    for _, text, *_ in train:
        a = b = "<s>"
        for c in tokens(text):
            for counts, key in ((one, c), (two, (b, c)), (three, (a, b, c)), (after, b), (after2, (a, b))):
                counts[key] += 1
            a, b = b, c
    n, v = sum(one.values()), len(one)

    def coded(p):
        return LEVELS[quantise(np.array([p]))[0]]

    def probability(a, b, c):
        p = (one[c] + 0.5) / (n + 0.5 * (v + 1))
        for counts, context, total in ((two, (b,), after[b]), (three, (a, b), after2[a, b])):
            kept = {k[-1]: coded((x - 0.75) / total) for k, x in counts.items() if k[:-1] == context}
            if kept:
                p = kept.get(c, 0) + max(coded(1 - sum(kept.values())), LEVELS[1]) * p
        return p

    docs = spark.createDataFrame([(*x, True) for x in train] + [(*x, None) for x in other], DOCS + ", train boolean").repartition(3)
    found = score_documents(docs).collect()
    assert sorted((x.doc_id, x.held_out) for x in found) == [(i, False) for i in range(80)] + [(i, True) for i in (200, 201, 202)]
    assert score_documents(docs.limit(0)).collect() == []
    untrained = score_documents(docs.where("doc_id >= 200")).collect()
    assert {(x.train_tokens, x.n_known) for x in untrained} == {(0, 0)} and all(x.score == x.base_score for x in untrained)
    for row in found:
        words, a, b, score = tokens(dict((x[0], x[1]) for x in train + other)[row.doc_id]), "<s>", "<s>", 0.0
        for c in words:
            score, a, b = score + np.log10(probability(a, b, c)), b, c
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(one[c] > 0 for c in words), n)
        assert abs(row.base_score - sum(np.log10((one[c] + 0.5) / (n + 0.5 * (v + 1))) for c in words)) < 1e-6
        assert abs(row.score - score) < 1e-6


def test_parts_of_a_batch_read_right():
    batch = pa.RecordBatch.from_pydict({"text": [f"Word{i}  w{i % 5}" for i in range(50)] + [None, ""]})
    sizes = [word_codes(x.column("text"))[2].tolist() for x in text_slices(batch, 100)]
    assert len(sizes) > 3 and sum(sizes, []) == [2] * 50 + [0, 0]


def _resident_mb() -> int:
    return int(re.search(r"VmRSS:\s+(\d+)", Path("/proc/self/status").read_text())[1]) // 1024


def test_memory_used_for_one_part_is_free_before_the_next():
    parts = text_slices(pa.RecordBatch.from_pydict({"text": ["one text", "another"]}), 1)
    next(parts)
    used = [b"x" * 50_000 for _ in range(4_000)]
    last = used.pop()  # what stays behind keeps the allocator from shrinking by itself
    before = _resident_mb()
    del used
    next(parts)
    assert last and before - _resident_mb() > 150


def test_shingles_of_a_large_batch_are_read_in_parts():
    batch = pa.RecordBatch.from_pydict({"doc_id": range(6), "text": ["some words of a text " * 75_000] * 6})  # 1.6 MB each
    found = [x.column("doc_id").drop_null().to_pylist() for x in _describe(iter([batch]))]
    assert max(map(len, found)) == 1 and sum(found, []) == list(range(6))


def test_mixing_leaves_texts_where_they_are(spark, capsys):
    docs = spark.createDataFrame(_copies(2), DOCS)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        mix_documents(docs).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_quotes_lead_to_conversations(spark):
    # Made-up mails: 12 answers 10, 13 answers 12 and quotes 10 below it; 20 quotes nothing known.
    rows = [(10, "Shall we meet?\nAt noon."), (11, "Other news."), (12, "> shall we  MEET\nYes."), (13, "> > Shall we meet?\n> Yes.\nFine."),
            (20, "> never written\nHm."), (21, None), (None, "no id"), (9000, ">At noon!\nToo late."), (12, "> shall we  MEET\nYes.")]
    found = {r.message_id: tuple(r) for r in link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert found == {10: (10, 10, None, 0, "Shall we meet?\nAt noon."), 11: (11, 11, None, 0, "Other news."), 12: (10, 12, 10, 1, "Yes."),
                     13: (10, 13, 12, 2, "Fine."), 20: (20, 20, None, 1, "Hm."), 21: (21, 21, None, 0, ""), 9000: (10, 9000, 10, 1, "Too late.")}


def test_deeper_quotes_lead_past_a_missing_message(spark):
    # Made-up mails: the answer to 1 is missing, 5 quotes it and 1 below it; 6 quotes 5, and 2 more often but deeper.
    rows = [(1, "Is it open?"), (2, "Red.\nBlue."), (5, "> > Is it open?\n> It was lost.\nThanks."), (6, "> > Red.\n> > Blue.\n> Thanks.\nBye."),
            (7, "> > > Is it open?\n> > Red.\nWell.")]
    found = {r.message_id: (r.conversation_id, r.answers) for r in link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert found == {1: (1, None), 2: (2, None), 5: (1, 1), 6: (1, 5), 7: (2, 2)}
