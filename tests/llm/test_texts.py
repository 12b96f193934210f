"""Operators on single texts: token ids and files, edits, quality, toxicity, licences. All texts are made up."""

import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tabsight.llm.boosted_trees import fit_boosted_trees
from tabsight.llm.edit_counts import apply_edits, build_count_trees, count_edited
from tabsight.llm.id_coder import decode_ids, encode_ids
from tabsight.llm.licences import FULL_TEXTS, NOTICES, licence_templates, scan_licences
from tabsight.llm.quality import fit_quality_trees, quality_verdicts
from tabsight.llm.token_files import file_numbers, read_records, read_token_digests, write_token_files
from tabsight.llm.token_ids import TokenEncoder
from tabsight.llm.toxicity import _changes, _features, fit_classifier, score_toxicity, train_classifier

ODD = [None, "", " ", "  a", " a  b ", "a\n b", "a \n b\t c   d", "x<|endoftext|> y", "a  ", "don't  I'll", "a \x0b b \x1c c",
       "é ü 😀 á   x", "word " * 30_000]
DOCS = "doc_id long, text string, text_2 int"


@pytest.fixture(scope="module")
def tokenizer_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("ids", [[], [7], [3] * 1000, list(range(3000)), [2**32 - 1, 0, 5]])
def test_coded_ids_come_back(ids):
    block = encode_ids(np.array(ids, dtype=np.uint32))
    assert decode_ids(block)[0].tolist() == ids
    if ids:
        with pytest.raises(ValueError):
            decode_ids(block[:-1] + bytes([block[-1] ^ 1]))


def test_random_ids_come_back():
    ids = np.random.default_rng(3).zipf(1.2, 50_000).astype(np.uint32) % 50_000
    assert (decode_ids(encode_ids(ids))[0] == ids).all()


def test_split_texts_encode_like_whole_ones(tokenizer_path):
    encoder = TokenEncoder(tokenizer_path)
    ids, sizes = encoder.encode(pa.array(ODD))
    whole = [encoder.tokenizer.encode(x or "", add_special_tokens=False).ids for x in ODD]
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == whole
    marked = ["Known words, known marks!", "known, words! marks... (known) it's' known's. a,b, Été, naïve?! x_y_ 12, 3.5%",
              "words! été, <b> known;known; ñ### %%% known%%% e\u0301, \u4e2d\u6587, \u4e2d."]
    for _ in range(2):  # the second time, all parts are known
        ids, sizes = encoder.encode(pa.array(marked))
        assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == [
            encoder.tokenizer.encode(x, add_special_tokens=False).ids for x in marked]


def test_words_around_line_breaks_are_encoded_together(tokenizer_path):
    encoder = TokenEncoder(tokenizer_path)
    tokenizer, given = encoder.tokenizer, []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counting()
    text = " ".join(f"end{k}.\nStart{k}" for k in range(1000))
    assert encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(given) < 20


def test_token_files_are_ordered_by_number(spark):
    names = [f"s3a://store/part-9/part-{task}-1f-c{file}.txt" for task, file in
             [("00007", "000"), ("99999", "999"), ("99999", "1000"), ("100000", "000")]]
    found = spark.createDataFrame([(x,) for x in reversed(names)], "path string").orderBy(*file_numbers("path"))
    assert [x.path for x in found.collect()] == names


def test_token_files_hold_all_documents_in_order(spark, tmp_path, tokenizer_path):
    rows = [(i * 7 % 13, text, 1) for i, text in enumerate(ODD)] + [(None, "no id", 1)]
    write_token_files(spark.createDataFrame(rows, DOCS), str(tmp_path / "files"), tokenizer_path)
    encoder, at = TokenEncoder(tokenizer_path).tokenizer, 0
    found = sorted(read_token_digests(spark, str(tmp_path / "files")).collect(), key=lambda r: r.start)
    assert len(found) == len(rows)
    for row, (doc_id, text, _) in zip(found, sorted(rows, key=lambda r: (r[0] is not None, r[0])), strict=True):
        ids = encoder.encode(text or "", add_special_tokens=False).ids + [0]
        assert tuple(row) == (doc_id, at, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        at += len(ids)


def test_records_hold_a_bounded_part_of_the_text(spark, tmp_path, tokenizer_path):
    docs = spark.createDataFrame([(k, "word " * 500_000) for k in range(6)], "doc_id long, text string").coalesce(1)  # 2.5 MB each
    write_token_files(docs, str(tmp_path / "files"), tokenizer_path)
    sizes = [len(keys) for file in (tmp_path / "files").glob("part-*") for keys, _, _ in read_records(file.read_bytes())]
    assert sizes == [1] * 6
    assert read_token_digests(spark, str(tmp_path / "files")).count() == 6


def test_empty_table_gives_no_records(spark, tmp_path, tokenizer_path):
    write_token_files(spark.createDataFrame([], DOCS), str(tmp_path / "none"), tokenizer_path)
    assert read_token_digests(spark, str(tmp_path / "none")).collect() == []


def test_counts_after_edits_equal_counts_of_the_edited_text(spark, tokenizer_path):
    text = "Some words, then more words; and 12 numbers follow. " * 60
    edits = [(0, 0, "Start "), (900, 40, ""), (1200, 0, "  two  spaces "), (10**6, 5, "end"), (30, 1500, None)]
    rows = [(1, text, edits), (2, None, [(0, 3, "new text")]), (3, "", None), (4, text, []), (5, "a b", [(0, 3, "")])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<at:int,removed:int,inserted:string>>")
    tokenizer = TokenEncoder(tokenizer_path).tokenizer
    edited = apply_edits(build_count_trees(docs, tokenizer_path), tokenizer_path)
    assert sorted(count_edited(docs, tokenizer_path).collect()) == sorted(edited.select("doc_id", "tokens_before", "n_tokens", "encoded_chars").collect())
    for row in edited.collect():
        want = dict((i, t or "") for i, t, _ in rows)[row.doc_id]
        for at, removed, inserted in dict((i, e) for i, _, e in rows)[row.doc_id] or []:
            want = want[:at] + (inserted or "") + want[min(at, len(want)) + removed:]
        assert row.text == want
        assert row.n_tokens == row.tokens[1] == len(tokenizer.encode(want, add_special_tokens=False).ids)


def test_quality_statistics_match_their_definition(spark):
    texts = [None, "", "a b", "x # y\nx # y\n\n \nlast", "one two three four five six seven eight " * 3 + "end",
             "Ünï " * 25, "  nbsp is no gap", *(f"{i} " + " ".join(f"w{k * i}" for k in range(40)) for i in range(1, 30))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], DOCS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(12, 30)] + [(None, 1), (13, None)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality_verdicts(docs, fit_quality_trees(docs, labels)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        again = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))
        assert tuple(rows[i])[1:6] == want
        assert rows[i].base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words))
        assert not (rows[i].kept and rows[i].base_failed)


def test_boosted_trees_keep_constraints_and_learn():
    x = np.random.default_rng(5).random((2000, 2))
    y = ((x[:, 0] < 0.5) ^ (x[:, 0] < 0.1)).astype(int)  # falls, after a rise that the constraint forbids
    trees = fit_boosted_trees(x, y, [-1, 0])
    line = trees.score(np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.5)]))
    assert (np.diff(line) <= 1e-12).all() and line[0] > 0.6 > 0.2 > line[-1]
    assert (fit_boosted_trees(x, y * 0, [0, 0]).score(x) < 0.01).all()


def test_texts_that_name_another_group_score_alike():
    # Made up so that one group is named in more insults than the other.
    texts = ["women fools", "women fools", "women fools", "women fools", "men fools", "women", "men", "men", "men", "men"] * 5
    labels, changes = np.array(["fools" in t for t in texts], dtype=int), [x for t in texts for x in _changes(t)]
    gaps = []
    for fairness in (0.0, 10.0):
        w = fit_classifier([_features(t) for t in texts], labels, changes, fairness=fairness)
        gaps.append(abs(w[_features("women")].sum() - w[_features("men")].sum()))
    assert gaps[1] < 0.2 * gaps[0]


def test_toxicity_scores_every_row(spark):
    docs = spark.createDataFrame([(i, "you fools" if i % 2 else "good day", 0) for i in range(60)] + [(None, None, 0), (7, "", 0)], DOCS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    rows = score_toxicity(docs, train_classifier(docs, labels)).collect()
    assert len(rows) == 62 and all(0 <= r.score <= 1 for r in rows)
    assert all(r.predicted == r.doc_id % 2 for r in rows[:60])
    assert score_toxicity(docs, train_classifier(docs, labels.limit(0))).count() == 62


def test_licences_are_found_in_lines_and_whole_texts(spark):
    texts = ["Some text.\nLicensed under the APACHE license, version 2.0!\nMore.", "Released under\nthe MIT License", "No licence here", None, "",
             "licence " * 50]
    found = scan_licences(spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], DOCS), licence_templates(spark)).collect()
    assert sorted((r.doc_id, r.licence, r.dice) for r in found) == [(0, "Apache-2.0", 1.0), (1, "MIT", 1.0)]
    assert scan_licences(spark.createDataFrame([(1, texts[0], 0)], DOCS), licence_templates(spark, {})).collect() == []


def test_licences_are_found_across_and_within_lines(spark):
    other = "Some words that state nothing at all. " * 40
    wrapped = NOTICES["MIT"][-1].replace(" ", "\n# ", 30)
    texts = [f"{other}\n{wrapped}\n{other}", f"{other} This work is licensed under a Creative Commons Attribution 4.0 International License. {other}",
             other + (FULL_TEXTS / "BSD-3-Clause.txt").read_text() + other, other]
    found = scan_licences(spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], DOCS), licence_templates(spark)).collect()
    assert sorted((r.doc_id, r.licence, r.dice) for r in found) == [(0, "MIT", 1.0), (1, "CC-BY-4.0", 1.0), (2, "BSD-3-Clause", 1.0)]


def test_notices_of_one_family_are_told_apart(spark):
    other = "Some words that state nothing at all. " * 20
    notices = {"CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
               "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
               "CC-BY-ND-4.0": "This work is licensed under the Creative Commons Attribution-NoDerivatives 4.0 International License.",
               "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
               "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
               "LGPL-2.1": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
                           "Public License as published by the Free Software Foundation; either version 2.1 of the License, or any later version.",
               "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
               "CC-BY-NC-SA-4.0": re.sub("Attribution-", "Attribution-NonCommercial-", (FULL_TEXTS / "CC-BY-SA-4.0.txt").read_text())}
    rows = [(i, text, 0) for i, text in enumerate(notices.values())]
    rows += [(100 + i, f"{other} {text} {other}", 0) for i, text in enumerate(notices.values())]
    found = scan_licences(spark.createDataFrame(rows, DOCS), licence_templates(spark)).collect()
    assert sorted((r.doc_id, r.licence) for r in found) == sorted((k + i, name) for i, name in enumerate(notices) for k in (0, 100))


def test_best_runs_equal_a_search_over_all_runs(spark):
    template = (FULL_TEXTS / "MIT.txt").read_text() + (FULL_TEXTS / "BSD-3-Clause.txt").read_text()
    pairs = lambda text: (lambda w: [f"{a} {b}" for a, b in zip(w, w[1:])])(re.findall(r"[^\W_]+", text.lower()))
    rng = np.random.default_rng(7)
    words = re.findall(r"\S+", template)
    changed = [" ".join(w for w in words if rng.random() > drop) for drop in (0.02, 0.05, 0.08, 0.3)]
    texts = ["zero " * 30 + x.replace(" ", "\n", 9) + " none" * 30 for x in changed]
    found = scan_licences(spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], DOCS), licence_templates(spark, {"both": [template]})).collect()
    known, want = set(pairs(template)), {}
    for i, text in enumerate(texts):
        p = pairs(text)
        runs = [set(p[k:k + len(pairs(template))]) for k in range(len(p)) if p[k] in known] + [set(p)]
        best = max(2 * len(r & known) / (len(r) + len(known)) for r in runs)
        if best >= 0.8:
            want[i] = best
    assert {r.doc_id: round(r.dice, 12) for r in found} == {i: round(d, 12) for i, d in want.items()} and 2 <= len(want) < 4
