"""Manifests, credentials and whitening against plain searches over small rows. All texts and secrets are made up."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabsight.llm.credentials import credential_report, find_spans, scan_credentials
from tabsight.llm.merkle_manifest import folded_root, merkle_manifest, proof_digest, row_digest
from tabsight.llm.whitening import finite_vectors, fit_whitening, identity_error, orthogonal_columns, pivoted_cholesky, whiten, whitened_components


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(digests):
    """(root, siblings of every leaf from the leaf up) by building whole levels."""
    paths, at, level = [[] for _ in digests], list(range(len(digests))), digests
    while len(level) > 1:
        for leaf, k in enumerate(at):
            first = k // 8 * 8
            paths[leaf] += [d for j, d in enumerate(level[first:first + 8], first) if j != k]
        at, level = [k // 8 for k in at], [digest("".join(level[k:k + 8])) for k in range(0, len(level), 8)]
    return level[0], paths


def test_manifest_equals_trees_built_level_by_level(spark):
    sizes = {None: 3, "": 1, "a": 8, "b": 9, "é": 700, "z": 4700}
    rows = [(i, lang, f"{lang} {i % 997}", 5) for i, lang in enumerate(x for x, n in sizes.items() for _ in range(n))]
    rows += [(None, "b", None, 1), (None, "b", None, 1), (rows[50][0], "é", "same id", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, size int").repartition(7)
    found = merkle_manifest(docs.withColumn("digest", row_digest("doc_id", "lang", "text")), "lang", "doc_id")
    found = found.select("*", folded_root(F.col("digest"), F.col("proof")).alias("folded"), proof_digest(F.col("proof")).alias("short"))
    part = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    trees = {}
    for i, lang, text, _ in rows:
        trees.setdefault(lang, []).append((i is not None, i or 0, digest(part(i) + part(lang) + part(text))))
    trees = {lang: [d for *_, d in sorted(trees[lang])] for lang in sorted(trees, key=lambda x: (x is not None, (x or "").encode()))}
    built = {lang: plain_tree(leaves) for lang, leaves in trees.items()}
    root, above = plain_tree([subroot for subroot, _ in built.values()])
    want = sorted((leaf, built[lang][0], root, digest("".join(path + above[k]))) for k, lang in enumerate(trees)
                  for leaf, path in zip(trees[lang], built[lang][1], strict=True))
    got = found.collect()
    assert sorted((r.digest, r.subroot, r.root, r.short) for r in got) == want
    assert {r.folded for r in got} == {root} and {r["size"] for r in got} == {5, 1, 2}


def test_altered_rows_do_not_lead_to_the_root(spark):
    leaves = spark.range(100).select("id", F.lit("x").alias("lang"), row_digest("id").alias("digest"), row_digest(F.col("id") + 1).alias("other"))
    found = merkle_manifest(leaves, "lang", "id")
    assert found.where(folded_root(F.col("other"), F.col("proof")) == F.col("root")).count() == 0
    assert merkle_manifest(leaves.limit(0), "lang", "id").collect() == []
    only = merkle_manifest(leaves.limit(1), "lang", "id").first()
    assert only.root == only.subroot == only.digest and only.proof == []


SECRET = "xK9" + "aB3dE5fG7hJ9" * 2  # made up
TEXTS = [None, "", "password: hunter2 password=hunter2hunter", "Password\": 'abcdefgh' PASSWD:=x token = secret=abcdefgh12",
         "ſecret=abcdefghij toKen=abcdefghij", "é AKIAABCDEFGHIJKL AKIASHORT XAKIA0123456789ABCD", "0" * 31 + " " + "a1" * 16 + " " + "f" * 100,
         f"user = bob\nkey {SECRET}\nhttps://db.example.com/x", f"key {SECRET}\nhttps://db.example.com/x", f"user = bob\n\nkey {SECRET}",
         f"user = bob {'x ' * 400}{SECRET}", "api-key=1 api_key=123456789 apikey:123456789", "word " * 50_000 + "token=abcdefgh"]


def plain_spans(text):
    """The certain secrets by their definition."""
    find = lambda pattern: re.finditer(pattern, text)
    either = "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in "password|passwd|secret|token|api_?key")
    assign = [("assign", m) for m in find(rf"""({either})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""") if len(m[2]) >= 8]
    access = [("access", m) for m in find("AKIA[A-Z0-9]+") if len(m[0]) >= 16]
    digits = [("hex", m) for m in find("[0-9a-f]+") if len(m[0]) >= 32]
    return sorted(((kind, *m.span()) for kind, m in assign + access + digits), key=lambda s: s[1])


def test_certain_secrets_match_their_definition(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "token=abcdefgh", None)], "doc_id long, text string, kept string")
    rows = scan_credentials(docs).collect()
    assert len(rows) == len(TEXTS) + 1 and rows[0].kept == "x"
    for row in rows:
        text = "token=abcdefgh" if row.doc_id is None else TEXTS[row.doc_id] or ""
        assert [tuple(s) for s in row.spans if s.kind in ("assign", "access", "hex")] == plain_spans(text)
    assert scan_credentials(docs.limit(0)).collect() == []


def test_doubtful_parts_count_only_together():
    kinds = lambda text: [k for k, *_ in find_spans(text)]
    assert kinds(TEXTS[7]) == ["identifier", "secret", "endpoint"]
    assert kinds(TEXTS[8]) == []  # no identifier
    assert kinds(TEXTS[9]) == []  # another paragraph
    assert kinds(TEXTS[10]) == []  # too far away
    assert kinds(f"host: db.example.com user: bob\npassword: {SECRET}") == ["endpoint", "identifier", "assign"]
    assert kinds(f"AKIAABCDEFGHIJKL {SECRET} {SECRET}") == ["access", "secret", "secret"]


def test_crowded_texts_report_every_part():
    assert len(find_spans(f"user=bob {SECRET} " * 20_000)) == 40_000


def test_report_of_a_table(spark, tmp_path):
    spark.createDataFrame([(1, TEXTS[3]), (2, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    one, two = credential_report(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert one.spans == ",".join(":".join(map(str, s)) for s in plain_spans(TEXTS[3])) and one.n_assign == 2
    assert one.base_sha256 == digest(one.spans) and (two.spans, two.base_sha256) == ("", digest(""))


def test_rotated_factor_gives_eigenvalues_and_components():
    rng = np.random.default_rng(4)
    for size, rank in [(1, 1), (2, 2), (7, 7), (12, 5), (40, 40)]:
        half = rng.normal(size=(size, rank)) * 10.0 ** -np.arange(rank).clip(max=6)
        matrix = half @ half.T
        factor = pivoted_cholesky(matrix)
        assert factor.shape == (size, rank) and np.allclose(factor @ factor.T, matrix, rtol=0, atol=1e-13 * matrix.max())
        turned = orthogonal_columns(factor)
        assert np.allclose((turned ** 2).sum(axis=0), np.linalg.eigvalsh(matrix)[::-1][:rank], rtol=1e-9, atol=1e-14 * matrix.max())
        unit = turned / np.linalg.norm(turned, axis=0)
        assert np.allclose(unit.T @ unit, np.eye(rank), atol=1e-12)


def test_whitened_vectors_are_uncorrelated(spark):
    rng = np.random.default_rng(9)
    x = (rng.normal(size=(500, 6)) @ rng.normal(size=(6, 6)) + 1e5).tolist()
    odd = [None, [1.0], [None] * 6, [float("nan")] + [1.0] * 5, [float("inf")] * 6, []]
    df = spark.createDataFrame([(i, v, "n") for i, v in enumerate(x + odd)], "vec_id long, v array<double>, whitened string").repartition(5)
    rows = finite_vectors(df, "v")
    fit = fit_whitening(rows, "v", 4)
    out = whiten(rows, "v", fit)
    assert identity_error(out) < 1e-9
    got = {r.vec_id: r.whitened for r in out.collect()}
    values, vectors = np.linalg.eigh(np.cov(np.array(x).T, bias=True))
    want = (np.array(x) - np.mean(x, axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert sorted(got) == list(range(500))
    assert np.allclose(np.abs([got[i] for i in range(500)]), np.abs(want), atol=1e-7)


@pytest.mark.parametrize("vectors", [[], [None, []], [[1.0, 2.0]] * 3, [[0.5, 0.0], [-0.25, 0.0], [2.0, 0.0]]])
def test_tables_with_few_directions(spark, tmp_path, vectors):
    spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    rows = whitened_components(spark, str(tmp_path)).orderBy("vec_id").collect()
    assert len(rows) == (3 if len({str(v) for v in vectors}) == 3 else 0)
    grid = [int(v[0] * 1024) + 100_000 for v in vectors if v] if rows else []
    assert [r.deviation for r in rows] == [(3 * x - sum(grid)) ** 2 for x in grid]
    assert all(r.component == 1 and abs(r.explained - 1) < 1e-12 and r.identity_error < 1e-12 for r in rows)
