"""Jobs that fit something and apply it, against pandas and NumPy on the same tables."""

from __future__ import annotations

import hashlib
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabsight.operators.conditional import class_odds_by_flag
from tabsight.operators.encoding import encode_rows, fit_encoder
from tabsight.operators.linalg import least_squares, matrix_rank
from tabsight.operators.neighbors import knn_join
from tabsight.operators.overlap import set_similarity
from tabsight.operators.sequence import with_previous
from tabsight.plans import bills, patients

GOODS = ["candies", "mangoes_kg", "milk_packets"]
SCALES = ["sf0.01", "odd"]


def table(data_root, scale, name):
    return pd.read_parquet(os.path.join(data_root, scale, f"{name}.parquet"))


def current_bills(data_root, scale):
    rows = table(data_root, scale, "bills").sort_values("loaded_at", kind="stable")
    return rows.drop_duplicates("bill_id", keep="last").reset_index(drop=True)


def solve(x, y):
    return np.linalg.lstsq(x, y, rcond=max(len(x), 3) * 2.22e-16)[0] if len(x) else np.full(3, np.nan)


def fences(x):
    q1, q3 = np.quantile(x, [0.25, 0.75])
    return q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)


@pytest.mark.parametrize("scale", SCALES)
def test_payment_audit(spark, data_root, scale):
    cur = current_bills(data_root, scale)
    full = cur.dropna(subset=[*GOODS, "payment_rs"])
    usual = full[np.logical_and.reduce([full[c].between(*fences(full[c])) for c in [*GOODS, "payment_rs"]])]
    want = {}
    for shop, rows in cur.groupby("shop_id"):
        fit = usual[usual.shop_id == shop]
        if len(fit):
            w = solve(fit[GOODS].to_numpy(float), fit.payment_rs.to_numpy())
            low, high = fences(fit.payment_rs - fit[GOODS].to_numpy(float) @ w)
        for r in rows.itertuples():
            e = float(np.dot([r.candies, r.mangoes_kg, r.milk_packets], w)) if len(fit) else math.nan
            gap = r.payment_rs - e
            want[r.bill_id] = (e, "unpriced" if math.isnan(e) else "estimated" if math.isnan(r.payment_rs)
                               else "outlier" if gap < low - 0.01 or gap > high + 0.01 else "ok")
    got = {r.bill_id: (math.nan if r.expected is None else r.expected, r.status) for r in bills.bill_payment_audit(spark, os.path.join(data_root, scale)).collect()}
    assert got.keys() == want.keys()
    assert np.allclose([got[k][0] for k in want], [v[0] for v in want.values()], rtol=1e-8, atol=1e-6, equal_nan=True)
    assert [k for k in want if got[k][1] != want[k][1]] == []
    assert {s for _, s in got.values()} == {"unpriced", "estimated", "outlier", "ok"}


@pytest.mark.parametrize("scale", SCALES)
def test_classifiers_are_judged_on_the_same_bills(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    used = current_bills(data_root, scale).dropna(subset=GOODS)
    used = used.assign(h=[hashlib.md5(f"42:{i}".encode()).hexdigest() for i in used.bill_id], rich=used.payment_rs > 200).sort_values("h")
    cut = -(-3 * len(used) // 10)
    test, train = used.iloc[:cut], used.iloc[cut:]
    score = test[GOODS].to_numpy(float) @ solve(train[GOODS].to_numpy(float), train.rich.to_numpy(float)) > 0.5
    got = {r.method: r for r in bills.bill_classifier_comparison(spark, tables).collect()}
    r = got["linear"]
    assert (r.n_test, r.tp, r.fp) == (cut, int((score & test.rich).sum()), int((score & ~test.rich).sum()))
    assert (r.fn, r.tn) == (int((~score & test.rich).sum()), int((~score & ~test.rich).sum()))
    assert math.isclose(r.accuracy, (score == test.rich).mean())
    knn = bills.bill_knn_evaluation(spark, tables).first()
    assert [got["knn"][c] for c in ("tp", "tn", "fp", "fn")] == [knn[c] for c in ("tp", "tn", "fp", "fn")]


@pytest.mark.parametrize("scale", SCALES)
def test_model_table(spark, data_root, scale):
    df = table(data_root, scale, "patients")
    parts = []
    for c in df.columns.drop(["record_id", "diagnosis"]):
        if df[c].dtype == object or str(df[c].dtype).startswith("str"):
            x = df[c].astype(object).where(df[c].notna(), None)
            counts = x.dropna().value_counts()
            common = min(counts[counts == counts.max()].index) if len(counts) else None
            parts += [(x.fillna(common) == v).astype(float) for v in sorted(counts.index)]
        elif df[c].notna().any():
            x = df[c].astype(float).fillna(df[c].median())
            parts.append((x - x.min()) / ((x.max() - x.min()) or 1))
    want = dict(zip(df.record_id, np.column_stack(parts)))
    rows = patients.patient_model_table(spark, os.path.join(data_root, scale)).collect()
    assert len(rows) == len(df)
    assert np.allclose([r.features for r in rows], [want[r.record_id] for r in rows], atol=1e-12)
    assert {r.record_id: r.diagnosis for r in rows} == dict(zip(df.record_id, df.diagnosis))


def test_encoder_meets_new_and_missing_values(spark):
    fitted = spark.createDataFrame([(1.0, "b", None, 5), (3.0, "a", None, 5), (None, "b", None, 5), (float("nan"), None, None, 5)],
                                   "x double, word string, never string, same int")
    encoder = fit_encoder(fitted, ["word", "x", "never", "same"])
    assert [(r.position, r.column_name, r.value) for r in encoder.orderBy("position").collect()] == [
        (0, "word", "a"), (1, "word", "b"), (2, "x", None), (3, "same", None)]
    later = spark.createDataFrame([(2.0, "a", "n", 5), (None, None, None, None), (5.0, "new", None, 5)], fitted.schema)
    assert [r.features for r in encode_rows(later, encoder).collect()] == [[1, 0, 0.5, 0], [0, 1, 0.5, 0], [0, 0, 2, 0]]


def nearest(x, ids, k):
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = unit @ unit.T
    np.fill_diagonal(close, -2)
    return unit, np.sort(close, axis=1)[:, -k]


@pytest.mark.parametrize("scale", SCALES)
def test_similar_patients_are_the_nearest(spark, data_root, scale):
    df = table(data_root, scale, "patients")
    cols = [c for c in df.columns if c != "record_id" and df[c].dtype.kind in "if"]
    x = df[cols].astype(float)
    unit, fifth = nearest(x.fillna(x.median()).fillna(0).to_numpy(), df.record_id, 5)
    place = {r: i for i, r in enumerate(df.record_id)}
    rows = patients.similar_patients(spark, os.path.join(data_root, scale)).toPandas()
    a, b = rows.record_id.map(place).to_numpy(), rows.neighbour_id.map(place).to_numpy()
    assert (a != b).all() and not rows.duplicated(["record_id", "neighbour_id"]).any()
    assert rows.groupby("record_id")["rank"].apply(lambda r: sorted(r) == [1, 2, 3, 4, 5]).all() and rows.record_id.nunique() == len(df)
    assert np.allclose(rows.cosine, (unit[a] * unit[b]).sum(axis=1), atol=1e-12)
    assert (rows.cosine >= fifth[a] - 1e-12).all()


def test_thousands_of_fits_match_numpy(spark):
    rng = np.random.default_rng(1)
    n, groups = 60_000, 4_000
    g = np.where(rng.random(n) < 0.3, 7, rng.integers(0, groups, n))  # one group holds a third
    x = rng.normal(size=(n, 3)).round(3)
    x[g % 5 == 0, 2] = 2 * x[g % 5 == 0, 0]  # a dependent column in every fifth group
    y = x @ [2.0, -1.0, 0.5] + rng.normal(size=n) * 0.1
    df = spark.createDataFrame(pd.DataFrame({"g": g, "a": x[:, 0], "b": x[:, 1], "c": x[:, 2], "y": y})).withColumn("g", F.when(F.col("g") != 9, F.col("g")))
    got = {}
    for r in least_squares(df, ["a", "b", "c"], "y", by=["g"]).collect():
        got.setdefault(9 if r.g is None else r.g, {})[r.feature] = r
    assert len(got) == len(set(g))
    for k in [7, 9, 0, *range(1, groups, 97)]:
        here = g == k
        if here.any():
            assert np.allclose([got[k][c].weight for c in "abc"], solve(x[here], y[here]), atol=1e-8)
            assert (got[k]["a"].n_rows, got[k]["a"]["rank"]) == (here.sum(), np.linalg.matrix_rank(x[here]))
    assert matrix_rank(df, ["a", "b", "c"], by=["g"]).count() == len(got)


def test_previous_row_across_runs(spark):
    rows = [("a", i, i * 10) for i in (1, 2, 9, 31)] + [("b", 5, None), ("b", 25, 7), (None, 3, 1), (None, 40, 2)]
    found = with_previous(spark.createDataFrame(rows, "k string, t int, v int"), ["k"], "t", ["v"], F.floor(F.col("t") / 10)).collect()
    assert {(r.k, r.t): r.v_before for r in found} == {("a", 1): None, ("a", 2): 10, ("a", 9): 20, ("a", 31): 90, ("b", 5): None, ("b", 25): None,
                                                       (None, 3): None, (None, 40): 1}


def test_overlap_of_sets_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("tabsight.operators.overlap.BLOCK", 5)
    rng = np.random.default_rng(2)
    owned = {k: set(rng.choice(60, rng.integers(1, 50), replace=False).tolist()) for k in range(6)} | {8: {1}, 9: set()}
    rows = [(k, f"m{m}") for k, members in owned.items() for m in members for _ in range(2)] + [(None, "m1"), (1, None)]
    sets = spark.createDataFrame([(k,) for k in owned if k != 8], "k long")
    found = set_similarity(spark.createDataFrame(rows, "k long, m string"), sets, "k", "m").collect()
    everyone = set().union(*owned.values())
    assert len(found) == 21
    for r in found:
        a, b = owned[r.a], owned[r.b]
        assert (r.f11, r.f10, r.f01, r.f00) == (len(a & b), len(a - b), len(b - a), len(everyone - a - b))
        assert r.jaccard == len(a & b) / len(a | b) and r.smc == (r.f11 + r.f00) / len(everyone)


def test_class_odds_leave_unknown_flags_out(spark):
    df = spark.createDataFrame([("x", 1, 0), ("x", 0, 0), ("y", 0, None), ("y", None, 0)], "label string, f int, g int")
    rows = {(r.flag, r.label): tuple(r)[2:] for r in class_odds_by_flag(df, {c: F.col(c) == 1 for c in "fg"}, "label").collect()}
    assert rows == {("f", "x"): (1, 2, 1.0, 0.5, 2.0), ("f", "y"): (1, 2, 0.0, 0.5, 0.0), ("g", "x"): (0, 3, None, 2 / 3, None), ("g", "y"): (0, 3, None, 1 / 3, None)}


def test_neighbours_are_the_same_when_crowded_cells_are_cut(spark, monkeypatch):
    rng = np.random.default_rng(5)
    x = np.vstack([rng.normal(size=(400, 3)) * 0.01, rng.normal(size=(200, 3)) * 50])
    train = spark.createDataFrame([(i, *map(float, v), "a") for i, v in enumerate(x)], "id long, a double, b double, c double, label string")
    asked = [[0.0, 0.0, 0.0], [90.0, 90.0, 90.0], [0.005, 0.0, 0.01], [-30.0, 1.0, 2.0]]
    queries = spark.createDataFrame([(i, *q) for i, q in enumerate(asked)], "id long, a double, b double, c double")
    monkeypatch.setattr("tabsight.operators.neighbors.ENTRIES_PER_PART", 25)
    got = {}
    for r in knn_join(queries, train, "id", ["a", "b", "c"], k=4).orderBy("id", "rank").collect():
        got.setdefault(r.id, []).append(r.neighbour_id)
    assert got == {i: np.argsort(((x - q) ** 2).sum(axis=1))[:4].tolist() for i, q in enumerate(asked)}


@pytest.mark.parametrize("scale", SCALES)
def test_fits_over_all_rows(spark, data_root, scale):
    tables, rows = os.path.join(data_root, scale), table(data_root, scale, "bills")
    full = rows.dropna(subset=[*GOODS, "payment_rs"])
    weights = lambda found: [{r.feature: r.weight for r in found.collect()}[c] for c in GOODS]
    assert np.allclose(weights(bills.purchase_unit_costs(spark, tables)), solve(full[GOODS].to_numpy(float), full.payment_rs.to_numpy()))
    known = rows.dropna(subset=GOODS)
    assert np.allclose(weights(bills.bill_label_weights(spark, tables)), solve(known[GOODS].to_numpy(float), (known.payment_rs > 200).to_numpy(float)))
    assert tuple(bills.purchase_matrix_rank(spark, tables).first()) == (len(known), 3)
    got = {(r.shop_id, r.feature): r for r in bills.shop_unit_costs(spark, tables).collect()}
    for shop, here in full.groupby("shop_id"):
        x = here[GOODS].to_numpy(float)
        assert np.allclose([got[shop, c].weight for c in GOODS], solve(x, here.payment_rs.to_numpy()), atol=1e-6)
        assert (got[shop, "candies"]["rank"], got[shop, "candies"].n_rows) == (np.linalg.matrix_rank(x), len(x))
    assert len(got) == 3 * full.shop_id.nunique()


def near_rank(values, found, p, tolerance):
    """Whether ``found`` is one of the values and stands within tolerance x m ranks of ceil(p m)."""
    values, target = np.sort(values), math.ceil(p * len(values))
    low, high = np.searchsorted(values, found, "left") + 1, np.searchsorted(values, found, "right")
    return high >= low and low - tolerance * len(values) <= target <= high + tolerance * len(values)


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_quantiles(spark, data_root, scale):
    tables, df = os.path.join(data_root, scale), table(data_root, scale, "patients")
    values = {c: df[c].dropna().to_numpy(float) for c in df.columns if df[c].dtype.kind in "if"}
    for r in patients.approx_patient_quartiles(spark, tables).collect():
        assert all(near_rank(values[r.column_name], r[q], p, 0.001) for q, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)))
    rows = patients.approx_patient_outliers(spark, tables).collect()
    assert {r.column_name for r in rows} == set(values)
    for r in rows:
        x = values[r.column_name]
        assert near_rank(x, r.q1, 0.25, 0.001) and near_rank(x, r.q3, 0.75, 0.001)
        assert r.lower_fence == r.q1 - 1.5 * (r.q3 - r.q1) and r.upper_fence == r.q3 + 1.5 * (r.q3 - r.q1)
        assert r.n_outliers == ((x < r.lower_fence) | (x > r.upper_fence)).sum()
    paid = table(data_root, scale, "bills").dropna(subset=["payment_rs"]).groupby("customer_code").payment_rs
    medians = bills.approx_payment_median_by_customer(spark, tables).collect()
    assert {r.customer_code: r.n_values for r in medians} == paid.size().to_dict()
    groups = {k: v.to_numpy() for k, v in paid}
    assert all(near_rank(groups[r.customer_code], r.median, 0.5, 0.01) for r in medians)
