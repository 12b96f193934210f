"""Small exact cases for the operators, built in the tests, odd rows included."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabsight.functions.labels import encode_label, threshold_label
from tabsight.operators import evaluate, profile, stats
from tabsight.operators.counting import letter_histogram, pair_sum_count, top_letter, top_letter_by_group
from tabsight.operators.linalg import least_squares, matrix_power, matrix_power_sweep, matrix_rank
from tabsight.operators.neighbors import _in_same_cell, k_sweep_accuracy, knn_join, majority_vote
from tabsight.operators.quantiles import _count_brackets, exact_quantile_table
from tabsight.operators.sampling import exact_split
from tabsight.operators.sequence import with_successor

NAN = float("nan")


@pytest.fixture(scope="module")
def baskets(spark):
    rows = [(1, 10.0, 2.0, 4.0, 200.0), (2, 5.0, 1.0, 2.0, 100.0), (3, 15.0, 4.0, 3.0, 290.0), (4, 5.0, 6.0, 1.0, 330.0)]
    return spark.createDataFrame(rows, "id long, candies double, mangoes double, milk double, payment double")


def test_labels_threshold_is_strict_and_missing_is_poor(spark):
    df = spark.createDataFrame([(200.0,), (200.01,), (None,), (NAN,), (-5.0,)], "p double")
    got = [r[0] for r in df.select(threshold_label("p")).collect()]
    assert got == ["POOR", "RICH", "POOR", "POOR", "POOR"]
    codes = [r[0] for r in df.select(encode_label(threshold_label("p"), "RICH")).collect()]
    assert codes == [0, 1, 0, 0, 0]


def test_class_profile_and_centroid_distance(spark, baskets):
    df = baskets.withColumn("label", threshold_label("payment"))
    prof = {(r["label"], r["dim"]): r for r in stats.class_profile(df, ["candies", "mangoes", "milk"], "label").collect()}
    assert [prof[("POOR", d)]["centroid"] for d in range(3)] == [7.5, 1.5, 3.0]
    assert [prof[("RICH", d)]["spread"] for d in range(3)] == [5.0, 1.0, 1.0]
    dist = stats.centroid_distance(stats.class_profile(df, ["candies", "mangoes", "milk"], "label"), "label").collect()
    assert dist[0]["label_a"] == "POOR" and math.isclose(dist[0]["distance"], math.sqrt(19.5))


def test_least_squares_and_rank_match_numpy(spark, baskets):
    fit = {r["feature"]: r for r in least_squares(baskets, ["candies", "mangoes", "milk"], "payment").collect()}
    assert [round(fit[c]["weight"], 9) for c in ["candies", "mangoes", "milk"]] == [2.0, 50.0, 20.0]
    assert fit["candies"]["rank"] == 3 and fit["candies"]["n_rows"] == 4
    two = baskets.where("id <= 2")
    fit2 = {r["feature"]: r["weight"] for r in least_squares(two, ["candies", "mangoes", "milk"], "payment").collect()}
    assert np.allclose([fit2["candies"], fit2["mangoes"], fit2["milk"]], [50 / 3, 10 / 3, 20 / 3])
    assert matrix_rank(two, ["candies", "mangoes", "milk"]).collect()[0]["rank"] == 1


def test_least_squares_on_many_partitions_with_a_dependent_column(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(3000, 2))
    x = np.column_stack([x, x[:, 0] * 2.0])
    y = x @ np.array([1.0, -2.0, 0.5]) + rng.normal(scale=0.1, size=3000)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)], "a double, b double, c double, y double")
    df = df.repartition(7)
    fit = {r["feature"]: r for r in least_squares(df, ["a", "b", "c"], "y").collect()}
    want, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert np.allclose([fit[c]["weight"] for c in "abc"], want, atol=1e-8)
    assert fit["a"]["rank"] == 2


def test_least_squares_per_group_skips_incomplete_rows(spark):
    rows = [(1, 1.0, 2.0), (1, 2.0, 4.0), (1, None, 9.0), (2, 1.0, NAN), (2, 3.0, 3.0)]
    df = spark.createDataFrame(rows, "g long, x double, y double")
    fit = {r["g"]: r for r in least_squares(df, ["x"], "y", by=["g"]).collect()}
    assert math.isclose(fit[1]["weight"], 2.0) and fit[1]["n_rows"] == 2
    assert math.isclose(fit[2]["weight"], 1.0) and fit[2]["n_rows"] == 1


def test_moments_and_conditions(spark):
    rows = [("Wed", "Apr", 100.0, 0.02), ("Thu", "Apr", 110.0, -0.01), ("Wed", "May", 120.0, 0.0), ("Wed", "May", 140.0, -0.03)]
    df = spark.createDataFrame(rows, "day string, month string, price double, chg double")
    m = stats.moments(df, ["price"]).collect()[0]
    assert (m["mean"], m["variance"]) == (117.5, 218.75)


def test_histogram_edge_cases(spark):
    def bins(values):
        df = spark.createDataFrame([(v,) for v in values], "x double")
        return {r["bin"]: r for r in stats.histogram(df, "x", 10).collect()}
    h = bins([float(v) for v in range(11)])
    assert [h[i]["n"] for i in range(10)] == [1] * 9 + [2]
    h = bins([5.0, 5.0])
    assert h[0]["lo_edge"] == 4.5 and h[9]["hi_edge"] == 5.5 and h[5]["n"] == 2
    h = bins([0.0, 0.3, 1.0, None, NAN])
    assert [i for i in range(10) if h[i]["n"]] == [0, 2, 9]  # edge 3 is 3 * 0.1, just above 0.3
    assert sum(r["n"] for r in h.values()) == 3
    for r in h.values():
        assert r["lo_edge"] <= r["hi_edge"]


def test_value_range_and_central_tendency(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 9.0), ("b", 5.0), ("b", 3.0), ("b", 8.0)], "g string, x double")
    got = {r["g"]: r for r in stats.value_range(df, "x", ["g"]).collect()}
    assert got["a"]["value_range"] is None and got["a"]["status"] == "too_few"
    assert got["b"]["value_range"] == 5.0 and got["b"]["status"] == "ok"
    df = spark.createDataFrame([(1, 2.0), (2, 1.0), (3, 1.0), (4, 2.0), (5, None)], "k long, x double").withColumn("g", F.lit("g"))
    ct = stats.central_tendency(df, "x", ["g"], "k").collect()[0]
    assert (ct["mean"], ct["median"], ct["mode"], ct["n_values"]) == (1.5, 1.5, 2.0, 4)
    df = spark.createDataFrame([(1, "a", None), (2, "b", NAN), (3, "b", 4.0), (4, None, None)], "k long, g string, x double")
    ct = {r["g"]: tuple(r)[1:] for r in stats.central_tendency(df, "x", ["g"], "k").collect()}
    assert ct == {"a": (0, None, None, None), "b": (1, 4.0, 4.0, 4.0), None: (0, None, None, None)}


def test_pair_sum_count(spark):
    def pairs(values):
        df = spark.createDataFrame([(v,) for v in values], "v long")
        return pair_sum_count(df, "v", 10).collect()[0]["pairs"]
    assert pairs([-4, 14, 0, 10, 10, 11]) == 3  # negative, zero and a repeated partner
    assert pairs([5, 5, 5, 5]) == 6
    assert pairs([5, None, 6]) == 0


def test_top_letter(spark):
    df = spark.createDataFrame([(1, "Zebra, zoo ooze"), (2, "noon"), (3, "aAA"), (4, "12 !"), (5, None), (6, "éé é")],
                               "id long, t string")
    got = {r["id"]: (r["letter"], r["n"]) for r in top_letter(df, "id", "t").collect()}
    assert got == {1: ("o", 4), 2: ("o", 2), 3: ("A", 2), 4: (None, 0), 5: (None, 0), 6: ("é", 2)}


def test_top_letter_by_group_reads_documents_in_order(spark):
    rows = [("c", 2, 2, "bb"), ("c", 1, 1, "aab"), ("d", 1, 3, "xy")]
    df = spark.createDataFrame(rows, "g string, ts long, id long, t string")
    got = {r["g"]: (r["letter"], r["n"]) for r in top_letter_by_group(df, "g", ["ts", "id"], "t").collect()}
    # 'a' reaches 2 inside the first document, 'b' reaches 3 later
    assert got["c"] == ("b", 3)
    assert got["d"] == ("x", 1)


def test_split_sizes_are_exact(spark):
    for n, test in [(10, 3), (11, 4), (1, 1), (0, 0)]:
        df = spark.range(n).withColumnRenamed("id", "key")
        out = exact_split(df, "key", "0.3", "42")
        assert out.where("split = 'test'").count() == test
        assert out.count() == n
    big = exact_split(spark.range(5000).withColumnRenamed("id", "key"), "key", "0.3", "42")
    hashes = big.select("key", F.md5(F.concat(F.lit("42:"), F.col("key").cast("string"))).alias("h"), "split").collect()
    ordered = sorted(hashes, key=lambda r: (r["h"], r["key"]))
    assert [r["split"] for r in ordered] == ["test"] * 1500 + ["train"] * 3500


@pytest.mark.parametrize("max_ranked", [1_000_000, 0])
def test_split_cut_inside_crowded_buckets_matches_sorting(spark, monkeypatch, max_ranked):
    import hashlib

    from tabsight.operators import sampling

    # 300,000 keys put several rows in every 16-bit bucket; max_ranked = 0 forces the second level
    monkeypatch.setattr(sampling, "MAX_RANKED", max_ranked)
    n = 300_000
    out = exact_split(spark.range(n).withColumnRenamed("id", "key"), "key", "0.3", "42")
    test_keys = {r[0] for r in out.where("split = 'test'").select("key").collect()}
    ordered = sorted((hashlib.md5(f"42:{k}".encode()).hexdigest(), k) for k in range(n))
    assert test_keys == {k for _, k in ordered[:90_000]}
    assert out.count() == n


def test_knn_matches_brute_force_with_ties_and_outliers(spark):
    rng = np.random.default_rng(3)
    pts = np.round(rng.normal(size=(400, 3)) * [3, 1, 2], 0)
    pts[:5] = [[500, 0, 0], [0, -300, 1], [0, 0, 0], [0, 0, 0], [1, 1, 1]]
    rows = [(i, *map(float, p), "RICH" if i % 3 else "POOR") for i, p in enumerate(pts)]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double, label string")
    split = exact_split(df, "id", "0.3", "7")
    test, train = split.where("split = 'test'"), split.where("split = 'train'")
    got = knn_join(test, train, "id", ["a", "b", "c"], k=4, label="label").collect()
    tr = [(r["id"], np.array([r["a"], r["b"], r["c"]]), r["label"]) for r in train.collect()]
    want = {}
    for q in test.collect():
        v = np.array([q["a"], q["b"], q["c"]])
        ranked = sorted(((float(np.sqrt(((v - t) ** 2).sum())), i) for i, t, _ in tr))[:4]
        want[q["id"]] = [i for _, i in ranked]
    have = {}
    for r in sorted(got, key=lambda r: (r["id"], r["rank"])):
        have.setdefault(r["id"], []).append(r["neighbour_id"])
    assert have == want


def test_quantile_brackets_go_to_the_values(spark):
    values = spark.range(1000).select((F.col("id") % 2).cast("int").alias("_ci"), F.col("id").cast("double").alias("_x"))
    bounds = spark.createDataFrame([(0, 0, 10.0, 20.0), (1, 0, 0.0, 4.0)], "_ci int, _j int, _lo double, _hi double")
    counts = _count_brackets(values, bounds, ["_ci"])
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert sorted(map(tuple, counts.collect())) == [(0, 0, 5, 6), (1, 0, 0, 2)]


def test_cells_of_queries_are_not_broadcast(spark):
    cells = spark.range(100).select(F.lit(0).alias("_lvl"), (F.col("id") % 5).alias("_c0"), "id")
    met = _in_same_cell(cells.withColumnRenamed("id", "q"), cells, ["_lvl", "_c0"])
    plan = met._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert met.count() == 5 * 20 * 20


def test_vote_ties_go_to_smallest_label_and_sweep_agrees(spark):
    train = spark.createDataFrame([(1, 0.0, "RICH"), (2, 2.0, "POOR"), (3, 3.0, "RICH")], "id long, x double, label string")
    query = spark.createDataFrame([(10, 1.0)], "id long, x double")
    nb = knn_join(query, train, "id", ["x"], k=3, label="label")
    preds = [majority_vote(nb, "id", k=k).collect()[0]["predicted"] for k in (1, 2, 3)]
    assert preds == ["RICH", "POOR", "RICH"]
    truth = spark.createDataFrame([(10, "RICH")], "id long, actual string")
    acc = {r["k"]: r["accuracy"] for r in k_sweep_accuracy(nb, truth, "id", 4).collect()}
    assert acc == {1: 1.0, 2: 0.0, 3: 1.0, 4: 1.0}


def test_binary_metrics(spark):
    rows = [("RICH", "RICH")] * 3 + [("POOR", "POOR")] * 2 + [("POOR", "RICH")] + [("RICH", "POOR")] * 2
    m = evaluate.binary_metrics(spark.createDataFrame(rows, "actual string, predicted string"), "RICH").collect()[0]
    assert (m["tp"], m["tn"], m["fp"], m["fn"]) == (3, 2, 1, 2)
    assert math.isclose(m["accuracy"], 5 / 8) and math.isclose(m["precision"], 3 / 4)
    assert math.isclose(m["recall"], 3 / 5) and math.isclose(m["f1"], 2 / 3)
    only_tn = evaluate.binary_metrics(spark.createDataFrame([("POOR", "POOR")], "actual string, predicted string"), "RICH")
    r = only_tn.collect()[0]
    assert r["accuracy"] == 1.0 and r["precision"] is None and r["recall"] is None and r["f1"] is None
    cm = evaluate.confusion_matrix(spark.createDataFrame(rows, "actual string, predicted string")).collect()
    assert len(cm) == 4 and sum(r["n"] for r in cm) == 8


@pytest.fixture(scope="module")
def records(spark):
    rows = [(1, 1.0, 7, "b", 1, 0, 1, 1, "t"), (2, 2.0, 7, "a", 1, 0, 0, None, "f"), (3, 3.0, 7, "b", 0, 1, 0, 0, "t"),
            (4, 4.0, 7, "a", 0, 1, 1, 1, "?"), (5, 100.0, 7, None, 1, 0, 0, 0, "f"), (6, None, 7, None, 0, 0, 1, 1, "t")]
    return spark.createDataFrame(rows, "id long, x double, const int, cat string, b1 int, b2 int, b3 int, gappy int, flag string")


def test_profile_quartiles_outliers_and_binary(spark, records):
    q = {r["column_name"]: r for r in profile.quartiles(records, ["x"]).collect()}
    assert (q["x"]["q1"], q["x"]["median"], q["x"]["q3"]) == (2.0, 3.0, 4.0)
    o = profile.iqr_outliers(records, ["x"]).collect()[0]
    assert o["n_outliers"] == 1
    b = {r["column_name"]: r["is_binary"] for r in profile.binary_columns(records, profile.numeric_columns(records)).collect()}
    assert [c for c, v in b.items() if v] == ["b1", "b2", "b3"]
    prof = {r["column_name"]: r for r in profile.profile_table(records).collect()}
    assert prof["x"]["mean"] == 22.0 and prof["x"]["variance"] == 1522.0 and prof["flag"]["n_missing"] == 0
    assert prof["cat"]["kind"] == "categorical" and prof["cat"]["encoding"] == "one-hot"


def test_approx_quartiles_stay_within_rank_tolerance(spark):
    rng = np.random.default_rng(11)
    values = np.round(rng.lognormal(size=20000), 3)
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(5)
    row = profile.approx_quartiles(df, ["x"], 0.001).collect()[0]
    s = np.sort(values)
    m = len(s)
    for p, v in [(0.25, row["q1"]), (0.5, row["median"]), (0.75, row["q3"])]:
        target = math.ceil(p * m)
        positions = np.nonzero(s == v)[0] + 1
        assert positions.size and min(abs(positions - target)) <= 0.001 * m


def test_successor_pairs_cross_blocks(spark, monkeypatch):
    from tabsight.operators import sequence

    monkeypatch.setattr(sequence, "ROWS_PER_BLOCK", 7)
    ids = [3, 1, 10, 22, 5, 8, 40, 41, 13, 2, 90, 60, 33, 34, 35, 36, 37, 70, 71, 72]
    df = spark.createDataFrame([(i, i * 10) for i in ids], "k long, v long")
    got = sorted((r["k"], r["k_next"], r["v_next"]) for r in with_successor(df, "k", ["v"]).collect())
    s = sorted(ids)
    assert got == [(a, b, b * 10) for a, b in zip(s, s[1:])]


def test_matrix_powers(spark):
    cells = spark.createDataFrame([(1, 2, 0, 0, -2), (1, 2, 0, 1, 5), (1, 2, 1, 0, 1), (1, 2, 1, 1, 3), (1, 2, 1, 1, 3)],
                                  "matrix_id long, size long, row_idx long, col_idx long, value long")
    sq = {(r["row_idx"], r["col_idx"]): r["value"] for r in matrix_power(cells, 2).collect()}
    assert sq == {(0, 0): 9, (0, 1): 5, (1, 0): 1, (1, 1): 14}
    ident = {(r["row_idx"], r["col_idx"]): r["value"] for r in matrix_power(cells, 0).collect()}
    assert ident == {(0, 0): 1, (1, 1): 1}
    sweep = {(r["exponent"], r["row_idx"], r["col_idx"]): r["value"] for r in matrix_power_sweep(cells, 3).collect()}
    cube = {(r["row_idx"], r["col_idx"]): r["value"] for r in matrix_power(cells, 3).collect()}
    assert {k[1:]: v for k, v in sweep.items() if k[0] == 3} == cube


def test_matrix_power_overflow_raises(spark):
    big = 2 ** 40
    cells = spark.createDataFrame([(1, 1, 0, 0, big)], "matrix_id long, size long, row_idx long, col_idx long, value long")
    with pytest.raises(Exception):
        matrix_power(cells, 2).collect()


def _numpy_quantiles(values, probs):
    v = np.array([x for x in values if x is not None and not math.isnan(x)], dtype=float)
    return None if len(v) == 0 else [float(np.quantile(v, p)) for p in probs]


@pytest.mark.parametrize("accuracy,max_inside", [(100_000, 2_000_000), (100, 40)])
def test_exact_quantile_table_matches_numpy(spark, tmp_path, accuracy, max_inside):
    # groups: a hot one with heavy ties, a NULL key, a tiny one; y is empty in group 'c'
    rng = np.random.default_rng(7)
    rows = []
    for i in range(6000):
        g = "a" if i % 3 else ("b" if i % 2 else None)
        x = float(rng.integers(0, 40)) if i % 5 else float(rng.normal())
        y = NAN if i % 11 == 0 else (None if i % 13 == 0 else float(rng.exponential()))
        rows.append((g, x, y))
    rows += [("c", 1.0, None), ("c", 4.0, NAN)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]
    got = {(r["g"], r["column_name"]): r for r in exact_quantile_table(
        df, ["x", "y"], probs, by=["g"], work_dir=str(tmp_path), accuracy=accuracy, max_inside=max_inside).collect()}
    assert len(got) == 8
    for g in ["a", "b", None, "c"]:
        for c, i in [("x", 1), ("y", 2)]:
            vals = [r[i] for r in rows if r[0] == g]
            want = _numpy_quantiles(vals, probs)
            row = got[(g, c)]
            assert row["n_values"] == sum(1 for v in vals if v is not None and not math.isnan(v))
            if want is None:
                assert row["q"] is None
            else:
                assert row["q"] == pytest.approx(want, rel=1e-12, abs=1e-12)


def test_exact_quantile_table_without_groups_narrows_large_columns(spark, tmp_path):
    rng = np.random.default_rng(3)
    xs = [float(v) for v in rng.normal(size=5000)] + [NAN, None]
    df = spark.createDataFrame([(x, 1.0 if x is None else None) for x in xs], "x double, empty double")
    probs = [0.25, 0.5, 0.75]
    got = {r["column_name"]: r for r in exact_quantile_table(
        df, ["x", "empty"], probs, work_dir=str(tmp_path), accuracy=50, max_inside=30).collect()}
    assert got["x"]["n_values"] == 5000 and got["empty"]["n_values"] == 1
    assert got["x"]["q"] == pytest.approx(_numpy_quantiles(xs, probs), rel=1e-12, abs=1e-12)
    assert got["empty"]["q"] == [1.0, 1.0, 1.0]


def test_letter_histogram_counts_letters_and_texts(spark):
    rows = [(1, "aAb a!"), (2, "bé 3"), (3, None), (4, ""), (5, "ΣΣ")]
    df = spark.createDataFrame(rows, "id long, t string")
    got = {r["letter"]: (r["n"], r["n_texts"], r["share"]) for r in letter_histogram(df, "id", "t").collect()}
    assert got == {"a": (2, 1, 2 / 8), "A": (1, 1, 1 / 8), "b": (2, 2, 2 / 8), "é": (1, 1, 1 / 8),
                   "Σ": (2, 1, 2 / 8)}


def test_knn_with_an_empty_side_returns_no_rows(spark, tmp_path):
    q = spark.createDataFrame([(1, 0.0, 1.0), (2, 3.0, 4.0)], "id long, a double, b double")
    t = spark.createDataFrame([(10, 0.5, 1.0, "X")], "id long, a double, b double, label string")
    assert knn_join(q, t.limit(0), "id", ["a", "b"], k=2, work_dir=str(tmp_path)).collect() == []
    assert knn_join(q.limit(0), t, "id", ["a", "b"], k=2, work_dir=str(tmp_path)).collect() == []


def test_grouped_quantile_table_exact_and_approx_agree_on_odd_groups(spark):
    # odd group sizes: the approximate median targets rank ceil(m / 2), the middle value
    rows = [("a", float(v)) for v in [5, 1, 9, 3, 7]] + [("b", float(v)) for v in [2, 8, 4]] + [("b", NAN), (None, 6.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    exact = {r["g"]: (r["n_values"], r["q0"]) for r in profile.quantile_table(df, ["x"], [0.5], by=["g"]).collect()}
    approx = {r["g"]: (r["n_values"], r["q0"]) for r in
              profile.quantile_table(df, ["x"], [0.5], exact=False, tolerance=0.001, by=["g"]).collect()}
    assert exact == approx == {"a": (5, 5.0), "b": (3, 4.0), None: (1, 6.0)}


def test_pair_counts_stay_exact_above_doubles(spark):
    from tabsight.operators.counting import pair_sum_count

    # 200 million equal rows: their pairs exceed what a double holds exactly.
    rows = spark.range(200_000_001).selectExpr("5L AS v")
    assert pair_sum_count(rows, "v").first().pairs == 200_000_001 * 200_000_000 // 2
