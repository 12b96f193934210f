"""Jobs over the purchase bills of the shops.

A bill row holds the quantities bought (candies, mangoes in kg, milk packets) and the
payment in rupees. Bills arrive more than once: exact re-sends, and corrections that
share a bill_id with a later ``loaded_at``. Jobs that describe *rows* use every row as
loaded; jobs that model *bills* (splits, neighbours, classifiers) use the current
bills, one row per bill_id with the latest load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.functions.cleaning import all_present
from tabsight.functions.labels import encode_label, threshold_label
from tabsight.functions.vectors import minkowski_cols
from tabsight.operators import evaluate, stats
from tabsight.operators.clean import minmax_scale
from tabsight.operators.counting import pair_sum_count
from tabsight.operators.dedupe import latest_per_key
from tabsight.operators.linalg import least_squares, matrix_rank
from tabsight.operators.overlap import set_similarity
from tabsight.operators.neighbors import k_sweep_accuracy, knn_join, majority_vote
from tabsight.operators.profile import fences_by_group, within_fences
from tabsight.operators.quantiles import approx_quantiles
from tabsight.operators.sampling import exact_split
from tabsight.operators.segments import segment_rows
from tabsight.operators.sequence import rows_at
from tabsight.plans.common import run_folder, write_table
from tabsight.sources.tables import read_clean, read_table

QUANTITIES = ["candies", "mangoes_kg", "milk_packets"]
PAYMENT = "payment_rs"
RICH_THRESHOLD = 200
# a later load wins; then the larger payment and quantities, then note and channel
CURRENT_ORDER = ["loaded_at", "payment_rs", "candies", "milk_packets", "mangoes_kg", "note", "channel"]
# the table's row order used for positional access
ROW_ORDER = ["bill_id", "loaded_at", "payment_rs", "candies", "milk_packets", "mangoes_kg"]
SPLIT_SEED = "42"
TEST_FRACTION = "0.3"
K = 3
# rupees by which a payment may pass its shop's fences unnoticed
GAP_TOLERANCE = 0.01


def read_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bills as loaded, NaN turned into NULL."""
    return read_clean(spark, tables_dir, "bills")


def current_bills(bills: DataFrame) -> DataFrame:
    """One row per bill_id: the latest load, ties to larger payment, quantities, note, channel."""
    return latest_per_key(bills, ["bill_id"], CURRENT_ORDER)


def used_bills(bills: DataFrame) -> DataFrame:
    """Current bills with all three quantities present, labelled RICH or POOR."""
    cur = current_bills(bills.select("bill_id", *CURRENT_ORDER))
    return cur.where(all_present(*QUANTITIES)).select(
        "bill_id", *QUANTITIES, PAYMENT, threshold_label(PAYMENT, RICH_THRESHOLD).alias("label"))


def label_bill_customers(spark, tables_dir, out_dir=None) -> DataFrame:
    """Every bill row tagged RICH (payment above 200) or POOR; writes the labelled table."""
    bills = read_bills(spark, tables_dir)
    labelled = bills.withColumn("customer_category", threshold_label(PAYMENT, RICH_THRESHOLD))
    return write_table(labelled, run_folder(spark, "labelled_bills", out_dir) + "/labelled_bills")


def bill_label_codes(spark, tables_dir, out_dir=None) -> DataFrame:
    """The RICH/POOR label of every bill row as 1/0."""
    bills = read_bills(spark, tables_dir)
    return bills.select("bill_id", "loaded_at", PAYMENT,
                        encode_label(threshold_label(PAYMENT, RICH_THRESHOLD), "RICH").alias("is_rich"))


def bill_feature_vectors(spark, tables_dir, out_dir=None) -> DataFrame:
    """Each bill row's quantities as a feature vector (NULL if one is missing) and its payment."""
    bills = read_bills(spark, tables_dir)
    vec = F.when(all_present(*QUANTITIES), F.array(*[F.col(c).cast("double") for c in QUANTITIES]))
    return bills.select("bill_id", "loaded_at", vec.alias("features"), F.col(PAYMENT).alias("target"))


def bill_table_shape(spark, tables_dir, out_dir=None) -> DataFrame:
    """Rows of the purchase matrix, its three dimensions, and how many rows are complete."""
    bills = read_bills(spark, tables_dir)
    return bills.agg(F.count(F.lit(1)).alias("n_rows"), F.lit(len(QUANTITIES)).alias("n_dims"),
                     F.count_if(all_present(*QUANTITIES, PAYMENT)).alias("n_complete"))


def bill_feature_stats(spark, tables_dir, out_dir=None) -> DataFrame:
    """Mean, population variance and stddev of each quantity over complete rows."""
    return stats.feature_stats(read_bills(spark, tables_dir), QUANTITIES)


def _labelled_rows(spark, tables_dir) -> DataFrame:
    bills = read_bills(spark, tables_dir)
    return bills.select(*QUANTITIES, threshold_label(PAYMENT, RICH_THRESHOLD).alias("label"))


def bill_class_spread(spark, tables_dir, out_dir=None) -> DataFrame:
    """Centroid and spread of RICH and POOR rows per quantity; writes the class profile table."""
    profile = stats.class_profile(_labelled_rows(spark, tables_dir), QUANTITIES, "label")
    return write_table(profile, run_folder(spark, "bill_class_profile", out_dir) + "/class_profile")


def bill_centroid_distance(spark, tables_dir, out_dir=None) -> DataFrame:
    """Euclidean distance between the POOR and RICH centroids."""
    profile = stats.class_profile(_labelled_rows(spark, tables_dir), QUANTITIES, "label")
    return stats.centroid_distance(profile, "label")


def candy_histogram(spark, tables_dir, out_dir=None) -> DataFrame:
    """Ten-bin histogram of candies per bill row, with the mean and population variance."""
    return stats.histogram(read_bills(spark, tables_dir), "candies", 10, with_moments=True)


def payment_histogram(spark, tables_dir, out_dir=None) -> DataFrame:
    """Ten equal-width bins of payments, empty bins included."""
    return stats.histogram(read_bills(spark, tables_dir), PAYMENT, 10)


def candy_pair_sum_count(spark, tables_dir, out_dir=None) -> DataFrame:
    """Pairs of bill rows whose candy counts add up to ten."""
    return pair_sum_count(read_bills(spark, tables_dir), "candies", 10)


def payment_moments_by_shop(spark, tables_dir, out_dir=None) -> DataFrame:
    """Mean, population variance and stddev of payments per shop (unknown shops included)."""
    return stats.moments(read_bills(spark, tables_dir), [PAYMENT], by=["shop_id"])


def payment_range_by_customer(spark, tables_dir, out_dir=None) -> DataFrame:
    """max - min of each customer's payments, refused below three payments."""
    return stats.value_range(read_bills(spark, tables_dir), PAYMENT, by=["customer_code"], min_count=3)


def approx_payment_median_by_customer(spark, tables_dir, out_dir=None, tolerance: float = 0.01) -> DataFrame:
    """Median payment per customer within a rank error of ``tolerance * m``.

    Summaries are merged map-side, so the hot customer's rows never meet in one task.
    """
    bills = read_bills(spark, tables_dir)
    return (bills.where(F.col(PAYMENT).isNotNull()).groupBy("customer_code")
            .agg(F.count(PAYMENT).alias("n_values"), approx_quantiles(PAYMENT, [0.5], tolerance)[0].alias("median")))


def top_bills_per_customer(spark, tables_dir, out_dir=None, k: int = 3) -> DataFrame:
    """The k largest payments of every customer (distinct rows; ties by bill_id, loaded_at).

    ``dense_rank`` gives exact repeats the same rank, so the per-customer limit is
    applied before de-duplication and Spark's window group limit trims each task's
    rows before the shuffle; the hot customer sends at most k rows per task.
    """
    from pyspark.sql import Window

    bills = read_bills(spark, tables_dir).where(F.col(PAYMENT).isNotNull())
    w = Window.partitionBy("customer_code").orderBy(F.col(PAYMENT).desc(), "bill_id", "loaded_at")
    ranked = bills.select("customer_code", "bill_id", "loaded_at", PAYMENT,
                          F.dense_rank().over(w).alias("rank")).where(F.col("rank") <= k)
    return ranked.distinct().select("customer_code", F.col("rank").cast("int"), "bill_id", "loaded_at", PAYMENT)


def _row_order():
    return [F.col(c).asc_nulls_first() for c in ROW_ORDER]


def bill_row_at(spark, tables_dir, out_dir=None, positions=(0, 1)) -> DataFrame:
    """Bills at the given positions of the table order (bill_id, loaded_at, payment, quantities)."""
    bills = read_bills(spark, tables_dir)
    rows = rows_at(bills, _row_order(), list(positions))
    return rows.select("position", "bill_id", "loaded_at", "candies", "mangoes_kg", "milk_packets", PAYMENT)


def bill_minkowski_sweep(spark, tables_dir, out_dir=None, orders=range(1, 11)) -> DataFrame:
    """Minkowski distance of the first two bills' quantity vectors for orders 1..10."""
    bills = read_bills(spark, tables_dir)
    rows = rows_at(bills, _row_order(), [0, 1])
    a = rows.where("position = 0").select(*[F.col(c).alias(f"a_{c}") for c in QUANTITIES])
    b = rows.where("position = 1").select(*[F.col(c).alias(f"b_{c}") for c in QUANTITIES])
    pair = a.crossJoin(b)  # one row each
    ps = pair.select("*", F.explode(F.array(*[F.lit(int(p)) for p in orders])).alias("p"))
    ok = all_present(*[f"a_{c}" for c in QUANTITIES], *[f"b_{c}" for c in QUANTITIES])
    dist = minkowski_cols([f"a_{c}" for c in QUANTITIES], [f"b_{c}" for c in QUANTITIES], F.col("p"))
    return ps.select(F.col("p").cast("int"), F.when(ok, dist).alias("distance"))


def purchase_unit_costs(spark, tables_dir, out_dir=None) -> DataFrame:
    """Unit prices of the three goods by minimum-norm least squares without intercept; writes them."""
    fit = least_squares(read_bills(spark, tables_dir), QUANTITIES, PAYMENT)
    return write_table(fit.select("feature", "weight", "n_rows"),
                       run_folder(spark, "unit_costs", out_dir) + "/unit_costs")


def purchase_matrix_rank(spark, tables_dir, out_dir=None) -> DataFrame:
    """Numerical rank of the complete quantity rows."""
    return matrix_rank(read_bills(spark, tables_dir), QUANTITIES).select("n_rows", "rank")


def bill_label_weights(spark, tables_dir, out_dir=None) -> DataFrame:
    """Least-squares weights of the quantities against the 0/1 RICH label, over all rows."""
    bills = read_bills(spark, tables_dir).withColumn(
        "_is_rich", encode_label(threshold_label(PAYMENT, RICH_THRESHOLD), "RICH").cast("double"))
    return least_squares(bills, QUANTITIES, "_is_rich").select("feature", "weight", "n_rows")


def shop_unit_costs(spark, tables_dir, out_dir=None) -> DataFrame:
    """Per shop, unit prices by least squares over that shop's complete rows, with the rank."""
    fit = least_squares(read_bills(spark, tables_dir), QUANTITIES, PAYMENT, by=["shop_id"])
    return fit.select("shop_id", "feature", "weight", "rank", "n_rows")


def split_bills(spark, tables_dir, work_dir: str | None = None) -> DataFrame:
    """Used bills with ``split`` 'train' or 'test' (exactly ceil(0.3 n) test bills)."""
    return exact_split(used_bills(read_bills(spark, tables_dir)), "bill_id", TEST_FRACTION, SPLIT_SEED,
                       work_dir=work_dir)


def bill_train_test_split(spark, tables_dir, out_dir=None) -> DataFrame:
    """The reproducible 70/30 split of the used bills, with each bill's label; writes it."""
    root = run_folder(spark, "bill_split", out_dir)
    return _split_tables(spark, tables_dir, root).select("bill_id", "label", "split")


def _split_tables(spark, tables_dir, root) -> DataFrame:
    return write_table(split_bills(spark, tables_dir, work_dir=root), root + "/split")


def _neighbours(spark, split: DataFrame, root: str, k: int = K) -> DataFrame:
    test = split.where(F.col("split") == "test")
    train = split.where(F.col("split") == "train")
    nb = knn_join(test, train, "bill_id", QUANTITIES, k=k, label="label", work_dir=root)
    return write_table(nb, root + "/neighbours")


def _predictions(split: DataFrame, nb: DataFrame, k: int = K) -> DataFrame:
    votes = majority_vote(nb, "bill_id", k=k)
    test = split.where(F.col("split") == "test").select("bill_id", F.col("label").alias("actual"))
    return test.join(votes, "bill_id", "left").select("bill_id", "actual", "predicted")


def bill_nearest_neighbours(spark, tables_dir, out_dir=None) -> DataFrame:
    """The three nearest training bills of every test bill."""
    root = run_folder(spark, "bill_neighbours", out_dir)
    return _neighbours(spark, _split_tables(spark, tables_dir, root), root)


def bill_knn_classify(spark, tables_dir, out_dir=None) -> DataFrame:
    """3-NN prediction for every test bill; writes the predictions table."""
    root = run_folder(spark, "bill_knn", out_dir)
    split = _split_tables(spark, tables_dir, root)
    return write_table(_predictions(split, _neighbours(spark, split, root)), root + "/predictions")


def bill_knn_accuracy(spark, tables_dir, out_dir=None) -> DataFrame:
    """Share of test bills whose 3-NN prediction is right."""
    return evaluate.accuracy(bill_knn_classify(spark, tables_dir, out_dir))


def bill_confusion_matrix(spark, tables_dir, out_dir=None) -> DataFrame:
    """Actual x predicted counts of the 3-NN classifier, zeros included."""
    return evaluate.confusion_matrix(bill_knn_classify(spark, tables_dir, out_dir))


def bill_knn_evaluation(spark, tables_dir, out_dir=None) -> DataFrame:
    """Split, classify and evaluate with RICH as the positive class; writes all three tables."""
    root = run_folder(spark, "bill_knn_evaluation", out_dir)
    split = _split_tables(spark, tables_dir, root)
    preds = write_table(_predictions(split, _neighbours(spark, split, root)), root + "/predictions")
    return write_table(evaluate.binary_metrics(preds, "RICH"), root + "/metrics")


def bill_knn_accuracy_by_k(spark, tables_dir, out_dir=None, max_k: int = 25) -> DataFrame:
    """Test accuracy of the nearest-neighbour classifier for every k from 1 to ``max_k``.

    One exact neighbour search at ``max_k`` serves every k: the vote at k only looks at
    the first k neighbours, so the winners come from running vote counts.
    """
    root = run_folder(spark, "bill_knn_by_k", out_dir)
    split = _split_tables(spark, tables_dir, root)
    nb = _neighbours(spark, split, root, k=max_k)
    truth = split.where(F.col("split") == "test").select("bill_id", F.col("label").alias("actual"))
    return k_sweep_accuracy(nb, truth, "bill_id", max_k)


def shop_customer_overlap(spark, tables_dir, out_dir=None) -> DataFrame:
    """How far every two shops share their customers: match counts, Jaccard and simple matching."""
    visits = read_table(spark, tables_dir, "bills").select("shop_id", "customer_code")
    found = set_similarity(visits, read_table(spark, tables_dir, "shops").select("shop_id"), "shop_id", "customer_code")
    return found.withColumnsRenamed({"a": "shop_a", "b": "shop_b"})


def bill_classifier_comparison(spark, tables_dir, out_dir=None) -> DataFrame:
    """The 3-NN vote and the least-squares label weights, judged on the same held-out bills."""
    root = run_folder(spark, "bill_classifiers", out_dir)
    split = _split_tables(spark, tables_dir, root)
    is_rich = encode_label(F.col("label"), "RICH").cast("double")
    fit = least_squares(split.where("split = 'train'").withColumn("_is_rich", is_rich), QUANTITIES, "_is_rich").collect()
    weights = {r["feature"]: r["weight"] for r in fit}  # three numbers
    score = reduce(lambda a, b: a + b, [F.col(c) * F.lit(weights[c]) for c in QUANTITIES])
    linear = split.where("split = 'test'").select("bill_id", F.col("label").alias("actual"),
                                                  F.when(score > 0.5, "RICH").otherwise("POOR").alias("predicted"))
    judged = {"knn": _predictions(split, _neighbours(spark, split, root)), "linear": linear}
    knn, other = [evaluate.binary_metrics(rows, "RICH").select(F.lit(name).alias("method"), "*") for name, rows in judged.items()]
    return knn.unionByName(other)


def unit_prices(rows: DataFrame, by: list, names: list) -> DataFrame:
    """One row per group of ``rows``: the least-squares price of each quantity (``names``), rank and n_rows."""
    fit = least_squares(rows, QUANTITIES, PAYMENT, by=by)
    return fit.groupBy(*by).agg(*[F.max(F.when(F.col("feature") == q, F.col("weight"))).alias(n) for q, n in zip(QUANTITIES, names, strict=True)],
                                F.max("rank").alias("rank"), F.max("n_rows").alias("n_rows"))


def bill_payment_audit(spark, tables_dir, out_dir=None) -> DataFrame:
    """Every current bill against its shop's unit prices: missing payments estimated, unusual ones flagged.

    Prices are fitted on usual bills only, those within the interquartile fences of all columns. A payment is an outlier
    when it misses the expected one by more than the shop's usual bills do. Writes the prices and the audit.
    """
    root = run_folder(spark, "payment_audit", out_dir)
    bills = latest_per_key(read_bills(spark, tables_dir).select("bill_id", "shop_id", *CURRENT_ORDER), ["bill_id"], CURRENT_ORDER)
    current = write_table(bills.select("bill_id", "shop_id", *QUANTITIES, PAYMENT), root + "/current")
    usual = within_fences(current.where(all_present(*QUANTITIES, PAYMENT)), [*QUANTITIES, PAYMENT])
    costs = [f"{q}_price" for q in QUANTITIES]
    prices = write_table(unit_prices(usual, ["shop_id"], costs), root + "/unit_prices")
    expected = reduce(lambda a, b: a + b, [F.col(q) * F.col(c) for q, c in zip(QUANTITIES, costs, strict=True)])
    gap = F.col(PAYMENT) - F.col("expected")
    price = lambda rows: rows.join(prices.select("shop_id", *costs), "shop_id", "left").withColumn("expected", expected).withColumn("gap", gap)
    fences = write_table(fences_by_group(price(usual), ["gap"], by=["shop_id"]), root + "/gap_fences")
    audited = price(current).join(fences, "shop_id", "left")
    odd = (F.col("gap") < F.col("gap_low") - GAP_TOLERANCE) | (F.col("gap") > F.col("gap_high") + GAP_TOLERANCE)
    status = (F.when(F.col("expected").isNull(), "unpriced").when(F.col(PAYMENT).isNull(), "estimated")
              .when(odd, "outlier").otherwise("ok"))
    return write_table(audited.select("bill_id", "shop_id", PAYMENT, "expected", status.alias("status")), root + "/audit")


def customer_segments(spark, tables_dir, out_dir=None, k: int = 4) -> DataFrame:
    """Customers in k segments by the mean quantities of their usual bills; writes each segment's centroid and spread.

    Usual bills lie within the interquartile fences of each quantity. Quantities are compared on a scale from the smallest
    to the largest customer mean.
    """
    root = run_folder(spark, "customer_segments", out_dir)
    current = latest_per_key(read_bills(spark, tables_dir).select("bill_id", "customer_code", *CURRENT_ORDER), ["bill_id"], CURRENT_ORDER)
    current = write_table(current.where(all_present(*QUANTITIES)).select("customer_code", *QUANTITIES), root + "/current")
    means = within_fences(current, QUANTITIES).groupBy("customer_code").agg(
        F.count("*").alias("n_bills"), *[F.avg(c).alias(c) for c in QUANTITIES])
    means = write_table(means, root + "/means")
    scaled = [f"{c}_scaled" for c in QUANTITIES]
    rows = minmax_scale(means.select("*", *[F.col(c).alias(s) for c, s in zip(QUANTITIES, scaled, strict=True)]), scaled)
    found = segment_rows(write_table(rows, root + "/scaled"), scaled, k, "candies").drop(*scaled)
    found = write_table(found, root + "/customers")
    write_table(stats.class_profile(found, QUANTITIES, "segment"), root + "/segments")
    return found
