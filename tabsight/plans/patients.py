"""Jobs over clinical thyroid records.

Columns are chosen by type: integer and floating columns are numeric (``record_id``
too, where a job profiles every column), string columns are categorical. The feature
columns for imputation, scaling and similarity are the numeric columns other than
``record_id``: age, the 14 flags and the 6 hormone values. ``t``/``f`` strings stay
categorical and ``?`` is a value, not a gap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsight.functions.vectors import cosine_cols
from tabsight.operators import clean, profile, stats
from tabsight.operators.neighbors import knn_join, majority_vote
from tabsight.operators.conditional import class_odds_by_flag
from tabsight.operators.encoding import encode_rows, fit_encoder
from tabsight.operators.overlap import binary_similarity
from tabsight.operators.sampling import exact_split
from tabsight.operators.sequence import with_successor
from tabsight.operators.similar import most_similar
from tabsight.plans.common import run_folder, write_table
from tabsight.sources.tables import read_clean

KEY = "record_id"
HORMONES = ["tsh", "t3", "tt4", "t4u", "fti", "tbg"]
CENTROID_HORMONES = ["tsh", "t3", "tt4", "t4u", "fti"]
# continuous measurements: age and the six laboratory values
MEASUREMENTS = ["age", "tsh", "t3", "tt4", "t4u", "fti", "tbg"]
FLAGS = ["on_thyroxine", "query_on_thyroxine", "on_antithyroid_medication", "sick", "pregnant", "thyroid_surgery", "i131_treatment",
         "query_hypothyroid", "query_hyperthyroid", "lithium", "goitre", "tumor", "hypopituitary", "psych"]
SPLIT_SEED = "42"
TEST_FRACTION = "0.3"


def read_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clinical records as loaded, NaN turned into NULL."""
    return read_clean(spark, tables_dir, "patients")


def feature_columns(df: DataFrame) -> list:
    return profile.numeric_columns(df, exclude=(KEY,))


def all_numeric(df: DataFrame) -> list:
    return profile.numeric_columns(df)


def patient_schema_profile(spark, tables_dir, out_dir=None) -> DataFrame:
    """Kind of every column and a one-hot suggestion for text columns (from the schema only)."""
    return profile.schema_profile(read_patients(spark, tables_dir)).select("position", "column_name", "kind", "encoding")


def patient_column_ranges(spark, tables_dir, out_dir=None) -> DataFrame:
    """Minimum and maximum of every numeric column."""
    df = read_patients(spark, tables_dir)
    return profile.column_ranges(df, all_numeric(df))


def patient_null_counts(spark, tables_dir, out_dir=None) -> DataFrame:
    """Missing values of every column and the row count."""
    return profile.null_counts(read_patients(spark, tables_dir))


def patient_quartiles(spark, tables_dir, out_dir=None) -> DataFrame:
    """Exact interpolated quartiles and IQR of every numeric column."""
    df = read_patients(spark, tables_dir)
    return profile.quartiles(df, all_numeric(df))


def lab_quartiles_by_referral(spark, tables_dir, out_dir=None) -> DataFrame:
    """Exact interpolated quartiles and IQR of age and each lab value per referral source.

    One referral source may hold a large share of the records; its quantiles are found
    from counted brackets, never by gathering its values in one task.
    """
    df = read_patients(spark, tables_dir)
    return profile.quartiles(df, MEASUREMENTS, by=["referral_source"])


def patient_iqr_outliers(spark, tables_dir, out_dir=None) -> DataFrame:
    """Values strictly outside the 1.5 IQR fences per numeric column."""
    df = read_patients(spark, tables_dir)
    out = profile.iqr_outliers(df, all_numeric(df))
    return out.select("column_name", "lower_fence", "upper_fence", "n_outliers")


def patient_binary_columns(spark, tables_dir, out_dir=None) -> DataFrame:
    """Whether each numeric column holds only 0 and 1."""
    df = read_patients(spark, tables_dir)
    return profile.binary_columns(df, all_numeric(df))


def approx_patient_quartiles(spark, tables_dir, out_dir=None, tolerance: float = 0.001) -> DataFrame:
    """Quartiles and median per numeric column within ``tolerance * m`` ranks."""
    df = read_patients(spark, tables_dir)
    return profile.approx_quartiles(df, all_numeric(df), tolerance)


def approx_patient_outliers(spark, tables_dir, out_dir=None, tolerance: float = 0.001) -> DataFrame:
    """IQR outliers per numeric column with approximate quartiles; counts are exact for the fences."""
    df = read_patients(spark, tables_dir)
    return profile.iqr_outliers(df, all_numeric(df), exact=False, tolerance=tolerance)


def patient_describe_numeric(spark, tables_dir, out_dir=None) -> DataFrame:
    """count, mean, sample std, extremes and quartiles of each raw feature column."""
    df = read_patients(spark, tables_dir)
    return profile.describe_numeric(df, feature_columns(df))


def patient_profile(spark, tables_dir, out_dir=None) -> DataFrame:
    """One-row-per-column profile of the records; writes the profile table."""
    out = profile.profile_table(read_patients(spark, tables_dir))
    return write_table(out, run_folder(spark, "patient_profile", out_dir) + "/profile")


def patient_impute_median(spark, tables_dir, out_dir=None) -> DataFrame:
    """Feature columns as double with gaps filled by each column's exact median."""
    df = read_patients(spark, tables_dir)
    cols = feature_columns(df)
    return clean.impute_median(df.select(KEY, *cols), cols)


def patient_impute_mode(spark, tables_dir, out_dir=None) -> DataFrame:
    """Text columns with gaps filled by each column's most frequent value."""
    df = read_patients(spark, tables_dir)
    cols = profile.string_columns(df)
    return clean.impute_mode(df.select(KEY, *cols), cols)


def patient_imputation(spark, tables_dir, out_dir=None) -> DataFrame:
    """Fill numeric gaps with medians and text gaps with modes; writes the filled table and fill values.

    Returns the missing counts of every column before and after.
    """
    df = read_patients(spark, tables_dir)
    nums, texts = feature_columns(df), profile.string_columns(df)
    root = run_folder(spark, "patient_imputation", out_dir)
    filled = clean.impute_mode(clean.impute_median(df, nums), texts)
    filled = write_table(filled, root + "/patients_imputed")
    write_table(clean.fill_values(df, nums, texts), root + "/fill_values")
    before = profile.null_counts(df).select("column_name", F.col("n_missing").alias("n_missing_before"))
    after = profile.null_counts(filled).select("column_name", F.col("n_missing").alias("n_missing_after"))
    return before.join(after, "column_name")


def patient_minmax_scale(spark, tables_dir, out_dir=None) -> DataFrame:
    """Feature columns rescaled to [0, 1] by their minimum and maximum."""
    df = read_patients(spark, tables_dir)
    cols = feature_columns(df)
    return clean.minmax_scale(df.select(KEY, *cols), cols)


def patient_scaler_stats(spark, tables_dir, out_dir=None) -> DataFrame:
    """The fitted state of min-max scaling: min, max and span of each feature column."""
    df = read_patients(spark, tables_dir)
    return clean.scaler_stats(df, feature_columns(df))


def patient_scaling(spark, tables_dir, out_dir=None) -> DataFrame:
    """Min-max scale the raw feature columns, write the table and its bounds, and describe it."""
    df = read_patients(spark, tables_dir)
    cols = feature_columns(df)
    root = run_folder(spark, "patient_scaling", out_dir)
    write_table(clean.scaler_stats(df, cols), root + "/scaler_stats")
    scaled = write_table(clean.minmax_scale(df, cols), root + "/patients_scaled")
    return profile.describe_numeric(scaled, cols)


def patient_clean_scale_describe(spark, tables_dir, out_dir=None) -> DataFrame:
    """Median-impute, min-max scale, write the result, then describe it."""
    df = read_patients(spark, tables_dir)
    cols = feature_columns(df)
    root = run_folder(spark, "patient_clean_scale", out_dir)
    result = write_table(clean.minmax_scale(clean.impute_median(df, cols), cols), root + "/patients_clean_scaled")
    return profile.describe_numeric(result, cols)


def age_central_tendency_by_referral(spark, tables_dir, out_dir=None) -> DataFrame:
    """Mean, median and mode of age per referral source; a mode tie goes to the age seen first."""
    df = read_patients(spark, tables_dir)
    return stats.central_tendency(df, "age", ["referral_source"], KEY)


def hormone_moments_by_diagnosis(spark, tables_dir, out_dir=None) -> DataFrame:
    """Mean, population variance and stddev of each hormone per diagnosis code."""
    return stats.moments(read_patients(spark, tables_dir), HORMONES, by=["diagnosis"], name_col="hormone")


def diagnosis_class_profile(spark, tables_dir, out_dir=None) -> DataFrame:
    """Centroid and spread of the five hormone values per diagnosis code (complete rows)."""
    return stats.class_profile(read_patients(spark, tables_dir), CENTROID_HORMONES, "diagnosis")


def diagnosis_centroid_distances(spark, tables_dir, out_dir=None) -> DataFrame:
    """Distance between the hormone centroids of every pair of diagnosis codes."""
    prof = stats.class_profile(read_patients(spark, tables_dir), CENTROID_HORMONES, "diagnosis")
    return stats.centroid_distance(prof, "diagnosis")


def diagnosis_knn_classify(spark, tables_dir, out_dir=None, k: int = 3) -> DataFrame:
    """3-NN diagnosis of every held-out record from the five hormone values."""
    df = read_patients(spark, tables_dir)
    rows = stats.complete_rows(df, CENTROID_HORMONES).where(F.col("diagnosis").isNotNull())
    rows = rows.select(KEY, *CENTROID_HORMONES, F.col("diagnosis").alias("label"))
    root = run_folder(spark, "diagnosis_knn", out_dir)
    split = write_table(exact_split(rows, KEY, TEST_FRACTION, SPLIT_SEED, work_dir=root), root + "/split")
    test, train = split.where("split = 'test'"), split.where("split = 'train'")
    nb = write_table(knn_join(test, train, KEY, CENTROID_HORMONES, k=k, label="label", work_dir=root),
                     root + "/neighbours")
    votes = majority_vote(nb, KEY, k=k)
    return test.select(KEY, F.col("label").alias("actual")).join(votes, KEY, "left").select(KEY, "actual", "predicted")


def _imputed_features(df: DataFrame) -> tuple:
    cols = feature_columns(df)
    return clean.impute_median(df.select(KEY, *cols), cols), cols


def similar_patients(spark, tables_dir, out_dir=None, k: int = 5) -> DataFrame:
    """The k other records most similar to each record, by the cosine of their median-filled feature columns.

    A column without any value counts as 0 everywhere; records that are 0 in all columns are left out.
    """
    filled, cols = _imputed_features(read_patients(spark, tables_dir))
    root = run_folder(spark, "similar_patients", out_dir)
    vectors = write_table(filled.select(KEY, F.array(*[F.coalesce(F.col(c), F.lit(0.0)) for c in cols]).alias("vector")),
                          root + "/vectors")
    return write_table(most_similar(vectors, KEY, "vector", k, work_dir=root), root + "/neighbours")


def _binary_counts(a: list, b: list) -> dict:
    def count(x, y):
        terms = [((F.col(p) == x) & (F.col(q) == y)).cast("long") for p, q in zip(a, b)]
        out = F.lit(0).cast("long")
        for t in terms:
            out = out + t
        return out
    return {"f11": count(1, 1), "f00": count(0, 0), "f10": count(1, 0), "f01": count(0, 1)}


def _similarity_columns(counts: dict) -> list:
    return [v.alias(k) for k, v in counts.items()] + binary_similarity(*[counts[k] for k in ("f11", "f10", "f01", "f00")])


def patient_pair_binary_similarity(spark, tables_dir, out_dir=None) -> DataFrame:
    """Binary match counts, Jaccard and simple matching of each record with the next record."""
    df = read_patients(spark, tables_dir)
    binary = profile.binary_column_names(df, all_numeric(df))
    pairs = with_successor(df.select(KEY, *[c for c in binary if c != KEY]), KEY, binary)
    counts = _binary_counts(binary, [c + "_next" for c in binary])
    return pairs.select(F.col(KEY).alias("record_a"), F.col(KEY + "_next").alias("record_b"), *_similarity_columns(counts))


def patient_pair_cosine(spark, tables_dir, out_dir=None) -> DataFrame:
    """Cosine similarity of each record with the next over median-imputed feature columns."""
    filled, cols = _imputed_features(read_patients(spark, tables_dir))
    pairs = with_successor(filled, KEY, cols)
    return pairs.select(F.col(KEY).alias("record_a"), F.col(KEY + "_next").alias("record_b"),
                        cosine_cols(cols, [c + "_next" for c in cols]).alias("cosine"))


def patient_cosine_matrix(spark, tables_dir, out_dir=None, n: int = 20) -> DataFrame:
    """Cosine of all ordered pairs among the first ``n`` records (heatmap data)."""
    filled, cols = _imputed_features(read_patients(spark, tables_dir))
    first = filled.orderBy(KEY).limit(n)
    first = first.withColumn("_pos", (F.row_number().over(Window.orderBy(KEY)) - 1).cast("int"))
    a = first.select(F.col("_pos").alias("i"), F.col(KEY).alias("record_i"), *[F.col(c).alias(f"a_{c}") for c in cols])
    b = first.select(F.col("_pos").alias("j"), F.col(KEY).alias("record_j"), *[F.col(c).alias(f"b_{c}") for c in cols])
    grid = a.crossJoin(b)  # at most n x n rows: the first n records only
    return grid.select("i", "j", "record_i", "record_j",
                       cosine_cols([f"a_{c}" for c in cols], [f"b_{c}" for c in cols]).alias("cosine"))


def patient_similarity(spark, tables_dir, out_dir=None) -> DataFrame:
    """Binary matches, Jaccard, simple matching and cosine of the first two records."""
    df = read_patients(spark, tables_dir)
    binary = profile.binary_column_names(df, all_numeric(df))
    filled, cols = _imputed_features(df)
    first = df.select(KEY, *[c for c in binary if c != KEY]).orderBy(KEY).limit(2)
    first = first.join(filled.select(KEY, *[F.col(c).alias(f"v_{c}") for c in cols]), KEY)
    ranked = first.withColumn("_pos", F.row_number().over(Window.orderBy(KEY)))
    keep = list(dict.fromkeys(binary + [f"v_{c}" for c in cols]))
    a = ranked.where("_pos = 1").select(F.col(KEY).alias("record_a"), *[F.col(c).alias(f"a_{c}") for c in keep if c != KEY],
                                         *([F.col(KEY).alias(f"a_{KEY}")] if KEY in binary else []))
    b = ranked.where("_pos = 2").select(F.col(KEY).alias("record_b"), *[F.col(c).alias(f"b_{c}") for c in keep if c != KEY],
                                         *([F.col(KEY).alias(f"b_{KEY}")] if KEY in binary else []))
    pair = a.crossJoin(b)  # one row each
    counts = _binary_counts([f"a_{c}" for c in binary], [f"b_{c}" for c in binary])
    cos = cosine_cols([f"a_v_{c}" for c in cols], [f"b_v_{c}" for c in cols])
    return pair.select("record_a", "record_b", *_similarity_columns(counts), cos.alias("cosine"))


def diagnosis_by_flag(spark, tables_dir, out_dir=None) -> DataFrame:
    """How much more often each diagnosis occurs among records with a clinical flag than among those without it."""
    df = read_patients(spark, tables_dir)
    return class_odds_by_flag(df, {c: F.col(c) == 1 for c in FLAGS}, "diagnosis")


def patient_model_table(spark, tables_dir, out_dir=None) -> DataFrame:
    """Feature vectors of the records with the diagnosis as label; writes them and what each position stands for."""
    df = read_patients(spark, tables_dir)
    root = run_folder(spark, "patient_model_table", out_dir)
    encoder = write_table(fit_encoder(df, [c for c in df.columns if c not in (KEY, "diagnosis")]), root + "/encoder")
    return write_table(encode_rows(df, encoder).select(KEY, "features", "diagnosis"), root + "/records")
