"""Weighting, splitting, assembling and scaling jobs that prepare training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.functions.split import split_side, split_side_sql
from txnguard.functions.values import all_finite, all_finite_sql
from txnguard.layout import FEATURES, ID, LABEL
from txnguard.operators import features, sampling
from txnguard.plans import report
from txnguard.plans.sql_fragments import SPLIT_SQL, VALID_SQL
from txnguard.sources.tables import card_txns
from txnguard.workspace import dataset_dir, new_run_dir


def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled rows with weight 1 (normal) or ratio + 1 (fraud), ratio over the whole table."""
    return sampling.with_class_weights(card_txns(spark, base_dir))


def class_weights_train_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled rows with their split and a weight whose ratio is measured on the training side."""
    df = sampling.with_hash_split(card_txns(spark, base_dir)).where(F.col(LABEL).isin(0, 1))
    _, _, ratio = sampling.fraud_ratio(df.where(F.col("split") == "train"))
    return df.withColumn("weight", sampling.weight_column(ratio))


def class_weight_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and total weight per class: n0 for normal and n0 + n1 for fraud; no rows when there is no fraud."""
    return sampling.balanced_weight_totals(card_txns(spark, base_dir))


def hash_train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row with its side of the id-hash 80/20 split."""
    return sampling.with_hash_split(card_txns(spark, base_dir))


def random_split_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sizes of a seeded random 80/20 split without an id."""
    return sampling.random_split_sizes(card_txns(spark, base_dir), 0.8, 42)


def split_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows on each side of the hash split."""
    return sampling.split_counts(card_txns(spark, base_dir))


def split_class_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per (side, label) of the hash split, missing labels included."""
    return sampling.split_counts(card_txns(spark, base_dir), by_class=True)


def assemble_feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """id, the 30 features as one array, and the label, for valid rows; invalid rows are counted."""
    df = card_txns(spark, base_dir)
    invalid = df.agg(F.count_if(~all_finite(FEATURES)).alias("n_invalid"))
    report(invalid, new_run_dir(spark, "assemble_feature_vectors"), "invalid_rows")
    return features.assemble_features(df)


def scaler_deviations(spark: SparkSession, base_dir: str, train_only: bool = False) -> DataFrame:
    """Sample standard deviation of each feature over valid rows (or the training side).

    The fitted deviations are saved with the dataset's models.
    """
    df = features.valid_rows(card_txns(spark, base_dir))
    if train_only:
        df = df.where(split_side(ID) == "train")
    dev = features.fit_deviations(df)
    out = dev.to_frame(spark)
    out.coalesce(1).write.mode("overwrite").parquet(dataset_dir(spark, base_dir, "models") + "/scaler_deviations")
    return out


def scale_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """id, label and x / s for each feature of every valid row (no centring)."""
    return features.scale_features(card_txns(spark, base_dir))


def prepare_training_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit, assemble, scale and split: one output row per valid row.

    The null audit, the count of invalid rows, the side counts and the
    deviations all come from a single aggregation over the table.
    """
    df = card_txns(spark, base_dir)
    # Validity and side are computed once per row here and read by every aggregate and by the output.
    flagged = df.selectExpr("*", f"{all_finite_sql(FEATURES)} AS _valid", f"{split_side_sql(ID)} AS _side")
    audit = flagged.selectExpr(
        *[f"count_if(`{c}` IS NULL) AS `null_{c}`" for c in df.columns],
        "count_if(NOT _valid) AS n_invalid",
        "count_if(_valid AND _side = 'train') AS n_train",
        "count_if(_valid AND _side = 'test') AS n_test",
        "count_if(_valid) AS n_valid",
        *[f"stddev_samp(CASE WHEN _valid THEN `{c}` END) AS _sd_{i}" for i, c in enumerate(FEATURES)],
    ).first()
    counts = [c for c in audit.asDict() if not c.startswith("_sd_")]
    figures = spark.createDataFrame([(c, audit[c]) for c in counts], "figure string, n_rows long")
    report(figures, new_run_dir(spark, "prepare_training_data"), "audit")
    dev = features.Deviations(tuple(FEATURES), tuple(audit[f"_sd_{i}"] for i in range(len(FEATURES))),
                              audit["n_valid"])
    return flagged.where("_valid").select(ID, features.scaled_array(dev).alias("features_scaled"), LABEL,
                                          F.col("_side").alias("split"))




# Reference SQL (DuckDB) stating what the preparation jobs return; tests compare the jobs with it.

_RATIO = ("CAST(count(*) FILTER (WHERE Class = 0) AS DOUBLE) / nullif(count(*) FILTER (WHERE Class = 1), 0)")

CLASS_WEIGHTS_SQL = f"""
WITH r AS (SELECT {_RATIO} AS ratio FROM card_txns)
SELECT t.*, CASE WHEN t.Class = 1 THEN r.ratio + 1 ELSE 1.0 END AS weight
FROM card_txns t, r WHERE t.Class IN (0, 1)"""

CLASS_WEIGHTS_TRAIN_RATIO_SQL = f"""
WITH s AS (SELECT *, {SPLIT_SQL} AS split FROM card_txns),
     r AS (SELECT {_RATIO} AS ratio FROM s WHERE split = 'train')
SELECT s.*, CASE WHEN s.Class = 1 THEN r.ratio + 1 ELSE 1.0 END AS weight
FROM s, r WHERE s.Class IN (0, 1)"""

CLASS_WEIGHT_TOTALS_SQL = """
WITH c AS (SELECT Class, count(*) AS n_rows FROM card_txns WHERE Class IN (0, 1) GROUP BY Class)
SELECT Class, n_rows, CAST(CASE WHEN Class = 1 THEN (SELECT sum(n_rows) FROM c) ELSE n_rows END AS DOUBLE) AS total_weight
FROM c WHERE (SELECT count(*) FROM c WHERE Class = 1) > 0"""

HASH_TRAIN_TEST_SPLIT_SQL = f"SELECT *, {SPLIT_SQL} AS split FROM card_txns"

SPLIT_COUNTS_SQL = f"SELECT {SPLIT_SQL} AS split, count(*) AS n_rows FROM card_txns GROUP BY 1"

SPLIT_CLASS_COUNTS_SQL = f"SELECT {SPLIT_SQL} AS split, Class, count(*) AS n_rows FROM card_txns GROUP BY 1, 2"

_FEATURE_LIST = "[" + ", ".join(FEATURES) + "]"

ASSEMBLE_FEATURE_VECTORS_SQL = f"SELECT txn_id, {_FEATURE_LIST} AS features, Class FROM card_txns WHERE {VALID_SQL}"

SCALER_DEVIATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{c}' AS feature, stddev_samp({c}) AS stddev FROM card_txns WHERE {VALID_SQL}"
    for i, c in enumerate(FEATURES)
)

_DEVS = "SELECT " + ", ".join(f"stddev_samp({c}) AS s_{c}" for c in FEATURES) + f" FROM card_txns WHERE {VALID_SQL}"
_SCALED = "[" + ", ".join(f"CASE WHEN s.s_{c} > 0 THEN t.{c} / s.s_{c} ELSE 0.0 END" for c in FEATURES) + "]"

SCALE_FEATURES_SQL = f"""
SELECT t.txn_id, t.Class, {_SCALED} AS features_scaled
FROM card_txns t, ({_DEVS}) s WHERE {VALID_SQL.replace('isfinite(', 'isfinite(t.')}"""

PREPARE_TRAINING_DATA_SQL = f"""
SELECT t.txn_id, {_SCALED} AS features_scaled, t.Class, {SPLIT_SQL.replace('txn_id', 't.txn_id')} AS split
FROM card_txns t, ({_DEVS}) s WHERE {VALID_SQL.replace('isfinite(', 'isfinite(t.')}"""
