"""Profiling jobs over the batch transaction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.functions.values import all_finite
from txnguard.layout import FEATURES, ID, LABEL
from txnguard.operators import correlations, dedupe, drift, messages, profile, sampling
from txnguard.plans import report
from txnguard.plans.sql_fragments import VALID_SQL
from txnguard.sources.tables import card_txns, txn_messages
from txnguard.workspace import new_run_dir, written


def explore_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Schema, per-column statistics, row count, class counts and a five-row preview.

    Returns the statistics (one row per column but the id, with its type); the
    schema, counts and preview are reported.
    """
    df = card_txns(spark, base_dir)
    path = new_run_dir(spark, "explore_transactions")
    report(profile.schema_report(df), path, "schema")
    report(profile.row_count(df), path, "row_count")
    report(profile.class_distribution(df), path, "class_counts")
    report(profile.preview_rows(df), path, "preview")
    return profile.explore_profile(df, [c for c in df.columns if c != ID])


def schema_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each column of the table with its position, type name and nullability."""
    return profile.schema_report(card_txns(spark, base_dir))


def row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """The number of rows, every row counted."""
    return profile.row_count(card_txns(spark, base_dir))


def describe_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """count, mean, stddev, min and max of every column but the id, in one pass."""
    df = card_txns(spark, base_dir)
    return profile.describe_columns(df, [*FEATURES, LABEL])


def class_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per label value, with missing labels as their own group."""
    return profile.class_distribution(card_txns(spark, base_dir))


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls in every column, in table order, in one pass."""
    return profile.null_counts(card_txns(spark, base_dir))


def invalid_value_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls, NaN, infinities and valid values per feature and label column."""
    return profile.invalid_value_profile(card_txns(spark, base_dir), [*FEATURES, LABEL])


def invalid_feature_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose features cannot be assembled, with the columns at fault."""
    return profile.invalid_feature_rows(card_txns(spark, base_dir))


def imbalance_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud count, normal count and normal-to-fraud ratio over the whole table."""
    return sampling.imbalance_ratio(card_txns(spark, base_dir))


def preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five rows with the smallest txn_id."""
    return profile.preview_rows(card_txns(spark, base_dir), 5)


def feature_column_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model's input columns in table order."""
    return profile.feature_column_list(card_txns(spark, base_dir))


def repeated_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids in more than one row, telling exact repeats from conflicting rows."""
    return dedupe.repeated_ids(card_txns(spark, base_dir))


def dedupe_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct rows of the table."""
    return dedupe.dedupe_rows(card_txns(spark, base_dir))


def filter_by_class(spark: SparkSession, base_dir: str, value: int = 1) -> DataFrame:
    """Rows of one class (fraud by default)."""
    return sampling.filter_by_class(card_txns(spark, base_dir), value)


def fraud_rate_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions, frauds and fraud rate per hour of day of the feed clock (Time in seconds).

    Rows without a finite Time are left out; the rate is over rows labelled 0 or 1.
    """
    df = card_txns(spark, base_dir).where(F.abs(F.col("Time")) < F.lit(float("inf")))
    hour = F.pmod(F.floor(F.col("Time") / 3600), F.lit(24)).cast("int")
    counts = df.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(LABEL) == 1).alias("n_fraud"),
        F.count_if(F.col(LABEL) == 0).alias("n_normal"),
    )
    labelled = F.col("n_fraud") + F.col("n_normal")
    return counts.select("hour", "n_rows", "n_fraud", "n_normal",
                         F.when(labelled > 0, F.col("n_fraud") / labelled).alias("fraud_rate"))


#: Quantiles of Amount reported per class.
AMOUNT_QUANTILES = (0.5, 0.9, 0.99)


def amount_quantiles_by_class(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Rows, mean, approximate median, 90th and 99th percentiles and maximum of Amount per class.

    Rows with a finite Amount and a label of 0 or 1 count. Quantiles come from a
    mergeable sketch built map-side (relative rank error about 1/accuracy), so
    the normal class, which holds almost every row, never gathers in one task.
    """
    df = card_txns(spark, base_dir).where((F.abs(F.col("Amount")) < F.lit(float("inf"))) & F.col(LABEL).isin(0, 1))
    q = F.percentile_approx("Amount", list(AMOUNT_QUANTILES), accuracy)
    stats = df.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n_rows"), F.avg("Amount").alias("mean_amount"),
                                  q.alias("_q"), F.max("Amount").alias("max_amount"))
    return stats.select(LABEL, "n_rows", "mean_amount", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                        F.col("_q")[2].alias("p99"), "max_amount")


def feature_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The Pearson correlation of every pair of features, label included, over valid labelled rows.

    Finds redundant features and those that move with fraud.
    """
    rows = card_txns(spark, base_dir).where(all_finite(FEATURES) & F.col(LABEL).isin(0, 1))
    return correlations.correlations(rows, [*FEATURES, LABEL])


def feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each feature's distribution on the topic is from that in the transaction table.

    The distance is the two-sample Kolmogorov-Smirnov statistic: 0 for equal distributions, 1 for disjoint ones.
    A feature that drifted gives the scorers values that they were not trained on.
    """
    arrived = messages.decode_messages(txn_messages(spark, base_dir)).select(*FEATURES)
    arrived = written(arrived, new_run_dir(spark, "feature_drift"))
    found = drift.distances(card_txns(spark, base_dir), arrived, FEATURES)
    return found.select("feature", F.col("n_left").alias("n_table"), F.col("n_right").alias("n_topic"), "distance")


# Reference SQL (DuckDB) stating what the profiling jobs return; tests compare the jobs with it.

_STAT_COLUMNS = [*FEATURES, LABEL]

ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS n_rows FROM card_txns"

CLASS_DISTRIBUTION_SQL = "SELECT Class, CAST(count(*) AS BIGINT) AS n_rows FROM card_txns GROUP BY Class"

IMBALANCE_RATIO_SQL = """
SELECT count(*) FILTER (WHERE Class = 1) AS fraud_count,
       count(*) FILTER (WHERE Class = 0) AS normal_count,
       CASE WHEN count(*) FILTER (WHERE Class = 1) > 0
            THEN CAST(count(*) FILTER (WHERE Class = 0) AS DOUBLE) / count(*) FILTER (WHERE Class = 1) END AS ratio
FROM card_txns"""

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null FROM card_txns"
    for c in [ID, *FEATURES, LABEL]
)

DESCRIBE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS stddev, min(CAST({c} AS DOUBLE)) AS min, "
    f"max(CAST({c} AS DOUBLE)) AS max FROM card_txns"
    for c in _STAT_COLUMNS
)

INVALID_VALUE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE isnan(CAST({c} AS DOUBLE))) AS n_nan, "
    f"count(*) FILTER (WHERE isinf(CAST({c} AS DOUBLE))) AS n_infinite, "
    f"count(*) FILTER (WHERE isfinite(CAST({c} AS DOUBLE))) AS n_valid FROM card_txns"
    for c in _STAT_COLUMNS
)

_STATE = "CASE WHEN {c} IS NULL THEN 'null' WHEN isnan({c}) THEN 'nan' WHEN isinf({c}) THEN 'infinite' END"

INVALID_FEATURE_ROWS_SQL = f"""
SELECT txn_id, bad_columns, CASE WHEN len(kinds) = 1 THEN kinds[1] ELSE 'mixed' END AS reason
FROM (
  SELECT txn_id,
         list_filter([{", ".join(f"CASE WHEN ({_STATE.format(c=c)}) IS NOT NULL THEN '{c}' END" for c in FEATURES)}],
                     lambda x: x IS NOT NULL) AS bad_columns,
         list_distinct(list_filter([{", ".join(_STATE.format(c=c) for c in FEATURES)}], lambda x: x IS NOT NULL)) AS kinds
  FROM card_txns)
WHERE len(bad_columns) > 0"""

REPEATED_TRANSACTIONS_SQL = """
WITH d AS (SELECT *, count(*) AS c FROM card_txns GROUP BY ALL)
SELECT txn_id, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_distinct, count(*) > 1 AS conflicting
FROM d GROUP BY txn_id HAVING sum(c) > 1"""

DEDUPE_TRANSACTIONS_SQL = "SELECT DISTINCT * FROM card_txns"

FILTER_BY_CLASS_SQL = "SELECT * FROM card_txns WHERE Class = 1"

FRAUD_RATE_BY_HOUR_SQL = """
SELECT CAST(floor(Time / 3600) % 24 AS INTEGER) AS hour, count(*) AS n_rows,
       count(*) FILTER (WHERE Class = 1) AS n_fraud, count(*) FILTER (WHERE Class = 0) AS n_normal,
       CAST(count(*) FILTER (WHERE Class = 1) AS DOUBLE) / nullif(count(*) FILTER (WHERE Class IN (0, 1)), 0)
         AS fraud_rate
FROM card_txns WHERE isfinite(Time) GROUP BY 1"""

EXPLORE_TRANSACTIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{'int' if c == LABEL else 'double'}' AS data_type, count({c}) AS count, "
    f"avg(CAST({c} AS DOUBLE)) AS mean, stddev_samp(CAST({c} AS DOUBLE)) AS stddev, "
    f"min(CAST({c} AS DOUBLE)) AS min, max(CAST({c} AS DOUBLE)) AS max FROM card_txns"
    for c in _STAT_COLUMNS
)

SCHEMA_REPORT_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int'
                      ELSE lower(data_type) END AS data_type, true AS nullable
FROM information_schema.columns WHERE table_name = 'card_txns'"""

FEATURE_COLUMN_LIST_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ordinal_position) AS INTEGER) AS position, column_name
FROM information_schema.columns
WHERE table_name = 'card_txns' AND column_name NOT IN ('txn_id', 'Class', 'weight', 'split')"""

_PAIRED = [*FEATURES, LABEL]

FEATURE_CORRELATIONS_SQL = f"""
WITH v AS (SELECT * FROM card_txns WHERE Class IN (0, 1) AND {VALID_SQL})
""" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, "
    f"CASE WHEN max({a}) > min({a}) AND max({b}) > min({b}) THEN corr({a}, {b}) END AS correlation FROM v"
    for i, a in enumerate(_PAIRED) for b in _PAIRED[i + 1:])
