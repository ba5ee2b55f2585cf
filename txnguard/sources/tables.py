"""Read the Parquet tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def card_txns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The batch transaction table: txn_id, Time, V1..V28, Amount, Class."""
    return read_table(spark, base_dir, "card_txns")


def txn_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recorded records of the transactions topic, one row per delivery."""
    return read_table(spark, base_dir, "txn_messages")


def scorer_coefs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients of fixed linear scorers: model_id, term, coef."""
    return read_table(spark, base_dir, "scorer_coefs")
