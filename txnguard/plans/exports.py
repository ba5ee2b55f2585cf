"""Jobs over headered CSV exports: type inference, strict and lenient typing, ingestion, publishing, scoring.

Each job reads all CSV files under ``<base_dir>/exports``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.functions.alerts import confidence_from_margin
from txnguard.functions.values import is_finite
from txnguard.layout import FEATURES, LABEL
from txnguard.operators import exports, scoring
from txnguard.plans import report
from txnguard.sources import topic
from txnguard.sources.csv_exports import read_export_files
from txnguard.sources.tables import scorer_coefs
from txnguard.workspace import new_run_dir, written


def export_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """(file_name, line_no, line) of all files under ``<base_dir>/exports``."""
    return read_export_files(spark, f"{base_dir.rstrip('/')}/exports")


def infer_export_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column types a reader infers from the export files, dirty lines included."""
    return exports.infer_schema(export_lines(spark, base_dir))


def cast_export_fields_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of lines whose every field is valid; refused lines are written and reported."""
    path = new_run_dir(spark, "cast_export_fields_strict")
    typed, refused = exports.split_checked(written(exports.check_lines(export_lines(spark, base_dir)), path + "/checked"))
    report(refused, path, "refused")
    return typed


def cast_export_fields_lenient(spark: SparkSession, base_dir: str) -> DataFrame:
    """A row for every non-header line, unreadable fields as null."""
    return exports.lenient_cast(export_lines(spark, base_dir))


def _message_value(df: DataFrame) -> F.Column:
    """JSON object with the 31 fields; NaN and infinities, which JSON numbers cannot carry, are left out."""
    fields = [F.when(is_finite(c), F.col(c)).alias(c) for c in FEATURES] + [F.col(LABEL)]
    return F.to_json(F.struct(*fields))


def publish_export_lines(spark: SparkSession, base_dir: str, servers: str | None = None, folder: str | None = None) -> DataFrame:
    """Each strictly valid export line as one keyless JSON message; refused lines are reported.

    Messages go to the broker when ``servers`` is given, else to text files in ``folder``, by default a new one.
    """
    path = new_run_dir(spark, "publish_export_lines")
    typed, refused = exports.split_checked(written(exports.check_lines(export_lines(spark, base_dir)), path + "/checked"))
    messages = written(typed.select("file_name", "line_no", _message_value(typed).alias("value")), path + "/messages")
    topic.publish(messages, servers=servers, folder=None if servers else folder or path + "/topic")
    report(refused, path, "refused")
    return messages


def ingest_transaction_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the exports into a typed table; quarantine unreadable lines; report outcome counts."""
    path = new_run_dir(spark, "ingest_transaction_exports")
    classified = written(exports.classify_lines(export_lines(spark, base_dir)), path + "/classified")
    typed, quarantine, counts = exports.split_classified(classified)
    typed.write.parquet(path + "/transactions")
    report(quarantine, path, "quarantine")
    report(counts, path, "outcomes")
    return spark.read.parquet(path + "/transactions")


def score_csv_exports(spark: SparkSession, base_dir: str, model_id: str = "linear_a", coefs_dir: str | None = None) -> DataFrame:
    """Score every readable export line with a saved linear scorer, kept in ``coefs_dir`` (default ``base_dir``)."""
    coefs = scoring.load_coefficients(scorer_coefs(spark, coefs_dir or base_dir), [model_id])[model_id]
    lines = exports.scorable(export_lines(spark, base_dir))
    m = scoring.margin(coefs)
    return lines.select("file_name", "line_no", F.when(m > 0, 1).otherwise(0).alias("prediction"),
                        confidence_from_margin(m).alias("confidence"))
