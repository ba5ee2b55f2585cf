"""Decode, validate, quarantine and de-duplicate transaction topic records.

The same functions serve a batch read of recorded topic records and a
streaming read of the live topic: they are projections, filters and one
aggregation, with no Python in the per-record path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnguard.functions import payload
from txnguard.functions.payload import ACCEPTED
from txnguard.layout import FEATURES, ID, LABEL

DECODED_COLUMNS = ["partition", "offset", "key", "timestamp", ID, *FEATURES, LABEL]


def validate_records(records: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Every record with raw_text, reason (null when accepted) and its decoded fields.

    The payload is parsed once into typed fields and its shape is read from its
    top-level keys; the outcome is decided in the next projection. Both columns
    are used more than once there, so the optimizer keeps the projections apart
    instead of repeating a parse. Only records whose features are not all finite
    numbers take the slower VARIANT path.
    """
    base = ["partition", "offset", "key", "timestamp", "value", "raw_text"]
    text = "CAST(value AS STRING)"
    staged = records.selectExpr(
        "partition", "offset", "CAST(key AS STRING) AS key", "timestamp", "value", f"{text} AS raw_text",
        f"{payload.typed_parse_sql(text, features)} AS _d",
    )
    numbers = f"is_valid_utf8(raw_text) AND {payload.all_numbers_sql('_d', features)}"
    shaped = staged.selectExpr(*base, "_d", f"CASE WHEN {numbers} THEN 'numbers' ELSE {payload.shape_sql('raw_text')} END AS _shape")
    decided = shaped.selectExpr(*base, f"{payload.outcome_sql('raw_text', '_d', '_shape', features)} AS _o")
    return decided.selectExpr(*base, "_o.*")


def _keep(validated: DataFrame, condition) -> DataFrame:
    """Rows meeting ``condition``, selected by a generator rather than a filter.

    A filter would be pushed below the decoding projection and decode each
    payload again for every field it reads; a generator keeps one decode per record.
    """
    cols = validated.columns
    kept = F.filter(F.array(F.struct(*[F.col(c) for c in cols])), condition)
    return validated.select(F.inline(kept)).toDF(*cols)


def accepted(validated: DataFrame) -> DataFrame:
    return _keep(validated, lambda r: r["reason"].isNull())


def decode_messages(records: DataFrame) -> DataFrame:
    """One typed row per accepted record, redelivered copies included."""
    return accepted(validate_records(records)).select(*DECODED_COLUMNS)


def rejected(validated: DataFrame) -> DataFrame:
    """One row per rejected record with its raw text and reason."""
    return _keep(validated, lambda r: r["reason"].isNotNull()).select("partition", "offset", "raw_text", "reason")


def reason_counts(validated: DataFrame) -> DataFrame:
    """Records per outcome: 'accepted' or a reject reason."""
    outcome = F.coalesce(F.col("reason"), F.lit(ACCEPTED))
    return validated.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("n_records"))


def copy_key() -> F.Column:
    """Identity of a message for de-duplication: its txn_id, else a digest of its bytes."""
    return F.when(F.col(ID).isNotNull(), F.concat(F.lit("id:"), F.col(ID).cast("string"))).otherwise(
        F.concat(F.lit("raw:"), F.sha2(F.col("value"), 256))
    )


def dedupe_messages(validated: DataFrame) -> DataFrame:
    """One row per group of copies: the copy with the smallest (partition, offset), and the group size.

    Copies share a txn_id or, without one, identical value bytes. Aggregation is
    partial map-side, so a hot key costs one row per map task in the shuffle.
    """
    groups = accepted(validated).groupBy(copy_key().alias("_key")).agg(
        F.min(F.struct("partition", "offset")).alias("_first"),
        F.first(ID).alias(ID),
        F.count(F.lit(1)).alias("n_copies"),
    )
    return groups.select(F.col("_first.partition").alias("partition"), F.col("_first.offset").alias("offset"),
                         ID, "n_copies")


def first_copies(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Of each group of redelivered copies the one with the smallest (partition, offset), with ``columns``."""
    whole = F.struct("partition", "offset", *columns)
    return rows.groupBy(copy_key().alias("_key")).agg(F.min_by(whole, F.struct("partition", "offset")).alias("_row")).select("_row.*")
