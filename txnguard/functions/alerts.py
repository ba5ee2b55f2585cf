"""Alert columns: predicted-class confidence, alert type and the alert line.

Confidence is the probability of the *predicted* class, so a clearly normal
transaction has confidence near 1. Amounts are shown with two decimals and
confidence with four, both rounded half up through fixed-scale decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FRAUD = "FRAUD"
NORMAL = "NORMAL"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def prediction_from_margin(margin: str | Column) -> Column:
    """1 when the margin is strictly positive, else 0."""
    return F.when(_c(margin) > 0, F.lit(1)).otherwise(F.lit(0))


def confidence_from_margin(margin: str | Column) -> Column:
    """1 / (1 + e^-|m|): the probability of the predicted class of a linear scorer."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-F.abs(_c(margin))))


def confidence_from_probability(probability: str | Column, prediction: str | Column) -> Column:
    """Pick the predicted class's entry from a class-probability vector or array."""
    p = _c(probability)
    arr = p if isinstance(probability, Column) else F.col(probability)
    return F.get(arr, _c(prediction).cast("int"))


def alert_type(prediction: str | Column) -> Column:
    return F.when(_c(prediction) == 1, F.lit(FRAUD)).otherwise(F.lit(NORMAL))


def amount_2dp(amount: str | Column) -> Column:
    """The amount with two decimals; null when it has more than 16 digits before them."""
    return _c(amount).try_cast("decimal(18,2)")


def confidence_4dp(confidence: str | Column) -> Column:
    return _c(confidence).cast("decimal(5,4)")


def alert_message(time: str | Column, amount: str | Column, prediction: str | Column, confidence: str | Column) -> Column:
    """The human-readable alert line for one scored transaction.

    'FRAUD ALERT! Transaction at time T, Amount=A, Prediction=1, Confidence=C' for
    fraud and 'Normal Transaction at time T, Amount=A, Prediction=0, Confidence=C'
    otherwise; T and A with two decimals, C with four. A number too large for that is shown as it is.
    """
    t, a = (F.coalesce(_c(n).try_cast("decimal(20,2)").cast("string"), _c(n).cast("string")) for n in (time, amount))
    c = _c(confidence).cast("decimal(5,4)").cast("string")
    pred = _c(prediction).cast("int")
    body = F.concat(F.lit("Transaction at time "), t, F.lit(", Amount="), a,
                    F.lit(", Prediction="), pred.cast("string"), F.lit(", Confidence="), c)
    return F.when(pred == 1, F.concat(F.lit("FRAUD ALERT! "), body)).otherwise(F.concat(F.lit("Normal "), body))
