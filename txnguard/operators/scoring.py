"""Linear scorers from a coefficient table, and scoring with saved pipelines.

A linear scorer's margin is its intercept plus the sum of coef x feature over
its terms; features it does not list weigh 0. Coefficients are model
parameters: each model has at most one row per feature plus the intercept, a
bound checked here, so they reach the driver and become one JVM expression
that stays inside whole-stage code generation. Scoring many models runs in
fixed-size chunks of models, so any number of scorers is handled exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnguard.functions.alerts import prediction_from_margin
from txnguard.functions.values import all_finite
from txnguard.layout import FEATURES

INTERCEPT = "intercept"
#: Models scored per pass when every model of a catalog is scored.
MODELS_PER_PASS = 128

Coefficients = dict[str, float]


def load_coefficients(coefs: DataFrame, model_ids: Iterable[str] | None = None,
                      features: Sequence[str] = FEATURES) -> dict[str, Coefficients]:
    """Collect the coefficients of the chosen models (all models when none are named).

    Repeated (model_id, term) rows are copies and count once. Every term must be
    'intercept' or a feature name, which bounds a model to len(features) + 1 rows.
    """
    allowed = {INTERCEPT, *features}
    sel = coefs.select("model_id", "term", "coef")
    if model_ids is not None:
        ids = list(model_ids)
        sel = sel.where(F.col("model_id").isin(ids))
    bad = sel.where(~F.col("term").isin(list(allowed))).select("model_id", "term").limit(5).collect()
    if bad:
        raise ValueError(f"unknown scorer terms: {[tuple(r) for r in bad]}")
    rows = sel.dropDuplicates(["model_id", "term"]).collect()
    out: dict[str, Coefficients] = {}
    for r in rows:
        out.setdefault(r["model_id"], {})[r["term"]] = float(r["coef"])
    if model_ids is not None:
        missing = [m for m in ids if m not in out]
        if missing:
            raise ValueError(f"no coefficients for scorer(s) {missing}")
    return out


def margin(coefs: Coefficients, features: Sequence[str] = FEATURES) -> Column:
    """intercept + sum(coef * feature), in feature order."""
    expr = F.lit(coefs.get(INTERCEPT, 0.0))
    for f in features:
        if f in coefs and coefs[f] != 0.0:
            expr = expr + F.lit(coefs[f]) * F.col(f)
    return expr


def contributions(coefs: Coefficients, features: Sequence[str] = FEATURES) -> Column:
    """(feature, contribution) of every feature that raises the margin, largest first, ties in feature order.

    A contribution is coef x feature; the array is empty where none is above 0.
    """
    parts = [F.struct((-F.lit(coefs[f]) * F.col(f)).alias("rank"), F.lit(i).alias("place"), F.lit(f).alias("feature"))
             for i, f in enumerate(features) if coefs.get(f)]
    if not parts:
        return F.expr("CAST(array() AS array<struct<feature: string, contribution: double>>)")
    raising = F.array_sort(F.filter(F.array(*parts), lambda p: p["rank"] < 0))
    return F.transform(raising, lambda p: F.struct(p["feature"].alias("feature"), (-p["rank"]).alias("contribution")))


def score_linear(df: DataFrame, coefs: Coefficients, margin_col: str = "margin") -> DataFrame:
    """Valid rows with the margin and the prediction (1 when the margin is above 0)."""
    return (
        df.where(all_finite(FEATURES))
        .withColumn(margin_col, margin(coefs))
        .withColumn("prediction", prediction_from_margin(margin_col))
    )


def scored_outputs(margin_col: str = "margin") -> list[Column]:
    """raw_score [-m, m], probability [1 - p, p] and prediction as 1.0 / 0.0."""
    m = F.col(margin_col)
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-m))
    return [
        F.array(-m, m).alias("raw_score"),
        F.array(F.lit(1.0) - p, p).alias("probability"),
        prediction_from_margin(m).cast("double").alias("prediction"),
    ]


def score_all_models(df: DataFrame, models: dict[str, Coefficients], keep: Sequence[str]) -> DataFrame:
    """One row per (valid input row, model): the kept columns, model_id, margin and prediction.

    Each pass computes the margins of up to MODELS_PER_PASS models as one array
    and explodes it; passes are unioned.
    """
    valid = df.where(all_finite(FEATURES))
    ids = sorted(models)
    parts = []
    for start in range(0, len(ids), MODELS_PER_PASS):
        chunk = ids[start:start + MODELS_PER_PASS]
        per_model = F.array(*[F.struct(F.lit(m).alias("model_id"), margin(models[m]).alias("margin")) for m in chunk])
        parts.append(valid.select(*keep, F.inline(per_model)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("prediction", prediction_from_margin("margin"))


def score_pipeline(model, df: DataFrame) -> DataFrame:
    """Apply a fitted pipeline to valid rows; add p_fraud and an integer prediction."""
    scored = model.transform(df.where(all_finite(FEATURES)))
    return scored.withColumn("p_fraud", F.get(vector_to_array("probability"), 1)).withColumn(
        "prediction", F.col("prediction").cast("int")
    )
