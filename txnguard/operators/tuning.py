"""Choosing the logistic model's penalty by cross-validation.

Folds follow from a hash of the row id, so a rerun tries the same ones. The training rows of a fold are persisted
once and serve all penalties; each held-out fold is scored by all its models in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from txnguard.functions.split import split_bucket
from txnguard.layout import FEATURES, ID, LABEL
from txnguard.operators import metrics
from txnguard.operators.training import TrainingSet, logistic_pipeline, train_partitions
from txnguard.workspace import checkpoint_root

PENALTIES = (0.0, 0.001, 0.01, 0.1)
FOLDS = 5
#: Folds are a remainder of the id's hash, which has 32 bits.
_HASHES = 1 << 32


def fold_scores(ts: TrainingSet, penalties: Sequence[float] = PENALTIES, folds: int = FOLDS) -> DataFrame:
    """(penalty, fold, Class, p_fraud) of every training row, scored by the models that didn't see its fold.

    A fold whose remaining rows lack a class has no model and gives no rows.
    """
    columns = [ID, *FEATURES, LABEL, "weight", "fold"]
    rows = ts.train.withColumn("fold", (split_bucket(buckets=_HASHES) % folds).cast("int")).select(*columns)
    rows = rows.repartition(train_partitions(ts.n_train), ID).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        classes = {(r["fold"], r[LABEL]) for r in rows.groupBy("fold", LABEL).count().collect()}
        scored = []
        for fold in range(folds):
            if len({label for f, label in classes if f != fold}) < 2:
                continue
            held_out = rows.where(F.col("fold") == fold)
            for i, penalty in enumerate(penalties):
                model = logistic_pipeline(penalty=penalty).fit(rows.where(F.col("fold") != fold))
                kept = [c for c in held_out.columns if c.startswith("_p")]
                held_out = model.transform(held_out).select(*columns, *kept, vector_to_array("probability")[1].alias(f"_p{i}"))
            each = F.array(*[F.struct(F.lit(p).alias("penalty"), F.col(f"_p{i}").alias("p_fraud")) for i, p in enumerate(penalties)])
            scored.append(held_out.select("fold", LABEL, F.inline(each)))
        if not scored:
            return rows.sparkSession.createDataFrame([], f"fold int, {LABEL} int, penalty double, p_fraud double")
        checkpoint_root(rows.sparkSession)  # materialised while the rows are persisted
        return reduce(DataFrame.unionByName, scored).checkpoint()
    finally:
        rows.unpersist()


def compare_penalties(ts: TrainingSet, penalties: Sequence[float] = PENALTIES, folds: int = FOLDS) -> list[tuple[float, float | None]]:
    """(penalty, mean AUC over the folds that hold both classes, or None) in the order given."""
    auc = metrics.roc_auc(fold_scores(ts, penalties, folds), "p_fraud", ["penalty", "fold"])
    means = {r["penalty"]: r["auc"] for r in auc.groupBy("penalty").agg(F.avg("auc").alias("auc")).collect()}
    return [(p, means.get(p)) for p in penalties]


def best_penalty(compared: Sequence[tuple[float, float | None]]) -> float:
    """The penalty with the largest mean AUC, ties to the smaller one; the smallest where there is no AUC."""
    return min(compared, key=lambda c: (-(c[1] if c[1] is not None else -1.0), c[0]))[0]
