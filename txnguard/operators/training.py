"""Class-weighted training of logistic-regression and random-forest pipelines.

A pipeline packs the 30 features into a vector, divides each by its standard
deviation over the training rows (no centring) and fits the classifier with a
per-row weight: 1 for normal rows, ratio + 1 for fraud rows. Fitting is MLlib's
distributed optimiser or tree builder; the pipeline is saved and loaded as one
artifact so that batch and stream scorers apply exactly what was trained.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from txnguard.functions.split import split_side
from txnguard.functions.values import all_finite
from txnguard.layout import FEATURES, ID, LABEL
from txnguard.operators.sampling import NoFraudRowsError, weight_column

LOGISTIC = "logistic"
FOREST = "forest"

#: Training rows of one partition (about 250 bytes each), and the least number of partitions. A forest's samples
#: depend on the partitions, so these follow from the rows alone and not from the cluster.
ROWS_PER_PARTITION = 250_000
LEAST_PARTITIONS = 8


def feature_stages() -> list:
    """Assembler and non-centring scaler, as in every training job."""
    return [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features_vector"),
        StandardScaler(inputCol="features_vector", outputCol="features_scaled", withMean=False, withStd=True),
    ]


def logistic_pipeline(max_iter: int = 10, penalty: float = 0.0) -> Pipeline:
    """Weighted logistic regression with an intercept, threshold 0.5.

    ``penalty`` / 2 times the sum of the squared coefficients of the scaled features is added to the loss.
    """
    lr = LogisticRegression(featuresCol="features_scaled", labelCol=LABEL, weightCol="weight",
                            maxIter=max_iter, regParam=penalty, elasticNetParam=0.0, fitIntercept=True, threshold=0.5,
                            standardization=not penalty)
    return Pipeline(stages=[*feature_stages(), lr])


def forest_pipeline(num_trees: int = 100, max_depth: int = 5, seed: int = 42) -> Pipeline:
    """Weighted random forest of ``num_trees`` trees of depth at most ``max_depth``."""
    rf = RandomForestClassifier(featuresCol="features_scaled", labelCol=LABEL, weightCol="weight",
                                numTrees=num_trees, maxDepth=max_depth, seed=seed)
    return Pipeline(stages=[*feature_stages(), rf])


def pipeline_for(kind: str) -> Pipeline:
    if kind == LOGISTIC:
        return logistic_pipeline()
    if kind == FOREST:
        return forest_pipeline()
    raise ValueError(f"unknown model kind {kind!r}; expected {LOGISTIC!r} or {FOREST!r}")


@dataclass(frozen=True)
class TrainingSet:
    """Valid labelled rows with split and weight, plus the counts behind the weights."""

    rows: DataFrame
    normal_count: int
    fraud_count: int
    ratio: float
    n_train: int
    n_test: int

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("split") == "test")


def training_set(df: DataFrame, ratio_from: str = "all", id_col: str = ID) -> TrainingSet:
    """Valid rows with Class 0 or 1, split by a hash of ``id_col`` and weighted.

    The counts and the ratio come from one aggregation; the ratio is over all
    these rows (``ratio_from='all'``) or the training side only ('train').
    Without fraud rows training fails with a clear message.
    """
    rows = df.where(all_finite(FEATURES) & F.col(LABEL).isin(0, 1)).withColumn("split", split_side(id_col))
    train = F.col("split") == "train"
    c = rows.agg(
        F.count_if(F.col(LABEL) == 0).alias("n0"),
        F.count_if(F.col(LABEL) == 1).alias("n1"),
        F.count_if(train & (F.col(LABEL) == 0)).alias("t0"),
        F.count_if(train & (F.col(LABEL) == 1)).alias("t1"),
        F.count_if(train).alias("n_train"),
        F.count_if(~train).alias("n_test"),
    ).first()
    n0, n1 = (c["t0"], c["t1"]) if ratio_from == "train" else (c["n0"], c["n1"])
    if not n1:
        raise NoFraudRowsError(f"no fraud rows ({LABEL} = 1) to weight: training needs both classes")
    ratio = n0 / n1
    return TrainingSet(rows.withColumn("weight", weight_column(ratio)), c["n0"], c["n1"], ratio,
                       c["n_train"], c["n_test"])


def train_partitions(n_rows: int) -> int:
    return max(LEAST_PARTITIONS, math.ceil(n_rows / ROWS_PER_PARTITION))


def fit(kind: str, ts: TrainingSet, by: Sequence[str] = (ID,), pipeline: Pipeline | None = None) -> PipelineModel:
    """Fit the pipeline of ``kind``, or the one given, on the training side only.

    The scaler and the optimiser make several passes over the training rows, so
    they are spread by the columns ``by`` and persisted for the fit, then released.
    """
    train = ts.train.repartition(train_partitions(ts.n_train), *by).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return (pipeline or pipeline_for(kind)).fit(train)
    finally:
        train.unpersist()


def save_model(model: PipelineModel, path: str) -> str:
    """Save the whole fitted pipeline, replacing an earlier one at ``path``."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def logistic_terms(model: PipelineModel) -> list[tuple[str, float]]:
    """('intercept', b) then (feature, coefficient on the scaled feature) in feature order."""
    lr = model.stages[-1]
    return [("intercept", float(lr.intercept))] + [(f, float(c)) for f, c in zip(FEATURES, lr.coefficients.toArray())]


def logistic_fit_report(model: PipelineModel, max_iter: int = 10) -> dict:
    """Iterations used and whether the optimiser converged before the iteration cap."""
    lr = model.stages[-1]
    iterations = lr.summary.totalIterations if lr.hasSummary else None
    return {"iterations": iterations, "converged": iterations is not None and iterations < max_iter}
