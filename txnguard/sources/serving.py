"""Which saved model is in service for a set of tables.

Models are saved to folders of their own and never changed. Putting one into service adds a small numbered entry
that names its folder; the entry with the highest number counts. A job that stops halfway has either added its entry
or not, so there is always one whole model in service, and a scorer that already loaded a model keeps it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from txnguard.workspace import dataset_dir, path_exists

_ENTRY = "number long, path string"


def _latest(spark: SparkSession, entries: str):
    if not path_exists(spark, entries):
        return None
    found = spark.read.schema(_ENTRY).option("recursiveFileLookup", "true").parquet(entries)
    return found.agg(F.max(F.struct("number", "path")).alias("last")).first()["last"]


def new_version(spark: SparkSession, base_dir: str) -> str:
    """A fresh folder for a model that may go into service."""
    return f"{dataset_dir(spark, base_dir, 'models')}/versions/{uuid.uuid4().hex}"


def put_in_service(spark: SparkSession, base_dir: str, model_path: str) -> None:
    """Make the saved model at ``model_path`` the one in service for the tables under ``base_dir``.

    Of two jobs that do so at once, the later one fails and changes nothing.
    """
    entries = dataset_dir(spark, base_dir, "service")
    last = _latest(spark, entries)
    number = last["number"] + 1 if last else 1
    spark.createDataFrame([(number, model_path)], _ENTRY).coalesce(1).write.parquet(f"{entries}/{number:08d}")


def in_service(spark: SparkSession, base_dir: str) -> str:
    """The folder of the model in service."""
    last = _latest(spark, dataset_dir(spark, base_dir, "service"))
    if not last:
        raise FileNotFoundError(f"no model is in service for {base_dir}")
    return last["path"]
