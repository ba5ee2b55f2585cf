"""Where jobs put what they write: models, stream outputs and checkpoints.

Jobs never pick a machine-local folder on a cluster. The root is the shared
folder the cluster names in ``spark.checkpoint.dir``. Only a local-mode session
without that setting (a laptop or a test) gets a fresh temporary root, which is
then registered as the session's checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, setting one only in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(_CONF, None) or sc.getConf().get(_CONF, None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{_CONF} is not set: jobs that write models, stream state or checkpoints "
            "need a folder on storage shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="txnguard-"))
    return sc.getCheckpointDir()


def shared_root(spark: SparkSession) -> str:
    """The configured folder itself; Spark's own checkpoint folder below it is another one in each session."""
    return spark.conf.get(_CONF, None) or spark.sparkContext.getConf().get(_CONF, None) or checkpoint_root(spark)


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unused folder for one run of ``job`` under the checkpoint root."""
    return _join(checkpoint_root(spark), "txnguard", "runs", job, uuid.uuid4().hex)


def dataset_dir(spark: SparkSession, base_dir: str, kind: str) -> str:
    """A stable folder tied to one input dataset, e.g. the saved models trained on it.

    Jobs that load what another job saved from the same tables (a scorer loading
    the trained model) meet here, in later sessions too.
    """
    tag = uuid.uuid5(uuid.NAMESPACE_URL, os.path.abspath(base_dir) if "://" not in base_dir else base_dir).hex
    return _join(shared_root(spark), "txnguard", kind, tag)


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written once as Parquet to ``path`` and read back, so that what follows doesn't compute it again."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, in whatever file system it names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)
