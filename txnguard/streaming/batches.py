"""Idempotent per-batch outputs and helpers to run a stream to its end or stop it early."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def batch_path(root: str, name: str, batch_id: int) -> str:
    return f"{root}/{name}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    """Write one micro-batch's rows of output ``name``, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(batch_path(root, name, batch_id))


def read_output(spark: SparkSession, root: str, name: str, schema: str | None = None) -> DataFrame:
    """All batches of output ``name`` with their batch_id; empty (with ``schema``) before the first batch."""
    try:
        return spark.read.parquet(f"{root}/{name}")
    except Exception:
        if schema is None:
            raise
        return spark.createDataFrame([], schema + ", batch_id int")


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything available now, in as many micro-batches as the source allows, then stop."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return q


def run_batches(writer: DataStreamWriter, checkpoint: str, n_batches: int) -> StreamingQuery:
    """Run until ``n_batches`` micro-batches have completed (or the input ends), then stop the query."""
    q = writer.option("checkpointLocation", checkpoint).trigger(processingTime="0 seconds").start()
    try:
        while q.isActive:
            done = [p for p in q.recentProgress if p.get("numInputRows", 0) > 0]
            if len(done) >= n_batches:
                break
            q.awaitTermination(0.1)
    finally:
        q.stop()
    if q.exception():
        raise q.exception()
    return q


def start_stream(writer: DataStreamWriter, checkpoint: str, every: str = "10 seconds") -> StreamingQuery:
    """Start a long-running stream with a micro-batch every ``every``; the caller awaits or stops it."""
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime=every).start()
