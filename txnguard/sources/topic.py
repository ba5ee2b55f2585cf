"""The transactions topic: live broker source and sink, and a folder transport for offline use.

Records have the broker's layout (key, value, topic, partition, offset,
timestamp, timestampType). A live deployment reads and writes the topic through
Spark's Kafka connector, which must be on the classpath at the cluster's Spark
version. Offline, the same records are kept as Parquet files in a folder, and
messages are written as text files; stream jobs accept either source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.layout import TOPIC, TOPIC_RECORD_SCHEMA


def read_topic_stream(spark: SparkSession, servers: str, topic: str = TOPIC, starting_offsets: str = "earliest",
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to the topic from ``starting_offsets`` as a streaming DataFrame."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


#: Bytes of recorded files that a micro-batch reads at most; a larger file is a micro-batch of its own.
BATCH_BYTES = 8 << 30


def read_recorded_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Recorded topic records as a stream, oldest files first; ``path`` is a folder of Parquet files or one file.

    Micro-batches hold at most :data:`BATCH_BYTES`, or ``max_files_per_trigger`` files where that is given.
    """
    reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    # as a pattern, the path may also be a single file
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{folder}/{{{name}}}")


def read_published_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that :func:`publish` wrote to text files, as a stream in the layout of topic records.

    Text files carry only the values: key, partition, offset and timestamp are null.
    """
    lines = spark.readStream.option("maxBytesPerTrigger", str(BATCH_BYTES)).text(folder)
    given = {"value": F.encode("value", "UTF-8"), "topic": F.lit(TOPIC)}
    return lines.select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in TOPIC_RECORD_SCHEMA.fields])


def record_topic(records: DataFrame, path: str, n_files: int, max_records_per_file: int | None = None) -> str:
    """Write topic records to about ``n_files`` Parquet files, each a range of (partition, offset).

    The folder can then be replayed with :func:`read_recorded_stream`, a few
    files per micro-batch, in offset order within each topic partition. With
    ``max_records_per_file`` no file holds more records, so replaying one file
    per micro-batch bounds every batch.
    """
    writer = (records.select(*[f.name for f in TOPIC_RECORD_SCHEMA.fields])
              .repartitionByRange(n_files, "partition", "offset")
              .sortWithinPartitions("partition", "offset").write)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.parquet(path)
    return path


def publish(messages: DataFrame, servers: str | None = None, topic: str = TOPIC, folder: str | None = None) -> None:
    """Send each row's ``value`` (and ``key`` when present) to the topic, or to text files offline.

    Either write raises when a message can't be written, failing the job rather than dropping messages.
    Offline, each message becomes one line of a text file.
    """
    if not (servers or folder):
        raise ValueError("publish needs broker servers or an output folder")
    if servers:
        cols = [c for c in ("key", "value") if c in messages.columns]
        (messages.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", topic).save())
    else:
        messages.select(F.col("value").cast("string")).write.text(folder)
