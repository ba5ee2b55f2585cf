"""CSV export files as numbered lines, and numbered lines as files.

Files are read as plain lines through Spark's splittable text reader, so a
large export spreads over many tasks. A line's number is recovered exactly
from where its split starts in the file and its position inside the split:
rows of one split are contiguous and in file order within a partition, so
their position is the distance from the split's smallest row id, and a small
table with one row per split gives the lines that come before each split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


#: Lines of one part of a written export, so that a large one spreads over many tasks.
LINES_PER_PART = 1_000_000


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line_no, line) for every line of the text files under ``path``.

    Lines end at newline characters only; a carriage return stays in the line. The parts of an export that
    :func:`write_export_files` wrote count as one file.
    """
    raw = spark.read.text(path, lineSep="\n")
    file = F.col("_metadata.file_path")
    if {"file_name", "part"} <= set(raw.columns):
        raw = spark.read.schema("value string, file_name string, part long").text(path, lineSep="\n")
        name, export, part = F.col("file_name"), F.col("file_name"), F.col("part")
    else:
        name, export, part = F.col("_metadata.file_name"), file, F.lit(0).cast("long")
    rows = raw.select(
        name.alias("file_name"), export.alias("_export"), part.alias("_part"), file.alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    split_key = ["_file", "_block"]
    splits = rows.groupBy("_export", "_part", *split_key).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_export").orderBy("_part", *split_key).rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = rows.join(splits.select(*split_key, "_first", "_before"), split_key)
    line_no = (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("bigint")
    return numbered.select("file_name", line_no.alias("line_no"), "line")


def write_export_files(lines: DataFrame, path: str, lines_per_part: int = LINES_PER_PART) -> str:
    """Write each file_name's lines in line_no order under ``path``, a file for every ``lines_per_part`` of them."""
    parts = lines.withColumn("part", F.floor((F.col("line_no") - 1) / lines_per_part))
    (parts.repartition("file_name", "part").sortWithinPartitions("file_name", "part", "line_no")
     .select("file_name", "part", "line").write.partitionBy("file_name", "part").text(path))
    return path


def read_csv_table(spark: SparkSession, path: str, schema=None, infer: bool = False) -> DataFrame:
    """Read headered CSV files as a table.

    With a ``schema`` (for example the transaction layout without the id) the
    files are read in one pass with no inference. ``infer=True`` lets Spark infer
    types, which costs an extra pass and makes types depend on the data. Without
    either, every column is read as text, ready for :func:`txnguard.operators.exports.cast_fields`.
    """
    reader = spark.read.option("header", "true")
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)
