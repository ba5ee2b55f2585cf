"""From raw documents to encoded training texts, in five stages.

``run`` applies the stages to the documents of a folder; each stage's result is written, and the next one reads
it back. Each stage takes (spark, docs, base_dir), works on all rows it is given and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.llm import exact_dedup, minhash_dedup, mixing, pieces, quality
from txnguard.llm.jobs import trusted_documents, vocabulary
from txnguard.llm.tables import stored
from txnguard.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose perplexity under a model of trusted text is in their language's range."""
    return quality.keep_good(docs, trusted_documents(spark, base_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of texts that share most runs of five words."""
    return minhash_dedup.drop_near_copies(docs, words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the target sizes of their sources ask for."""
    return mixing.mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with the piece ids of their texts, and whether decoding them gives the text back.

    Columns of ``docs`` with the names of these two, ``piece_ids`` and ``lossless``, are replaced.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("piece_ids", "lossless")])
    encoded = docs.select(row.alias("row"), pieces.encode_checked(spark, vocabulary(), F.col("text")).alias("encoded"))
    return encoded.select("row.*", "encoded.*")


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("piece encoding", encode_texts),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "_"))
    return docs
