"""The corpus operators applied to the tables of a folder: each job takes (spark, base_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.llm import conversations, embedding_dedup, exact_dedup, fill_middle, minhash_dedup, mixing, periodic_runs, pieces, quality, repeated_passages, secret_scan, sharding
from txnguard.llm.tables import stored, text_or_empty
from txnguard.sources.tables import read_table

SHARDS = 24


def scan_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the places of the secrets in its text, and a digest of those in the exact formats."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, secret_scan.train_ratios(secret_scan.labelled_samples(docs)))
    exact = F.filter("secrets", lambda s: s["kind"] < secret_scan.KINDS.index("random"))

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == secret_scan.KINDS.index(kind))).cast("long")

    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(secret_scan.listed(exact), 256).alias("base_sha256"),
        secret_scan.listed(F.col("secrets")).alias("spans"),
        count("random").alias("n_random"),
    )


def dedupe_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its group of equal texts and the row of the group that stays."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    groups = exact_dedup.duplicate_groups(docs)
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def shard_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard and its slot there; shards have equal numbers of rows and the corpus's mixture."""
    text = text_or_empty(F.col("text"))
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.assign_shards(stored(docs, "shard_rows"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def dedupe_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector with the number of near copies it has and the group it belongs to."""
    groups = embedding_dedup.near_duplicates(read_table(spark, base_dir, "embeddings"), threshold=0.9)
    return groups.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def dedupe_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to and whether it is the one that stays."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    groups = minhash_dedup.near_duplicates(docs, words=4, threshold=0.8)
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def mix_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its source's target size in words and the words of it that the mix takes."""
    plan = mixing.plan_mix(read_table(spark, base_dir, "documents"))
    each = plan.withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
    return each.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def vocabulary(folder: str | None = None) -> pieces.Vocabulary:
    return pieces.Vocabulary.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encode_corpus(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's piece ids, and whether decoding them gives its text back."""
    docs = read_table(spark, base_dir, "documents")
    return docs.select("doc_id", pieces.encode_checked(spark, vocabulary(tokenizer_dir), F.col("text")).alias("encoded")).select("doc_id", "encoded.*")


def count_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's number of tokens."""
    docs = read_table(spark, base_dir, "documents")
    return docs.select("doc_id", pieces.count(spark, vocabulary(tokenizer_dir), F.col("text")).alias("n_tokens"))


def format_conversations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged conversations as chat texts, without snapshots that longer conversations continue."""
    return conversations.render_conversations(read_table(spark, base_dir, "conversations"))


def trusted_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids of the documents that were labelled good."""
    return read_table(spark, base_dir, "labels").where("quality = 1").select("doc_id")


def judge_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's perplexity under a model of trusted text, and whether it is in its language's range."""
    judged = quality.judge(read_table(spark, base_dir, "documents"), trusted_documents(spark, base_dir))
    return judged.select("doc_id", "lang", F.exp("log_perplexity").alias("perplexity"), F.col("good").alias("kept"))


def rearrange_for_infilling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's form for fill-in-the-middle training, with digests of its output and of the text put back together."""
    moved = fill_middle.rearrange(read_table(spark, base_dir, "documents"))
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def report_runs(docs: DataFrame) -> DataFrame:
    """Every document's longest run of repeated words, and digests of all its runs and of its text without repeats."""
    found = docs.select("doc_id", periodic_runs.without_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    # the longest; of equal ones the first, then the one with the smallest period
    ranked = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("rank"), r["start"], r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = found.select("*", ranked.alias("best"))
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("best.start").alias("start"), (-F.col("best.rank")).alias("length"),
        F.col("best.period").alias("period"), F.expr("-best.rank * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"), "n_words",
    )


def remove_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's bytes that an earlier document also holds in a passage of 50 or more, and a digest of the rest."""
    cut = repeated_passages.remove_repeats(read_table(spark, base_dir, "documents"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), "spans",
    )
