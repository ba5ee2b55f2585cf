"""A quality classifier: perplexity under a language model of trusted text, cut at quantiles per language.

The model is an interpolated modified Kneser-Ney model of runs of characters. Its counts, like everything that
is learnt from the corpus, stay in tables keyed by run and grow with the text. Documents are dealt into blocks of
a bounded size. Each block lists the different runs in its texts, the lists are joined with the counts of all
orders, and the probabilities go back to the blocks that asked for them, where whole texts are scored. A block asks
for each run once, however often its texts hold it, so far less is moved than one row per run of each document.
Texts travel to their blocks in compressed packs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnguard.llm.groups import content_id
from txnguard.llm.tables import stored, text_or_empty

#: Characters of the longest runs.
ORDER = 5
#: Characters of a block's texts on average.
BLOCK_CHARACTERS = 1 << 25
#: Characters that a task handles at a time.
SLICE = 1 << 20
#: What the model takes for the number of different characters that a text may hold.
CHARACTERS = 150_000
#: Characters of average trusted text that are added to each text: a few characters alone say little about quality.
PRIOR_CHARACTERS = 100

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_KEPT = ["doc_id", "lang", "text_id", "length"]


def _packed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts on their way to the same block in one compressed pack: alone, most are too short to shrink much."""
    codec = pa.Codec("zstd", compression_level=5)
    for frame in frames:
        frame["length"] = frame["text"].str.len()
        packs = []
        for block, texts in frame.groupby("block", sort=False):
            data = "".join(texts["text"]).encode()
            packs.append([block, *[texts[c].tolist() for c in _KEPT], len(data), codec.compress(data, asbytes=True)])
        yield pd.DataFrame(packs, columns=["block", *_KEPT, "n_bytes", "data"])


def _unpacked(packs: pd.DataFrame) -> pd.DataFrame:
    """The texts of :func:`_packed`, one per row again."""
    texts = []
    for data, n_bytes, lengths in zip(packs["data"], packs["n_bytes"], packs["length"]):
        whole = pa.decompress(data, n_bytes, "zstd", asbytes=True).decode()
        ends = np.cumsum(lengths)
        texts += [whole[start:end] for start, end in zip(ends - lengths, ends)]
    return pd.DataFrame({c: np.concatenate(packs[c].tolist()) for c in _KEPT}).assign(text=pd.Series(texts, dtype=object))


def _keys(codes: np.ndarray) -> np.ndarray:
    """A 64-bit key of the :data:`ORDER` characters from each place on, along the last axis."""
    size = codes.shape[-1] - ORDER + 1
    keys = np.zeros((*codes.shape[:-1], size), np.uint64)
    for i in range(ORDER):
        keys = keys * _MULTIPLIER + codes[..., i : i + size]
    return keys


def _slices(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts that aren't empty, about :data:`SLICE` characters at a time.

    Gives the texts' places, their characters, where each run starts in these and how many runs each text has:
    one for each character, which is its last. The first follow a made-up end of line.
    """
    lengths = texts.str.len().to_numpy()
    full = np.flatnonzero(lengths)
    cuts = np.flatnonzero(np.diff(np.cumsum(lengths[full]) // SLICE)) + 1
    for places in np.split(full, cuts):
        if len(places):
            start = "\n" * (ORDER - 1)
            codes = np.frombuffer("".join(start + text for text in texts.iloc[places]).encode("utf-32-le"), np.uint32)
            codes = np.where(codes == 0, 0xFFFD, codes)  # NumPy drops a string's last characters if they are 0
            runs = lengths[places].astype(np.int64)
            starts = np.arange(runs.sum()) + np.repeat(np.arange(len(runs)) * (ORDER - 1), runs)
            yield places, codes, starts, runs


def _block_runs(packs: pd.DataFrame, trusted: pd.DataFrame) -> pd.DataFrame:
    """The different runs of a block's texts, and how often its trusted texts hold them."""
    found = [pd.DataFrame({"run": pd.Series(dtype=object), "n": pd.Series(dtype="int64")})]
    if packs.empty:  # trusted documents that the corpus doesn't hold
        return found[0].assign(block=0)[["block", "run", "n"]]
    texts = _unpacked(packs)
    known = texts["doc_id"].isin(trusted["doc_id"]).to_numpy() & texts["doc_id"].notna().to_numpy()
    for places, codes, starts, runs in _slices(texts["text"]):
        which, keys = pd.factorize(_keys(codes)[starts])
        first = np.empty(len(keys), np.int64)
        first[which[::-1]] = starts[::-1]
        letters = np.ascontiguousarray(codes[first[:, None] + np.arange(ORDER)], np.uint32)
        counts = np.bincount(which, np.repeat(known[places], runs), len(keys)).astype(np.int64)
        found.append(pd.DataFrame({"run": letters.view(f"<U{ORDER}").ravel().astype(object), "n": counts}))
        if len(found) > 8:
            found = [pd.concat(found).groupby("run", sort=False, as_index=False)["n"].sum()]
    runs_of_block = pd.concat(found).groupby("run", sort=False, as_index=False)["n"].sum()
    return runs_of_block.assign(block=packs["block"].iloc[0])[["block", "run", "n"]]


def _block_scores(packs: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
    """The log-likelihood of each of a block's texts; 0 for one that is empty."""
    texts = _unpacked(packs)
    sums = np.zeros(len(texts))
    if len(model):
        letters = model["run"].to_numpy().astype(f"<U{ORDER}").view(np.uint32).reshape(-1, ORDER)
        index, values = pd.Index(_keys(letters).ravel()), model["log_probability"].to_numpy(np.float64)
        for places, codes, starts, runs in _slices(texts["text"]):
            found = index.get_indexer(_keys(codes)[starts])
            if (found < 0).any():
                raise ValueError("a block holds runs of characters that it didn't ask for")
            sums[places] = np.add.reduceat(values[found], np.cumsum(runs) - runs)
    return texts[_KEPT].assign(log_likelihood=sums)


def _lower(counts: DataFrame) -> DataFrame:
    """Counts of runs one character shorter: how many different characters come before each."""
    return counts.groupBy(F.expr("substring(run, 2)").alias("run")).agg(F.count("*").alias("n"))


def _discounts(counts: DataFrame) -> list[float]:
    """What modified Kneser-Ney smoothing takes off counts of 1, 2 and of 3 or more."""
    having = {r["n"]: r["runs"] for r in counts.where("n <= 4").groupBy("n").agg(F.count("*").alias("runs")).collect()}
    share = having.get(1, 0) / max(1, having.get(1, 0) + 2 * having.get(2, 0))
    return [min(max(n - (n + 1) * share * having.get(n + 1, 0) / max(1, having.get(n, 0)), 0.1), n) for n in (1, 2, 3)]


def probabilities(counts: DataFrame, wanted: DataFrame) -> DataFrame:
    """(run, log_probability) of the last character of each ``wanted`` run after the others.

    ``counts`` (run, n) are those of trusted text, ``wanted`` (run) holds each run once; all have :data:`ORDER`
    characters. From single characters upwards, each order's counts are joined by run, and what their discounts
    free is shared out by the next lower order. Without any counts all characters are alike.
    """
    orders = [stored(counts, "run_counts")]
    while len(orders) < ORDER:
        orders.append(stored(_lower(orders[-1]), "run_counts"))
    known = None
    for size, seen in enumerate(reversed(orders), 1):
        one, two, more = _discounts(seen)
        cut = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        before = F.substring("run", 1, size - 1)
        contexts = seen.groupBy(before.alias("before")).agg(F.sum("n").alias("total"), F.sum(cut).alias("freed"))
        runs = wanted if size == ORDER else wanted.select(F.expr(f"substring(run, {ORDER - size + 1})").alias("run")).distinct()
        runs = runs.join(seen.select("run", "n", (F.col("n") - cut).alias("left")), "run", "left").withColumn("before", before)
        runs = runs.join(contexts, "before", "left").withColumn("shorter", F.expr("substring(run, 2)"))
        if known is None:
            runs = runs.withColumn("lower", F.lit(1 / CHARACTERS))
        else:
            runs = runs.join(known.select(F.col("run").alias("shorter"), F.col("probability").alias("lower")), "shorter")
        own = F.coalesce(F.col("left") / F.col("total"), F.lit(0.0))
        known = stored(runs.select("run", (own + F.coalesce(F.col("freed") / F.col("total"), F.lit(1.0)) * F.col("lower")).alias("probability")), "run_probabilities")
    return known.select("run", F.log("probability").cast("float").alias("log_probability"))


def log_likelihoods(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, lang, text_id, length and log_likelihood, in nats.

    The model is trained on the documents whose ids are in ``trusted_ids`` (doc_id). A null text counts as empty;
    the log-likelihood of an empty text is 0.
    """
    spark = docs.sparkSession
    text = text_or_empty(F.col(text_col))
    # ids travel as text: pandas would turn whole numbers with nulls among them into floating-point ones
    texts = docs.select(F.col(id_col).cast("string").alias("doc_id"), F.col(lang_col).alias("lang"), text.alias("text"))
    blocks = (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARACTERS + 1
    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks))
    # a document without an id can't be trusted, so any block will do
    dealt = F.when(F.col("doc_id").isNotNull(), block).otherwise(F.pmod(F.xxhash64("text"), F.lit(blocks)))
    texts = texts.select("*", content_id(F.col("text")).alias("text_id"), dealt.alias("block"))
    packs = texts.mapInPandas(_packed, "block long, doc_id array<string>, lang array<string>, text_id array<binary>, length array<long>, n_bytes long, data binary")
    partitions = max(blocks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # both passes read the blocks as they were dealt out once
    packs = packs.repartition(partitions, "block").persist()
    trusted = trusted_ids.select(F.col("doc_id").cast("string")).distinct().withColumn("block", block)
    listed = packs.groupBy("block").cogroup(trusted.groupBy("block")).applyInPandas(_block_runs, "block long, run string, n long")
    # by run, as summing up and looking up both need them
    listed = listed.repartition(partitions, "run").persist()
    try:
        summed = stored(listed.groupBy("run").agg(F.sum("n").alias("n")), "runs")
        model = listed.select("block", "run").join(probabilities(summed.where("n > 0"), summed.select("run")), "run")
        scored = packs.groupBy("block").cogroup(model.groupBy("block")).applyInPandas(
            _block_scores, "doc_id string, lang string, text_id binary, length long, log_likelihood double"
        )
        scored = stored(scored, "likelihoods")
    finally:
        listed.unpersist()
        packs.unpersist()
    return scored.withColumn("doc_id", F.col("doc_id").cast(docs.schema[id_col].dataType))


def judge(docs: DataFrame, trusted_ids: DataFrame, quantile: float = 0.99, slack: float = 1.25, id_col: str = "doc_id", lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """:func:`log_likelihoods` with ``log_perplexity``, in nats a character, and ``good``.

    ``good`` is false where a text's perplexity is out of its language's range, which ends at ``slack`` times the
    ``quantile`` of its trusted documents. Short texts are drawn towards the average of these. A language without
    trusted text isn't judged and has no perplexities, nor are texts that are null or empty. A null language is
    one of its own. Texts and languages that are equal are judged alike. Other columns play no part.
    """
    scored = log_likelihoods(docs, trusted_ids, id_col, lang_col, text_col)
    trusted = scored.join(trusted_ids.select("doc_id").distinct(), "doc_id", "left_semi").where("length > 0")

    def by_language(rows: DataFrame, value: Column, name: str) -> DataFrame:
        return F.broadcast(rows.groupBy(F.col("lang").alias(f"_{name}_lang")).agg(value.alias(f"_{name}")))  # one row per language

    def with_perplexity(rows: DataFrame) -> DataFrame:
        average = by_language(trusted, -F.sum("log_likelihood") / F.sum("length"), "average")
        drawn = (F.col("_average") * PRIOR_CHARACTERS - F.col("log_likelihood")) / (F.col("length") + PRIOR_CHARACTERS)
        return rows.join(average, F.col("lang").eqNullSafe(F.col("_average_lang")), "left").withColumn("log_perplexity", drawn)

    limits = by_language(with_perplexity(trusted), F.percentile_approx("log_perplexity", quantile, 10_000) + F.log(F.lit(slack)), "limit")
    judged = with_perplexity(scored).join(limits, F.col("lang").eqNullSafe(F.col("_limit_lang")), "left")
    good = F.coalesce(F.col("log_perplexity") <= F.col("_limit"), F.lit(True)) | (F.col("length") == 0)
    return judged.select(*scored.columns, "log_perplexity", good.alias("good"))


def keep_good(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose texts :func:`judge` finds out of range; all columns are kept."""
    bad = judge(docs, trusted_ids, id_col=id_col, lang_col=lang_col, text_col=text_col).where("not good")
    bad = bad.select("lang", "text_id").distinct()
    same = (content_id(text_or_empty(docs[text_col])) == bad["text_id"]) & docs[lang_col].eqNullSafe(bad["lang"])
    return docs.join(bad, same, "left_anti")
