"""Finding secrets in texts: three exact formats, and random strings told from identifiers by Markov models.

Two first-order character models, one of random strings and one of ordinary identifiers, are trained from
labelled samples. A long token is a secret when its log-likelihood ratio, per character, is high enough.
Everything runs as column expressions; only the table of character pairs, whose size is fixed by the
ASCII alphabet, passes through the driver.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnguard.llm.tables import text_or_empty

#: Kinds of span in the order in which spans at one place are listed.
KINDS = ("assign", "access", "hex", "random")

#: A password, token or key that is assigned a value; the value is group 2.
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Tokens that the Markov models judge.
TOKEN = r"[A-Za-z0-9+/_-]{20,}={0,2}"
#: Words long enough to show how identifiers are spelled.
IDENTIFIER = r"[A-Za-z][A-Za-z_-]{11,}"

#: Least mean log-likelihood ratio per character of a random string, in nats.
RANDOM_ABOVE = 1.0

#: Pairs after each character that the frequencies of single characters stand for.
PRIOR = 5.0

_ASCII = 128
_SPANS = "array<struct<start:int,kind:int,end:int>>"


def labelled_samples(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Training samples (token, random) from ``docs``: long words of every text, and as many-sided random strings.

    The random strings are Base64 of the SHA-256 of each id, so that reruns train the same model.
    """
    words = docs.select(F.explode(F.regexp_extract_all(F.col(text_col), F.lit(IDENTIFIER), F.lit(0))).alias("token"), F.lit(False).alias("random"))
    digest = F.unhex(F.sha2(F.coalesce(F.col(id_col).cast("string"), F.lit("")), 256))
    return words.union(docs.select(F.base64(digest), F.lit(True)))


def train_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of random over ordinary for each pair of ASCII characters.

    ``samples`` holds ``token`` and ``random``. Pairs are counted over all samples; what follows a character that is
    rare in them is drawn towards the frequencies of single characters. Without samples all ratios are 0.
    """
    pair = F.explode(F.regexp_extract_all("token", F.lit(r"(?=([\x00-\x7F]{2}))"), F.lit(1)))
    pairs = samples.where("random is not null").select("random", pair.alias("pair")).groupBy("random", "pair").count().collect()
    seen = {(r["random"], ord(r["pair"][0]), ord(r["pair"][1])): r["count"] for r in pairs}
    after, single, all_pairs = Counter(), Counter(), Counter()
    for (random, first, second), n in seen.items():
        after[random, first] += n
        single[random, second] += n
        all_pairs[random] += n

    def log_probability(random: bool, a: int, b: int) -> float:
        alone = (single[random, b] + 1) / (all_pairs[random] + _ASCII)
        return math.log((seen.get((random, a, b), 0) + PRIOR * alone) / (after[random, a] + PRIOR))

    return [log_probability(True, a, b) - log_probability(False, a, b) for a in range(_ASCII) for b in range(_ASCII)]


def mean_ratio(token: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio over the character pairs of an ASCII token."""
    table = F.split(F.lit(",".join(f"{x:.5f}" for x in ratios)), ",").cast("array<double>")
    codes = F.transform(F.split(token, ""), F.ascii)
    pairs = F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes)), lambda a, b: F.get(table, a * _ASCII + b))
    return F.aggregate(pairs, F.lit(0.0), lambda total, x: total + x) / F.size(pairs)


def _spans(text: Column, pattern: str, found: Column, kind: str, fits: Callable[[Column], Column]) -> Column:
    """Spans of the matches that fit, from the lengths of the matches and of the texts between them."""
    pieces = F.zip_with(F.split(text, pattern, -1), found, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))

    def add(seen: Column, piece: Column) -> Column:
        start = seen["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end")))
        spans = F.when(piece["match"].isNotNull() & fits(piece["match"]), F.concat(seen["spans"], span)).otherwise(seen["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    none = F.array().cast(_SPANS)
    walked = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), add)["spans"]
    return F.when(F.size(found) > 0, walked).otherwise(none)


def find_secrets(docs: DataFrame, ratios: list[float], text_col: str = "text") -> DataFrame:
    """``docs`` with ``secrets``, an array of (start, kind, end) in code points, the end exclusive.

    ``kind`` is a place in :data:`KINDS`. Matches of one kind don't overlap; a random string that overlaps
    a span of another kind is left out. Spans go by start, then kind. A null or empty text has none, and
    other columns are kept as they are, but for one named ``secrets``, which is replaced.
    """
    text = text_or_empty(F.col(text_col))
    patterns = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "random": TOKEN}
    fits = {
        "assign": lambda match: F.length(F.regexp_extract(match, ASSIGN, 2)) >= 6,
        "random": lambda match: match.rlike("[A-Za-z]") & (mean_ratio(match, ratios) > RANDOM_ABOVE),
    }
    out = docs.drop("secrets")
    kept = out.columns
    # longer than the caller's names, so that none of these is replaced
    own = {kind: "_" * max(map(len, kept), default=0) + kind for kind in KINDS}
    out = out.withColumns({own[kind]: F.regexp_extract_all(text, F.lit(p), F.lit(0)) for kind, p in patterns.items()})
    out = out.withColumns({own[kind]: _spans(text, p, F.col(own[kind]), kind, fits.get(kind, lambda _: F.lit(True))) for kind, p in patterns.items()})
    exact = F.concat(own["assign"], own["access"], own["hex"])
    apart = F.filter(own["random"], lambda r: ~F.exists(exact, lambda e: (e["start"] < r["end"]) & (r["start"] < e["end"])))
    return out.select(*[F.col(f"`{c}`") for c in kept], F.sort_array(F.concat(exact, apart)).alias("secrets"))


def listed(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
