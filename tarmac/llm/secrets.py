"""Secrets in texts, with DataFrame functions only.

Fixed rules find values assigned to names like ``password``, cloud access keys and long
hexadecimal strings.  Two character Markov models find further keys that follow no rule:
one of random strings, one of ordinary words, names and numbers.  A longer run of letters and
digits is reported if it is far more likely under the first.

Both models are bigram counts.  Ordinary strings are the short ones in a sample of the
texts, outside of what the rules find; random ones are digests of the sampled texts in the usual
encodings and the secrets that the rules find there.  The log-likelihood ratio of every
pair of characters becomes one constant array, so texts are scored in the scan.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.privacy import located

KINDS = ("assign", "access", "hex", "random")
ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# A run is matched as a whole or not at all, which keeps the search linear in long runs.
PATTERNS = {"assign": ASSIGNED, "access": r"AKIA[A-Z0-9]{16,}+", "hex": r"(?<![0-9a-f])[0-9a-f]{24,}+"}
MIN_ASSIGNED = 6
# Runs that may be keys, and the words, names and numbers that the model of ordinary strings learns from.
CANDIDATE = r"(?<![\p{L}\p{N}+/_=-])[A-Za-z0-9][A-Za-z0-9+/_-]{15,}+=*+(?![\p{L}\p{N}])"
ORDINARY = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{3,15}+(?![A-Za-z0-9+/_=-])"
CODES = 128


def rule_spans(text: Column) -> Column:
    """Spans of all rules as ``array<struct<start, kind, end, match>>``, ordered."""

    def of_kind(k: int, kind: str) -> Column:
        hits = located(text, PATTERNS[kind])
        if kind == "assign":
            hits = F.filter(hits, lambda m: F.length(F.regexp_extract(m["match"], ASSIGNED, 2)) >= MIN_ASSIGNED)
        return as_spans(hits, k)

    return F.sort_array(F.concat(*(of_kind(k, kind) for k, kind in enumerate(PATTERNS))))


def as_spans(hits: Column, kind: int) -> Column:
    return F.transform(hits, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end"), m["match"].alias("match")))


def pairs(string: Column) -> Column:
    """Each character's code with that of the next one, as one number."""
    codes = F.transform(F.split(string, ""), lambda c: F.ascii(c))
    following = F.slice(codes, 2, F.greatest(F.size(codes) - 1, F.lit(0)))
    return F.filter(F.zip_with(codes, following, lambda a, b: a * CODES + b), lambda p: p.isNotNull())


def labelled_strings(docs: DataFrame, max_docs: int) -> DataFrame:
    """``(random, string)`` of about ``max_docs`` documents, chosen by hash."""
    share = max_docs / max(docs.count(), 1)
    sample = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < int(min(share, 1.0) * (1 << 30)))
    base = F.col("base")
    digest = F.sha2("text", 512)
    encoded = F.base64(F.unhex(digest))
    plain = F.regexp_replace(encoded, "[+/=]", "")
    digests = F.array(digest, F.upper(digest), encoded, plain, F.lower(plain))
    values = F.transform(base, lambda s: F.when(s["kind"] == 0, F.regexp_extract(s["match"], ASSIGNED, 2)).otherwise(s["match"]))
    # Without the secrets, which would teach the model of ordinary strings what a secret looks like.
    rest = F.aggregate(base, F.col("text"), lambda text, s: F.replace(text, s["match"], F.lit(" ")))
    words = F.regexp_extract_all(rest, F.lit(ORDINARY), F.lit(0))
    words = F.concat(words, F.transform(words, lambda w: F.upper(w)))
    labelled = F.concat(
        F.transform(F.concat(digests, values), lambda s: F.struct(F.lit(True).alias("random"), s.alias("string"))),
        F.transform(words, lambda s: F.struct(F.lit(False).alias("random"), s.alias("string"))),
    )
    return sample.select(F.inline(labelled))


def log_ratios(strings: DataFrame) -> list[float]:
    """For each pair of ASCII codes, how much likelier the second follows the first in a random string (log)."""
    counted = strings.select("random", F.explode(pairs(F.col("string"))).alias("pair")).groupBy("random", "pair").agg(F.count(F.lit(1)).alias("n"))
    # At most two counts for each pair of ASCII characters.
    count = {(r["random"], r["pair"]): r["n"] for r in counted.collect()}
    symbols = [c for c in range(CODES) if chr(c).isalnum() or chr(c) in "+/_=-"]
    ratios = [0.0] * (CODES * CODES)
    for a in symbols:
        after = {label: sum(count.get((label, a * CODES + b), 0) for b in symbols) for label in (True, False)}
        for b in symbols:
            # One pseudo-count per symbol, so unseen pairs stay possible.
            chance = {label: (count.get((label, a * CODES + b), 0) + 1) / (after[label] + len(symbols)) for label in (True, False)}
            ratios[a * CODES + b] = math.log(chance[True] / chance[False])
    return ratios


def log_odds(string: Column, ratios: list[float]) -> Column:
    """How much likelier the whole string is as a random one (log)."""
    # Parsed once, when Spark folds constants.
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    return F.aggregate(pairs(string), F.lit(0.0), lambda total, pair: total + F.get(table, pair))


def span_list(spans: Column) -> Column:
    kind = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kind, s["kind"]), s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, min_log_odds: float = 12.0, max_docs: int = 1000) -> DataFrame:
    """Spans of secrets in each document.

    Takes ``doc_id, text`` (other columns are ignored) and returns ``doc_id, n_assign,
    n_access, n_hex, base_sha256, spans``, one row per input row.  The counts and the
    digest cover the rules' spans; ``spans`` also holds the random strings that no rule
    found, as ``kind:start:end`` in code points, ordered and joined by commas.  Such a
    string has at least 16 characters, a letter among them, and is at least
    ``exp(min_log_odds)`` times likelier as a random string.  The models learn from about
    ``max_docs`` documents.  A null text counts as empty.
    """
    ruled = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("base", rule_spans(F.col("text")))
    ratios = log_ratios(labelled_strings(ruled, max_docs))

    def is_new(s: Column) -> Column:
        known = F.exists("base", lambda b: (b["start"] < s["end"]) & (b["end"] > s["start"]))
        return ~known & F.rlike(s["match"], F.lit("[A-Za-z]")) & (log_odds(s["match"], ratios) >= min_log_odds)

    added = F.filter(as_spans(located(F.col("text"), CANDIDATE), KINDS.index("random")), is_new)
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [
        (F.size("base") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(PATTERNS)
    ]
    return ruled.select(
        "doc_id",
        *counts,
        F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
        span_list(F.sort_array(F.concat("base", added))).alias("spans"),
    )
