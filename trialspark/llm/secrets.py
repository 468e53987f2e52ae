"""Finding secrets: fixed patterns, and strings that look random to a character model.

Two first-order Markov models, one of random strings and one of ordinary identifiers, are
trained from labelled samples. A string is a secret when its log-likelihood ratio between
the two is high enough. Training and scanning are DataFrame operations throughout.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialspark.llm.corpus import read_documents

# A keyword, an assignment sign and a value of at least six characters (group 2).
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ["assign", "access", "hex", "random"]
# Strings that the character models judge, and the plain identifiers they are compared with.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
IDENTIFIER = r"[A-Za-z][A-Za-z0-9_-]{5,}"
# Some thousand characters and on to a place that no match crosses: a character that is in no
# pattern, a space between letters or digits, or a colon behind a digit (keywords end in letters).
PIECE = r"""(?s:.{1,8192}.*?)(?:[^A-Za-z0-9+/_.=\-"':\x20]|(?<=[A-Za-z0-9])\x20(?=[A-Za-z0-9])|(?<=[0-9]):|\z)"""
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# Random strings that are made for training.
MADE_STRINGS = 500
# About this many documents are read for training.
SAMPLE_DOCUMENTS = 5_000
# Weight, in pairs, of a model's overall character shares against what follows one character.
PRIOR = 10
# Mean log-likelihood ratio per character pair from which a string counts as random.
LEAST_RATIO = 0.7
# The same for strings without digits, which are more often names.
LEAST_RATIO_LETTERS = 2.0


def _entry(kind: str, start: Column, text: Column, score: Column) -> Column:
    return F.struct(start.cast("long").alias("start"), F.lit(KINDS.index(kind)).alias("place"), (start + F.length(text)).cast("long").alias("end"), score.cast("double").alias("score"))


def _located(text: Column, matches: Column) -> Column:
    """Start of each match (code points from 0), searching on from the end of the one before.

    The patterns have no context, so the next match is the first place where its text occurs.
    """
    first = F.struct(F.lit(1).alias("next"), F.array().cast("array<int>").alias("starts"))

    def step(state: Column, match: Column) -> Column:
        at = F.call_function("locate", match, text, state["next"])
        return F.struct((at + F.length(match)).alias("next"), F.concat(state["starts"], F.array(at - 1)).alias("starts"))

    return F.aggregate(matches, first, step, lambda state: state["starts"])


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _spans(kind: str, text: Column, pattern: str) -> Column:
    return _once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                 lambda matches: F.zip_with(matches, _located(text, matches), lambda match, start: _entry(kind, start, match, F.lit(1.0))))


def _pairs(strings: Column) -> Column:
    """The neighbouring character pairs of all strings."""
    return F.flatten(F.transform(strings, lambda s: F.transform(F.sequence(F.lit(1), F.length(s) - 1), lambda i: F.substring(s, i, F.lit(2)))))


def train_models(labelled: DataFrame) -> list[float]:
    """Log-likelihood ratio of each character following each, from ``text`` labelled by ``secret``.

    Returns one value per ordered pair of ``LETTERS``. A character seldom seen before
    others takes their overall shares; without samples both models are uniform and every
    ratio is zero. Only the pair counts,
    as many as there are pairs of letters, come to the driver.
    """
    pairs = labelled.where(F.length("text") > 1).select("secret", F.explode(_pairs(F.array("text"))).alias("pair"))
    counts = {(r["secret"], r["pair"]): r["count"] for r in pairs.groupBy("secret", "pair").count().collect()}
    models = []
    for label in (True, False):
        times = {b: sum(counts.get((label, a + b), 0) for a in LETTERS) + 0.5 for b in LETTERS}
        share = {b: n / sum(times.values()) for b, n in times.items()}
        after = {a: sum(counts.get((label, a + b), 0) for b in LETTERS) for a in LETTERS}
        models.append([(counts.get((label, a + b), 0) + PRIOR * share[b]) / (after[a] + PRIOR) for a in LETTERS for b in LETTERS])
    return [math.log(random / plain) for random, plain in zip(*models, strict=True)]


def labelled_strings(docs: DataFrame) -> DataFrame:
    """Training strings of ``docs``: values that the fixed patterns found, and plain identifiers.

    About ``SAMPLE_DOCUMENTS`` documents are read, chosen by a hash of their id. Random
    strings made for the purpose join the secrets, so that texts without any will do.
    """
    share = SAMPLE_DOCUMENTS / max(docs.count(), 1)
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    found = lambda pattern, group=0: F.regexp_extract_all("text", F.lit(pattern), F.lit(group))
    mixed = lambda s: s.rlike("[0-9]") & s.rlike("[A-Za-z]") & (F.length(s) >= 16)
    secrets = sample.select(F.lit(True).alias("secret"), F.explode(F.filter(F.concat(found(ASSIGN, 2), found(ACCESS), found(HEX)), mixed)).alias("text"))
    plain = sample.select(F.lit(False).alias("secret"), F.explode(F.filter(found(IDENTIFIER), lambda s: ~s.rlike("[0-9]"))).alias("text"))
    made = docs.sparkSession.range(MADE_STRINGS).select(F.lit(True).alias("secret"), F.regexp_replace(F.base64(F.unhex(F.sha2(F.col("id").cast("string"), 256))), "=", "").alias("text"))
    return secrets.unionByName(plain).unionByName(made)


def _fixed(text: Column) -> Column:
    """Spans of the fixed patterns."""
    def assigned(matches: Column) -> Column:
        values = F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2))
        found = F.zip_with(F.arrays_zip(matches.alias("match"), values.alias("value")), _located(text, matches),
                           lambda m, start: F.when(F.length(m["value"]) >= 6, _entry("assign", start, m["match"], F.lit(1.0))))
        return F.filter(found, lambda s: s.isNotNull())

    return F.concat(_once(F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(0)), assigned), _spans("access", text, ACCESS), _spans("hex", text, HEX))


def _judged(text: Column, ratios: list[float]) -> Column:
    """Spans that look random to the character models."""
    table, size = F.lit(ratios), len(LETTERS)

    def ratio(string: Column) -> Column:
        code = lambda i: F.call_function("locate", F.substring(string, i, F.lit(1)), F.lit(LETTERS))
        steps = F.sequence(F.lit(1), F.length(string) - 1)
        total = F.aggregate(steps, F.lit(0.0), lambda sum_, i: sum_ + F.element_at(table, (code(i) - 1) * size + code(i + 1)))
        return total / (F.length(string) - 1)

    least = lambda s: F.when(s.rlike("[0-9]"), LEAST_RATIO).otherwise(LEAST_RATIO_LETTERS)

    def scored(candidates: Column) -> Column:
        return F.zip_with(candidates, _located(text, candidates),
                          lambda s, start: F.when(s.rlike("[A-Za-z]"), _entry("random", start, s, 1 / (1 + F.exp(least(s) - ratio(s))))))

    return F.filter(_once(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)), scored), lambda s: s["score"] >= 0.5)


def find_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """Add ``secrets``: spans (``kind``, ``start``, ``end``, ``score``) by start, then kind.

    Offsets are code points, ends exclusive. Fixed patterns score 1; a string found by the
    character models scores between 0.5 and 1 and is left out where a fixed pattern already
    covers it. A null or empty text has no spans. Texts are searched in pieces that no match
    crosses, so that the time taken grows with a text's length only.
    """
    def of_piece(piece: Column) -> Column:
        free = lambda fixed: F.filter(_judged(piece, ratios), lambda s: ~F.exists(fixed, lambda f: (f["start"] < s["end"]) & (s["start"] < f["end"])))
        return F.array_sort(_once(_fixed(piece), lambda fixed: F.concat(fixed, free(fixed))))

    kinds = F.array(*map(F.lit, KINDS))
    named = lambda s, before: F.struct(kinds[s["place"]].alias("kind"), (s["start"] + before).alias("start"), (s["end"] + before).alias("end"), s["score"].alias("score"))
    none = F.array().cast("array<struct<kind: string, start: bigint, end: bigint, score: double>>")

    def step(state: Column, piece: Column) -> Column:
        found = F.transform(of_piece(piece), lambda s: named(s, state["before"]))
        return F.struct((state["before"] + F.length(piece)).alias("before"), F.concat(state["spans"], found).alias("spans"))

    pieces = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(PIECE), F.lit(0))
    first = F.struct(F.lit(0).cast("long").alias("before"), none.alias("spans"))
    return docs.withColumn("secrets", F.aggregate(pieces, first, step, lambda state: state["spans"]))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: numbers by kind, all spans, and a digest of those of the fixed patterns."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    found = find_secrets(docs, train_models(labelled_strings(docs)))
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    fixed = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", *map(number, KINDS[:3]), F.sha2(spans_text(fixed).cast("binary"), 256).alias("base_sha256"), spans_text(F.col("secrets")).alias("spans"))
