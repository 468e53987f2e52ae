"""Quality rules: repetition within a text, and lines that a host repeats across documents.

Every line is normalised and coded. A line that more than ``LINE_DOCUMENTS`` different
documents of a host have is boilerplate, however large the host is; a document with little
besides such lines is rejected, and the others lose them. Short lines, which also recur by
chance ("References", "Thank you."), count in that verdict but stay in the text. Whole copies
are one document, so that copies of a good document do not make its lines boilerplate. Where
many versions of one text would reject each other in this way, one of them stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialspark.llm.corpus import map_texts, read_documents, run_codes, runs, scramble, text_bytes, text_key, whole_row, written

LEAST_WORDS = 20
MOST_REPEATED = 30  # per cent of words in windows that occur again
WINDOW_WORDS = 8
# A line is boilerplate if more than this many different documents of a host have it.
LINE_DOCUMENTS = 20
# Boilerplate with fewer bytes than this, blanks aside, is left in the texts that are kept.
LEAST_LINE = 20
# A document is depleted if fewer than LEAST_WORDS, and at most this share of its words, remain.
LEAST_REMAINING = 0.5
# Rejected documents are versions of a text if this many have boilerplate that follows in the same order.
VERSIONS = 5
ORDER_MARKS = 3

BLANK = np.isin(np.arange(256), [32, *range(9, 14)])
NEWLINE = np.arange(256) == 10
CHARACTER = np.arange(256) & 0xC0 != 0x80  # first bytes of code points
SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
FIELDS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, digest long, "
          "lines array<struct<number: int, code: bigint, words: int, size: int>>")


def _repeats(codes: np.ndarray, of: np.ndarray, earlier: bool) -> np.ndarray:
    """Which codes occur again (or, with ``earlier``, occurred before) in the same text."""
    codes = scramble(codes + scramble(of.astype(np.uint64)))
    _, first, back, times = np.unique(codes, return_index=True, return_inverse=True, return_counts=True)
    return first[back] != np.arange(len(codes)) if earlier else times[back] > 1


def profile(texts: pa.Array) -> list[pa.Array]:
    """The columns ``FIELDS`` of each text."""
    data, offsets = text_bytes(texts)
    texts_at = np.arange(len(texts))
    sums = lambda counted: np.diff(np.concatenate([[0], np.cumsum(counted)])[offsets])
    starts, ends, n_words = runs(data, offsets, ~BLANK)
    word_of = np.repeat(texts_at, n_words)

    words = run_codes(data, starts, ends)
    window = np.arange(max(len(words) - WINDOW_WORDS + 1, 0))
    window = window[word_of[window] == word_of[window + WINDOW_WORDS - 1]]
    repeated = window[_repeats(run_codes(words, window, window + WINDOW_WORDS), word_of[window], earlier=False)]
    cover = np.zeros(len(words) + 1, np.int64)
    cover[repeated] += 1
    np.subtract.at(cover, repeated + WINDOW_WORDS, 1)
    n_repeat = np.bincount(word_of[np.cumsum(cover)[:-1] > 0], minlength=len(texts))

    line_start, line_end, n_lines = runs(data, offsets, ~NEWLINE)
    line_of = np.repeat(texts_at, n_lines)
    first, stop = np.searchsorted(starts, line_start), np.searchsorted(starts, line_end)
    filled = stop > first
    line_start, line_end, line_of, first, stop = (x[filled] for x in (line_start, line_end, line_of, first, stop))
    n_dup = np.bincount(line_of[_repeats(run_codes(data, line_start, line_end), line_of, earlier=True)], minlength=len(texts))

    codes = run_codes(run_codes(LOWER[data], starts, ends), first, stop) >> np.uint64(1)
    breaks = np.concatenate([[0], np.cumsum(NEWLINE[data])]) if len(data) else np.zeros(1, np.int64)
    per_text = np.bincount(line_of, minlength=len(texts))
    list_offsets = np.concatenate([[0], np.cumsum(per_text)])
    digests = run_codes(codes, list_offsets[:-1], list_offsets[1:])
    size = np.concatenate([[0], np.cumsum(ends - starts)])
    lines = pa.StructArray.from_arrays(
        [pa.array((breaks[line_start] - breaks[offsets[line_of]]).astype(np.int32)), pa.array(codes.astype(np.int64)),
         pa.array((stop - first).astype(np.int32)), pa.array((size[stop] - size[first]).astype(np.int32))], names=["number", "code", "words", "size"])
    return [*map(pa.array, (n_words, sums((CHARACTER & ~BLANK)[data]), sums(SYMBOL[data]), n_dup, n_repeat, digests.view(np.int64))),
            pa.ListArray.from_arrays(pa.array(list_offsets.astype(np.int32)), lines)]


def judged(profiles: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``removed`` (numbers of the lines to take out, null or empty if none).

    ``profiles`` has a unique ``row_id``, the host in ``source`` (null is a host of its own)
    and the columns of ``profile``.
    """
    host = F.coalesce("source", F.lit(""))
    different = profiles.groupBy(host.alias("host"), "digest").agg(F.min("row_id").alias("row_id")).select("row_id")
    codes = profiles.select("row_id", host.alias("host"), F.array_distinct("lines.code").alias("codes")).join(different, "row_id", "left_semi")
    boilerplate = codes.select("host", F.explode("codes").alias("code")).groupBy("host", "code").count().where(F.col("count") > LINE_DOCUMENTS)
    boilerplate = written(boilerplate.select("host", "code"), "boilerplate")  # stored, so that Spark can split a very common line
    lines = profiles.select("row_id", host.alias("host"), F.inline("lines"))
    long = F.when(F.col("size") >= LEAST_LINE, F.col("number"))
    losses = lines.join(boilerplate, ["host", "code"]).groupBy("row_id").agg(
        F.sum("words").alias("lost"), F.collect_list(long).alias("removed"), F.sort_array(F.collect_list(F.struct("number", "code"))).alias("common"))
    left = F.col("n_words") - F.coalesce("lost", F.lit(0))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    depleted = (left < LEAST_WORDS) & (left <= LEAST_REMAINING * F.col("n_words"))
    found = profiles.join(losses, "row_id", "left").withColumns({"base_failed": failed, "depleted": ~failed & depleted})
    chosen = written(first_versions(found.where("depleted")), "versions").withColumn("first_version", F.lit(True))
    found = found.join(chosen, "row_id", "left").withColumn("first_version", F.coalesce("first_version", F.lit(False)))
    kept = ~failed & (~F.col("depleted") | F.col("first_version"))
    return found.withColumns({"kept": kept, "removed": F.when(~F.col("first_version"), F.col("removed"))}).drop("common", "depleted", "first_version")


def first_versions(rejected: DataFrame) -> DataFrame:
    """The ``row_id`` of one document of each text that exists in many versions.

    Versions have most lines in the same order. So they agree in the ``ORDER_MARKS`` lowest
    codes of what follows what among their ``common`` lines, while documents that have
    notices and menus of a host in common seldom do. Of pages that are filled from one
    template in one order, one stays, as nothing tells them from versions.
    """
    codes = F.concat(F.array(F.lit(0).cast("long")), F.col("common.code"))
    follows = F.zip_with(codes, F.slice(codes, 2, F.size(codes)), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))
    marks = F.slice(F.sort_array(F.filter(follows, lambda code: code.isNotNull())), 1, ORDER_MARKS)
    groups = rejected.groupBy("source", marks.alias("marks")).agg(F.min("row_id").alias("row_id"), F.count(F.lit(1)).alias("size"))
    return groups.where(F.col("size") >= VERSIONS).select("row_id")


def profiled(docs: DataFrame) -> DataFrame:
    """The columns of ``profile`` for each row, with ``doc_id``, ``source``, ``text_key`` and a unique ``row_id``, written once."""
    rows = docs.select("doc_id", "source", "text", text_key().alias("text_key"), F.monotonically_increasing_id().alias("row_id"))
    return written(map_texts(rows, profile, FIELDS, ["doc_id", "source", "text_key", "row_id"]), "profiles")


def clean(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns, without the boilerplate lines of their host.

    A null or empty text fails, as it has too few words. ``n_chars`` is brought up to date.
    """
    passed = judged(profiled(docs)).where("kept").dropDuplicates(["doc_id", "text_key"])
    passed = passed.select(F.col("doc_id").alias("of"), F.col("text_key").alias("name"), "removed")
    rows = docs.select(whole_row(docs).alias("row"), F.col("doc_id").alias("id"), text_key().alias("key"))
    rows = rows.join(passed, F.col("id").eqNullSafe(F.col("of")) & (F.col("key") == F.col("name")))
    text = F.col("row.text")
    left = F.array_join(F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("removed", i)), "\n")
    rows = rows.select("row", F.when(F.col("removed").isNull(), text).otherwise(left).alias("text"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return rows.select(*(new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judged(profiled(read_documents(spark, folder))).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
