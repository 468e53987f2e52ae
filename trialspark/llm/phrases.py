"""Phrase collocations: word sequences that occur together more than their parts suggest.

Frequent phrases are found in two passes over hash partitions of all word sequences. The
first keeps a Misra-Gries summary of each partition: a few counters, more than the partition's
mass over the threshold, so that every phrase that reaches the threshold keeps one. The
second counts the survivors exactly. Sequences travel as packed 64-bit codes; the words of the
frequent ones are then looked up in the texts. Everything after that is a small table of
frequent phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialspark.llm.corpus import key_filter, may_hold, read_documents, run_codes, runs, scramble, slices, text_bytes, written

MOST_WORDS = 4
LEAST_COUNT = 30
# A phrase goes if a longer one that contains it has at least this per cent of its occurrences.
COVERED = 80
TOP = 2_000
# Best possible score: a phrase whose parts never occur without each other.
SCALE = 2_000_000
# About this many different sequences of a slice of texts meet in one hash partition.
PARTITION_CODES = 4_000_000

LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
BREAK = np.isin(np.arange(256), [*b".,;:!?", *range(10, 14)])
WORD = ~BREAK & ~np.isin(np.arange(256), [9, 32])


def sequences(texts: pa.Array, languages: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, Iterator[tuple[int, np.ndarray, np.ndarray]]]:
    """Lower-cased bytes of the texts, start and end of each word, and the phrases in them.

    Phrases come by their number of words, 0 to ``MOST_WORDS``, each with the place of its
    first word and a code that depends on its language. The phrase of no words occurs once
    for every word.
    """
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends, counts = runs(data, offsets, WORD)
    coded = languages.dictionary_encode()
    names = [name.encode() for name in coded.dictionary.to_pylist()]
    bounds = np.cumsum([0, *map(len, names)])
    of_language = run_codes(np.frombuffer(b"".join(names), np.uint8), bounds[:-1], bounds[1:]) if names else np.zeros(0, np.uint64)

    def found() -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        text = np.repeat(np.arange(len(texts)), counts)
        codes = scramble(of_language + np.uint64(1))[coded.indices.to_numpy()[text]]
        piece = np.concatenate([[0], np.cumsum(BREAK[data])])[starts] + text if len(data) else text
        words, place = run_codes(data, starts, ends), np.arange(len(starts))
        yield 0, place, codes
        for size in range(1, MOST_WORDS + 1):
            if size > 1:
                inside = place + size - 1 < len(piece)
                place, codes = place[inside], codes[inside]
                inside = piece[place + size - 1] == piece[place]
                place, codes = place[inside], codes[inside]
            codes = scramble(codes + words[place + size - 1])
            yield size, place, codes

    return data, starts, ends, found()


def distinct(codes: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each code once, in order, with its total count."""
    if counts is None:
        codes = np.sort(codes)
    else:
        order = np.argsort(codes, kind="stable")
        codes, counts = codes[order], counts[order]
    first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[: len(codes)])
    return codes[first], np.diff(np.append(first, len(codes))) if counts is None else np.add.reduceat(counts, first) if len(first) else counts


def reduced(codes: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """A Misra-Gries summary with at most ``capacity`` counters: all counts less the next largest one."""
    if len(codes) <= capacity:
        return codes, counts
    counts = counts - np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1]
    return codes[counts > 0], counts[counts > 0]


def frequent(parts: list[tuple[np.ndarray, np.ndarray]], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes with a total count of at least ``least`` over all ``parts``, with that count and the last part that has them."""
    capacity = sum(int(counts.sum()) for _, counts in parts) // least + 1
    summary = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    waiting, held = [summary], 0
    for i, part in enumerate(parts, 1):
        waiting.append(part)
        held += len(part[0])
        if held > capacity or i == len(parts):
            summary = reduced(*distinct(*map(np.concatenate, zip(*waiting, strict=True))), capacity)
            waiting, held = [summary], 0
    survivors, total, last = summary[0], np.zeros(len(summary[0]), np.int64), np.zeros(len(summary[0]), np.int64)
    for i, (codes, counts) in enumerate(parts if len(survivors) else []):
        at = np.minimum(np.searchsorted(survivors, codes), len(survivors) - 1)
        hit = survivors[at] == codes
        total[at[hit]] += counts[hit]  # a part holds each code once
        last[at[hit]] = i
    enough = total >= least
    return survivors[enough], total[enough], last[enough]


def slice_code(data: np.ndarray) -> np.uint64:
    """A code that tells slices of texts apart by their bytes."""
    return np.uint64(int.from_bytes(blake2b(data, digest_size=8).digest()))


def frequent_codes(docs: DataFrame, least: int) -> DataFrame:
    """``code`` and count ``n`` of all phrases of ``docs`` (``language``, ``text``) that occur ``least`` times.

    ``found_in`` is the phrase's code in a slice of texts that has it.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // 2 // PARTITION_CODES

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                data, _, _, found = sequences(piece.column("text"), piece.column("language"))
                codes, counts = distinct(np.concatenate([codes for _, _, codes in found]))
                # Codes are in order, so a partition is a range of them.
                stops = np.searchsorted(codes, np.array([(i << 64) // parts for i in range(1, parts)], np.uint64))
                split = [(i, c, n) for i, (c, n) in enumerate(zip(np.split(codes, stops), np.split(counts, stops), strict=True)) if len(c)]
                # The high bytes of ordered codes and of counts hardly change and compress well.
                yield pa.RecordBatch.from_arrays([
                    pa.array([i for i, _, _ in split], pa.int64()), pa.array([c.view(np.uint8).reshape(-1, 8).T.tobytes() for _, c, _ in split], pa.binary()),
                    pa.array([n.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes() for _, _, n in split], pa.binary()),
                    pa.array(np.full(len(split), slice_code(data)).view(np.int64))], names=["part", "codes", "counts", "slice"])

    def count(group: pa.Table) -> pa.Table:
        plain = lambda planes, kind: np.ascontiguousarray(np.frombuffer(planes.as_buffer(), np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).reshape(-1)
        codes, n, last = frequent([(plain(c, np.uint64), plain(n, np.uint32).astype(np.int64)) for c, n in zip(group["codes"], group["counts"], strict=True)], least)
        found_in = scramble(codes + group["slice"].to_numpy().view(np.uint64)[last])
        return pa.table({"code": codes.view(np.int64), "n": n, "found_in": found_in.view(np.int64)})

    packed = docs.select("language", "text").mapInArrow(pack, "part long, codes binary, counts binary, slice long")
    return written(packed.repartition(parts, "part").groupBy("part").applyInArrow(count, "code long, n long, found_in long"), "frequent-codes")


def looked_up(docs: DataFrame, codes: DataFrame, by_slice: bool) -> DataFrame:
    """``code``, ``language``, ``phrase`` and ``size`` of the phrases in ``codes``, and of some others.

    With ``by_slice`` each is read only from the slice of texts that ``found_in`` names, else
    from every task's texts.
    """
    bits = docs.sparkSession.sparkContext.broadcast(key_filter(codes.select("found_in" if by_slice else "code")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                data, starts, ends, found = sequences(piece.column("text"), piece.column("language"))
                text, languages, here = data.tobytes(), piece.column("language"), slice_code(data)
                begins = text_bytes(piece.column("text"))[1]
                for size, place, codes in found:
                    hit = may_hold(bits.value, scramble(codes + here) if by_slice else codes)
                    new, first = np.unique(codes[hit], return_index=True)
                    if not len(new):
                        continue
                    at = place[hit[first]]
                    words = [[text[a:b] for a, b in zip(starts[at + i].tolist(), ends[at + i].tolist(), strict=True)] for i in range(size)]
                    phrases = list(map(b" ".join, zip(*words, strict=True))) if size else [b""] * len(new)
                    of = np.searchsorted(begins, starts[at], side="right") - 1
                    yield pa.RecordBatch.from_arrays([
                        pa.array(new.view(np.int64)), languages.take(pa.array(of)), pa.array(phrases, pa.binary()).cast(pa.string()),
                        pa.array(np.full(len(new), size, np.int32))], names=["code", "language", "phrase", "size"])

    named = docs.select("language", "text").mapInArrow(run, "code long, language string, phrase string, size int")
    named = named.groupBy("code").agg(F.min(F.struct("language", "phrase", "size")).alias("found"))
    return named.join(codes.select("code", "n"), "code").select("code", "found.*", "n")


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """``language``, ``phrase`` (words joined by spaces), ``size`` in words and count ``n`` of the frequent phrases.

    The phrase of no words, '', has the number of all words of its language.
    """
    codes = frequent_codes(docs, least)
    found = written(looked_up(docs, codes, by_slice=True), "frequent-phrases")
    # Texts that come from a shuffle can be sliced otherwise the second time.
    missing = codes.join(found, "code", "left_anti")
    if not missing.isEmpty():
        found = found.unionByName(written(looked_up(docs, written(missing, "missing-phrases"), by_slice=False), "found-phrases"))
    return found.drop("code")


def _inner(words: Column, size: Column) -> Column:
    """All contiguous parts of ``words`` that have fewer words, but one at least."""
    return F.flatten(F.transform(F.sequence(F.lit(1), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda at: F.array_join(F.slice(words, at, n), " "))))


def scored(phrases: DataFrame, covered: int = COVERED) -> DataFrame:
    """Phrases of two words or more with ``l``, ``r`` and ``score`` of their weakest cut, without those that a longer one covers.

    Each part of a frequent phrase is frequent too, so its count is in ``phrases``.
    """
    longer = phrases.where("size > 1").withColumn("words", F.split("phrase", " "))
    join = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = longer.select("language", "phrase", F.col("n").alias("a"), "size", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("language", "phrase", "a", "k", join(F.lit(1), F.col("k")).alias("left"), join(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    counts = lambda part, n: phrases.select("language", F.col("phrase").alias(part), F.col("n").alias(n))
    cuts = cuts.join(counts("left", "l"), ["language", "left"]).join(counts("right", "r"), ["language", "right"])
    score = F.expr(f"CAST({SCALE} AS DECIMAL(38, 0)) * a DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    weakest = cuts.groupBy("language", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inner = longer.where("size > 2").select("language", "n", F.explode(F.array_distinct(_inner(F.col("words"), F.col("size")))).alias("phrase"))
    inner = inner.groupBy("language", "phrase").agg(F.max("n").alias("longer"))
    kept = weakest.join(inner, ["language", "phrase"], "left").where(F.expr(f"longer IS NULL OR CAST(100 AS DECIMAL(20, 0)) * longer < CAST({covered} AS DECIMAL(20, 0)) * a"))
    return kept.select("language", "phrase", "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP, covered: int = COVERED) -> DataFrame:
    """The ``top`` phrases of two to four words of each language in ``docs`` (``lang``, ``text``).

    A phrase lies between punctuation marks or line ends and occurs ``least`` times or more.
    Its score compares its count ``a`` with the counts ``l`` and ``r`` of its two parts, at
    the cut where that is lowest. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``,
    ``n`` (all words of the language) and ``score``. A null language is ``und``; null and
    empty texts have no phrases; repeated rows count each time.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("language"), F.coalesce("text", F.lit("")).alias("text"))
    phrases = frequent_phrases(docs, least)
    found = written(scored(phrases, covered), "collocations")
    # The best of each of several groups first, so that no task orders all phrases of a language.
    groups = 1 + int((found.count() / top) ** 0.5)
    best = [F.desc("score"), F.desc("a"), "phrase"]
    some = Window.partitionBy("language", F.pmod(F.xxhash64("phrase"), F.lit(groups))).orderBy(*best)
    found = found.withColumn("place", F.row_number().over(some)).where(F.col("place") <= top)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("language").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    totals = phrases.where("size = 0").select("language", F.col("n").alias("words"))
    return found.join(totals, "language").select(F.col("language").alias("lang"), "rank", "phrase", "a", "l", "r", F.col("words").alias("n"), F.col("score").cast("long").alias("score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language of ``documents``."""
    return collocations(read_documents(spark, folder))
