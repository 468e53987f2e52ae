"""Spelling variants: words that differ by one letter, and the common form each stands for.

A word is a path down a trie of its letters and one down a trie of its letters reversed. Each
place in a word lies between a node of the first trie (the letters before it) and a node of
the second (the letters behind it). Two words are one edit apart exactly when they meet in a
pair of nodes, where one or both of them skip a letter. So neighbours are found by grouping
integer pairs; no two words are compared. Nodes are numbered by a 64-bit code of the letters
on their path, which every task computes alike without holding a trie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialspark.llm.corpus import run_codes, slices, written

LETTER_RUN = "[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LEAST_LENGTH = 5
LEAST_COUNT = 3
# A word stands for a near one that occurs at least this many times as often.
FORM_RATIO = 2
# How a word takes part in a pair of nodes: whole, or without the letter between them. Of a
# run of equal letters each gives the same word when left out; only the last one counts.
WHOLE, SKIPS, SKIPS_LAST = 0, 1, 2


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case and all other letters as they are."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, CAPITALS, CAPITALS.lower()))


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of Latin letters in every text; a null text has none."""
    found = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTER_RUN), F.lit(0))).alias("run"))
    return found.select("doc_id", lower_ascii(F.col("run")).alias("word"))


def vocabulary(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """Each ``word`` with its number ``n`` of rows and a ``word_id`` that rises from frequent to rare, then in code-point order."""
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where((F.col("n") >= least_count) & (F.length("word") >= least_length))
    return written(counts.orderBy(F.desc("n"), "word").select("word", "n", F.monotonically_increasing_id().alias("word_id")), "vocabulary")


def node_pairs(words: DataFrame) -> DataFrame:
    """The pairs of nodes (``head``, ``tail``) that each word of ``words`` lies in, and how (``part``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "word", 1 << 18):
                length = pc.utf8_length(piece.column("word")).to_numpy().astype(np.int64)
                points = np.frombuffer("".join(piece.column("word").to_pylist()).encode("utf-32-le"), np.uint32)
                # Places before, between and after the letters of all words, one after the other.
                stops = np.cumsum(length)
                of = np.repeat(np.arange(len(length)), length + 1)
                place = np.arange(len(of)) - of
                heads = run_codes(points, (stops - length)[of], place).view(np.int64)
                tails = run_codes(points, place, stops[of]).view(np.int64)
                letter = np.flatnonzero(place < stops[of])
                last = np.append(points[1:] != points[:-1], True)
                last[stops[length > 0] - 1] = True
                part = np.where(last, SKIPS_LAST, SKIPS)
                ids = piece.column("word_id").to_numpy()[of]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([heads, heads[letter]])), pa.array(np.concatenate([tails, tails[letter + 1]])),
                    pa.array(np.concatenate([ids, ids[letter]])), pa.array(np.concatenate([np.full(len(of), WHOLE), part]).astype(np.int8))],
                    names=["head", "tail", "word_id", "part"])

    return words.select("word", "word_id").mapInArrow(run, "head long, tail long, word_id long, part byte")


def near_words(words: DataFrame) -> DataFrame:
    """For each word with neighbours: their number ``n_near`` and the first of them by id, ``nearest``.

    A pair of nodes holds one whole word at most, and no more words that skip a letter there
    than the alphabet has letters.
    """
    here, word = Window.partitionBy("head", "tail"), F.col("word_id")
    met = node_pairs(words).withColumn("met", F.count(F.lit(1)).over(here)).where("met > 1")
    whole, last = F.col("part") == WHOLE, F.col("part") == SKIPS_LAST
    met = met.withColumns({
        "whole": F.max(F.when(whole, word)).over(here), "n_last": F.count(F.when(last, 1)).over(here), "first_last": F.min(F.when(last, word)).over(here),
        "n_skip": F.count(F.when(~whole, 1)).over(here), "first": F.min(F.when(~whole, word)).over(here)})
    met = met.withColumn("second", F.min(F.when(~whole & (word != F.col("first")), word)).over(here))
    replaced = F.when(word == F.col("first"), F.col("second")).otherwise(F.col("first"))
    shorter = F.when(last, F.col("whole"))
    number = F.when(whole, F.col("n_last")).otherwise(F.col("n_skip") - 1 + shorter.isNotNull().cast("int"))
    first = F.when(whole, F.col("first_last")).otherwise(F.least(replaced, shorter))
    return met.select("word_id", number.alias("number"), first.alias("first")).groupBy("word_id").agg(
        F.sum("number").alias("n_near"), F.min("first").alias("nearest")).where("n_near > 0")


def last_forms(links: DataFrame) -> DataFrame:
    """For each ``word_id``, the ``root`` at the end of its chain of forms.

    ``links`` names each word's next form as ``root``. Every round doubles the steps taken,
    and forms are at least twice as frequent as their words, so few rounds are needed.
    """
    while True:
        beyond = links.select(F.col("word_id").alias("root"), F.col("root").alias("beyond"))
        links = written(links.select("word_id", "root").join(beyond, "root", "left").select(
            "word_id", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")), "word-roots")
        if links.where("moved").isEmpty():
            return links.select("word_id", "root")


def spelling_variants(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """Group the spellings in ``words`` (``word``, one row per occurrence) under their common forms.

    Returns for each word of at least ``least_length`` letters and ``least_count`` rows:
    ``word``, its count ``n``, ``n_near`` (words one letter inserted, deleted or replaced
    away), ``form`` (the most frequent of them, the first in code-point order among equals,
    if it occurs ``FORM_RATIO`` times as often; else null) with its count ``form_n``, and
    ``root`` (the end of the chain of forms, the word itself without one). Null words are
    left out; an empty table gives an empty result.
    """
    known = vocabulary(words.where("word IS NOT NULL"), least_length, least_count)
    form = known.select(F.col("word").alias("form"), F.col("n").alias("form_n"), F.col("word_id").alias("nearest"))
    near = near_words(known).join(form, "nearest")
    found = known.join(near, "word_id", "left").withColumn("follows", F.col("form_n") >= FORM_RATIO * F.col("n"))
    kept = lambda column: F.when(F.col("follows"), F.col(column)).alias(column)
    found = written(found.select("word_id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *map(kept, ("form", "form_n", "nearest"))), "word-forms")
    roots = last_forms(found.where("nearest IS NOT NULL").select("word_id", F.col("nearest").alias("root")))
    names = known.select(F.col("word").alias("last"), F.col("word_id").alias("root"))
    return found.join(roots.join(names, "root"), "word_id", "left").select(
        "word", "form", F.coalesce("last", "word").alias("root"), "n", "n_near", "form_n")
