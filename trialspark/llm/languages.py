"""Language identification with bit-sliced Bloom filters of character n-grams.

All languages share one Bloom filter whose cells are bit masks, one bit per language. The
masks in an n-gram's cells, combined with AND, name every language that may contain it. A
text's language is the one that contains most of its n-grams, after taking off the share
that the filter reports by chance.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialspark.llm.corpus import map_texts, read_documents, run_codes, scramble

NGRAM = 4
# Most frequent n-grams of each language that go into the filter.
NGRAMS_PER_LANGUAGE = 4_000
# About this many labelled documents of each language are read for training.
SAMPLE_PER_LANGUAGE = 2_000
CELLS, HASHES = 1 << 18, 3
NO_LANGUAGE = "und"


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool)


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all n-grams, the text of each, and whether each text has a letter.

    Everything but letters counts as a space, and one space stands for several.
    """
    rows = [f" {t} ".lower().encode("utf-32-le", "replace") for t in texts.to_pylist()]
    points = np.frombuffer(b"".join(rows), np.uint32)
    of = np.repeat(np.arange(len(rows)), [len(r) // 4 for r in rows])
    letter = letter_table()[points]
    has_letter = np.bincount(of[letter], minlength=len(rows)) > 0
    used = letter | np.r_[True, letter[:-1]] if len(letter) else letter
    points, of = np.where(letter, points, 32)[used], of[used]
    start = np.arange(max(len(points) - NGRAM + 1, 0))
    start = start[of[start] == of[start + NGRAM - 1]]
    return run_codes(points, start, start + NGRAM), of[start], has_letter


@dataclass
class LanguageFilter:
    """Cells of the shared filter, and how often each language's bit answers by chance."""

    languages: list[str]
    cells: np.ndarray  # CELLS rows of 64-bit masks, as many columns as the languages need
    by_chance: np.ndarray

    @classmethod
    def of(cls, known: dict[str, np.ndarray]) -> LanguageFilter:
        """The filter of each language's n-gram codes."""
        cells = np.zeros((CELLS, -(-max(len(known), 1) // 64)), np.uint64)
        for i, codes in enumerate(known.values()):
            for at in cls.places(codes):
                cells[at, i // 64] |= np.uint64(1) << np.uint64(i % 64)
        filled = [np.mean(cells[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)) for i in range(len(known))]
        return cls(list(known), cells, np.array(filled) ** HASHES)

    @staticmethod
    def places(codes: np.ndarray) -> list[np.ndarray]:
        """The cells of each code."""
        return [(scramble(codes + np.uint64(i)) % np.uint64(CELLS)).astype(np.int64) for i in range(HASHES)]

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score of each text; ``und`` with score 0 where there is no letter."""
        codes, of, has_letter = ngrams(texts)
        first, *others = self.places(codes)
        masks = self.cells[first]
        for at in others:
            masks &= self.cells[at]
        total = np.maximum(np.bincount(of, minlength=len(texts)), 1)
        shares = np.zeros((len(texts), max(len(self.languages), 1)))
        for i in range(len(self.languages)):
            bits = (masks[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)).astype(np.float64)
            shares[:, i] = (np.bincount(of, bits, len(texts)) / total - self.by_chance[i]) / (1 - self.by_chance[i])
        best = shares.argmax(axis=1)
        known = has_letter & bool(self.languages)
        return [self.languages[b] if k else NO_LANGUAGE for b, k in zip(best, known, strict=True)], np.where(known, np.clip(shares.max(axis=1), 0, 1), 0.0)


def train(labelled: DataFrame) -> LanguageFilter:
    """Learn from ``text`` and ``lang`` (neither null) of about SAMPLE_PER_LANGUAGE rows a language.

    Rows are chosen by a hash of ``doc_id``. The driver gets each language's most frequent
    n-grams, NGRAMS_PER_LANGUAGE at most. Without rows, no language is known.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilter.of({})
    share = F.element_at(F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, SAMPLE_PER_LANGUAGE / n))), F.col("lang"))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def counted(texts: pa.Array) -> list[pa.Array]:
        codes, of, _ = ngrams(texts)
        distinct = [np.unique(codes[a:b]).view(np.int64) for a, b in zip(np.searchsorted(of, range(len(texts))), np.searchsorted(of, range(1, len(texts) + 1)), strict=True)]
        return [pa.array(distinct, pa.list_(pa.int64()))]

    counts = map_texts(sample, counted, "codes array<long>", ["lang"]).select("lang", F.explode("codes").alias("code")).groupBy("lang", "code").count()
    # The bound on the sample bounds this group-wise selection too.
    top = F.slice(F.reverse(F.array_sort(F.collect_list(F.struct("count", "code")))), 1, NGRAMS_PER_LANGUAGE)
    known = {r["lang"]: r["codes"] for r in counts.groupBy("lang").agg(F.transform(top, lambda x: x["code"]).alias("codes")).collect()}
    return LanguageFilter.of({lang: np.array(known.get(lang, []), np.int64).view(np.uint64) for lang in sorted(sizes)})


def identify(docs: DataFrame, languages: LanguageFilter, keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1): ``und`` and 0 for a text that is null or has no letter."""
    shared = docs.sparkSession.sparkContext.broadcast(languages)

    def run(texts: pa.Array) -> list[pa.Array]:
        languages, scores = shared.value.predict(texts)
        return [pa.array(languages, pa.string()), pa.array(scores)]

    return map_texts(docs, run, "lang_pred string, score double", keep, most=1 << 20)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them.

    Documents whose id's checksum leaves 2 when divided by 4 are held out from training.
    """
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    docs = read_documents(spark, folder).select("doc_id", "text", "lang", held_out.alias("held_out"))
    return identify(docs.select("doc_id", "held_out", "text"), train(docs.where("NOT held_out")), ["doc_id", "held_out"])
