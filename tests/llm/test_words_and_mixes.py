"""Spelling variants, collocations and source mixes against brute force, on corpora made up for the tests."""

import collections
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from trialspark.llm import mixing, phrases, spellings

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
RANDOM = random.Random(11)
# Extra columns have names that the operators use inside.
COLUMNS = "doc_id long, lang string, source string, text string, word string, n long, `a.b` string, row_id string"


def table(spark, rows):
    return spark.createDataFrame([(*row, "x", 1, "y", "z") for row in rows], COLUMNS)


@pytest.fixture(scope="module")
def corpus():
    words = ["".join(RANDOM.choices("aÉé", k=RANDOM.randint(1, 5))) for _ in range(90)] + ["The", "the", "x-y", "don't"]
    texts = []
    for i in range(300):
        size = 4_000 if i == 7 else RANDOM.randint(0, 60)
        marks = RANDOM.choices([" ", "  ", "\t", ", ", ".\n", "\r", " "], [20, 1, 1, 2, 2, 1, 1], k=size)
        texts.append("".join(map("".join, zip(RANDOM.choices(words, [1 / (j + 1) for j in range(len(words))], k=size), marks))))
    rows = [(i, RANDOM.choice(["en", "fr", None]), RANDOM.choice(["a", "a", "a", "b", None]), text) for i, text in enumerate(texts)]
    return rows + rows[:5] + [(None, "en", "a", "the the"), (900, "en", "b", None), (901, None, None, ""), (902, "de", "c", "...")]


def near(a, b):
    """Whether one letter inserted, deleted or replaced turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else a[same:] == b[same + 1:])


def test_spelling_variants_match_a_comparison_of_all_words(spark, corpus):
    docs = table(spark, corpus)
    got = {r["word"]: tuple(r) for r in spellings.spelling_variants(spellings.letter_runs(docs), 3, 2).collect()}
    counts = collections.Counter(w.translate(LOWER) for *_, text in corpus for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 3 and n >= 2}
    neighbours = {w: [u for u in counts if near(w, u)] for w in counts}
    best = {w: min(us, key=lambda u: (-counts[u], u), default=None) for w, us in neighbours.items()}
    form = {w: u if u and counts[u] >= 2 * counts[w] else None for w, u in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    assert sum(f is not None for f in form.values()) > 5
    assert got == {w: (w, form[w], root(w), n, len(neighbours[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_of_repeated_letters_and_very_long_words(spark):
    long = "ab" * 30_000
    words = ["aaaaa"] * 9 + ["aaaa"] * 4 + ["aaba"] * 2 + [long] * 4 + [long[:-1]] * 2 + [None]
    got = {r["word"]: r for r in spellings.spelling_variants(spark.createDataFrame([(w,) for w in words], "word string"), 4, 2).collect()}
    assert [(got[w]["form"], got[w]["n_near"]) for w in ("aaaaa", "aaaa", "aaba")] == [(None, 1), ("aaaaa", 2), ("aaaa", 1)]
    assert got["aaba"]["root"] == "aaaaa"
    assert got[long[:-1]]["form"] == long


def expected_collocations(rows, least, top, covered):
    counts = collections.defaultdict(collections.Counter)
    for _, lang, _, text in rows:
        found = counts[lang or "und"]
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            found[()] += len(words)
            for size in range(1, 5):
                found.update(zip(*(words[i:] for i in range(size))))
    out = []
    for lang, found in counts.items():
        frequent = [p for p, n in found.items() if len(p) > 1 and n >= least]
        longer = collections.Counter()
        for p in frequent:
            for size in range(1, len(p)):
                for i in range(len(p) - size + 1):
                    longer[p[i: i + size]] = max(longer[p[i: i + size]], found[p])
        ranked = []
        for p in frequent:
            if 100 * longer[p] < covered * found[p]:
                score, cut = min((2_000_000 * found[p] // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -found[p], " ".join(p).encode(), found[p[:cut]], found[p[cut:]]))
        out += [(lang, i, p.decode(), -a, left, right, found[()], -score) for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def test_collocations_match_counting_all_phrases(spark, corpus, monkeypatch):
    # Small partitions and slices, so that summaries are merged and overflow.
    monkeypatch.setattr(phrases, "PARTITION_CODES", 2_000)
    for least, top, covered in ((5, 40, 80), (12, 1_000, 50)):
        got = sorted(map(tuple, phrases.collocations(table(spark, corpus), least, top, covered).collect()))
        assert len(got) > 20
        assert got == expected_collocations(corpus, least, top, covered)


def test_phrases_are_found_where_texts_are_sliced_otherwise(spark, corpus, monkeypatch):
    monkeypatch.setattr(phrases, "slice_code", lambda data: phrases.np.uint64(id(data)))
    got = sorted(map(tuple, phrases.collocations(table(spark, corpus), 12, 50, 80).collect()))
    assert got == expected_collocations(corpus, 12, 50, 80)


def test_summaries_keep_every_frequent_code():
    import numpy as np

    parts = []
    for _ in range(50):
        codes = np.array(RANDOM.choices([*range(10)] + [*range(10, 5_000)] * 2, k=400), np.uint64)
        parts.append(phrases.distinct(np.append(codes, np.arange(6, dtype=np.uint64))))
    counts = collections.Counter()
    for codes, n in parts:
        counts.update(dict(zip(codes.tolist(), n.tolist())))
    codes, n, _ = phrases.frequent([(c, k.astype(np.int64)) for c, k in parts], 40)
    assert dict(zip(codes.tolist(), n.tolist())) == {c: k for c, k in counts.items() if k >= 40}
    summary = phrases.reduced(*phrases.distinct(np.arange(100, dtype=np.uint64)), 10)
    assert len(summary[0]) <= 10


def test_mix_meets_its_targets_exactly_and_again(spark, corpus):
    docs = table(spark, corpus)
    weights = spark.createDataFrame([("a", 1), ("b", 9), (None, 2)], "source string, weight int")
    found, mixed = mixing.mix(docs, weights, share=1.2, block_words=50, shard_words=900)
    found, mixed = found.collect(), mixed.collect()
    assert len(found) == len(corpus)
    size = collections.Counter()
    for _, _, source, text in corpus:
        size[source] += len(re.findall("[^\x20\x09-\x0D]+", text or ""))
    target = {r["source"]: r["target"] for r in found}
    assert target["b"] == 2 * size["b"] and target["c"] == 0
    rest = 1.2 * sum(size.values()) - target["b"]
    expected = {"a": rest / 3, None: rest * 2 / 3}
    if expected[None] > 2 * size[None]:
        expected = {"a": min(rest - 2 * size[None], 2 * size["a"]), None: 2 * size[None]}
    assert all(target[s] == pytest.approx(t) for s, t in expected.items())
    rows, taken = {r["row_id"]: r for r in found}, collections.Counter()
    for r in mixed:
        taken[rows[r["row_id"]]["source"]] += r["words"]
        assert 0 < r["words"] <= rows[r["row_id"]]["size"]
    assert all(abs(taken[s] - t) <= 0.5 for s, t in target.items())
    assert len({(r["row_id"], r["turn"]) for r in mixed}) == len(mixed)
    again = mixing.mix(docs, weights, share=1.2, block_words=50, shard_words=900)[1]
    key = lambda r: (str(r["doc_id"]), r["turn"], r["words"], r["shard"], r["place"])
    assert sorted(map(key, again.collect())) == sorted(map(key, mixed))


def test_shards_get_all_blocks_in_equal_numbers(spark):
    quotas = {1: 700, 2: 41, 3: 0, 4: 1}
    rows = mixing.shard_quotas(spark.createDataFrame(list(quotas.items()), "source_id int, blocks long"), 13).collect()
    held = collections.Counter()
    for r in rows:
        held[r["shard"]] += r["blocks"]
    assert len(held) == 13 and max(held.values()) - min(held.values()) <= 1
    for source, blocks in quotas.items():
        taken = sorted(i for r in rows if r["source_id"] == source for i in range(r["start"], r["start"] + r["blocks"]))
        assert taken == list(range(blocks))


def test_hypergeometric_draws_follow_their_distribution(spark):
    good, total, drawn, draws = 7, 30, 12, 4_000
    long = lambda n: F.lit(n).cast("long")
    found = spark.range(draws).select(mixing.hypergeometric(long(good), long(total), long(drawn), (F.col("id") + 0.5) / draws).alias("k"))
    counts = {r["k"]: r["count"] for r in found.groupBy("k").count().collect()}
    for k in range(good + 1):
        share = math.comb(good, k) * math.comb(total - good, drawn - k) / math.comb(total, drawn)
        assert abs(counts.get(k, 0) - draws * share) <= 1


def test_empty_tables_and_texts_give_empty_results(spark):
    weights = spark.createDataFrame([("a", 1)], "source string, weight int")
    for rows in ([], [(1, "en", "a", None), (2, None, None, "")]):
        docs = table(spark, rows)
        assert not spellings.spelling_variants(spellings.letter_runs(docs)).collect()
        assert not phrases.collocations(docs).collect()
        found, mixed = mixing.mix(docs, weights)
        assert found.count() == len(rows) and not mixed.collect()
