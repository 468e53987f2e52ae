"""Duplicate removal and quality rules on small corpora made up for the tests."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from trialspark.llm import digest_index, near_duplicates, pii, quality
from trialspark.llm.corpus import BATCH_SETTING, SLICE_BYTES, written
from trialspark.llm.near_duplicates import alignment_cost, edit_distance, similar_texts

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, digest string, row_id string"
RANDOM = random.Random(5)
RANDOM_ORDER = np.random.default_rng(5)


def prose(words=120):
    return " ".join("".join(RANDOM.choices("abcdefghij", k=RANDOM.randint(3, 8))) for _ in range(words))


def table(spark, rows):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "en", "host", len(t or ""), "x", "y") for i, t in rows], COLUMNS)


@pytest.fixture(scope="module")
def corpus():
    first, second = prose(), prose()
    words = first.split()
    words[10], words[70] = "other", "words"
    return [(1, first), (2, first), (2, first), (3, " ".join(words)), (4, second), (5, second.replace(" ", "  ", 3)), (None, prose()), (6, None), (7, ""), (8, prose(4000))]


def ids(df):
    return sorted((r["doc_id"] for r in df.collect()), key=str)


def test_equal_texts_keep_their_smallest_id(spark, corpus, scratch):
    docs = table(spark, corpus)
    out = digest_index.drop_equal_texts(docs, f"{scratch}/index")
    assert out.columns == docs.columns
    assert ids(out) == [1, 3, 4, 6, 8, None]
    # The index remembers: only new texts pass a second time.
    more = table(spark, [(20, corpus[0][1]), (21, prose())])
    assert ids(digest_index.drop_equal_texts(more, f"{scratch}/index")) == [21]


def test_a_batch_that_is_added_again_gets_the_same_answer(spark, scratch):
    docs = table(spark, [(i, prose()) for i in range(50)])
    first = ids(digest_index.drop_equal_texts(docs, f"{scratch}/index"))
    files = [f for f in os.listdir(f"{scratch}/index") if f.endswith(".parquet")]
    assert first == ids(docs) == ids(digest_index.drop_equal_texts(docs, f"{scratch}/index"))
    assert len({f.split("_")[-1] for f in files}) == len(files)  # one file per bucket
    assert len([f for f in os.listdir(f"{scratch}/index") if f.endswith(".parquet")]) <= len(files) + 1
    later = table(spark, [(100 + r["doc_id"], r["text"]) for r in docs.collect()])
    assert not ids(digest_index.drop_equal_texts(later, f"{scratch}/index"))


def test_one_of_many_versions_of_a_text_stays(spark, scratch):
    lines, rows = [prose(15) for _ in range(12)], []
    for i in range(30):
        version = list(lines)
        version[i % 12] = prose(15)
        rows.append((i, "\n".join(version)))
    menu = [prose(5) for _ in range(20)]
    rows += [(100 + i, "\n".join(RANDOM.sample(menu, 20))) for i in range(60)]
    table(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    out = {r["doc_id"] for r in corpus_pipeline.run(spark, scratch).collect()}
    assert len(out) == 1 and out < set(range(30))


def test_columns_of_any_name_come_back_unchanged(spark, scratch):
    docs = spark.createDataFrame([(i, prose(), "host", i, i, i) for i in range(3)], "doc_id long, text string, source string, `a.b` int, __key int, `x``y` int")
    for made in (quality.clean(docs), digest_index.drop_equal_texts(docs, f"{scratch}/index"), near_duplicates.drop_near_duplicates(docs), pii.mask_personal_data(docs)):
        assert made.columns == docs.columns
        assert sorted(map(tuple, made.collect())) == sorted(map(tuple, docs.collect()))


def test_near_duplicates_keep_one_of_each_class(spark, corpus):
    docs = table(spark, corpus)
    assert ids(near_duplicates.drop_near_duplicates(docs)) == [1, 4, 6, 7, 8, None]
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert classes == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8, None: None}


def test_pairs_of_all_degrees_of_similarity_end_in_one_class(spark):
    rows, passage = [], prose(60)
    for i in range(240):
        # All texts share a passage, so candidates meet many texts that are not similar.
        words = (prose(240) + " " + passage).split() if i % 2 else prose(300).split()
        rows.append((2 * i, " ".join(words)))
        for at in RANDOM.sample(range(240), 300 * (5 + i % 15) // 100):
            words[at] = "other" + str(RANDOM.random())[2:]
        rows.append((2 * i + 1, " ".join(words)))
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(table(spark, rows)).collect()}
    together = [classes[2 * i] == classes[2 * i + 1] for i in range(240)]
    assert sum(together) >= 0.9 * len(together)
    assert sum(together[i] for i in range(240) if 5 + i % 15 <= 12) == sum(5 + i % 15 <= 12 for i in range(240))
    assert len(set(classes.values())) >= 240


def test_similar_texts_meet_in_a_large_group_of_others(spark):
    def code():
        return RANDOM.getrandbits(63)

    common, rows, pairs = code(), [], set()
    for i in range(0, 80, 2):  # one sketch is common to all texts, the others are of one text each
        words = np.array([RANDOM.getrandbits(32) for _ in range(100)], np.uint32)
        changed = words.copy()
        changed[::5] += 1
        rows += [(i + j, 100, [common] + [code() for _ in range(near_duplicates.SKETCHES - 1)], bytearray(w.tobytes())) for j, w in enumerate((words, changed))]
        pairs.add((i, i + 1))
    texts = spark.createDataFrame(rows, "row_id long, n_words long, sketches array<long>, words binary")
    found = near_duplicates.links(texts.drop("words"), texts).collect()
    assert {tuple(sorted(r)) for r in found} == pairs


def test_possible_pairs_grow_with_the_texts_of_a_group_not_with_their_square(spark):
    words = np.array([RANDOM.getrandbits(32) for _ in range(100)], np.uint32)
    # Random orders of the same words, which word counts cannot tell apart.
    texts = spark.createDataFrame([(i, 100, bytearray(RANDOM_ORDER.permutation(words).tobytes())) for i in range(200)], "row_id long, n_words long, words binary")
    members = texts.select(F.explode(F.sequence(F.lit(1).cast("long"), F.lit(3).cast("long"))).alias("key"), "row_id", "n_words", F.col("row_id").alias("label"))
    pairs = near_duplicates.possible_pairs(members, texts, 5).collect()
    assert 0 < len(pairs) <= 3 * 5 * 200
    assert all(r["more"] for r in pairs)
    every = near_duplicates.possible_pairs(near_duplicates.merged(members).withColumn("label", F.col("row_id")), texts, 200).collect()
    assert len(every) == len({(r["row_id"], r["leader"]) for r in every}) == 200 * 199 // 2
    assert not any(r["more"] for r in every)


def test_a_similar_pair_is_found_among_texts_with_the_same_words(spark):
    words = np.array([RANDOM.getrandbits(32) for _ in range(100)], np.uint32)
    orders = [RANDOM_ORDER.permutation(words) for _ in range(60)]
    # Its word counts are farther apart than those of all other pairs, so it comes last.
    changed = orders[7].copy()
    changed[::5] += 1
    rows = [(i, 100, [1] + [RANDOM.getrandbits(63) for _ in range(near_duplicates.SKETCHES - 1)], bytearray(w.tobytes())) for i, w in enumerate([*orders, changed])]
    texts = spark.createDataFrame(rows, "row_id long, n_words long, sketches array<long>, words binary")
    found = near_duplicates.links(texts.drop("words"), texts).collect()
    assert {tuple(sorted(r)) for r in found} == {(7, 60)}


def test_short_texts_with_one_changed_word_end_in_one_class(spark):
    rows = []
    for i in range(0, 200, 2):
        words = prose(10).split()
        rows.append((i, " ".join(words)))
        words[i // 2 % 10] = "changed" + str(i)
        rows.append((i + 1, " ".join(words)))
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(table(spark, rows)).collect()}
    assert classes == {i: i - i % 2 for i in range(200)}


def test_texts_that_differ_in_every_fifth_word_end_in_one_class(spark):
    rows = []
    for i in range(0, 120, 2):
        words = prose((5, 40, 100, 300)[i // 2 % 4]).split()
        rows.append((i, " ".join(words)))
        words[i // 2 % 5::5] = [f"changed{i}x{j}" for j in range(len(words) // 5)]
        rows.append((i + 1, " ".join(words)))
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(table(spark, rows)).collect()}
    assert classes == {i: i - i % 2 for i in range(120)}


def test_members_of_sketches_take_one_python_process_a_task(spark):
    rows = spark.createDataFrame([(1, 9, [5, 6]), (2, 9, [5, 7]), (3, 9, [7, 8])], "row_id long, n_words long, sketches array<long>")
    members = near_duplicates.sketch_members(rows, rows.where("row_id < 3"))
    assert {(r["key"], r["row_id"]) for r in members.collect()} == {(5, 1), (5, 2)}
    assert members._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1


def test_stored_tables_send_large_texts_to_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    texts = spark.range(0, 4000, 1, 1).select(F.repeat(F.lit("x"), 5000).alias("text"))
    found = [r["size"] for r in written(texts.mapInArrow(sizes, "size long"), "sizes").collect()]
    assert sum(found) >= 4000 * 5000
    assert max(found) < 1.1 * SLICE_BYTES
    assert spark.conf.get(BATCH_SETTING, None) is None


def test_the_pipeline_keeps_one_of_two_short_texts_that_differ_in_a_word(spark, scratch):
    rows = []
    for i in range(0, 60, 2):
        words = prose(10).split()
        rows.append((i, " ".join(words)))
        words[5] = "changed" + str(i)
        rows.append((i + 1, " ".join(words)))
    assert set(ids(corpus_pipeline.drop_near_duplicates(spark, table(spark, rows), scratch))) == set(range(0, 60, 2))


def test_edit_distance_matches_the_whole_table():
    def whole(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    for _ in range(500):
        a, b = ([RANDOM.randint(0, 4) for _ in range(RANDOM.randint(0, 30))] for _ in range(2))
        most = RANDOM.randint(0, 30)
        assert edit_distance(np.array(a, np.uint32), np.array(b, np.uint32), most) == min(whole(a, b), most + 1)
    for _ in range(30):  # more edits, and lengths further apart, than the first band holds
        a = [RANDOM.randint(0, 50) for _ in range(RANDOM.randint(100, 400))]
        b = [x for x in a if RANDOM.random() > 0.1] + [RANDOM.randint(0, 60) for _ in range(RANDOM.randint(0, 150))]
        most = RANDOM.randint(60, 250)
        assert edit_distance(np.array(a, np.uint32), np.array(b, np.uint32), most) == min(whole(a, b), most + 1)


def test_quick_alignment_never_costs_less_than_the_edit_distance():
    for n in range(600):
        a = [RANDOM.randint(0, (3, 40, 5000)[n % 3]) for _ in range(RANDOM.randint(0, 200))]
        b = [x if RANDOM.random() > 0.1 else RANDOM.randint(0, 5000) for x in a if RANDOM.random() > 0.05]
        if n % 5 == 0:  # a passage that moved
            b = b[30:60] + b[:30] + b[60:]
        a, b = np.array(a, np.uint32), np.array(b, np.uint32)
        longest = max(len(a), len(b))
        distance = edit_distance(a, b, longest)
        assert distance <= alignment_cost(a, b) <= longest + min(len(a), len(b))
        assert similar_texts(a, b) == (distance <= 0.2 * longest + 1e-9)
    changed = np.arange(1000, dtype=np.uint32)
    changed[::20] = 5000
    assert alignment_cost(np.arange(1000, dtype=np.uint32), changed) == 50


def test_boilerplate_lines_go_and_depleted_documents_with_them(spark):
    notice = "this page needs a browser that runs scripts and accepts cookies from our partners and from us"
    good = [(i, f"{notice}\n{prose(60)}") for i in range(60)]
    hollow = [(100, f"{notice}\nhello again")]
    copies = [(200 + i, good[0][1].split("\n")[1]) for i in range(40)]
    out = {r["doc_id"]: r["text"] for r in quality.clean(table(spark, good + hollow + copies)).collect()}
    assert 100 not in out
    assert len(out) == 100
    assert all(notice not in text for text in out.values())


def test_boilerplate_is_found_on_pages_full_of_it_and_on_large_hosts(spark):
    common = [prose(6) for _ in range(30)]
    hollow = [(i, "\n".join([*RANDOM.sample(common, 30), prose(5)])) for i in range(60)]
    good = [(100 + i, f"{prose(30)}\nReferences\n{prose(5)}") for i in range(1500)]
    out = {r["doc_id"]: r["text"] for r in quality.clean(table(spark, hollow + good)).collect()}
    assert out == dict(good)


def test_quality_counts_by_brute_force(spark):
    text = "a b c d e f g h x a b c d e f g h\n#tag 50% é\n \n#tag 50% é\n"
    row = quality.judged(quality.profiled(table(spark, [(1, text)]))).collect()[0]
    assert [row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [23, 33, 4, 1, 16]
    assert row["base_failed"] and not row["kept"]


def test_operators_take_empty_tables(spark, scratch):
    docs = table(spark, [])
    assert not quality.clean(docs).collect()
    assert not digest_index.drop_equal_texts(docs, f"{scratch}/index").collect()
    assert not near_duplicates.drop_near_duplicates(docs).collect()


def test_pipeline_packs_what_the_stages_keep(spark, corpus, scratch):
    table(spark, corpus).write.parquet(f"{scratch}/documents.parquet")
    out = corpus_pipeline.run(spark, scratch).collect()
    assert sorted({str(r["doc_id"]) for r in out}) == ["1", "4", "8", "None"]
