"""Near-duplicate documents by Order MinHash, verified by banded alignment.

Each text becomes shingles of two words, labelled by occurrence. A sketch takes the three
shingles that a random order ranks lowest and keeps them in text order, so texts share a
sketch when they are close in edit distance, not only in vocabulary. An edit changes two
shingles at most, so near-duplicates keep enough of them wherever they differ. Texts with a
common sketch are first compared with leaders, which links most copies by one comparison each.
Texts that no link connects yet are then compared with the nearest of all others with a common
sketch, and with more of them until links or word counts settle every pair. Confirmed links are
joined to classes.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialspark.llm.corpus import binary_rows, chosen, key_filter, map_texts, may_hold, read_documents, run_codes, runs, scramble, text_bytes, text_key, written

SHINGLE_WORDS = 2
SIMILARITY = 0.8  # one minus edit distance in words over the longer text's length
# Texts that differ in every fifth word have three in seven of their shingles in common. About one such pair in 30,000 has no common sketch.
SKETCHES = 128
IN_SKETCH = 3
BLOCK = 1 << 12
LEADER_KEYS = 8  # one in so many sketches is enough to find leaders, as copies have many in common
IN_PART = 256
NEAREST = 8  # pairs that a text of a group is compared in at first
MORE = 512  # times as many each time that this leaves pairs open
IN_BLOCK = 4096  # texts of a group whose word counts one task compares with as many others
BINS = 512
FEW_EDITS = 64  # width of the first band; it widens while texts differ more
MASK_BITS = 1 << 29  # bounds the memory for the places of words while two texts are aligned
SEEDS = scramble(np.arange(1, SKETCHES + 1, dtype=np.uint64))
# Letters, digits and all bytes of other scripts; texts are lower-cased before.
WORD_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def labelled_shingles(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A code for each shingle of all texts that also counts how often its text had it before, and their number in each text.

    ``words`` holds the texts' word codes one after the other, ``counts`` their lengths. The
    first and last shingles reach over the ends of a text, so that a changed word leaves a
    short text some shingles too.
    """
    margin = SHINGLE_WORDS - 1
    sizes = counts + margin
    padded = np.zeros(len(words) + 2 * margin * len(counts), np.uint64)
    padded[np.arange(len(words)) + margin * (2 * np.repeat(np.arange(len(counts)), counts) + 1)] = words
    of = np.repeat(np.arange(len(counts)), sizes)
    start = np.arange(len(of)) + margin * of
    codes = np.zeros(len(start), np.uint64)
    for i in range(SHINGLE_WORDS):
        codes = scramble(codes + padded[start + i])
    order = np.argsort(scramble(codes + scramble(of.astype(np.uint64))), kind="stable")
    new = np.ones(len(codes), bool)
    new[1:] = (codes[order[1:]] != codes[order[:-1]]) | (of[order[1:]] != of[order[:-1]])
    place = np.arange(len(codes))
    times = np.empty(len(codes), np.uint64)
    times[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return scramble(codes + times), sizes


def sketches(codes: np.ndarray) -> np.ndarray:
    """Order MinHash sketches of a text given as the codes of its shingles."""
    every, taken, ranks = np.arange(SKETCHES), [], []
    short, seeds = codes.astype(np.uint32), SEEDS.astype(np.uint32)[:, None]  # enough to rank them
    for start in range(0, len(codes), BLOCK):
        ranked = short[start: start + BLOCK] ^ seeds
        ranked *= np.uint32(0x9E3779B1)
        ranked ^= ranked >> np.uint32(15)
        ranked *= np.uint32(0x85EBCA77)
        for _ in range(min(IN_SKETCH, ranked.shape[1])):
            lowest = ranked.argmin(axis=1)
            taken.append(lowest + start)
            ranks.append(ranked[every, lowest])
            ranked[every, lowest] = np.iinfo(np.uint32).max
    places, rank = np.stack(taken, axis=1), np.stack(ranks, axis=1)
    places = np.sort(np.take_along_axis(places, np.argsort(rank, axis=1)[:, :IN_SKETCH], axis=1), axis=1)
    made = SEEDS
    for i in range(places.shape[1]):
        made = scramble(made + codes[places[:, i]])
    return made.view(np.int64)


def sketched(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Add ``digest`` of the text's words, ``n_words``, ``words`` (32-bit codes) and ``sketches``."""
    def run(texts: pa.Array) -> list[pa.Array]:
        data, offsets = text_bytes(pc.utf8_lower(texts))
        starts, ends, counts = runs(data, offsets, WORD_BYTES)
        codes = run_codes(data, starts, ends)
        rows = np.split(codes, np.cumsum(counts)[:-1])
        shingles, sizes = labelled_shingles(codes, counts)
        made = [sketches(r) for r in np.split(shingles, np.cumsum(sizes)[:-1])]
        return [pa.array([hashlib.blake2b(r.tobytes(), digest_size=16).digest() for r in rows], pa.binary()), pa.array(counts),
                binary_rows(codes.astype(np.uint32), counts), pa.array(made, pa.list_(pa.int64()))]

    return map_texts(docs, run, "digest binary, n_words long, words binary, sketches array<long>", keep, most=1 << 20)


def edit_distance(a: np.ndarray, b: np.ndarray, most: int) -> int:
    """Edit distance of two arrays, or ``most + 1`` if it is larger; only a band is computed."""
    for _ in range(2):  # common beginnings, then common ends
        size = min(len(a), len(b))
        differ = np.flatnonzero(a[:size] != b[:size])
        same = int(differ[0]) if len(differ) else size
        a, b = a[same:][::-1], b[same:][::-1]
    if abs(len(a) - len(b)) > most:
        return most + 1
    if not len(a) or not len(b):
        return max(len(a), len(b))
    # Every word beyond those in common takes an edit.
    (words_a, times_a), (words_b, times_b) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    _, at_a, at_b = np.intersect1d(words_a, words_b, assume_unique=True, return_indices=True)
    if max(len(a), len(b)) - np.minimum(times_a[at_a], times_b[at_b]).sum() > most:
        return most + 1
    width = min(most, FEW_EDITS + abs(len(a) - len(b)))
    while (found := _in_band(a.tolist(), b.tolist(), width)) > width and width < most:
        width = min(4 * width, most)
    return min(found, most + 1)


def _in_band(a: list[int], b: list[int], width: int) -> int:
    """Edit distance if it is at most ``width``, else a larger number; the lengths differ by ``width`` at most.

    Each word of ``b`` updates one column of the band. A column is kept as the steps between
    neighbouring cells, one bit for each cell: ``up`` where the distance grows by one, ``down``
    where it shrinks. Bit ``width`` is the cell on the main diagonal.
    """
    places = defaultdict(list)
    for i, word in enumerate(a):
        places[word].append(i)

    @lru_cache(maxsize=MASK_BITS // max(len(a), 1) + 1)
    def mask(word: int) -> int:
        return reduce(lambda bits, i: bits | 1 << i, places.get(word, ()), 0)

    band, goal = (1 << 2 * width + 1) - 1, width + len(a) - len(b)
    up, down, found = band >> width << width, 0, max(len(a) - len(b), 0)
    for j, word in enumerate(b):
        equal = (mask(word) >> j - width if j > width else mask(word) << width - j) & band
        free = ((equal & up) + up ^ up | equal | down) & band  # cells as cheap as the one before them on their diagonal
        found += not free >> goal & 1
        if found > width:
            break
        right, left = down | band & ~(free | up), free & up
        up, down = left | band & ~(free >> 1 | right), right & free >> 1
    return found


def alignment_cost(a: np.ndarray, b: np.ndarray) -> int:
    """Edits of one alignment of two arrays, so never less than their edit distance.

    It goes through the pairs of neighbouring words that both texts have once and in the same
    order. This proves most near-duplicates to be similar without a band.
    """
    if min(len(a), len(b)) < 2:
        return max(len(a), len(b))
    once = []
    for words in (a, b):
        found, at, times = np.unique(words[:-1].astype(np.uint64) << np.uint64(32) | words[1:], return_index=True, return_counts=True)
        once.append((found[times == 1], at[times == 1]))
    _, in_a, in_b = np.intersect1d(once[0][0], once[1][0], assume_unique=True, return_indices=True)
    i, j = once[0][1][in_a], once[1][1][in_b]
    order = np.argsort(i)
    i, j = i[order], j[order]
    # Words that moved alone have no neighbour that moved as far.
    alike = np.diff(j - i) == 0
    kept = np.append(alike, False)[:len(i)] | np.insert(alike, 0, False)[:len(i)]
    i, j = i[kept], j[kept]
    kept = (j == np.maximum.accumulate(j)) & (j == np.minimum.accumulate(j[::-1])[::-1])
    i, j = np.r_[-1, i[kept], len(a)], np.r_[-1, j[kept], len(b)]
    # Between two of them, texts are compared word by word if the gaps are equally long.
    across = np.arange(len(a)) + np.repeat((j - i)[:-1], np.diff(i))[1:]
    differ = np.r_[0, np.cumsum(a != b[np.minimum(across, len(b) - 1)])]
    gap_a, gap_b = np.diff(i), np.diff(j)
    return int(np.where(gap_a == gap_b, differ[i[1:]] - differ[i[:-1] + 1], np.maximum(gap_a, gap_b) - 1).sum())


def most_edits(longest):
    """Edits that near-duplicates may differ by if the longer one has ``longest`` words (a number or an array)."""
    return np.floor((1 - SIMILARITY) * longest + 1e-9).astype(np.int64)


def similar_texts(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two texts, given as the codes of their words, are near-duplicates."""
    most = int(most_edits(max(len(a), len(b))))
    if abs(len(a) - len(b)) > most:
        return False
    return alignment_cost(a, b) <= most or edit_distance(a, b, most) <= most


def id_filter(ids: DataFrame, column: str = "row_id") -> Broadcast[np.ndarray]:
    """A column of ``ids`` as a filter for ``likely``."""
    return ids.sparkSession.sparkContext.broadcast(key_filter(ids.select(F.xxhash64(column).alias("code"))))


def likely(rows: DataFrame, ids: Broadcast[np.ndarray], function: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None, fields: str = "",
           column: str = "row_id") -> DataFrame:
    """``rows`` whose ``column`` is among ``ids``, and a few others; the rest need no shuffle.

    ``function`` turns each batch of them into one with the columns ``fields`` (a DDL string).
    A step of its own for that would take a second Python process for each task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.take(pa.array(may_hold(ids.value, batch.column("code").to_numpy())))
            yield function(found) if function else found

    coded = rows.withColumn("code", F.xxhash64(column))
    return coded.mapInArrow(run, fields) if function else coded.mapInArrow(run, coded.schema).drop("code")


def compared(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """Pairs (``row_id``, ``leader``) with ``similar``: whether alignment finds them near-duplicates.

    A leader of very many texts is compared in parts of about ``IN_PART`` texts each.
    """
    one = rows.select("row_id", "words")
    others = likely(one, id_filter(pairs.select(F.col("leader").alias("row_id")))).toDF("leader", "others")
    one = likely(one, id_filter(pairs))
    parts = pairs.groupBy("leader").agg(F.ceil(F.count("*") / IN_PART).alias("parts"))
    pairs = pairs.join(parts, "leader").select("row_id", "leader", F.pmod(F.xxhash64("row_id"), "parts").alias("part"))
    leaders = pairs.select("leader", "part").distinct().join(others.hint("merge"), "leader")
    # Shuffled even if one side is small: a broadcast would leave all pairs of a file, or all parts of a leader, in one task.
    sides = pairs.join(one.hint("merge"), "row_id").join(leaders.hint("merge"), ["leader", "part"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = [similar_texts(np.frombuffer(a.as_buffer(), np.uint32), np.frombuffer(b.as_buffer(), np.uint32))
                       for a, b in zip(batch.column("words"), batch.column("others"), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("row_id"), batch.column("leader"), pa.array(similar, pa.bool_())], names=["row_id", "leader", "similar"])

    return sides.select("row_id", "leader", "words", "others").mapInArrow(run, "row_id long, leader long, similar boolean")


def sketch_members(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Members (``key``, ``row_id``, ``n_words``) of the sketches that several texts share, of the ``rows`` named by ``ids``.

    Most sketches belong to one text. They are counted by their codes alone, and a filter
    of those that recur keeps the others from being shuffled a second time.
    """
    named = id_filter(ids)
    counts = likely(rows.select("row_id", "sketches"), named).select(F.explode("sketches").alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("size"))
    bits = rows.sparkSession.sparkContext.broadcast(key_filter(written(counts.where("size > 1").select("key"), "shared-sketches")))

    def members(batch: pa.RecordBatch) -> pa.RecordBatch:
        lists = batch.column("sketches")
        keys, of = lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
        shared = may_hold(bits.value, keys)
        at = pa.array(of[shared])
        return pa.RecordBatch.from_arrays([pa.array(keys[shared]), batch.column("row_id").take(at), batch.column("n_words").take(at)], names=["key", "row_id", "n_words"])

    return likely(rows.select("row_id", "n_words", "sketches"), named, members, "key long, row_id long, n_words long")


def labelled(members: DataFrame, labels: DataFrame) -> DataFrame:
    """``members`` with the present ``label`` of their class; a text without links has its own id."""
    placed = members.select("key", "row_id", "n_words").join(labels.withColumnRenamed("node", "row_id"), "row_id", "left")
    return placed.withColumn("label", F.coalesce("label", "row_id"))


def unlinked(members: DataFrame, labels: DataFrame) -> DataFrame:
    """``members`` of the groups that ``labels`` do not connect, with their present ``label``; of groups of the same texts, one.

    Two texts that are alone in a group are left out if their lengths differ too much.
    """
    placed = written(labelled(members, labels), "near-members")
    ids = [F.bit_xor(F.xxhash64("row_id", F.lit(i))).alias(f"ids{i}") for i in range(2)]
    ends = [F.min("label").alias("least"), F.max("label").alias("most"), F.min("n_words").alias("shortest"), F.max("n_words").alias("longest")]
    torn = placed.groupBy("key").agg(*ends, F.count(F.lit(1)).alias("size"), *ids)
    torn = torn.where((F.col("least") < F.col("most")) & ((F.col("size") > 2) | close("shortest", "longest")))
    # Stored, so that Spark can split a key that very many texts share.
    kept = written(torn.groupBy("size", "ids0", "ids1").agg(F.min("key").alias("key")).select("key"), "torn-groups")
    return written(likely(placed, id_filter(kept, "key"), column="key").join(kept, "key", "left_semi"), "near-members")


def merged(members: DataFrame) -> DataFrame:
    """``members`` with groups that have texts in common made one, so that each text is in one group.

    Texts that are hard to tell apart share many sketches, and would meet again in each of them.
    """
    members = written(members.select("key", "row_id", "n_words"), "near-members")
    first = written(members.groupBy("key").agg(F.min("row_id").alias("first")), "near-leaders")
    groups = components(members.join(first, "key").select("row_id", "first").distinct())
    return members.select("row_id", "n_words").distinct().join(groups.toDF("row_id", "key"), "row_id")


def close(a: str, b: str) -> Column:
    """Whether texts with ``a`` and ``b`` words can be near-duplicates."""
    return F.least(a, b) >= SIMILARITY * F.greatest(a, b) - 1e-9


def meetings(members: DataFrame, end: Callable[[Column], Column]) -> DataFrame:
    """How many ``times`` each text meets a ``leader`` that it is not linked to yet.

    Groups are led by their first or last text, as ``end`` (``F.min`` or ``F.max``) says. So many
    texts have a leader in common, and links make short chains.
    """
    first = members.groupBy("key").agg(end(F.struct("row_id", "n_words", "label")).alias("first"), F.count(F.lit(1)).alias("size")).where("size > 1")
    met = members.join(written(first.select("key", "first"), "near-leaders"), "key")
    met = met.where((F.col("label") != F.col("first.label")) & close("n_words", "first.n_words"))
    return met.groupBy("row_id", "label", F.col("first.row_id").alias("leader")).agg(F.count(F.lit(1)).alias("times"))


def word_counts(texts: pa.RecordBatch) -> pa.RecordBatch:
    """How often words of each of ``BINS`` kinds occur in a text, up to 255 times, as ``bins`` of one byte each."""
    made = [np.minimum(np.bincount(np.frombuffer(w.as_buffer(), np.uint32) % BINS, minlength=BINS), 255).astype(np.uint8).tobytes() for w in texts.column("words")]
    return pa.RecordBatch.from_arrays([texts.column("row_id"), pa.array(made, pa.binary())], names=["row_id", "bins"])


def possible_pairs(members: DataFrame, texts: DataFrame, limit: int) -> DataFrame:
    """Pairs (``row_id``, ``leader``) of texts in one group (``key``) that are not linked yet and can be similar.

    An edit changes the count of one word by one in each text, so word counts tell the
    least edits between two texts and rule most pairs out. Of the others, the nearest ``limit``
    of each text and of each two classes are returned; ``more`` says whether some were left
    out. Groups are cut into blocks of about ``IN_BLOCK`` texts; each task gets two blocks.
    """
    blocks = written(members.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / IN_BLOCK).alias("blocks")).where("blocks > 1"), "near-blocks")
    placed = members.join(blocks, "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
    # A text meets its word counts once, not once for each of its groups.
    placed = placed.groupBy("row_id", "n_words", "label").agg(F.collect_list(F.struct("key", "blocks")).alias("groups"))
    bins = likely(texts.select("row_id", "words"), id_filter(members), word_counts, "row_id long, bins binary")
    placed = placed.join(bins.hint("merge"), "row_id").select("row_id", "n_words", "label", "bins", F.inline("groups"))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("row_id"), "blocks"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    placed = placed.select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "row_id", "n_words", "label", "bins")

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("n_words")
        ids, n_words, label, block = (group[c].to_numpy() for c in ("row_id", "n_words", "label", "block"))
        bins = np.frombuffer(b"".join(group["bins"].to_pylist()), np.uint8).reshape(-1, BINS)
        totals, most = bins.sum(axis=1, dtype=np.int64), most_edits(n_words)
        within = group["low"][0] == group["high"][0]
        ends = np.searchsorted(n_words - most, n_words, side="right")  # longer texts are too long
        made, possible = [], 0
        for i, end in enumerate(ends):
            others = i + 1 + np.flatnonzero((label[i + 1: end] != label[i]) & (within | (block[i + 1: end] != block[i])))
            least = np.maximum(bins[i], bins[others]).sum(axis=1, dtype=np.int64) - np.minimum(totals[i], totals[others])
            near = np.flatnonzero(least <= most[others])
            possible += len(near)
            near = near[np.argsort(least[near], kind="stable")[:limit]]
            made.append((np.full(len(near), i), others[near], least[near]))
        a, b, least = map(np.concatenate, zip(*made, strict=True))
        # One link joins two classes, so few pairs of them are needed.
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        order = np.lexsort((least, high, low))
        a, b, low, high = a[order], b[order], low[order], high[order]
        place = np.arange(len(a))
        new = np.r_[True, (low[1:] != low[:-1]) | (high[1:] != high[:-1])][:len(a)]
        kept = place - np.maximum.accumulate(np.where(new, place, 0)) < limit
        a, b = ids[a[kept]], ids[b[kept]]
        return pa.table({"key": np.full(len(a), group["key"][0].as_py()), "row_id": np.maximum(a, b), "leader": np.minimum(a, b), "more": np.full(len(a), len(a) < possible)})

    return placed.groupBy("key", "low", "high").applyInArrow(run, "key long, row_id long, leader long, more boolean")


def links(rows: DataFrame, texts: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Links (``row_id``, ``leader``) that connect all near-duplicates with a common sketch.

    ``rows`` has ``n_words`` and ``sketches``, ``texts`` the ``words`` of at least these rows.
    ``ids`` names the rows to link, all by default.
    """
    found = []

    def confirmed(pairs: DataFrame) -> DataFrame:
        found.append(written(compared(written(pairs, "near-pairs"), texts), "near-compared"))
        return reduce(DataFrame.unionByName, found).where("similar").select("row_id", "leader")

    members = written(sketch_members(rows, rows if ids is None else ids), "near-members")
    part = F.pmod("key", F.lit(LEADER_KEYS))
    # Each text is compared with the leader it meets most often, then each class with all leaders it meets.
    times = meetings(members.where(part == 0).withColumn("label", F.col("row_id")), F.min)
    # The leader will do as the label of a class for now: where it has a leader itself, a few more texts are compared.
    labels = confirmed(times.groupBy("row_id").agg(F.max(F.struct("times", "leader")).alias("best")).select("row_id", "best.leader")).toDF("node", "label")
    times = meetings(written(labelled(members.where(part == 1), labels), "near-members"), F.max)
    linked = confirmed(times.groupBy("label", "leader").agg(F.max(F.struct("times", "row_id")).alias("best")).select("best.row_id", "leader"))
    members, limit = unlinked(members, components(linked)), NEAREST
    while True:
        possible = written(possible_pairs(members, texts, limit), "possible-pairs")
        before = reduce(DataFrame.unionByName, found).select("row_id", "leader")
        linked = confirmed(possible.select("row_id", "leader").distinct().join(before, ["row_id", "leader"], "left_anti"))
        left = written(possible.where("more").select("key").distinct(), "open-groups")
        if left.isEmpty():
            return linked
        members, limit = written(labelled(merged(members.join(left, "key", "left_semi")), components(linked)), "near-members"), MORE * limit


def components(edges: DataFrame) -> DataFrame:
    """The smallest node (``label``) that each ``node`` of ``edges`` (two columns) can reach.

    Nodes take the least label among their neighbours, then the label of that label, until
    none changes; every round is written, so lost executors cost one round at most.
    """
    a, b = edges.columns
    both = written(edges.select(F.col(a).alias("node"), F.col(b).alias("next")).union(edges.select(b, a)).distinct(), "graph")
    labels = written(both.groupBy("node").agg(F.least("node", F.min("next")).alias("label")), "labels")
    while True:
        near = both.join(labels.select(F.col("node").alias("next"), "label"), "next").groupBy("node").agg(F.min("label").alias("near"))
        lower = labels.join(near, "node").select("node", F.least("label", "near").alias("to"), F.col("label").alias("before"))
        jump = labels.select(F.col("node").alias("to"), F.col("label").alias("beyond"))
        labels = written(lower.join(jump, "to").select("node", F.least("to", "beyond").alias("label"), "before"), "labels")
        if labels.where("label != before").isEmpty():
            return labels.select("node", "label")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """The class of each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``text_key``, ``class_id`` (the smallest doc_id of the class),
    ``class_size`` and ``kept`` (one row of each class). Null ids come last; a text
    without words, null and empty ones included, is alone in its class.
    """
    rows = docs.select("doc_id", "text", text_key().alias("text_key"), F.monotonically_increasing_id().alias("row_id"))
    made = written(sketched(rows, ["doc_id", "text_key", "row_id"]), "sketches")
    same = written(made.where("n_words > 0").groupBy("digest").agg(F.min("row_id").alias("first")), "distinct-texts")
    # A copy that passes the filter is one more text of its class.
    labels = components(links(made.where("n_words > 0"), made, same.select(F.col("first").alias("row_id"))))
    # Stored, so that Spark can split a text or a class that very many documents share.
    class_of = written(same.join(labels.withColumnRenamed("node", "first"), "first", "left").select("digest", F.coalesce("label", "first").alias("class")), "class-of-text")
    placed = written(made.select("doc_id", "text_key", "row_id", F.when(F.col("n_words") > 0, F.col("digest")).alias("digest")).join(class_of, "digest", "left")
                     .select("doc_id", "text_key", "row_id", F.coalesce("class", "row_id").alias("class")), "classes")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_id")).alias("first")
    sizes = written(placed.groupBy("class").agg(first, F.count("*").alias("class_size")), "class-sizes")
    return placed.join(sizes, "class").select(
        "doc_id", "text_key", F.col("first.doc_id").alias("class_id"), "class_size", (F.col("row_id") == F.col("first.row_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class of near-duplicates, with all its columns."""
    return chosen(docs, near_duplicate_classes(docs).where("kept"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document, and the one document of it to keep."""
    return near_duplicate_classes(read_documents(spark, folder)).drop("text_key")
