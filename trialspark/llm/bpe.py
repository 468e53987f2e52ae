"""Byte-pair encoding and decoding by speculation and verification.

Longest-match tokens are proposed for every distinct word at once. A proposal is what
byte-pair merging yields exactly when no merge could have crossed the border between any
two neighbouring tokens; this is tested for all pairs together, and only the words that
fail are merged step by step.
"""

from __future__ import annotations

import heapq
import json
import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialspark.llm.corpus import binary_rows, map_texts, read_documents, take_rows

# The split of byte-level vocabularies: contractions, words, numbers, symbols, white space.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"""
                      r"""|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+""")
NEVER = np.int64(1) << 40
# Distinct words whose tokens a worker remembers between slices.
REMEMBERED = 1_000_000


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens, merges and special tokens of a byte-level BPE tokenizer file (JSON)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters, ids = byte_letters(), spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*ids.values(), *self.special.values()]) + 1
        tokens = [b""] * size
        for token, i in ids.items():
            tokens[i] = bytes(letters[c] for c in token)
        self.rank = np.zeros(size, np.int64)  # 0: a single byte, else the merge's place from 1
        self.left, self.right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for place, pair in enumerate(spec["model"]["merges"], 1):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            a, b, made = ids[a], ids[b], ids[a + b]
            self.rank[made], self.left[made], self.right[made] = place, a, b
            self.merges[a, b] = place, made
        pairs = sorted((a << 32 | b, place) for (a, b), (place, _) in self.merges.items())
        self.pair_keys, self.pair_ranks = (np.array(x, np.int64) for x in zip(*pairs, strict=True))
        self.of_byte = np.zeros(256, np.int64)
        for i, token in enumerate(tokens):
            if len(token) == 1:
                self.of_byte[token[0]] = i
        self._build_trie(tokens)
        merged = np.flatnonzero(self.rank)
        self.sound = np.ones(size, bool)  # tokens that merging their own bytes yields
        self.sound[merged] = self.separate(self.left[merged], self.right[merged], self.rank[merged])
        for text, i in self.special.items():
            tokens[i] = text.encode()
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}

    def _build_trie(self, tokens: list[bytes]) -> None:
        edges: dict[int, int] = {}
        ends = [-1]
        for i, token in enumerate(tokens):
            node = 0
            for byte in token:
                key = node << 8 | byte
                node = edges.get(key) or edges.setdefault(key, len(ends))
                if node == len(ends):
                    ends.append(-1)
            if token:
                ends[node] = i
        order = sorted(edges)
        self.edge_keys = np.array(order, np.int64)
        self.edge_to = np.array([edges[k] for k in order], np.int64)
        self.ends = np.array(ends, np.int64)

    def separate(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether byte-pair merging leaves the border between tokens ``a`` and ``b`` alone.

        The tokens' merges are undone, latest first. In each state the last part of ``a``
        meets the first part of ``b``; they would have merged if their own merge comes
        before the one that took either part away. ``until`` looks only at merges that come
        before that place.
        """
        fine = np.ones(len(a), bool)
        todo = np.arange(len(a))
        a, b = a.copy(), b.copy()
        taken_a = np.full(len(a), NEVER) if until is None else until.copy()
        taken_b = np.full(len(a), NEVER) if until is None else until - 1
        while len(todo):
            keys = a << 32 | b
            at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            place = np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)
            # Of equal merges the leftmost comes first.
            crossed = (place < taken_a) & (place <= taken_b) & (place < NEVER)
            fine[todo[crossed]] = False
            rank_a, rank_b = self.rank[a], self.rank[b]
            on = ~crossed & ((rank_a > 0) | (rank_b > 0))
            todo, a, b, taken_a, taken_b, rank_a, rank_b = (x[on] for x in (todo, a, b, taken_a, taken_b, rank_a, rank_b))
            undo_a = rank_a > rank_b
            taken_a, taken_b = np.where(undo_a, rank_a, taken_a), np.where(undo_a, taken_b, rank_b)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return fine

    def propose(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Longest-match tokens of all words and the word of each."""
        data = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        lengths = np.array([len(w) for w in words], np.int64)
        ends = np.cumsum(lengths)
        limit = np.repeat(ends, lengths)
        match, token = np.zeros(len(data), np.int64), np.zeros(len(data), np.int64)
        at, node, depth = np.arange(len(data)), np.zeros(len(data), np.int64), 0
        while len(at):
            keys = node << 8 | data[at + depth]
            edge = np.minimum(np.searchsorted(self.edge_keys, keys), len(self.edge_keys) - 1)
            found = self.edge_keys[edge] == keys
            at, node, depth = at[found], self.edge_to[edge[found]], depth + 1
            end = self.ends[node]
            match[at[end >= 0]], token[at[end >= 0]] = depth, end[end >= 0]
            inside = at + depth < limit[at]
            at, node = at[inside], node[inside]
        word, place = np.flatnonzero(lengths), (ends - lengths)[lengths > 0]
        of, ids = [], []
        while len(word):
            of.append(word)
            ids.append(token[place])
            place = place + match[place]
            inside = place < ends[word]
            word, place = word[inside], place[inside]
        of, ids = np.concatenate([*of, np.zeros(0, np.int64)]), np.concatenate([*ids, np.zeros(0, np.int64)])
        order = np.argsort(of, kind="stable")
        return ids[order], of[order]

    def merge(self, word: bytes) -> list[int]:
        """Exact byte-pair merging of one word: lowest merge first, leftmost among equals."""
        ids: list[int] = self.of_byte[np.frombuffer(word, np.uint8)].tolist()
        after = [*range(1, len(ids)), -1]
        before = [*range(-1, len(ids) - 1)]
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] >= 0 and (found := self.merges.get((ids[i], ids[after[i]]))):
                heapq.heappush(heap, (found[0], i, ids[i], ids[after[i]]))

        for i in range(len(ids) - 1):
            offer(i)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = self.merges[a, b][1], -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return [i for i in ids if i >= 0]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Token ids of each distinct word, as 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        raw = [w.encode() for w in new]
        ids, of = self.propose(raw)
        wrong = np.zeros(len(new), bool)
        wrong[of[~self.sound[ids]]] = True
        same = np.flatnonzero(of[1:] == of[:-1])
        pairs, back = np.unique(ids[same] << 32 | ids[same + 1], return_inverse=True)
        fine = self.separate(pairs >> 32, pairs & 0xFFFFFFFF)[back]
        wrong[of[same[~fine]]] = True
        data, stops = ids.astype(np.uint32).tobytes(), (4 * np.searchsorted(of, np.arange(len(new) + 1))).tolist()
        for i, (word, failed) in enumerate(zip(new, wrong.tolist(), strict=True)):
            self.known[word] = array("I", self.merge(raw[i])).tobytes() if failed else data[stops[i]: stops[i + 1]]
        return [self.known[w] for w in words]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one after the other, and their number in each text."""
        words: list[str] = []
        counts = []
        for text in texts:
            before = len(words)
            if self.specials and self.specials.search(text):
                for part in self.specials.split(text):
                    words.extend([part] if part in self.special else WORDS.findall(part))
            else:
                words.extend(WORDS.findall(text))
            counts.append(len(words) - before)
        coded = pa.array(words, pa.string()).dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        plain = [w for w in distinct if w not in self.special]
        ids_of = dict(zip(plain, self.encode_words(plain), strict=True)) | {w: array("I", [i]).tobytes() for w, i in self.special.items()}
        rows = [ids_of[w] for w in distinct]
        sizes = np.fromiter(map(len, rows), np.int64, len(rows)) // 4
        at = coded.indices.to_numpy()
        ids = take_rows(np.frombuffer(b"".join(rows), np.uint32), (np.cumsum(sizes) - sizes)[at], sizes[at])
        until = np.concatenate([[0], np.cumsum(sizes[at])])
        stops = np.cumsum([0, *counts])
        return ids, np.diff(until[stops])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The text of each run of ``counts`` ids; bytes that are no UTF-8 become U+FFFD."""
        data = take_rows(self.bytes, self.starts[ids], self.lengths[ids]).tobytes()
        until = np.concatenate([[0], np.cumsum(self.lengths[ids])])[np.concatenate([[0], np.cumsum(counts)])]
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(until[:-1], until[1:], strict=True)]


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary in the file at ``path``, loaded once per process."""
    return Vocabulary(path)


def byte_vocabulary_path(folder: str | None = None) -> str:
    """The byte-level tokenizer file in ``folder`` (by default the one TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode(docs: DataFrame, path: str, keep: list[str] | None = None) -> DataFrame:
    """Add ``token_ids``: each text's ids as little-endian unsigned 32-bit integers.

    A null or empty text has no ids. Special tokens written out in a text become their ids.
    ``path`` must exist on every executor.
    """
    def run(texts: pa.Array) -> list[pa.Array]:
        return [binary_rows(*vocabulary(path).encode(texts.to_pylist()))]

    return map_texts(docs, run, "token_ids binary", keep)


def decode(tokens: DataFrame, path: str, keep: list[str] | None = None) -> DataFrame:
    """Add ``decoded``: the text that ``token_ids`` stand for; null ids give an empty text."""
    def run(rows: pa.Array) -> list[pa.Array]:
        ids = [np.frombuffer(r, np.uint32) for r in rows.to_pylist()]
        return [pa.array(vocabulary(path).decode(np.concatenate(ids), np.array([len(i) for i in ids])), pa.string())]

    return map_texts(tokens.withColumn("token_ids", F.coalesce("token_ids", F.lit(b""))), run, "decoded string", keep, "token_ids")


def round_trip(docs: DataFrame, path: str, keep: list[str] | None = None) -> DataFrame:
    """``encode`` and ``decode`` in one pass: add ``token_ids`` and ``decoded``."""
    def run(texts: pa.Array) -> list[pa.Array]:
        ids, counts = vocabulary(path).encode(texts.to_pylist())
        return [binary_rows(ids, counts), pa.array(vocabulary(path).decode(ids, counts), pa.string())]

    return map_texts(docs, run, "token_ids binary, decoded string", keep)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text decoded from them."""
    tokens = round_trip(read_documents(spark, folder), byte_vocabulary_path(), ["doc_id"])
    return tokens.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
