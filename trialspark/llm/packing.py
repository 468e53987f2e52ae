"""Packing token sequences into training windows by best-fit decreasing.

Overlong documents are cut into full windows first. What is left goes, longest first, into
the open window with the least room that still takes it; a segment tree over the remaining
capacities finds that window. Each task packs the documents it reads, block by block, so
nothing is shuffled and memory stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trialspark.llm.corpus import binary_rows, read_documents, slices
from trialspark.llm.tokens import byte_tokenizer, tokenizer_path

# A block is packed when it holds this many token ids.
BLOCK_TOKENS = 12_000_000


class OpenWindows:
    """Open windows by remaining capacity; a segment tree counts them over capacity ranges."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(self.leaves)]

    def _add(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, window: int, room: int) -> None:
        """Offer ``window`` with ``room`` ids left."""
        if room:
            self.windows[room].append(window)
            self._add(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the window, and its room, with the least room of ``need`` or more."""
        node = self.leaves + need
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return self.windows[room].pop(), room


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Window and place in it for each piece, and the number of windows."""
    window, place = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    full = int(np.count_nonzero(lengths == size))
    window[order[:full]] = np.arange(full)
    used, open_windows = full, OpenWindows(size)
    for i, need in zip(order[full:].tolist(), lengths[order[full:]].tolist(), strict=True):
        found = open_windows.take(need)
        if found is None:
            found = used, size
            used += 1
        window[i], place[i] = found[0], size - found[1]
        open_windows.put(found[0], found[1] - need)
    return window, place, used


def pack(docs: DataFrame, path: str, size: int = 1024, end_id: int = 0) -> DataFrame:
    """Tokenize ``docs`` and pack them into sequences of at most ``size`` ids.

    Returns a row per piece of a document: ``doc_id``, ``start`` (ids of its document before
    it), ``token_ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (with ``end_id``, which
    follows each document), ``sequence_id`` and ``offset`` in that sequence. A null or empty
    text is a single ``end_id``; repeated rows and null ids are packed like any others.
    """
    id_field = docs.select("doc_id").schema[0]
    schema = StructType([id_field]).add("start", "long").add("token_ids", "binary").add("doc_tokens", "long").add("sequence_id", "long").add("offset", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, windows = byte_tokenizer(path), TaskContext.get().partitionId() << 40
        keys: list[pa.Array] = []
        ids: list[np.ndarray] = []
        held = 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal windows, held
            totals = np.array([len(i) for i in ids], np.int64)
            pieces = -(-totals // size)
            doc = np.repeat(np.arange(len(totals)), pieces)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * size
            length = np.minimum(totals[doc] - start, size)
            window, place, used = best_fit(length, size)
            values, stops = np.concatenate(ids), np.concatenate([[0], np.cumsum(length)])
            key = pa.concat_arrays(keys)
            for a in range(0, len(doc), 4096):
                b = min(a + 4096, len(doc))
                yield pa.RecordBatch.from_arrays([
                    key.take(pa.array(doc[a:b])), pa.array(start[a:b]), binary_rows(values[stops[a]: stops[b]], length[a:b]),
                    pa.array(totals[doc[a:b]]), pa.array(windows + window[a:b]), pa.array(place[a:b])], names=schema.names)
            windows, held = windows + used, 0
            keys.clear()
            ids.clear()

        for batch in batches:
            for part in slices(batch, "text"):
                keys.append(part.column("doc_id"))
                for text in pc.fill_null(part.column("text"), "").to_pylist():
                    ids.append(np.append(tokenizer.encode(text), np.uint32(end_id)))
                    held += len(ids[-1])
                if held >= BLOCK_TOKENS:
                    yield from packed()
        if ids:
            yield from packed()

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document, its place in the packed sequences and a checksum of its ids."""
    pieces = pack(read_documents(spark, folder), tokenizer_path("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("length"),
                         F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
