"""Token-id files: fixed-size blocks of ids, split into byte planes, each plane compressed.

A file is a Parquet file whose rows are chunks of consecutive documents. A chunk holds the
compressed planes of its blocks, their sizes (the chunk index), and the ids and token
counts of its documents. The planes of an id's high bytes are nearly constant and shrink to
almost nothing. Any chunk can be read alone, and Spark commits and retries the files.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from trialspark.llm.corpus import binary_rows, read_documents, slices
from trialspark.llm.tokens import chunk_tokenizer, tokenizer_path
from trialspark.session import run_dir

BLOCK_IDS = 65_536  # ids in a block
FILE_BYTES = 128 << 20  # text that goes into one file, or less
PLANES = 4  # bytes of an id


def to_planes(ids: np.ndarray, level: int = 1) -> tuple[list[int], bytes]:
    """Sizes of the compressed byte planes of every block of ``ids``, and the planes themselves."""
    compress = zstandard.ZstdCompressor(level=level).compress
    raw = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, PLANES)
    planes = [compress(np.ascontiguousarray(raw[i: i + BLOCK_IDS, p])) for i in range(0, len(raw), BLOCK_IDS) for p in range(PLANES)]
    return [len(p) for p in planes], b"".join(planes)


def from_planes(sizes: list[int], data: bytes) -> np.ndarray:
    """The ids that ``to_planes`` stored."""
    decompress = zstandard.ZstdDecompressor().decompress
    stops = np.cumsum([0, *sizes]).tolist()
    planes = [np.frombuffer(decompress(data[a:b]), np.uint8) for a, b in zip(stops[:-1], stops[1:], strict=True)]
    blocks = [np.stack(planes[i: i + PLANES], axis=1).reshape(-1).view("<u4") for i in range(0, len(planes), PLANES)]
    return np.concatenate([*blocks, np.zeros(0, np.uint32)])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of all texts, each followed by ``end_id``, in ascending order of ``doc_id``.

    ``path`` must not exist yet. Null ids come first, documents with equal ids in any order;
    a null text is empty and has ``end_id`` alone. Files and chunks are numbered in order.
    """
    id_type = docs.schema["doc_id"].dataType
    schema = (StructType().add("file", "integer").add("chunk", "integer").add("n_tokens", "long").add("doc_ids", ArrayType(id_type))
              .add("doc_tokens", ArrayType(LongType())).add("plane_sizes", ArrayType(IntegerType())).add("planes", "binary"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, chunk, encoder = TaskContext.get().partitionId(), 0, chunk_tokenizer(tokenizer)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, counts = encoder.encode_all(pc.fill_null(part.column("text"), ""))
                ids = np.insert(ids, np.cumsum(counts), np.uint32(end_id))
                sizes, planes = to_planes(ids)
                key = part.column("doc_id")
                yield pa.RecordBatch.from_arrays([
                    pa.array([file], pa.int32()), pa.array([chunk], pa.int32()), pa.array([len(ids)], pa.int64()),
                    pa.ListArray.from_arrays(pa.array([0, len(key)], pa.int32()), key), pa.array([(counts + 1).tolist()], pa.list_(pa.int64())),
                    pa.array([sizes], pa.list_(pa.int32())), pa.array([planes], pa.binary())], names=schema.names)
                chunk += 1

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(size // FILE_BYTES + 1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = docs.select("doc_id", "text").repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, schema).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """A row per stored document: ``doc_id``, ``start`` (ids stored before it) and ``token_ids``."""
    stored = spark.read.parquet(path)
    id_field = StructType().add("doc_id", stored.schema["doc_ids"].dataType.elementType)
    schema = id_field.add("file", "integer").add("chunk", "integer").add("place", "long").add("token_ids", "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                counts = row.column("doc_tokens").flatten().to_numpy()
                ids = from_planes(row.column("plane_sizes")[0].as_py(), row.column("planes")[0].as_py())
                repeat = [pa.array(np.full(len(counts), row.column(c)[0].as_py(), np.int32)) for c in ("file", "chunk")]
                yield pa.RecordBatch.from_arrays([row.column("doc_ids").flatten(), *repeat, pa.array(np.cumsum(counts) - counts), binary_rows(ids, counts)], names=schema.names)

    # One row for each chunk of some thousand documents; running totals within files, then over files.
    index = stored.select("file", "chunk", "n_tokens")
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("n_tokens"))
    before = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    inside = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("chunk")) - F.col("n_tokens")
    starts = index.withColumn("inside", inside).join(files.select("file", before.alias("before")), "file").select("file", "chunk", (F.col("before") + F.col("inside")).alias("base"))
    documents = stored.select("file", "chunk", "doc_ids", "doc_tokens", "plane_sizes", "planes").mapInArrow(run, schema)
    return documents.join(starts, ["file", "chunk"]).select("doc_id", (F.col("base") + F.col("place")).alias("start"), "token_ids")


def stored_token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id files, read them back, and report place, length and checksum of each."""
    path = run_dir(spark, "token-files")
    write_token_files(read_documents(spark, folder), path, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32"))
