"""Exact de-duplication with a persistent index of text digests.

The index is a table bucketed and sorted by digest. New documents are digested, grouped, and
joined against it by a sort-merge join that leaves the index where it lies; digests it lacks
are appended. Everything runs as DataFrame operations.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialspark.llm.corpus import chosen, read_documents, text_key, written
from trialspark.session import run_dir

BLANKS = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """``text`` with every run of blanks as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " ")


class DigestIndex:
    """Digests of known texts with the document that was kept for each, stored under ``path``.

    Opening an existing path continues its index; ``buckets`` must then be what it was made
    with. Aim for buckets of some hundred megabytes at the size the index will reach.
    """

    def __init__(self, spark: SparkSession, path: str, id_type: str = "bigint", buckets: int = 64):
        self.spark, self.table, self.buckets = spark, f"digest_index_{uuid.uuid4().hex}", buckets
        spark.sql(f"CREATE TABLE {self.table} (digest BINARY, keep_id {id_type}, batch STRING) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")

    def read(self) -> DataFrame:
        """All entries: ``digest``, ``keep_id`` and the ``batch`` that brought it."""
        return self.spark.table(self.table)

    def add(self, rows: DataFrame) -> DataFrame:
        """Enter the new digests of a batch; return an entry for each of its digests.

        ``rows`` has ``digest``, ``doc_id`` and a unique ``row_id``. Of equal digests the
        smallest id is entered (null ids last), and the first row among equal ids. Returned
        are ``digest``, ``keep_id``, ``group_size`` (rows of the batch) and ``keep_row``, null
        where another batch had the text before.

        A batch is known by its ids and digests. One that is added again, because the job
        behind it stopped, finds its own entries and gets the same answer as the first time.
        """
        first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_id"))
        groups = rows.groupBy("digest").agg(first.alias("first"), F.count(F.lit(1)).alias("group_size"))
        code = F.xxhash64("digest", "doc_id").cast("decimal(20, 0)")
        batch = "-".join(map(str, rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(code), F.lit(0)), F.bit_xor(F.xxhash64("doc_id", "digest"))).first()))
        known = self.read().select("digest", F.col("keep_id").alias("known_id"), "batch")
        groups = written(groups.join(known, "digest", "left"), "digest-groups")
        new = groups.where("batch IS NULL").select("digest", F.col("first.doc_id").alias("keep_id"), F.lit(batch).alias("batch"))
        # Dealt as the table is, so that each task writes the file of one bucket.
        new.repartition(self.buckets, "digest").write.insertInto(self.table)
        own = F.coalesce(F.col("batch") == batch, F.lit(True))
        return groups.select("digest", "group_size", F.when(own, F.col("first.doc_id")).otherwise(F.col("known_id")).alias("keep_id"),
                             F.when(own, F.col("first.row_id")).alias("keep_row"))

    def close(self) -> None:
        """Forget the session's name for the index; its files stay."""
        self.spark.sql(f"DROP TABLE {self.table}")


def digested(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, a unique ``row_id`` and ``digest`` (SHA-256 of the normalised text), written once."""
    digest = F.unhex(F.sha2(normalised(F.col("text")).cast("binary"), 256)).alias("digest")
    return written(docs.select("doc_id", text_key().alias("text_key"), F.monotonically_increasing_id().alias("row_id"), digest), "digests")


def groups_of_equal_texts(rows: DataFrame, index_path: str) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to rows that ``digested`` made.

    Documents whose text the index at ``index_path`` knows from another batch are not kept. The join
    back splits digests that very many rows share.
    """
    index = DigestIndex(rows.sparkSession, index_path, rows.schema["doc_id"].dataType.simpleString())
    entries = index.add(rows)
    index.close()
    return rows.join(entries, "digest").select(
        "doc_id", "text_key", "digest", "keep_id", "group_size", F.coalesce(F.col("row_id") == F.col("keep_row"), F.lit(False)).alias("kept"))


def drop_equal_texts(docs: DataFrame, index_path: str) -> DataFrame:
    """One document of each text that the index at ``index_path`` does not know yet, with all its columns."""
    return chosen(docs, groups_of_equal_texts(digested(docs), index_path).where("kept"))


def equal_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of all documents with the same text."""
    found = groups_of_equal_texts(digested(read_documents(spark, folder)), run_dir(spark, "digest-index"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
