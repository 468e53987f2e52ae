"""Prepare a text corpus for training: drop poor texts and copies, mask personal data, pack tokens.

``run`` applies the stages of ``STAGES`` in order to the ``documents`` table of a folder.
Each stage gets what the one before kept, written as Parquet and read again, so a lost
executor or a restart costs one stage at most. All stages but the last return the columns
of ``documents``; a null or empty text fails the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialspark.llm import digest_index, near_duplicates, packing, pii, quality
from trialspark.llm.corpus import read_documents, temporary_tables, written
from trialspark.llm.tokens import tokenizer_path
from trialspark.session import run_dir


def drop_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without the boilerplate lines of their host."""
    return quality.clean(docs)


def drop_equal_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return digest_index.drop_equal_texts(docs, run_dir(spark, "digest-index"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return pii.mask_personal_data(docs)


def pack_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of all documents with their token ids and their place in packed sequences."""
    return packing.pack(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", drop_poor_texts),
    ("exact duplicates", drop_equal_texts),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder`` and return the packed pieces.

    What the stages store on the way is deleted; the packed pieces and the index of digests stay.
    """
    docs = read_documents(spark, folder)
    with temporary_tables(spark):
        for name, stage in STAGES[:-1]:
            docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
        name, stage = STAGES[-1]
        path = run_dir(spark, name)
        stage(spark, docs, folder).write.parquet(path)
    return spark.read.parquet(path)
