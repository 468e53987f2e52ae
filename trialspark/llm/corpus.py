"""What the text operators share: reading documents, mapping over texts in bounded slices,
and arrays of unequal rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialspark.session import path_join, run_dir

# Text bytes that one call of a mapping function gets; a longer single text comes alone.
SLICE_BYTES = 4 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a corpus folder."""
    return spark.read.parquet(path_join(folder, "documents.parquet"))


# Folders that ``written`` made since ``temporary_tables`` was entered.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Send rows to Python in batches of about ``SLICE_BYTES`` inside, unless the session sets their size.

    An executor holds several copies of a batch for each task, and keeps their memory afterwards.
    """
    given = spark.conf.get(BATCH_SETTING, None)
    if given is None:
        spark.conf.set(BATCH_SETTING, str(SLICE_BYTES))
    try:
        yield
    finally:
        if given is None:
            spark.conf.unset(BATCH_SETTING)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, which cuts its lineage."""
    path = run_dir(df.sparkSession, job)
    if (made := _made.get()) is not None:
        made.append(path)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete all tables that ``written`` makes inside, on leaving; results must be stored elsewhere by then."""
    token = _made.set([])
    try:
        yield
    finally:
        for path in _made.get():
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        _made.reset(token)


def named(name: str) -> Column:
    """The column called exactly ``name``, dots and quotes included."""
    return F.col("`" + name.replace("`", "``") + "`")


def whole_row(docs: DataFrame) -> Column:
    """All columns of ``docs`` in one, out of the way of other names; select ``<alias>.*`` to get them back."""
    return F.struct(*map(named, docs.columns))


def text_key(text: str = "text") -> Column:
    """A code that, with ``doc_id``, tells the rows of a table apart without copying their texts."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def chosen(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` named by ``keys`` (``doc_id``, ``text_key``), with all their columns.

    Null ids match each other. Of rows that repeat both id and text, one is returned.
    """
    keys = keys.select(F.col("doc_id").alias("of"), F.col("text_key").alias("name"))
    rows = docs.select(whole_row(docs).alias("row"), F.col("doc_id").alias("id"), text_key().alias("key"))
    rows = rows.join(keys, F.col("id").eqNullSafe(F.col("of")) & (F.col("key") == F.col("name")), "left_semi")
    return rows.dropDuplicates(["id", "key"]).select("row.*")


# Bits of the filters that tasks look keys up in; their size does not depend on the data.
FILTER_BITS = 1 << 26
# Each key sets the bits that its own bits from these places on name.
FILTER_SHIFTS = (0, 19, 38)


def key_filter(keys: DataFrame) -> np.ndarray:
    """A Bloom filter of ``keys``, a single column of well mixed 64-bit codes."""
    named = F.array(*(F.shiftrightunsigned(keys.columns[0], n).bitwiseAND(F.lit(FILTER_BITS - 1)) for n in FILTER_SHIFTS))
    bit = F.col("bit")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(63)).cast("int"))
    filled = keys.select(F.explode(named).alias("bit")).groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(mask).alias("bits")).toArrow()
    made = np.zeros(FILTER_BITS >> 6, np.int64)
    made[filled["at"].to_numpy()] = filled["bits"].to_numpy()
    return made.view(np.uint8)


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Places of those ``keys`` that may be in a filter of ``key_filter``; those in it always are."""
    keys = keys.view(np.uint64)
    at = np.arange(len(keys))
    for shift in FILTER_SHIFTS:
        bit = ((keys[at] >> np.uint64(shift)) & np.uint64(FILTER_BITS - 1)).astype(np.int64)
        at = at[((bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1).astype(bool)]
    return at


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive pieces of ``batch`` with at most ``most`` bytes in ``column``, or one row."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    start = 0
    while start < len(lengths):
        before = ends[start] - lengths[start]
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_texts(docs: DataFrame, function: Callable[[pa.Array], list[pa.Array]], fields: str,
              keep: list[str] | None = None, column: str = "text", most: int = SLICE_BYTES) -> DataFrame:
    """Add the columns ``fields`` (a DDL string) that ``function`` makes from slices of texts.

    A null text is passed as an empty one. ``keep`` lists the input columns to return (all
    by default); an input column with the name of a new one is replaced. ``most`` bounds the
    bytes of text in a slice.
    """
    spark = docs.sparkSession
    new = spark.createDataFrame([], fields).schema
    taken = {f.name.lower() for f in new}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in taken]
    source = docs.select(*map(named, kept), F.col(column).alias("__text"))
    schema = docs.select(*map(named, kept)).schema
    for field in new:
        schema = schema.add(field)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "__text", most):
                made = function(pc.fill_null(part.column("__text"), ""))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *made], names=names)

    return source.mapInArrow(run, schema)


def take_rows(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[starts[i]:starts[i] + lengths[i]]`` for every i, one after the other."""
    lengths = lengths.astype(np.int64)
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


def binary_rows(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """A binary Arrow array whose rows are consecutive runs of ``values``, little-endian."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int32)
    np.cumsum(np.asarray(lengths) * values.itemsize, out=offsets[1:])
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offsets at which each begins, plus the end."""
    buffers = texts.buffers()
    if not len(texts) or buffers[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(buffers[1], np.int32)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(buffers[2], np.uint8)[offsets[0]: offsets[-1]], offsets - offsets[0]


def scramble(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes evenly over all values; a one-to-one map."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def runs(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words in each text.

    ``data`` and ``offsets`` are the texts' bytes as ``text_bytes`` gives them; words are
    runs of bytes for which the 256-entry table ``inside`` is true.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets) - 1, np.int64)
    word = inside[data]
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    starts = np.flatnonzero(word & (np.r_[True, ~word[:-1]] | begins[:-1]))
    ends = np.flatnonzero(word & (np.r_[~word[1:], True] | begins[1:])) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def run_codes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit code for each ``values[starts[i]:ends[i]]``; equal runs have equal codes."""
    # A polynomial in an odd base modulo 2**64, taken from running sums and the base's inverse.
    base = 0x9E3779B97F4A7C15
    powers, inverse = (np.full(len(values) + 1, b, np.uint64) for b in (base, pow(base, -1, 1 << 64)))
    powers[0] = inverse[0] = 1
    np.multiply.accumulate(powers, out=powers)
    np.multiply.accumulate(inverse, out=inverse)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
    return scramble((sums[ends] - sums[starts]) * inverse[starts])
