"""Streaming versions of the masking and unification jobs, plus feed monitors.

Feeds are folders of Parquet files read with Structured Streaming's file source; each
job writes through Spark's file sink, whose checkpoint and commit log make every input
row land in the target exactly once across stops and restarts.  Jobs run with the
``availableNow`` trigger (consume what has arrived, then stop), which suits scheduled
runs; pass ``trigger={"processingTime": "1 minute"}`` for a continuously running job.

The one stateful job, de-duplication, keeps its state in the checkpoint, in the RocksDB
state store unless the session names another provider: RocksDB keeps large state (every
vendor event id ever seen) on local disk instead of executor memory.  A checkpoint keeps
the provider it was created with.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..operators.harmonize import pad_to_schema
from ..operators.rules import MaskStep, apply_steps
from ..session import path_join


@dataclass(frozen=True)
class Feed:
    """A streamed Parquet table: one file, or a folder to which files are added.

    Give ``declared`` (the table's declared schema) for production feeds; without it the
    schema is inferred from the files present, which lists the whole folder.
    """

    path: str
    max_files_per_trigger: int | None = None
    declared: StructType | None = None

    def schema(self, spark: SparkSession) -> StructType:
        return self.declared if self.declared is not None else spark.read.parquet(self.path).schema

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        reader = spark.readStream.schema(schema or self.schema(spark))
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        # A stream takes a plain path for a folder; a pattern may also name a single file.
        path = self.path.rstrip("/")
        return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def start_append(df: DataFrame, target: str, checkpoint: str, trigger: Mapping | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table through the exactly-once file sink."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start(target)


def await_all(queries: list[StreamingQuery], trigger: Mapping | None = None) -> None:
    """Wait for ``availableNow`` queries to finish; a failure in any of them is raised."""
    if trigger and "availableNow" not in trigger:
        return
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside use the RocksDB state store, unless the session chose another.

    A stream copies the session's settings when it starts, so the caller's other streams
    are not affected.
    """
    chosen = spark.conf.get(STATE_STORE_KEY, None) is not None
    if not chosen:
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if not chosen:
            spark.conf.unset(STATE_STORE_KEY)


# ---------------------------------------------------------------- masking and unification

def stream_masked(spark: SparkSession, feeds: Mapping[str, Feed], steps: Mapping[str, list[MaskStep]],
                  target_dir: str, checkpoint_dir: str, trigger: Mapping | None = None) -> dict[str, str]:
    """Mask each feed that has steps and append it to ``target_dir/<table>``; returns written paths."""
    queries, paths = [], {}
    for table, table_steps in sorted(steps.items()):
        masked = apply_steps(feeds[table].read(spark), table_steps)
        paths[table] = path_join(target_dir, table)
        queries.append(start_append(masked, paths[table], path_join(checkpoint_dir, table), trigger))
    await_all(queries, trigger)
    return paths


def stream_unified(spark: SparkSession, feeds: Mapping[str, Feed], schema, target: str, checkpoint: str,
                   trigger: Mapping | None = None) -> str:
    """Append every feed, aligned to the unified schema, to one table (one query, one checkpoint)."""
    aligned = [pad_to_schema(feeds[t].read(spark), schema) for t in feeds]
    union = aligned[0]
    for part in aligned[1:]:
        union = union.unionByName(part)
    await_all([start_append(union, target, checkpoint, trigger)], trigger)
    return target


# ---------------------------------------------------------------- feed monitors

DAILY_COUNTS = "onset_date date, aedecod string, n_events long"


def stream_daily_counts(spark: SparkSession, feed: Feed, target: str, checkpoint: str,
                        trigger: Mapping | None = None) -> str:
    """Count events per (onset date, coded term) as they arrive, late rows included.

    Each micro-batch is counted on its own and written under its number, so a batch that
    is run again after a stop replaces its counts instead of adding to them.  No state is
    kept and no row is ever too late; :func:`read_daily_counts` adds the batches up.
    """
    def write_counts(batch: DataFrame, number: int) -> None:
        counts = batch.groupBy("onset_date", "aedecod").agg(F.count(F.lit(1)).alias("n_events"))
        counts.write.mode("overwrite").parquet(path_join(target, f"batch={number}"))

    events = feed.read(spark).select(F.col("aestdt").alias("onset_date"), "aedecod")
    writer = events.writeStream.foreachBatch(write_counts).option("checkpointLocation", checkpoint)
    await_all([writer.trigger(**(trigger or {"availableNow": True})).start()], trigger)
    return target


def read_daily_counts(spark: SparkSession, target: str) -> DataFrame:
    """Current count per (onset date, coded term), over all batches written so far."""
    return (spark.read.schema(DAILY_COUNTS).parquet(target).groupBy("onset_date", "aedecod")
            .agg(F.sum("n_events").alias("n_events")))


def late_condition(lag_days: int = 30):
    """True when ``loaded_at`` is more than ``lag_days`` after ``aestdt`` (exact, in microseconds)."""
    late = F.unix_micros(F.col("loaded_at")) - F.unix_micros(F.col("aestdt")) > lag_days * 86_400_000_000
    return F.coalesce(late, F.lit(False))


def stream_quarantine(spark: SparkSession, feed: Feed, target_dir: str, checkpoint_dir: str, lag_days: int = 30,
                      trigger: Mapping | None = None) -> dict[str, str]:
    """Append late rows to ``target_dir/quarantine`` and the rest to ``target_dir/clean``; returns both paths."""
    late = late_condition(lag_days)
    paths = {name: path_join(target_dir, name) for name in ("quarantine", "clean")}
    routes = {"quarantine": late, "clean": ~late}
    await_all([start_append(feed.read(spark).where(routes[name]), path, path_join(checkpoint_dir, name), trigger)
               for name, path in paths.items()], trigger)
    return paths


def stream_dedup(spark: SparkSession, feed: Feed, key: str, target: str, checkpoint: str,
                 trigger: Mapping | None = None) -> str:
    """Append each key's first-seen row only; seen keys are remembered in the checkpoint's state."""
    first_seen = feed.read(spark).dropDuplicates([key])
    with rocksdb_state(spark):
        query = start_append(first_seen, target, checkpoint, trigger)
    await_all([query], trigger)
    return target
