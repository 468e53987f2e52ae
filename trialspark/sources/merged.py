"""Tables that keep the latest record of each key and are merged part by part.

A merged table is divided into parts, such as months or groups of keys. A merge writes the
parts it changes to a new folder and then appends one line to the table's log, which names
the folder of every part. Unchanged parts keep their files, a merge that stops part-way
leaves the version before it current, and nothing is deleted, so readers are never disturbed.
Every merge is logged, also one that changes nothing. One merge may run on a table at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.records import latest_by
from ..session import path_join, shared_dir
from .files import read_if_exists

# Parts of a table that is divided by its keys.
KEY_PARTS = 64
PART = "_part"


def _current(spark: SparkSession, root: str) -> dict | None:
    """The last line of the table's log: version, schema and the folder of each part."""
    log = read_if_exists(spark, path_join(root, "_log"), fmt="text")
    if log is None:
        return None
    latest = log.agg(F.max_by("value", F.get_json_object("value", "$.version").cast("int")).alias("entry")).first()["entry"]
    return json.loads(latest) if latest else None


def _read(spark: SparkSession, root: str, entry: dict, parts: Sequence[str] | None = None) -> DataFrame:
    schema = StructType.fromJson(entry["schema"])
    folders = [path_join(root, folder, f"{PART}={part}") for part, folder in entry["parts"].items() if parts is None or part in parts]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_merged(spark: SparkSession, root: str) -> DataFrame | None:
    """The current version of a merged table, or None before the first merge."""
    entry = _current(spark, root)
    return None if entry is None else _read(spark, root, entry)


def merge_latest(updates: DataFrame, root: str, keys: Sequence[str], order_col: str, part: Column | None = None) -> set[str]:
    """Merge ``updates`` so each key keeps its row with the greatest ``order_col``; returns the parts that changed.

    ``part`` is what the table is divided by, the same at every merge; by default groups of
    keys. A record whose new version belongs to another part leaves its old one. Inserting
    new keys, replacing a row only with a newer one, and re-merging the same or older rows
    are all the same operation, so re-running a merge is harmless.
    """
    spark, entry = updates.sparkSession, _current(updates.sparkSession, root)
    by_key = part is None
    part = F.pmod(F.xxhash64(*keys), F.lit(KEY_PARTS)) if by_key else part
    part = F.coalesce(part.cast("string"), F.lit("none")).alias(PART)
    new = latest_by(updates, keys, order_col).select("*", part)
    version = 1 + (entry["version"] if entry else 0)
    folder = f"v{version:06d}-{uuid.uuid4().hex[:8]}"
    held = dict(entry["parts"]) if entry else {}
    touched: set[str] = set()
    written: set[str] = set()
    if held:
        near = [r[0] for r in new.select(PART).distinct().collect()] if by_key else None
        stored = _read(spark, root, entry, near)
        same = F.lit(True)
        for key in keys:
            same = same & F.col(key).eqNullSafe(F.col(f"_{key}"))
        known = stored.select(*(F.col(k).alias(f"_{k}") for k in keys), F.col(order_col).alias("_stored"), part.alias("_from"))
        newer = new.join(known, same, "left").where(F.col("_from").isNull() | F.coalesce(F.col(order_col) > F.col("_stored"), F.col("_stored").isNull() & F.col(order_col).isNotNull()))
        shared_dir(spark)
        newer = newer.select(*updates.columns, PART, "_from").checkpoint()  # used three times
        touched = {r[0] for r in newer.select(F.explode(F.array(PART, "_from")).alias("p")).where("p IS NOT NULL").distinct().collect()}
        replaced = newer.select(*(F.col(k).alias(f"_{k}") for k in keys))
        new = _read(spark, root, entry, touched).select("*", part).join(replaced, same, "left_anti").unionByName(newer.drop("_from"))
    if touched or not held:
        # Rows of a part are written together, and large parts by several tasks.
        new.hint("rebalance", PART).write.partitionBy(PART).parquet(path_join(root, folder))
        written = {r[0] for r in spark.read.schema(new.schema).parquet(path_join(root, folder)).select(PART).distinct().collect()}
    parts = {p: f for p, f in held.items() if p not in touched} | dict.fromkeys(sorted(written), folder)
    line = json.dumps({"version": version, "schema": updates.schema.jsonValue(), "parts": parts})
    spark.createDataFrame([(line,)], "value string").coalesce(1).write.mode("append").text(path_join(root, "_log"))
    return touched | written
