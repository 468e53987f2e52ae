"""Mixing sources to target weights, in shards that are each a fair draw from the whole mix.

Each source is a stream of its documents in random order, read again from the start where it
is to be repeated, and cut into blocks. How many blocks of each source a shard gets is drawn
by a splitting tree: a node divides its exact quotas between two halves of its shards by a
multivariate hypergeometric draw, as if all its blocks had been shuffled and dealt. A shard
then takes its own blocks from a permutation of each source's blocks, and orders their
documents at random. Everything is a DataFrame operation, and all random choices are hashes,
so a run can be repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialspark.llm.corpus import read_documents, written

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 1 << 14
SHARD_WORDS = 1 << 24
# Documents of a source whose places in its stream are worked out together.
BUCKET_ROWS = 10_000
# Blocks are permuted by steps of this prime; a source has fewer blocks.
STEP = (1 << 31) - 1


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _uniform(*parts: Column) -> Column:
    """A number from 0 to 1 (exclusive) that depends on ``parts`` only."""
    return F.xxhash64(*parts).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))


def hypergeometric(good: Column, total: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``drawn`` items, taken without return from ``total``, are among the ``good`` ones.

    ``chance`` picks the outcome from the distribution's running sum. Outcomes more than eight
    deviations from the mean are left out; together they are less likely than ``chance`` is exact.
    """
    share = good / F.greatest(total, F.lit(1))
    mean = drawn * share
    spread = 8 * F.sqrt(F.greatest(mean * (1 - share) * (total - drawn) / F.greatest(total - 1, F.lit(1)), F.lit(0.0))) + 8
    least = F.greatest(F.lit(0).cast("long"), drawn - (total - good), F.floor(mean - spread))
    most = F.least(drawn, good, F.ceil(mean + spread))

    def pick(outcomes: Column) -> Column:
        after = lambda weight, k: weight * (good - k) * (drawn - k) / ((k + 1.0) * F.greatest(total - good - drawn + k + 1, F.lit(1)))
        first = F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("sum"))
        whole = F.aggregate(outcomes, first, lambda s, k: F.struct(after(s["weight"], k).alias("weight"), (s["sum"] + s["weight"]).alias("sum")), lambda s: s["sum"])
        start = lambda left: F.struct(F.lit(1.0).alias("weight"), left.alias("left"), F.element_at(outcomes, 1).alias("found"))
        step = lambda s, k: F.struct(after(s["weight"], k).alias("weight"), (s["left"] - s["weight"]).alias("left"), F.when(s["left"] >= 0, k).otherwise(s["found"]).alias("found"))
        return _let(chance * whole, lambda left: F.aggregate(outcomes, start(left), step, lambda s: s["found"]))

    return _let(F.sequence(least, most), pick)


def shard_quotas(quotas: DataFrame, shards: int) -> DataFrame:
    """Divide the blocks of each source among ``shards`` shards of equal size, exactly.

    ``quotas`` has a row per source: ``source_id`` and ``blocks``. Returns ``shard``,
    ``source_id``, ``start`` and ``blocks``: the shard takes that many blocks from the
    source's permuted ones, from ``start`` on. A node of the tree holds one entry per source.
    """
    entry = F.struct("source_id", F.lit(0).cast("long").alias("start"), F.col("blocks").cast("long").alias("blocks"))
    nodes = quotas.where("blocks > 0").agg(F.sort_array(F.collect_list(entry)).alias("quotas")).select(
        F.lit(0).cast("long").alias("shard"), F.lit(shards).cast("long").alias("shards"), "quotas")
    levels = (shards - 1).bit_length()
    for level in range(levels):
        if level and level == levels // 2:
            nodes = nodes.repartition(1 << level, "shard")
        half = F.expr("shards DIV 2")
        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda sum_, q: sum_ + q["blocks"])

        def deal(state: Column, q: Column) -> Column:
            chance = _uniform(F.col("shard"), F.col("shards"), q["source_id"])
            return _let(hypergeometric(q["blocks"], state["rest"], state["drawn"], chance).cast("long"), lambda n: F.struct(
                (state["rest"] - q["blocks"]).alias("rest"), (state["drawn"] - n).alias("drawn"), F.concat(state["left"], F.array(n)).alias("left")))

        first = F.struct(F.col("total").alias("rest"), F.expr("total * half DIV shards").alias("drawn"), F.array().cast("array<bigint>").alias("left"))
        nodes = nodes.withColumns({"half": half, "total": total})
        nodes = nodes.withColumn("left", F.aggregate("quotas", first, deal, lambda state: state["left"]))
        side = lambda start, blocks: F.filter(F.zip_with("quotas", "left", lambda q, n: F.struct(
            q["source_id"].alias("source_id"), start(q, n).alias("start"), blocks(q, n).alias("blocks"))), lambda q: q["blocks"] > 0)
        children = F.array(
            F.struct(F.col("shard"), F.col("half").alias("shards"), side(lambda q, n: q["start"], lambda q, n: n).alias("quotas")),
            F.struct((F.col("shard") + F.col("half")).alias("shard"), (F.col("shards") - F.col("half")).alias("shards"),
                     side(lambda q, n: q["start"] + n, lambda q, n: q["blocks"] - n).alias("quotas")))
        nodes = nodes.select(F.inline(children)).where("shards > 0")
    return nodes.select("shard", F.inline("quotas"))


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target``, the words to take from each source, to ``source_size`` and ``weight``.

    Targets are in proportion to the weights and add up to ``share`` of all words, but none is
    above ``most`` times its source; what such sources leave is shared by the others.
    """
    limit, level = most * F.col("source_size"), 0.0
    whole = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    while True:
        full = F.col("weight") * level >= limit
        sums = sources.agg(F.sum(F.when(full, limit)).alias("full"), F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        higher = (whole - (sums["full"] or 0)) / sums["open"] if sums["open"] else level
        if higher <= level:
            return sources.withColumn("target", F.least(F.col("weight") * level, limit).cast("double"))
        level = higher


def placed_documents(docs: DataFrame) -> DataFrame:
    """Each document's ``size`` in words and its ``start`` in the random order of its source, with a unique ``row_id``."""
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sized = written(sized.withColumns({"row_id": F.monotonically_increasing_id(), "order": F.xxhash64("doc_id", F.lit("order"))}), "sizes")
    sized = sized.withColumn("bucket", F.pmod("order", F.lit(1 + sized.count() // BUCKET_ROWS)))
    buckets = sized.groupBy("source", "bucket").agg(F.sum("size").alias("held"))
    before = F.sum("held").over(Window.partitionBy("source").orderBy("bucket")) - F.col("held")
    buckets = buckets.select(F.col("source").alias("of"), F.col("bucket").alias("number"), before.alias("before"))
    inside = F.sum("size").over(Window.partitionBy("source", "bucket").orderBy("order", "doc_id", "size", "row_id")) - F.col("size")
    joined = sized.withColumn("inside", inside).join(buckets, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("number")))
    return joined.select("row_id", "doc_id", "source", "size", (F.col("before") + F.col("inside")).alias("start"))


def mix(docs: DataFrame, weights: DataFrame, share: float = 1.0, most: float = 2.0,
        block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS) -> tuple[DataFrame, DataFrame]:
    """Mix ``docs`` (``doc_id``, ``source``, ``text``) by ``weights`` (``source``, ``weight``).

    The mix has ``share`` times the words of ``docs``; no source, and no document, is taken
    more than ``most`` times. Returns two tables. The first has a row per document:
    ``row_id``, ``doc_id``, ``source``, ``size``, ``source_size`` and ``target``. The second is
    the mix, a row each time a document is taken: ``row_id``, ``doc_id``, ``turn`` (0 the first
    time), ``words`` (its size, or less for the one at the end of its source's target),
    ``shard`` and ``place``, a random number that orders the shard.

    Null is a source like any other; one without a weight is left out of the mix. A text
    without words, null ones included, is never taken. There is one entry per source in memory.
    """
    found = written(placed_documents(docs), "places")
    sizes = found.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = weights.select(F.col("source").alias("of"), F.col("weight").cast("double"))
    sources = sizes.join(named, F.col("source").eqNullSafe(F.col("of")), "left").drop("of").na.fill(0.0, ["weight"])
    sources = written(sources.withColumn("source_id", F.row_number().over(Window.orderBy("source"))), "sources")
    take = F.round("target").cast("long")
    blocks = F.when(take > 0, F.greatest(F.lit(1), F.round(take / block_words))).otherwise(0).cast("long")
    sources = written(source_targets(sources, share, most).withColumns({"take": take, "blocks": blocks}), "source-targets")
    of = sources.withColumnRenamed("source", "of")
    found = found.join(of, F.col("source").eqNullSafe(F.col("of"))).drop("of")

    total = sources.agg(F.sum("blocks")).first()[0] or 0
    quotas = shard_quotas(sources.select("source_id", "blocks"), max(1, -(-total * block_words // shard_words)))
    drawn = quotas.select("shard", "source_id", F.explode(F.expr("sequence(start, start + blocks - 1)")).alias("draw"))
    drawn = drawn.join(sources.select("source_id", "blocks"), "source_id").select("shard", "source_id", F.expr(f"draw * {STEP} % blocks").alias("block"))

    turns = found.where("size > 0 AND start < take").withColumn("turn", F.explode(F.expr("sequence(0, (take - 1 - start) DIV source_size)")))
    at = F.col("start") + F.col("turn") * F.col("source_size")
    turns = turns.withColumns({"words": F.least(F.col("size"), F.col("take") - at), "block": F.floor(at / F.col("take") * F.col("blocks"))})
    mixed = turns.select("row_id", "doc_id", "source_id", "turn", "words", "block").join(drawn, ["source_id", "block"])
    return found.select("row_id", "doc_id", "source", "size", "source_size", "target"), mixed.select(
        "row_id", "doc_id", "turn", "words", "shard", F.xxhash64("doc_id", "turn", F.lit("place")).alias("place"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix of one and a half times all words takes each document, with sources weighing 3, 1, 2 in turn."""
    docs = read_documents(spark, folder)
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    weights = docs.select("source").distinct().select("source", F.element_at(F.array(*map(F.lit, (3, 1, 2))), (rank - 1) % 3 + 1).alias("weight"))
    found, mixed = mix(docs, weights, share=1.5)
    taken = mixed.groupBy("row_id").agg(F.sum("words").alias("taken"))
    return found.join(taken, "row_id", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
