"""Mixing sources to target weights, by fixed-length blocks of words.

The words of a source's documents, in a fixed order, are cut into blocks.  The output
has shards of so many slots.  Each shard draws how many slots every source gets: the
whole part of its expected share, and a stratified draw for the rest.  A source's slots
are numbered across shards and mapped to its blocks by a pseudorandom permutation, a new
one each time the source starts over.  Slots and blocks then meet by index.

All draws come from hashes, so reruns agree.  No source is gone through more than
``most_repeats`` times.  Null and empty texts have no words and are not taken.  A null
source is a source of its own.  Documents with equal ids are told apart by size only,
which decides nothing but their order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_WORDS, SHARD_SLOTS = 64, 4096
WEIGHTS, MOST_REPEATS = (1, 2, 3), 3
#: Documents of a source that one task numbers, on average.
BUCKET_ROWS = 1000
WORD = r"[^\x20\x09-\x0D]+"
#: Multipliers of the permutations; one that does not divide the block count serves.
_PRIMES = (1_000_003, 1_000_033)


def _draw(most: Column | int, *key) -> Column:
    return F.pmod(F.xxhash64(*[k if isinstance(k, Column) else F.lit(k) for k in key]), most)


def source_targets(totals: DataFrame, weights=WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``totals`` (``source``, ``source_size``) with ``target`` words of each source.

    Sources in code-point order, null last, get the weights in turn.  The target is the
    weight times one common level, but at most ``most_repeats`` times the source.  Taking
    sources in the order in which they hit that bound, the level is the largest of
    "words left over weights left".
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    rows = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double"))
    bound = F.col("source_size") * float(most_repeats)
    filling = Window.orderBy(bound / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(bound).over(before), F.lit(0.0))
    level = left / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", level)
    return rows.withColumn("target", F.least(bound, F.col("weight") * F.max("level").over(everything))).drop("level")


def slot_counts(targets: DataFrame, total: int, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Slots of each source per output shard: ``source``, ``shard``, ``slots``."""
    spark = targets.sparkSession
    n_slots = -(-total // block_words)
    shards = (spark.range(-(-n_slots // SHARD_SLOTS)).withColumnRenamed("id", "shard")
              .withColumn("size", F.least(F.lit(SHARD_SLOTS), n_slots - F.col("shard") * SHARD_SLOTS)))
    share = F.col("target") / F.sum("target").over(Window.partitionBy("shard"))
    rows = (shards.join(F.broadcast(targets.select("source", "target")))
            .withColumn("expected", share * F.col("size")).withColumn("whole", F.floor("expected")))
    # The fractions of a shard lie side by side on a line; each slot left over draws a point
    # on its own unit of it, which keeps the counts nearer to the shares than free points would.
    shard = Window.partitionBy("shard")
    rest = F.col("expected") - F.col("whole")
    rows = rows.withColumns({
        "end": F.sum(rest).over(shard.orderBy(F.col("source").asc_nulls_last())),
        "left": (F.col("size") - F.sum("whole").over(shard)).cast("long")})
    rows = rows.withColumn("start", F.col("end") - rest)
    points = F.when(F.col("left") > 0, F.transform(
        F.sequence(F.lit(1).cast("long"), F.greatest(F.col("left"), F.lit(1))),
        lambda k: (k - 1) + _draw(1_000_003, "slot", F.col("shard"), k) / 1_000_003)).otherwise(F.array())
    drawn = F.size(F.filter(points, lambda p: (p >= F.col("start")) & (p < F.col("end"))))
    return rows.select("source", "shard", (F.col("whole") + drawn).cast("long").alias("slots"))


def block_draws(slots: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS,
                most_repeats: int = MOST_REPEATS) -> DataFrame:
    """How often the mix takes each block: ``source``, ``block``, ``times``."""
    earlier = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    rows = slots.withColumn("first", F.coalesce(F.sum("slots").over(earlier), F.lit(0))).where("slots > 0")
    blocks = targets.select(F.col("source").alias("s"), F.ceil(F.col("source_size") / block_words).alias("blocks"))
    rows = (rows.join(F.broadcast(blocks), F.col("source").eqNullSafe(F.col("s"))).drop("s")
            .select("source", "blocks", F.explode(F.sequence("first", F.col("first") + F.col("slots") - 1)).alias("slot"))
            .where(F.col("slot") < F.col("blocks") * most_repeats))
    turn = F.floor(F.col("slot") / F.col("blocks"))
    step = F.when(F.col("blocks") % _PRIMES[0] == 0, F.lit(_PRIMES[1])).otherwise(F.lit(_PRIMES[0])).cast("long")
    block = (F.col("slot") % F.col("blocks") * step + _draw(F.col("blocks"), "turn", F.col("source"), turn)) % F.col("blocks")
    return rows.groupBy("source", block.alias("block")).agg(F.count(F.lit(1)).alias("times"))


def mix_sources(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """For each document: ``size``, ``source_size``, ``target`` and ``taken`` words.

    Also returns ``doc_id``, ``source`` and ``text_hash``, which tell it apart.
    """
    rows = docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"),
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    summary = totals.agg(F.sum("source_size"), F.sum("n")).first()
    total, n_rows = summary[0] or 0, summary[1] or 0
    targets = source_targets(totals.drop("n"))
    times = block_draws(slot_counts(targets, total, block_words), targets, block_words)

    # Where each document lies among its source's words: running sums within buckets of
    # documents, after the sums of the buckets before.
    rows = rows.withColumn("bucket", _draw(n_rows // BUCKET_ROWS + 1, F.col("doc_id"), F.col("text_hash")))
    sums = rows.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col("source").alias("s"), F.col("bucket").alias("b"),
                       F.coalesce(F.sum("words").over(before), F.lit(0)).alias("base"))
    within = (Window.partitionBy("source", "bucket").orderBy("doc_id", "text_hash")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = (rows.withColumn("end", F.sum("size").over(within))
            .join(sums, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
            .withColumn("end", F.col("end") + F.col("base")).withColumn("start", F.col("end") - F.col("size"))
            .drop("s", "b", "base", "bucket"))

    key = ["doc_id", "source", "text_hash", "size", "start"]
    last = F.floor((F.col("end") - 1) / block_words)
    parts = (rows.where("size > 0")
             .withColumn("at", F.explode(F.sequence(F.floor(F.col("start") / block_words), last))))
    overlap = (F.least(F.col("end"), (F.col("at") + 1) * block_words)
               - F.greatest(F.col("start"), F.col("at") * block_words))
    taken = (parts.join(times.withColumnRenamed("source", "s"),
                        F.col("source").eqNullSafe(F.col("s")) & (F.col("at") == F.col("block")), "left")
             .groupBy(*key).agg(F.coalesce(F.sum(overlap * F.col("times")), F.lit(0)).alias("taken")))
    empty = rows.where("size = 0").select(*key, F.lit(0).cast("long").alias("taken"))
    out = taken.unionByName(empty)
    return (out.join(F.broadcast(targets.withColumnRenamed("source", "s")), F.col("source").eqNullSafe(F.col("s")))
            .select("doc_id", "source", "text_hash", "size", "source_size", "target", "taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them, each whole and as often as its words are taken.

    A document taken for 1.4 times its size comes once or twice, by a hash of its id.
    """
    draws = (mix_sources(docs).where("size > 0").groupBy("doc_id", "source", "text_hash")
             .agg((F.sum("taken") / F.sum("size")).alias("__times")))
    draws = draws.select(*[F.col(c).alias(f"__{c}") for c in ("doc_id", "source", "text_hash")], "__times")
    on = (F.col("doc_id").eqNullSafe(F.col("__doc_id")) & F.col("source").eqNullSafe(F.col("__source"))
          & (F.xxhash64("text") == F.col("__text_hash")))
    times = F.floor(F.col("__times") + _draw(1_000_003, "whole", F.col("doc_id")) / 1_000_003).cast("int")
    return (docs.join(draws, on).withColumn("__copy", F.explode(F.array_repeat(F.lit(1), times)))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
