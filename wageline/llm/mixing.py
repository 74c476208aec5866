"""A mix of sources in given shares, spread evenly over its whole length.

The mix has slots of about equally many words, the more the longer it is.
Multiples of the golden ratio, taken modulo one, fall into the sources' shares
so evenly that every stretch of slots holds each source close to its share.
Every source's documents are shuffled and cut into equal blocks, as long as its
slots need to hold its target together; a source's n-th slot takes its n-th
block, starting over after the last.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wageline.session import run_dir
from wageline.sources.tables import read_table

#: Words that a slot of the mix holds, about; a source with few words has shorter ones.
SLOT_WORDS = 1000
#: Times that a source may be repeated at most.
MAX_REPEATS = 3
#: Weights by place of the source, repeating.
WEIGHTS = (1, 2, 3)

_GOLDEN = Decimal("0.61803398874989484820")  # exact, as a float's error would outgrow the gaps of a long mix
_CELLS = 1024  # parts of the unit interval in which points and shares meet
_PARTS = 12  # bits: parts in which running sums are taken, so that no source meets in one task


def count_words(text: str | Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, slot_words: int = SLOT_WORDS) -> DataFrame:
    """Place, size, target and share of the slots of every source, from rows of source and size.

    Sources in code point order, null last, get the weights in turn. A target
    stops at ``MAX_REPEATS`` times the source's size; what is left over goes to
    the others by weight until none is above. ``slots`` is the length of the
    whole mix. One row per source, so the windows over all of them see a
    catalogue, not the documents.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy()
    placed = sources.withColumn("place", F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))) \
        .withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)),
                                           ((F.col("place") - 1) % len(WEIGHTS) + 1).cast("int"))) \
        .withColumn("most", F.col("source_size") * float(MAX_REPEATS))
    # With sources in the order in which they reach their limit, the highest level reached is the last one.
    before = Window.orderBy(F.col("most") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    taken = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    level = (F.sum("source_size").over(everything) - taken("most")) \
        / (F.sum("weight").over(everything) - taken("weight"))
    filled = placed.withColumn("level", level) \
        .withColumn("target", F.least("most", F.max("level").over(everything) * F.col("weight")))
    # The points of n slots leave no gap of 2 / n, so a share of 2k slots gets k at least: one for each repeat.
    repeats = F.ceil(F.col("target") / F.nullif("source_size", F.lit(0)))
    asked = filled.withColumn("asked", F.when(F.col("target") >= 1, F.greatest(
        F.ceil(F.col("target") / slot_words), 2 * repeats)).otherwise(0))
    upto = F.sum("asked").over(Window.orderBy("place"))
    slots = F.sum("asked").over(everything)
    total = F.nullif(slots, F.lit(0))
    return asked.select("source", "place", "source_size", "target", slots.alias("slots"),
                        ((upto - F.col("asked")) / total).alias("low"), (upto / total).alias("high"))


def _before(rows: DataFrame, part: str, amount: Column) -> DataFrame:
    """(place, part, before): the amount in earlier parts of the same source."""
    earlier = Window.partitionBy("place").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return rows.groupBy("place", part).agg(F.sum(amount).alias("amount")) \
        .select("place", part, F.coalesce(F.sum("amount").over(earlier), F.lit(0)).alias("before"))


def schedule(spark: SparkSession, sources: DataFrame, slots: int) -> DataFrame:
    """One row per slot: slot, place, block (its length), block_no and words, the part of the block that it takes.

    The slots of a source hold its whole target: the last takes only what is
    left, and slots after that are left out.
    """
    point = ((F.col("slot") + 1).cast("decimal(17,0)") * F.lit(_GOLDEN) % 1).cast("double")
    points = spark.range(slots).select(F.col("id").alias("slot")).withColumn("point", point) \
        .withColumn("cell", F.floor(F.col("point") * _CELLS)) \
        .withColumn("part", F.shiftright("slot", _PARTS))
    cells = F.sequence(F.floor(F.col("low") * _CELLS), F.least(F.floor(F.col("high") * _CELLS), F.lit(_CELLS - 1)))
    shares = sources.where("low < high").withColumn("cell", F.explode(cells))
    held = points.join(shares, "cell").where("point >= low and point < high")
    rank = F.row_number().over(Window.partitionBy("place", "part").orderBy("slot")) - 1
    numbered = held.withColumn("rank", rank).join(_before(held, "part", F.lit(1)), ["place", "part"]) \
        .withColumn("rank", F.col("rank") + F.col("before"))
    # As many blocks as the slots can take often enough to reach the target.
    lengths = held.groupBy("place", "source_size", "target").agg(F.count(F.lit(1)).cast("decimal(19,0)").alias("n")) \
        .withColumn("n_blocks", F.expr("n * cast(source_size as decimal(19,0)) div cast(floor(target) as decimal(19,0))")) \
        .select("place", F.expr("(source_size + n_blocks - 1) div n_blocks").alias("block"))
    start = F.col("block_no") * F.col("block")
    done = F.expr("rank div n_blocks") * F.col("source_size") + start
    words = F.least("block", F.col("source_size") - start, F.floor("target") - done)
    return numbered.join(lengths, "place").withColumn("n_blocks", F.ceil(F.col("source_size") / F.col("block"))) \
        .withColumn("block_no", F.expr("rank % n_blocks")) \
        .select("slot", "place", "block", "block_no", words.cast("long").alias("words")).where("words > 0")


def mix_sources(documents: DataFrame, *, slot_words: int = SLOT_WORDS) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken.

    ``taken`` are the words that the mix takes from the document, counting
    repeats. Null and empty texts have no words and are never taken; documents
    without a source are a source of their own. The order of documents follows
    a hash of doc_id, so reruns agree. Only doc_id, source and text are read.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "mixing")
    documents.select("doc_id", "source", count_words("text").alias("size"),
                     F.xxhash64("doc_id", F.lit("mix")).alias("order"),
                     F.monotonically_increasing_id().alias("row")).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")
    source_targets(sizes, slot_words).coalesce(1).write.parquet(f"{folder}/sources")
    sources = spark.read.parquet(f"{folder}/sources")
    slots = sources.agg(F.max("slots")).first()[0] or 0
    schedule(spark, sources, slots).groupBy("place", "block", "block_no", "words") \
        .agg(F.count(F.lit(1)).alias("times")).write.parquet(f"{folder}/plan")
    plan = spark.read.parquet(f"{folder}/plan")

    # A source without slots is one block that no slot takes.
    lengths = plan.groupBy("place").agg(F.max("block").alias("block"))
    named = sources.join(lengths, "place", "left").select(
        F.col("source").alias("_source"), "place", "source_size", "target",
        F.coalesce("block", F.greatest("source_size", F.lit(1))).alias("block"))
    rows = sizes.join(named, F.col("source").eqNullSafe(F.col("_source"))) \
        .withColumn("part", F.shiftright("order", 64 - _PARTS))
    within = Window.partitionBy("place", "part").orderBy("order", "size", "row") \
        .rowsBetween(Window.unboundedPreceding, -1)
    laid = rows.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0))) \
        .join(_before(rows, "part", F.col("size")), ["place", "part"]) \
        .withColumn("start", F.col("start") + F.col("before"))
    touched = F.when(F.col("size") > 0, F.sequence(F.expr("start div block"), F.expr("(start + size - 1) div block")))
    pieces = laid.withColumn("block_no", F.explode_outer(touched)) \
        .withColumn("begin", F.greatest(F.col("start") - F.col("block_no") * F.col("block"), F.lit(0))) \
        .withColumn("end", F.least(F.col("start") + F.col("size") - F.col("block_no") * F.col("block"), F.col("block")))
    part = F.greatest(F.least("end", "words") - F.col("begin"), F.lit(0)) * F.col("times")
    return pieces.join(plan.drop("block"), ["place", "block_no"], "left") \
        .groupBy("row", "doc_id", "size", "source_size", "target") \
        .agg(F.coalesce(F.sum(part), F.lit(0)).alias("taken")).drop("row")


def mixing_query(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix of all sources takes."""
    return mix_sources(read_table(spark, folder, "documents"))
