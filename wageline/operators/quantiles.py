"""Exact and approximate quantiles per group, without holding a group in one buffer or one task.

Spark's exact ``percentile`` keeps every value of a group in one aggregation
buffer, which breaks when one group holds a large share of the rows. Here rows
are first counted by (group, value), so copies of a value cost nothing beyond
the scan. The counts are then partitioned by ranges of values, each range is
summed up, and running sums over the few ranges tell which of them hold the
wanted ranks. Only in those do running sums go over single values.

Two position rules are supported:
  ``linear``: 0-based position (n - 1) * p (the default of pandas/numpy);
  ``hazen``:  1-based position n * p + 0.5, clamped to [1, n] (box plots).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wageline.session import run_dir

RULES = ("linear", "hazen")


def _position(n: Column, p: float, rule: str) -> Column:
    """0-based fractional position of the p-quantile among n sorted values."""
    nd = n.cast("double")
    if rule == "linear":
        return (nd - F.lit(1.0)) * F.lit(p)
    if rule == "hazen":
        return F.least(F.greatest(nd * F.lit(p) + F.lit(0.5), F.lit(1.0)), nd) - F.lit(1.0)
    raise ValueError(f"unknown rule {rule!r}; expected one of {RULES}")


def lerp(a: Column, b: Column, t: Column) -> Column:
    """Linear interpolation between ``a`` and ``b``, in the numerically stable form
    NumPy uses (from the nearer end)."""
    return F.when(t >= F.lit(0.5), b - (b - a) * (F.lit(1.0) - t)).otherwise(a + (b - a) * t)


def exact_quantiles(df: DataFrame, value: str, probs, group_cols=(), rule: str = "linear", names=None) -> DataFrame:
    """Exact quantiles of ``value`` per group.

    Returns one row per group with a non-null value: the group columns,
    ``n`` (count of non-null values) and one double column per probability,
    named by ``names`` (default ``q0``, ``q1``, ...). Null values are ignored.
    The value counts are written once, so the input is read once.
    """
    probs = [float(p) for p in probs]
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    spark = df.sparkSession
    path = f"{run_dir(spark, 'quantiles')}/counts"
    (df.where(F.col(value).isNotNull())
     .groupBy(F.struct(F.lit(0).alias("_"), *group_cols).alias("_g"), F.col(value).alias("_x")).agg(F.count(F.lit(1)).alias("_c"))
     .repartitionByRange("_g", "_x").withColumn("_range", F.spark_partition_id()).write.parquet(path))
    counts = spark.read.parquet(path)

    def before(order: str, *within: str) -> Column:
        """The number of values ahead of a row."""
        rows = Window.partitionBy("_g", *within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_c").over(rows), F.lit(0))

    ranges = counts.groupBy("_g", "_range").agg(F.sum("_c").alias("_c")).withColumn("_start", before("_range"))
    # The ranks on either side of each position, and the range that holds them.
    sides = F.array(*[F.struct(F.lit(i).alias("_i"), F.lit(side).alias("_side"), _position(F.col("n"), p, rule).alias("_at"))
                      for i, p in enumerate(probs) for side in (0, 1)])
    wanted = (ranges.groupBy("_g").agg(F.sum("_c").alias("n")).select("_g", "n", F.inline(sides))
              .withColumn("_rank", F.least(F.floor("_at") + F.col("_side"), F.col("n") - 1))
              .join(ranges, "_g").where("_rank >= _start and _rank < _start + _c").drop("_c"))
    held = wanted.select("_g", "_range", "_start").distinct()
    values = counts.join(held, ["_g", "_range"]).withColumn("_from", F.col("_start") + before("_x", "_range")).drop("_start")
    found = wanted.join(values, ["_g", "_range"]).where("_rank >= _from and _rank < _from + _c")

    def quantile(i: int) -> Column:
        at = lambda side: F.max(F.when((F.col("_i") == i) & (F.col("_side") == side), F.col("_x"))).cast("double")
        return lerp(at(0), at(1), F.max(F.when(F.col("_i") == i, F.col("_at") - F.floor("_at"))))

    return found.groupBy("_g").agg(F.max("n").alias("n"), *[quantile(i).alias(name) for i, name in enumerate(names)]) \
        .select(*[F.col("_g")[c].alias(c) for c in group_cols], "n", *names)


def approx_quantiles(df: DataFrame, value: str, probs, group_cols=(), rank_error: float = 0.001,
                     names=None) -> DataFrame:
    """Quantiles within a rank error of ``rank_error * n``, in one partially aggregated pass.

    ``percentile_approx`` with accuracy ``A`` has rank error at most n / A; the
    accuracy is chosen ten times finer than asked.
    """
    probs = [float(p) for p in probs]
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    accuracy = max(100, int(round(10.0 / rank_error)))
    g = list(group_cols)
    agg = df.where(F.col(value).isNotNull()).groupBy(*g).agg(
        F.count(value).alias("n"), F.percentile_approx(value, probs, accuracy).alias("_a"))
    return agg.select(*g, "n", *[F.col("_a")[i].cast("double").alias(name)
                                 for i, name in enumerate(names)])
