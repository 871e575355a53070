"""Exact quantiles of any number of values, with no task holding them all.

The value of a given rank is found by repeated counting: the range it lies in is cut
into buckets, one pass counts the values of each, and the bucket that holds the rank is
the next range.  Each pass narrows a range about a thousandfold, so a few suffice; only
counts are grouped, and they are summed in the tasks first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pennant.sources.outputs import publish

BUCKETS = 1024


def select_quantiles(values: DataFrame, keys: list[str], value: str, shares: tuple[float, ...]) -> DataFrame:
    """``keys`` and ``quantiles``: per group the quantiles at ``shares``, interpolated as by ``percentile``.

    Nulls are skipped; a group without any value is left out.  ``values`` is read once
    per pass, so it should be a written table.  Groups are few: populations and metrics.
    """
    spark = values.sparkSession
    values = values.select(*keys, F.col(value).cast("double").alias("v")).where("v IS NOT NULL")
    place = F.explode(F.array(*[F.lit(float(p)) for p in shares])).alias("share")
    bounds = values.groupBy(*keys).agg(F.min("v").alias("low"), F.max("v").alias("high"), F.count("*").alias("n"))
    bounds = publish(spark, bounds, "quantile-bounds")
    at = F.col("share") * (F.col("n") - 1)
    ranks = bounds.select("*", place).select(*keys, "low", "high", F.explode(F.array(F.floor(at), F.ceil(at))).alias("rank")).distinct()
    state = publish(spark, ranks.withColumn("below", F.lit(0).cast("long")), "quantile-ranges")
    while not state.where("low < high").isEmpty():
        state = publish(spark, _narrow(values, state, keys), "quantile-ranges")
    found = state.select(*keys, "rank", "low")
    lower, upper = found.toDF(*keys, "lower", "a"), found.toDF(*keys, "upper", "b")
    spots = bounds.select(*keys, "n", place).select(*keys, "share", at.alias("at"), F.floor(at).alias("lower"), F.ceil(at).alias("upper"))
    both = spots.join(lower, [*keys, "lower"]).join(upper, [*keys, "upper"])
    between = F.when(F.col("a") == F.col("b"), F.col("a")).otherwise((F.col("upper") - F.col("at")) * F.col("a") + (F.col("at") - F.col("lower")) * F.col("b"))
    ordered = both.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("share", between.alias("q")))).alias("all"))
    return ordered.select(*keys, F.col("all.q").alias("quantiles"))


def _scale(c: str) -> Column:
    """Where a value lies in its range: by magnitude in a range of many magnitudes, else by value."""
    x, low, high = F.col(c), F.abs("low"), F.abs("high")
    many = (F.signum("low") != F.signum("high")) | (F.greatest(low, high) / 1000 > F.least(low, high))
    # the smallest positive double has the logarithm -744.4
    return F.when(many, F.when(x == 0, 0.0).otherwise(F.signum(x) * (F.ln(F.abs(x)) + 745))).otherwise(x)


def _narrow(values: DataFrame, state: DataFrame, keys: list[str]) -> DataFrame:
    """Put each rank into the bucket of its range that holds it."""
    open_ranges = state.where("low < high")
    ranges = open_ranges.select(*keys, "low", "high", "below").distinct()
    part = F.try_divide(_scale("v") - _scale("low"), _scale("high") - _scale("low"))
    # the greatest value always leaves the first bucket, so every pass gets further
    bucket = F.when(F.col("v") == F.col("high"), BUCKETS).otherwise(F.floor(F.coalesce(part, F.lit(0.0)) * BUCKETS))
    counts = (
        values.join(F.broadcast(ranges), keys)
        .where("v BETWEEN low AND high")
        .groupBy(*keys, "low", "high", "below", bucket.alias("bucket"))
        .agg(F.min("v").alias("new_low"), F.max("v").alias("new_high"), F.count("*").alias("n"))
    )
    upto = F.col("below") + F.sum("n").over(Window.partitionBy(*keys, "low", "high").orderBy("bucket"))
    counts = counts.withColumn("upto", upto).drop("below")
    held = open_ranges.drop("below").join(counts, [*keys, "low", "high"]).where("rank < upto AND rank >= upto - n")
    narrowed = held.select(*keys, F.col("new_low").alias("low"), F.col("new_high").alias("high"), "rank", (F.col("upto") - F.col("n")).alias("below"))
    return narrowed.unionByName(state.where("low = high"))
