"""Leaders, benchmarks and the comparison of every entity with its benchmark.

Leaders are a top-k per population: ``row_number() <= k`` over the ranking
area, which Spark executes with a partial ``WindowGroupLimit`` in every task
before the shuffle, so only k rows per population and task move.  Everything
joined back is bounded by k x populations and is broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennant.operators.config import FeatureMap
from pennant.spec import ScoreRules


def _first_area_pos(fmap: FeatureMap):
    expr = None
    for cat in fmap.categories:
        a = fmap.first_area(cat)
        if a is None:
            continue
        cond = (F.col("category") == cat) & (F.col("area_pos") == a.area_pos)
        expr = cond if expr is None else expr | cond
    return expr if expr is not None else F.lit(False)


def top_k(scores: DataFrame, fmap: FeatureMap, pop: tuple[str, ...] = (), k: int = ScoreRules().leaders_k) -> DataFrame:
    """Leaders per population and category: pop..., category, rank, team, score."""
    first = scores.where(_first_area_pos(fmap))
    w = Window.partitionBy(*pop, "category").orderBy(F.col("score").desc(), F.col("team").asc())
    return (
        first.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(*pop, "category", F.col("rank").cast("int"), "team", "score")
    )


def leader_means(scores: DataFrame, leaders: DataFrame, pop: tuple[str, ...] = ()) -> DataFrame:
    """Mean of every area over the same leaders of the category."""
    lk = leaders.select(*pop, "category", "team")
    return (
        scores.join(F.broadcast(lk), on=[*pop, "category", "team"], how="inner")
        .groupBy(*pop, "category", "area", "area_pos")
        .agg(F.avg("score").alias("mean_score"))
    )


def overall_means(scores: DataFrame, pop: tuple[str, ...] = ()) -> DataFrame:
    return scores.groupBy(*pop, "category", "area", "area_pos").agg(F.avg("score").alias("mean_score"))


def benchmark_choice(scores: DataFrame, leaders: DataFrame) -> DataFrame:
    """Leaders are compared with the overall mean, everyone else with the leaders' mean."""
    teams = scores.select("category", "team").distinct()
    lk = leaders.select("category", "team", F.lit(True).alias("is_leader"))
    return teams.join(F.broadcast(lk), on=["category", "team"], how="left").select(
        "category",
        "team",
        F.coalesce("is_leader", F.lit(False)).alias("is_leader"),
        F.when(F.col("is_leader"), "overall_mean").otherwise("top_k_mean").alias("benchmark"),
    )


def entity_vs_benchmark(scores: DataFrame, leaders: DataFrame, leaders_vs: str = "overall", keep: tuple[str, ...] = ()) -> DataFrame:
    """Every entity's area scores beside its benchmark's.

    Leaders are labelled 'overall_mean' and, by default, get the mean over
    all entities; ``leaders_vs="top_k"`` gives them the leaders' own mean
    instead (the label stays), for dashboards that compare leaders among
    themselves.  ``keep`` names further columns of ``scores`` to pass on.
    """
    lk = leaders.select("category", "team", F.lit(True).alias("is_leader"))
    bench = (
        leader_means(scores, leaders).withColumnRenamed("mean_score", "top_k_mean")
        .join(overall_means(scores).withColumnRenamed("mean_score", "overall_mean"), on=["category", "area", "area_pos"])
    )
    return (
        scores.join(F.broadcast(lk), on=["category", "team"], how="left")
        .join(F.broadcast(bench), on=["category", "area", "area_pos"], how="left")
        .select(
            "category",
            "team",
            "area",
            "area_pos",
            "score",
            F.when(F.col("is_leader"), "overall_mean").otherwise("top_k_mean").alias("benchmark"),
            F.when(F.col("is_leader"), F.col("overall_mean" if leaders_vs == "overall" else "top_k_mean"))
            .otherwise(F.col("top_k_mean"))
            .alias("benchmark_score"),
            *keep,
        )
    )


def radar_points(comparison: DataFrame, fmap: FeatureMap) -> DataFrame:
    """Closed polygons: point i < n is area i+1 at angle 2*pi*i/n, point n repeats point 0."""
    n_expr = None
    for cat in fmap.categories:
        n = len(fmap.areas(cat))
        n_expr = F.when(F.col("category") == cat, F.lit(n)) if n_expr is None else n_expr.when(F.col("category") == cat, F.lit(n))
    with_n = comparison.withColumn("n", n_expr).withColumn("i", F.col("area_pos") - 1)
    series = F.array(
        F.struct(F.lit("team").alias("series"), F.col("score").alias("value")),
        F.struct(F.lit("benchmark").alias("series"), F.col("benchmark_score").alias("value")),
    )
    positions = F.when(F.col("i") == 0, F.array(F.lit(0), F.col("n"))).otherwise(F.array(F.col("i")))
    return (
        with_n.select("category", "team", "area", "i", "n", F.inline(series))
        .select("*", F.explode(positions).alias("point_pos"))
        .select(
            "category",
            "team",
            "series",
            F.col("point_pos").cast("int"),
            "area",
            (F.lit(2 * math.pi) * F.col("i") / F.col("n")).alias("angle"),
            "value",
        )
    )


def band_counts(bands: DataFrame) -> DataFrame:
    return bands.groupBy("category", "area", "band").agg(F.count("*").alias("teams"))
