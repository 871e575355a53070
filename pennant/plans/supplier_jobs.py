"""Scorecards of suppliers, computed from raw order lines by the league's scoring code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant.operators import compare, diagnose, scoring
from pennant.operators.config import FeatureMap
from pennant.session import shared_root
from pennant.sources.tables import read_table
from pennant.spec import ScoreRules

#: category, area, its place, metric, its place, whether lower is better
SUPPLIER_AREAS = [
    ("commercial", "volume", 1, "revenue", 1, False),
    ("commercial", "volume", 1, "quantity", 2, False),
    ("commercial", "pricing", 2, "avg_discount", 1, True),
    ("operations", "reliability", 1, "return_rate", 1, True),
    ("operations", "reliability", 1, "open_rate", 2, True),
    ("operations", "breadth", 2, "line_count", 1, False),
    ("operations", "breadth", 2, "part_count", 2, False),
]
SUPPLIER_METRICS = [metric for _, _, _, metric, _, _ in SUPPLIER_AREAS]


def _exact(column: str) -> Column:
    """A finite amount as a decimal, so that sums do not depend on the order of the lines."""
    x = F.col(column).cast("double")
    return F.when(~F.isnan(x) & (F.abs(x) < float("inf")), x).try_cast("decimal(28,6)")


def supplier_metrics(lineitem: DataFrame) -> DataFrame:
    """One row per supplier with its seven metrics; missing values are skipped, also in shares."""
    total = lambda c: F.sum(_exact(c)).cast("double")
    share = lambda c, value: F.avg((F.col(c) == value).cast("double"))
    return lineitem.where("l_suppkey IS NOT NULL").groupBy(F.col("l_suppkey").cast("long").alias("team")).agg(
        total("l_extendedprice").alias("revenue"),
        total("l_quantity").alias("quantity"),
        F.try_divide(total("l_discount"), F.count(_exact("l_discount"))).alias("avg_discount"),
        share("l_returnflag", "R").alias("return_rate"),
        share("l_linestatus", "O").alias("open_rate"),
        F.count("*").alias("line_count"),
        F.count_distinct("l_partkey").alias("part_count"),
    )


def supplier_report(spark: SparkSession, data_dir: str, rules: ScoreRules = ScoreRules()) -> DataFrame:
    """Every supplier's area scores with their band, benchmark and weak metrics."""
    shared_root(spark)
    fmap = FeatureMap(SUPPLIER_AREAS, {"commercial": ["lineitem"], "operations": ["lineitem"]}, {"lineitem": SUPPLIER_METRICS})
    metrics = supplier_metrics(read_table(spark, data_dir, "lineitem")).checkpoint()
    rows = metrics.select(F.explode(F.array(*[F.lit(c) for c in fmap.categories])).alias("category"), "*", F.lit(True).alias("has_lineitem"))
    carded, card = scoring.score_pipeline(rows, fmap, quartiles="exact", rules=rules)
    areas = diagnose.area_diagnoses(carded, card)
    compared = compare.entity_vs_benchmark(areas, compare.top_k(areas, fmap, k=rules.leaders_k), keep=("weak_metrics",))
    return scoring.banded(compared, rules).select(
        F.col("team").alias("supplier"), "category", "area", "area_pos", "score", "band", "benchmark_score", "weak_metrics",
        (F.col("score") < rules.risk_below).alias("at_risk"),
    )
