"""Scorecard jobs: scoring, comparison, diagnosis and reports over the stored tables.

Each job reads a league folder (the stored daily tables and the three
configuration tables), scores every team against the whole population, and
returns one DataFrame.  A single-team view is a filter applied last, after
bounds, quartiles and leaders have come from everyone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant import spec
from pennant.functions.text import strip_outer_space
from pennant.operators import compare, diagnose, merge, report, scoring
from pennant.plans.league import League, Scored
from pennant.session import shared_root
from pennant.sources.outputs import publish

DEFAULT_REPORT_TEAM = "Seaside Meteors"


def latest_row_per_team(spark: SparkSession, data_dir: str, table: str = "hit") -> DataFrame:
    """Each team's current season-to-date row of one stored table."""
    return merge.latest_row(merge.current_rows(League(spark, data_dir).rows_of(table)), table)


def oldest_row_per_team(spark: SparkSession, data_dir: str, table: str = "pitch1") -> DataFrame:
    """Each team's first row in date order (its earliest figures of the season)."""
    return merge.oldest_row(League(spark, data_dir).rows_of(table), table)


def merge_pitching_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both pitching tables' current rows, joined on team (teams found in either)."""
    return merge.merge_pitching(merge.current_rows(League(spark, data_dir).rows_of("pitch1", "pitch2")))


def category_metric_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = League(spark, data_dir).scored.category_rows
    return rows.select("category", "team", *spec.METRICS)


def metric_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    s = League(spark, data_dir).scored
    return diagnose.bounds(s.stats, s.card)


def minmax_scale_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    s = League(spark, data_dir).scored
    return scoring.metric_rows(s.carded, s.card).select("category", "team", "metric", "scaled")


def build_scorecard(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Area scores of every team in every category, written as the score table."""
    scores = League(spark, data_dir).scored.scores
    return publish(spark, scores, "scorecard") if write else scores


def score_table_wide(spark: SparkSession, data_dir: str, category: str = "batting") -> DataFrame:
    """One row per team of a category with one score column per area, in area order."""
    lg = League(spark, data_dir)
    s = lg.scored_from(lg.rows_of(*lg.fmap.category_tables[category]))
    areas = [a.area for a in lg.fmap.areas(category)]
    rows = s.carded.where(F.col("category") == category)
    cols = [s.card.area_score(category, a).alias(a.area) for a in lg.fmap.areas(category)]
    return rows.select("team", *cols).select("team", *areas)


def area_metric_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which listed metrics each area can actually use, given the columns and non-empty tables."""
    lg = League(spark, data_dir)
    s = lg.scored
    fm = lg.feature_map_df.dropDuplicates(["category", "area", "metric_pos"])
    presence = s.stats.select(
        "category",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.coalesce(F.col(f"rows__{spec.METRIC_TABLE[m]}"), F.lit(False)).alias("has_rows")) for m in spec.METRICS])
        ).alias("p"),
    ).select("category", "p.metric", "p.has_rows")
    col_of = F.lit(False)
    for cat, tbls in lg.fmap.category_tables.items():
        ms = [m for t in tbls for m in spec.TABLE_METRICS[t]]
        col_of = F.when((F.col("category") == cat) & F.col("metric").isin(*ms), True).otherwise(col_of)
    out = (
        fm.join(F.broadcast(presence), on=["category", "metric"], how="left")
        .withColumn("present", col_of & F.coalesce(F.col("has_rows"), F.lit(False)))
    )
    usable = out.groupBy("category", "area").agg(F.count_if("present").cast("int").alias("usable_in_area"))
    return out.join(usable, on=["category", "area"]).select(
        "category", "area", "metric_pos", "metric", "present", "usable_in_area"
    )


def score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = League(spark, data_dir)
    return scoring.banded(lg.scored.scores, lg.rules).select("category", "team", "area", "score", "band")


def band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = League(spark, data_dir)
    return compare.band_counts(scoring.banded(lg.scored.scores, lg.rules))


def top_k_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = League(spark, data_dir)
    return compare.top_k(lg.scored.scores, lg.fmap, k=lg.rules.leaders_k)


def leader_means(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = League(spark, data_dir)
    scores = lg.scored_m.scores
    return compare.leader_means(scores, compare.top_k(scores, lg.fmap, k=lg.rules.leaders_k))


def overall_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.overall_means(League(spark, data_dir).scored.scores)


def benchmark_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = League(spark, data_dir)
    scores = lg.scored_m.scores
    return compare.benchmark_choice(scores, compare.top_k(scores, lg.fmap, k=lg.rules.leaders_k))


def entity_vs_benchmark(spark: SparkSession, data_dir: str, leaders_vs: str = "overall") -> DataFrame:
    lg = League(spark, data_dir)
    scores = lg.scored_m.scores
    return compare.entity_vs_benchmark(scores, compare.top_k(scores, lg.fmap, k=lg.rules.leaders_k), leaders_vs)


def radar_points(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = League(spark, data_dir)
    return compare.radar_points(entity_vs_benchmark(spark, data_dir), lg.fmap)


def weak_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = League(spark, data_dir)
    return diagnose.weak_areas(lg.scored.scores, lg.rules)


def metric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    s = League(spark, data_dir).scored_q
    return diagnose.quartiles(s.stats, s.card)


def metric_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = League(spark, data_dir)
    s = lg.scored_from(lg.stored_rows, quartiles="approx")
    return diagnose.quartiles(s.stats, s.card)


def quartile_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    s = League(spark, data_dir).scored_q
    return scoring.metric_rows(s.carded, s.card).select("category", "team", "metric", "value", "zone")


def diagnose_weak_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = League(spark, data_dir)
    s = lg.scored_q
    return diagnose.weak_metrics(s.carded, s.card, lg.metric_info)


def approx_weak_metric_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weak-metric findings with quartiles from a bounded-memory sketch (for huge populations)."""
    lg = League(spark, data_dir)
    s = lg.scored_from(lg.stored_rows, quartiles="approx")
    return diagnose.weak_metrics(s.carded, s.card, lg.metric_info)


def risk_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    s = League(spark, data_dir).scored
    return diagnose.risk_warnings(s.carded, s.card)


def warning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    s = League(spark, data_dir).scored
    return diagnose.warning_summary(s.scores, s.card)


def advice_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = League(spark, data_dir)
    return diagnose.advice_by_band(lg.scored.scores, lg.advice_rules, lg.rules)


def finding_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = League(spark, data_dir)
    s = lg.scored_qm
    return diagnose.finding_lines(
        diagnose.weak_metrics(s.carded, s.card, lg.metric_info), diagnose.risk_warnings(s.carded, s.card)
    )


def _report(lg: League, team: str | None = None, population: str = "batting") -> DataFrame:
    """Every team's report, or one's; each row carries everyone's statistics, so others can go first."""
    shared_root(lg.spark)
    # one row per team, read for the statistics and for the reports
    current = lg.current.checkpoint()
    s = Scored(lg.stored_rows, lg.fmap, lg.rules, lg.quartiles, current=current)
    if team is not None:
        current = current.where(F.col("team") == strip_outer_space(F.lit(team)))
    rows = merge.category_rows(current, category_tables=lg.fmap.category_tables, population=population)
    return report.team_report(rows.join(F.broadcast(s.stats), "category", "left"), s.card, lg.advice_rules, lg.metric_info)


def team_report(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Every team's report, written as the report table."""
    rep = _report(League(spark, data_dir))
    return publish(spark, rep, "team_report") if write else rep


def single_team_report(spark: SparkSession, data_dir: str, team: str = DEFAULT_REPORT_TEAM) -> DataFrame:
    """One team's rows of the full report, with statistics over everyone."""
    return _report(League(spark, data_dir), team)


def export_reports_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON object per team into a new export folder and read the lines back."""
    from pennant.sources.export import export_json_lines

    lg = League(spark, data_dir)
    docs = report.report_json(_report(lg), lg.fmap.categories)
    return export_json_lines(spark, docs, "reports_json")
