"""Weak areas, quartile zones, findings, risk warnings and advice.

All of it is computed from the carded rows (entity rows carrying their
population statistics, see ``scoring``) by projection and ``inline``; the
only joins are with small, size-checked configuration tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.functions.grading import fixed3, score_band
from pennant.operators.config import checked_broadcast
from pennant.operators.scoring import Card
from pennant.spec import ScoreRules


def quartiles(stats: DataFrame, card: Card, pop: tuple[str, ...] = ()) -> DataFrame:
    """category, metric, q1, q2, q3 for every present metric listed in the category."""

    def build(cat):
        return F.array(
            *[
                F.struct(
                    F.lit(m).alias("metric"),
                    card.present(cat, m).alias("present"),
                    card.quartile(m, 0).alias("q1"),
                    card.quartile(m, 1).alias("q2"),
                    card.quartile(m, 2).alias("q3"),
                )
                for m in card.fmap.column_metrics(cat)
            ]
        )

    return (
        stats.select(*pop, "category", F.inline(card.per_category(build)))
        .where("present")
        .select(*pop, "category", "metric", "q1", "q2", "q3")
    )


def bounds(stats: DataFrame, card: Card) -> DataFrame:
    def build(cat):
        return F.array(
            *[
                F.struct(
                    F.lit(m).alias("metric"),
                    card.present(cat, m).alias("present"),
                    F.col(f"min__{m}").alias("min_value"),
                    F.col(f"max__{m}").alias("max_value"),
                    F.col(f"n__{m}").alias("n_values"),
                    card.flat(m).alias("flat"),
                )
                for m in card.fmap.column_metrics(cat)
            ]
        )

    return (
        stats.select("category", F.inline(card.per_category(build)))
        .where("present")
        .select("category", "metric", "min_value", "max_value", "n_values", "flat")
    )


def _area_items(card: Card, cat: str, with_metrics: bool):
    """One struct per (area, listed metric) -- or per area -- with score and metric facts."""
    items = []
    for a in card.fmap.areas(cat):
        score = card.area_score(cat, a)
        if not with_metrics:
            single = a.metrics[0].metric if len(a.metrics) == 1 else None
            items.append(
                F.struct(
                    F.lit(a.area).alias("area"),
                    F.lit(a.area_pos).alias("area_pos"),
                    score.alias("score"),
                    (F.when(card.present(cat, single), F.lit(single)) if single else F.lit(None).cast("string")).alias("metric"),
                    (F.when(card.present(cat, single), card.raw(cat, single)) if single else F.lit(None).cast("double")).alias("value"),
                )
            )
            continue
        for m in a.metrics:
            items.append(
                F.struct(
                    F.lit(a.area).alias("area"),
                    F.lit(a.area_pos).alias("area_pos"),
                    score.alias("score"),
                    F.lit(m.metric).alias("metric"),
                    F.lit(m.metric_pos).alias("metric_pos"),
                    card.present(cat, m.metric).alias("present"),
                    card.raw(cat, m.metric).alias("value"),
                    card.zone(cat, m.metric).alias("zone"),
                )
            )
    return F.array(*items)


def area_facts(carded: DataFrame, card: Card, keys: tuple[str, ...] = ("team",)) -> DataFrame:
    """Per entity and area: score plus the single declared metric and its raw value, if any."""
    return carded.select("category", *keys, F.inline(card.per_category(lambda c: _area_items(card, c, False))))


def area_diagnoses(carded: DataFrame, card: Card, keys: tuple[str, ...] = ("team",)) -> DataFrame:
    """Per entity and area: its score and, where that is weak, the area's metrics in the lower half, in order."""
    rules = card.rules

    def build(cat):
        items = []
        for a in card.fmap.areas(cat):
            score = card.area_score(cat, a)
            weak = [
                F.when((score < rules.weak_below) & card.present(cat, m.metric) & card.zone(cat, m.metric).isin(*rules.weak_zones), F.lit(m.metric))
                for m in a.metrics
            ]
            items.append(F.struct(F.lit(a.area).alias("area"), F.lit(a.area_pos).alias("area_pos"), score.alias("score"), F.array_compact(F.array(*weak)).alias("weak_metrics")))
        return F.array(*items)

    return carded.select("category", *keys, F.inline(card.per_category(build)))


def finding_changes(carded: DataFrame, card: Card) -> DataFrame:
    """Weak metrics found in only one of two populations, whose rows carry ``after`` false or true.

    status is 'new' for a finding of the population after, 'resolved' for one of that
    before.  Values and scores of both are given wherever the team is in the category.
    """
    rules = card.rules
    items = carded.select("after", "category", "team", F.inline(card.per_category(lambda c: _area_items(card, c, True))))
    found = (F.col("score") < rules.weak_below) & F.col("present") & F.col("zone").isin(*rules.weak_zones)
    at = lambda after, c: F.max(F.when(F.col("after") == after, c))
    both = items.groupBy("category", "team", "area", "metric_pos", "metric").agg(
        F.coalesce(at(False, found), F.lit(False)).alias("found_before"), F.coalesce(at(True, found), F.lit(False)).alias("found_after"),
        at(False, F.col("value")).alias("value_before"), at(True, F.col("value")).alias("value_after"),
        at(False, F.col("score")).alias("score_before"), at(True, F.col("score")).alias("score_after"),
    )
    return both.where("found_before <> found_after").select(
        "category", "team", "area", "metric_pos", "metric", F.when(F.col("found_after"), "new").otherwise("resolved").alias("status"),
        "value_before", "value_after", "score_before", "score_after",
    )


def weak_areas(scores: DataFrame, rules: ScoreRules = ScoreRules()) -> DataFrame:
    return scores.where(F.col("score") < rules.weak_below).select(
        "category", "team", "area", "area_pos", "score", (F.col("score") < rules.risk_below).alias("at_risk")
    )


def _describe(findings: DataFrame, metric_info: DataFrame) -> DataFrame:
    info = checked_broadcast(metric_info.where(F.col("description").isNotNull()).dropDuplicates(["metric"]))
    return findings.join(info, on="metric", how="left").withColumn(
        "description", F.coalesce(F.col("description"), F.concat(F.col("metric"), F.lit(" needs improvement")))
    )


def weak_metrics(carded: DataFrame, card: Card, metric_info: DataFrame, keys: tuple[str, ...] = ("team",)) -> DataFrame:
    """Metrics in the lower half of the league inside each entity's weak areas, described."""
    rules = card.rules
    items = carded.select("category", *keys, F.inline(card.per_category(lambda c: _area_items(card, c, True))))
    found = items.where(
        (F.col("score") < rules.weak_below) & F.col("present") & F.col("zone").isin(*rules.weak_zones)
    ).select("category", *keys, "area", "area_pos", "metric", "metric_pos", "value", "zone")
    return _describe(found, metric_info).select(
        "category", *keys, "area", "area_pos", "metric", "metric_pos", "value", "zone", "description"
    )


def risk_warnings(carded: DataFrame, card: Card, keys: tuple[str, ...] = ("team",)) -> DataFrame:
    facts = area_facts(carded, card, keys)
    return facts.where(F.col("score") < card.rules.risk_below).select(
        "category", *keys, "area", "area_pos", "score", "metric", "value"
    )


def warning_summary(scores: DataFrame, card: Card) -> DataFrame:
    n_areas = None
    for cat in card.fmap.categories:
        n = len(card.fmap.areas(cat))
        n_areas = F.when(F.col("category") == cat, F.lit(n)) if n_areas is None else n_areas.when(F.col("category") == cat, F.lit(n))
    return (
        scores.groupBy("category", "team")
        .agg(F.count_if(F.col("score") < card.rules.risk_below).cast("int").alias("at_risk"))
        .where(F.col("at_risk") > 0)
        .select("category", "team", "at_risk", n_areas.cast("int").alias("areas"))
    )


def advice_by_band(scores: DataFrame, advice_rules: DataFrame, rules: ScoreRules = ScoreRules()) -> DataFrame:
    """For every entity and ruled area, the advice text of its score band."""
    rule_areas = checked_broadcast(
        advice_rules.groupBy("category", "area").agg(F.min("rule_pos").alias("rule_pos"))
    )
    texts = checked_broadcast(advice_rules.dropDuplicates(["category", "area", "band"]).select("category", "area", "band", "advice"))
    return (
        scores.join(rule_areas, on=["category", "area"], how="inner")
        .withColumn("band", score_band(F.col("score"), rules))
        .join(texts, on=["category", "area", "band"], how="left")
        .select("category", "team", "area", F.col("rule_pos").cast("int"), "band", "advice")
    )


def finding_lines(findings: DataFrame, warnings: DataFrame) -> DataFrame:
    f = findings.select(
        F.lit("finding").alias("kind"),
        "category",
        "team",
        "area",
        "metric_pos",
        F.concat(
            F.col("area"), F.lit(": "), F.col("metric"), F.lit(" = "), fixed3(F.col("value")),
            F.lit(" ("), F.col("zone"), F.lit(") "), F.col("description"),
        ).alias("line"),
    )
    w = warnings.select(
        F.lit("warning").alias("kind"),
        "category",
        "team",
        "area",
        F.lit(None).cast("int").alias("metric_pos"),
        F.concat(
            F.col("area"),
            F.lit(" at risk"),
            F.when(F.col("metric").isNotNull(), F.concat(F.lit(", "), F.col("metric"), F.lit("="), fixed3(F.col("value")))).otherwise(F.lit("")),
        ).alias("line"),
    )
    return f.unionByName(w)

