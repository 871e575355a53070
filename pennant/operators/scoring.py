"""From raw metric rows to normalized area scores.

The plan per population (a category, or a category as of one date):

1. one aggregate over the category rows gives min, max, count (and, when
   asked, quartiles) of every listed metric plus which source tables have
   rows -- a handful of rows, one per population;
2. that summary is broadcast back onto the rows (an equi-join on the
   population key, never a cross join), and
3. a single projection computes scaled metrics, area means, bands and zones.

So scoring costs one shuffle-free pass over the entity rows plus a tiny
aggregate; it never sorts or groups the entities themselves.  The feature map
(configuration) shapes the expressions at planning time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant import spec
from pennant.functions.grading import quartile_zone, score_band
from pennant.operators.config import FeatureMap
from pennant.operators.quantiles import select_quantiles
from pennant.sources.outputs import publish
from pennant.spec import ScoreRules

QUANTILE_ACCURACY = 10_000


def _v(metric: str) -> Column:
    return F.col(metric).cast("double")


def population_stats(
    rows: DataFrame,
    fmap: FeatureMap,
    keys: tuple[str, ...] = (),
    quartiles: str | None = None,
    rules: ScoreRules = ScoreRules(),
) -> DataFrame:
    """Per population (keys + category): table presence, bounds and optional quartiles.

    ``quartiles`` is None, ``"exact"`` (linear interpolation, memory bounded
    by a metric's distinct values), ``"selected"`` (the same values found in
    several passes, for any number of them) or ``"approx"`` (bounded-memory
    sketch with a rank error below ``rules.approx_rank_error``).
    """
    aggs = [F.max(f"has_{t}").alias(f"rows__{t}") for t in fmap.table_metrics]
    qs = F.array(*[F.lit(q) for q in rules.quantiles])
    accuracy = max(QUANTILE_ACCURACY, int(10 / rules.approx_rank_error))
    metrics = sorted({m for c in fmap.categories for m in fmap.column_metrics(c)}, key=list(fmap.metric_table).index)
    for m in metrics:
        x = _v(m)
        aggs += [F.min(x).alias(f"min__{m}"), F.max(x).alias(f"max__{m}"), F.count(x).alias(f"n__{m}")]
        if quartiles == "exact":
            aggs.append(F.percentile(x, qs).alias(f"q__{m}"))
        elif quartiles == "approx":
            aggs.append(F.percentile_approx(x, qs, accuracy).alias(f"q__{m}"))
    stats = rows.groupBy(*keys, "category").agg(*aggs)
    if quartiles == "selected":
        stats = stats.join(F.broadcast(_selected_quartiles(rows, metrics, [*keys, "category"], rules)), [*keys, "category"], "left")
    return stats


def _selected_quartiles(rows: DataFrame, metrics: list[str], keys: list[str], rules: ScoreRules) -> DataFrame:
    values = F.array(*[F.struct(F.lit(m).alias("metric"), _v(m).alias("value")) for m in metrics])
    long = publish(rows.sparkSession, rows.select(*keys, F.inline(values)).where("value IS NOT NULL"), "metric-values")
    found = select_quantiles(long, [*keys, "metric"], "value", rules.quantiles)
    return found.groupBy(*keys).agg(*[F.max(F.when(F.col("metric") == m, F.col("quantiles"))).alias(f"q__{m}") for m in metrics])


def with_stats(rows: DataFrame, stats: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Attach population statistics to every entity row.

    The statistics hold one row per population (category x as-of date at
    most), a size fixed by configuration and parameters, so broadcasting is
    safe and the entity rows never shuffle.
    """
    return rows.join(F.broadcast(stats), on=[*keys, "category"], how="inner")


class Card:
    """Column expressions over a category row joined with its population statistics."""

    def __init__(self, fmap: FeatureMap, rules: ScoreRules = ScoreRules()):
        self.fmap = fmap
        self.rules = rules

    # -- per metric -------------------------------------------------------
    def present(self, category: str, metric: str) -> Column:
        if not self.fmap.is_column(category, metric):
            return F.lit(False)
        return F.coalesce(F.col(f"rows__{self.fmap.metric_table[metric]}"), F.lit(False))

    def flat(self, metric: str) -> Column:
        return (F.col(f"n__{metric}") == 0) | (F.col(f"min__{metric}") == F.col(f"max__{metric}"))

    def scaled(self, category: str, metric: str, inverse: bool | None = None) -> Column:
        if not self.fmap.is_column(category, metric):
            return F.lit(None).cast("double")
        if inverse is None:
            inverse = self.fmap.inverse(category, metric)
        lo, hi = F.col(f"min__{metric}"), F.col(f"max__{metric}")
        s = F.when(self.flat(metric), F.lit(self.rules.neutral)).otherwise((_v(metric) - lo) / (hi - lo))
        if inverse:
            s = F.lit(1.0) - s
        return F.when(self.present(category, metric), s)

    def raw(self, category: str, metric: str) -> Column:
        if not self.fmap.is_column(category, metric):
            return F.lit(None).cast("double")
        return _v(metric)

    def quartile(self, metric: str, i: int) -> Column:
        return F.col(f"q__{metric}")[i]

    def zone(self, category: str, metric: str) -> Column:
        if not self.fmap.is_column(category, metric):
            return F.lit(None).cast("string")
        return quartile_zone(
            _v(metric), self.quartile(metric, 0), self.quartile(metric, 1), self.quartile(metric, 2),
            self.fmap.inverse(category, metric),
        )

    # -- per area ---------------------------------------------------------
    def area_score(self, category: str, area) -> Column:
        parts = [self.scaled(category, m.metric, m.inverse) for m in area.metrics]
        if not parts:
            return F.lit(self.rules.neutral)
        total = F.coalesce(parts[0], F.lit(0.0))
        count = parts[0].isNotNull().cast("int")
        for p in parts[1:]:
            total = total + F.coalesce(p, F.lit(0.0))
            count = count + p.isNotNull().cast("int")
        return F.coalesce(F.try_divide(total, count.cast("double")), F.lit(self.rules.neutral))

    # -- per category dispatch ----------------------------------------------
    def per_category(self, build) -> Column:
        """``build(category)`` returns an array Column; pick the row's category's array."""
        expr = None
        for cat in self.fmap.categories:
            arr = build(cat)
            expr = F.when(F.col("category") == cat, arr) if expr is None else expr.when(F.col("category") == cat, arr)
        return expr


def score_struct_array(card: Card) -> Column:
    def build(cat):
        return F.array(
            *[
                F.struct(
                    F.lit(a.area).alias("area"),
                    F.lit(a.area_pos).alias("area_pos"),
                    card.area_score(cat, a).alias("score"),
                )
                for a in card.fmap.areas(cat)
            ]
        )

    return card.per_category(build)


def area_scores(carded: DataFrame, card: Card, keys: tuple[str, ...] = ("team",)) -> DataFrame:
    """Long scores: keys..., category, area, area_pos, score (one row per entity and area)."""
    return carded.select("category", *keys, F.inline(score_struct_array(card))).select(
        "category", *keys, "area", "area_pos", "score"
    )


def metric_rows(carded: DataFrame, card: Card, keys: tuple[str, ...] = ("team",), present_only: bool = True) -> DataFrame:
    """Long per-metric rows: category, keys..., metric, value, scaled, zone (if quartiles), present."""
    has_q = any(c.startswith("q__") for c in carded.columns)

    def build(cat):
        items = []
        for m in card.fmap.listed_metrics(cat):
            fields = [
                F.lit(m).alias("metric"),
                card.raw(cat, m).alias("value"),
                card.scaled(cat, m).alias("scaled"),
                card.present(cat, m).alias("present"),
            ]
            if has_q:
                fields.append(card.zone(cat, m).alias("zone"))
            items.append(F.struct(*fields))
        return F.array(*items)

    out = carded.select("category", *keys, F.inline(card.per_category(build)))
    if present_only:
        out = out.where("present")
    return out


def banded(scores: DataFrame, rules: ScoreRules = ScoreRules()) -> DataFrame:
    return scores.withColumn("band", score_band(F.col("score"), rules))


def score_pipeline(
    rows: DataFrame,
    fmap: FeatureMap,
    keys: tuple[str, ...] = ("team",),
    quartiles: str | None = None,
    rules: ScoreRules = ScoreRules(),
) -> tuple[DataFrame, Card]:
    """Category rows -> rows carrying their population statistics, plus the expression builder."""
    pop = tuple(k for k in keys if k != "team")
    stats = population_stats(rows, fmap, pop, quartiles, rules)
    return with_stats(rows, stats, pop), Card(fmap, rules)
