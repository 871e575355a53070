"""Bands, quartile zones and the fixed three-decimal rendering of values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pennant.spec import ScoreRules


def score_band(score: Column, rules: ScoreRules = ScoreRules()) -> Column:
    """'high' / 'mid_high' / 'mid_low' / 'low'; a cut belongs to the upper band."""
    hi, mid, lo = rules.band_cuts
    return (
        F.when(score >= hi, "high")
        .when(score >= mid, "mid_high")
        .when(score >= lo, "mid_low")
        .otherwise("low")
    )


def quartile_zone(value: Column, q1: Column, q2: Column, q3: Column, inverse: bool) -> Column:
    """Zone of a raw value against league quartiles; ties take the better zone, NULL is 'bottom'."""
    if inverse:
        return (
            F.when(value <= q1, "top")
            .when(value <= q2, "above")
            .when(value <= q3, "below")
            .otherwise("bottom")
        )
    return (
        F.when(value >= q3, "top")
        .when(value >= q2, "above")
        .when(value >= q1, "below")
        .otherwise("bottom")
    )


def fixed3(value: Column) -> Column:
    """Value rounded half-to-even at 3 decimals and written with exactly 3; NULL gives 'n/a'.

    The value goes through DECIMAL so the half-even rule sees its decimal
    digits (0.0625 -> '0.062') rather than a binary neighbour.
    """
    d = value.cast("decimal(38,12)")
    return F.coalesce(F.bround(d, 3).cast("decimal(38,3)").cast("string"), F.lit("n/a"))
