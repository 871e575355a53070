"""Parsing of feed text: keys, numbers, dates and the three-decimal rendering."""

import pytest
from pyspark.sql import functions as F

from pennant.functions.grading import fixed3, quartile_zone, score_band
from pennant.functions.text import decimal_text, entity_key, feed_date, finite_number, strip_outer_space, whole_number


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw,expected",
    [
        (" Seaside Meteors", "Seaside Meteors"),
        ("Seaside Meteors ", "Seaside Meteors"),
        ("　여울 Otters\t", "여울 Otters"),
        ("  Inner  Space  ", "Inner  Space"),
        ("UPPER", "UPPER"),
        ("  x ", "x"),
        ("nan", "nan"),
    ],
)
def test_strip_outer_space_keeps_inner_text_and_case(spark, raw, expected):
    assert _one(spark, strip_outer_space, raw) == expected


@pytest.mark.parametrize("raw", [None, "", "   ", " 　\t"])
def test_blank_keys_become_null(spark, raw):
    assert _one(spark, entity_key, raw) is None


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("1.5", 1.5),
        ("1e2", 100.0),
        (" 1196 ", 1196.0),
        ("-0.5", -0.5),
        ("+3", 3.0),
        (".25", 0.25),
        ("7.", 7.0),
        ("-", None),
        ("", None),
        ("NaN", None),
        ("inf", None),
        ("Infinity", None),
        ("n/a", None),
        ("1,234", None),
        ("1e999", None),
        ("0x10", None),
        (None, None),
    ],
)
def test_finite_number(spark, raw, expected):
    assert _one(spark, finite_number, raw) == expected


@pytest.mark.parametrize("raw,expected", [(" 7", 7.0), ("\u00a01196\u3000", 1196.0), ("\u2028-.5\x1c\n", -0.5), ("1 2", None), ("\u00a0", None), ("\u00a0NaN", None)])
def test_decimal_text_reads_numbers_amid_white_space(spark, raw, expected):
    assert _one(spark, decimal_text, raw) == expected


@pytest.mark.parametrize("raw,expected", [(12.0, 12), (1e2, 100), (12.5, None), (None, None), (1e30, None)])
def test_whole_number(spark, raw, expected):
    assert _one(spark, whole_number, raw, "v double") == expected


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("2025-09-14", "2025-09-14"),
        ("2025-09-14 18:30:00", "2025-09-14"),
        ("2025-02-30", None),
        ("09/14/2025", None),
        ("TBD", None),
        ("", None),
        (None, None),
        ("2025-09-14T18:30:00", None),
        (" 2025-09-14", None),
    ],
)
def test_feed_date(spark, raw, expected):
    got = _one(spark, feed_date, raw)
    assert (got.isoformat() if got else None) == expected


@pytest.mark.parametrize(
    "value,expected",
    [(0.0625, "0.062"), (0.0635, "0.064"), (6.0, "6.000"), (1.0005, "1.000"), (None, "n/a"), (-2.5, "-2.500"), (1196.0, "1196.000")],
)
def test_fixed3_rounds_half_even(spark, value, expected):
    assert _one(spark, fixed3, value, "v double") == expected


@pytest.mark.parametrize(
    "score,band", [(0.75, "high"), (0.7499, "mid_high"), (0.5, "mid_high"), (0.25, "mid_low"), (0.2499, "low"), (1.0, "high"), (0.0, "low")]
)
def test_score_band_cuts_belong_to_upper_band(spark, score, band):
    assert _one(spark, score_band, score, "v double") == band


def test_quartile_zone_ties_take_better_zone(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 2.5, 3.0, 4.0, None]], "v double")
    normal = quartile_zone(F.col("v"), F.lit(1.0), F.lit(2.0), F.lit(3.0), inverse=False)
    inverse = quartile_zone(F.col("v"), F.lit(1.0), F.lit(2.0), F.lit(3.0), inverse=True)
    got = {r["v"]: (r["n"], r["i"]) for r in df.select("v", normal.alias("n"), inverse.alias("i")).collect()}
    assert got[3.0] == ("top", "below")
    assert got[2.0] == ("above", "above")
    assert got[1.0] == ("below", "top")
    assert got[2.5] == ("above", "below")
    assert got[4.0] == ("top", "bottom")
    assert got[None] == ("bottom", "bottom")
