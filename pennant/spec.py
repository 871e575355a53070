"""Declared tables, metrics and scoring rules.

Everything the jobs need to know about the shape of the data lives here, so
that a different league (or suppliers, or users) is a change of configuration
rather than of code.  The per-area feature map, metric descriptions and advice
texts are *data* (small configuration tables) and are read at run time.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Metric columns in declared order, with their stored type.
METRIC_TYPES: dict[str, T.DataType] = {
    "H": T.LongType(),
    "HR": T.LongType(),
    "AB": T.LongType(),
    "SB": T.LongType(),
    "CS": T.LongType(),
    "ERA": T.DoubleType(),
    "IP": T.DoubleType(),
    "WHIP": T.DoubleType(),
    "QS": T.LongType(),
    "SV": T.LongType(),
    "HLD": T.LongType(),
    "E": T.LongType(),
    "FPCT": T.DoubleType(),
    "A": T.LongType(),
}
METRICS: list[str] = list(METRIC_TYPES)

# Daily tables: short name -> metric columns after (team, date), in declared order.
TABLE_METRICS: dict[str, list[str]] = {
    "hit": ["H", "HR", "AB"],
    "run": ["SB", "CS"],
    "pitch1": ["ERA", "IP", "WHIP"],
    "pitch2": ["QS", "SV", "HLD"],
    "def": ["E", "FPCT", "A"],
}
TABLES: list[str] = list(TABLE_METRICS)
METRIC_TABLE: dict[str, str] = {m: t for t, ms in TABLE_METRICS.items() for m in ms}

# Category -> the daily tables it is scored from, in join order.
CATEGORY_TABLES: dict[str, list[str]] = {
    "batting": ["hit"],
    "pitching": ["pitch1", "pitch2"],
    "defense": ["def"],
    "running": ["run"],
}
CATEGORIES: list[str] = list(CATEGORY_TABLES)

# Order in which stored tables are tried for the list of selectable teams.
TEAM_OPTION_ORDER: list[str] = ["hit", "pitch1", "def", "pitch2", "run"]

CURRENT_SCHEMA_VERSION = "2025-09-v2"

FEED_TEXT_COLUMNS = ["team", "date", *METRICS, "note"]


def stored_name(table: str) -> str:
    """File/table name of a stored daily table, e.g. ``hit`` -> ``hit_daily``."""
    return f"{table}_daily"


def stored_schema(table: str) -> T.StructType:
    fields = [T.StructField("team", T.StringType()), T.StructField("date", T.DateType())]
    fields += [T.StructField(m, METRIC_TYPES[m]) for m in TABLE_METRICS[table]]
    return T.StructType(fields)


FEED_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("table_name", T.StringType()),
    ]
    + [T.StructField(c, T.StringType()) for c in FEED_TEXT_COLUMNS]
)

# Unified row of any daily table: table_name, team, date and all 14 metrics.
ROW_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("date", T.DateType()),
    ]
    + [T.StructField(m, METRIC_TYPES[m]) for m in METRICS]
)

FEATURE_MAP_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("area_pos", T.IntegerType()),
        T.StructField("metric", T.StringType()),
        T.StructField("metric_pos", T.IntegerType()),
        T.StructField("inverse", T.BooleanType()),
    ]
)
METRIC_INFO_SCHEMA = T.StructType(
    [T.StructField("metric", T.StringType()), T.StructField("description", T.StringType())]
)
ADVICE_RULES_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("rule_pos", T.IntegerType()),
        T.StructField("band", T.StringType()),
        T.StructField("advice", T.StringType()),
    ]
)
WATERMARKS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("high_watermark", T.DateType()),
        T.StructField("schema_version", T.StringType()),
        T.StructField("last_updated", T.TimestampNTZType()),
    ]
)


@dataclass(frozen=True)
class ScoreRules:
    """Thresholds of the scorecard.  Cuts belong to the upper band."""

    neutral: float = 0.5
    leaders_k: int = 3
    band_cuts: tuple[float, float, float] = (0.75, 0.5, 0.25)
    quantiles: tuple[float, float, float] = (0.25, 0.5, 0.75)
    weak_below: float = 0.4
    risk_below: float = 0.3
    weak_zones: tuple[str, ...] = ("below", "bottom")
    # Rank error allowed to approximate quartiles, as a share of the population.
    approx_rank_error: float = 0.01


@dataclass(frozen=True)
class RefreshRules:
    """Parameters of an incremental refresh."""

    days_back: int | None = 3
    schema_version: str = CURRENT_SCHEMA_VERSION
    tables: tuple[str, ...] = field(default_factory=lambda: tuple(TABLES))


BANDS = ("high", "mid_high", "mid_low", "low")
ZONES = ("top", "above", "below", "bottom")
