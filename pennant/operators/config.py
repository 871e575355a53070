"""Small configuration tables, checked for size before they reach the driver or a broadcast.

The feature map decides the *shape* of the scoring expressions (which metric
feeds which area), so it is read once to the driver; it is configuration,
bounded by the number of areas and metrics, never by the data.  Lookups such
as metric descriptions and advice texts stay DataFrames and are broadcast only
after their row count is checked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant import spec

MAX_CONFIG_ROWS = 10_000


def checked_broadcast(df: DataFrame, max_rows: int = MAX_CONFIG_ROWS) -> DataFrame:
    """Broadcast a lookup table only when its row count is proven small; else leave it to a shuffle join."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


@dataclass(frozen=True)
class MetricEntry:
    metric: str
    metric_pos: int
    inverse: bool


@dataclass(frozen=True)
class AreaEntry:
    category: str
    area: str
    area_pos: int
    metrics: tuple[MetricEntry, ...]


class FeatureMap:
    """Ordered areas per category, each with its listed metrics.

    ``table_metrics`` names the metric columns of each source table and
    ``category_tables`` the tables each category is scored from; both default to the
    league's daily tables.
    """

    def __init__(
        self, rows: list[tuple], category_tables: dict[str, list[str]] | None = None, table_metrics: dict[str, list[str]] | None = None
    ):
        self.category_tables = category_tables or spec.CATEGORY_TABLES
        self.table_metrics = table_metrics or spec.TABLE_METRICS
        self.metric_table = {m: t for t, ms in self.table_metrics.items() for m in ms}
        seen: dict[tuple, tuple] = {}
        for r in rows:
            cat, area, area_pos, metric, metric_pos, inverse = r
            seen.setdefault((cat, area, metric_pos), (cat, area, int(area_pos), metric, int(metric_pos), bool(inverse)))
        areas: dict[tuple[str, str], list] = {}
        pos: dict[tuple[str, str], int] = {}
        for cat, area, area_pos, metric, metric_pos, inverse in seen.values():
            areas.setdefault((cat, area), []).append(MetricEntry(metric, metric_pos, inverse))
            pos[(cat, area)] = area_pos
        self.rows = sorted(seen.values(), key=lambda r: (r[0], r[2], r[4]))
        self._areas: dict[str, list[AreaEntry]] = {}
        for (cat, area), ms in areas.items():
            self._areas.setdefault(cat, []).append(
                AreaEntry(cat, area, pos[(cat, area)], tuple(sorted(ms, key=lambda m: m.metric_pos)))
            )
        for cat in self._areas:
            self._areas[cat].sort(key=lambda a: (a.area_pos, a.area))

    @classmethod
    def from_df(cls, df: DataFrame, category_tables: dict[str, list[str]] | None = None) -> "FeatureMap":
        rows = df.select("category", "area", "area_pos", "metric", "metric_pos", "inverse").distinct().collect()
        return cls([tuple(r) for r in rows], category_tables)

    @property
    def categories(self) -> list[str]:
        known = [c for c in self.category_tables if c in self._areas]
        return known + sorted(c for c in self._areas if c not in self.category_tables)

    def areas(self, category: str) -> list[AreaEntry]:
        return self._areas.get(category, [])

    def first_area(self, category: str) -> AreaEntry | None:
        """The ranking area: area_pos 1 (or the lowest position present)."""
        a = self.areas(category)
        return a[0] if a else None

    def is_column(self, category: str, metric: str) -> bool:
        """Whether a listed metric is a column of one of the category's source tables."""
        return self.metric_table.get(metric) in self.category_tables.get(category, [])

    def listed_metrics(self, category: str) -> list[str]:
        out: list[str] = []
        for a in self.areas(category):
            for m in a.metrics:
                if m.metric not in out:
                    out.append(m.metric)
        return out

    def column_metrics(self, category: str) -> list[str]:
        return [m for m in self.listed_metrics(category) if self.is_column(category, m)]

    def inverse(self, category: str, metric: str) -> bool:
        return any(m.inverse for a in self.areas(category) for m in a.metrics if m.metric == metric)
