"""Lazily built frames shared by the jobs of one league folder.

``League`` reads the declared tables of a data folder and builds, on demand,
the frames most jobs start from: conformed stored rows, current rows, the
category rows, and the carded rows that carry population statistics.  Every
property is a lazy DataFrame; nothing is computed until a job acts.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pennant.operators import conform, merge, scoring
from pennant.operators.config import FeatureMap
from pennant.session import shared_root
from pennant.sources import tables
from pennant.spec import ScoreRules


#: Bytes of stored rows up to which a task may hold all distinct values of a metric.
QUARTILES_IN_TASK = 16 << 30


class League:
    def __init__(self, spark: SparkSession, data_dir: str, rules: ScoreRules = ScoreRules()):
        self.spark = spark
        self.data_dir = data_dir
        self.rules = rules

    # -- raw inputs -----------------------------------------------------------
    @cached_property
    def feed(self) -> DataFrame:
        return tables.read_feed(self.spark, self.data_dir)

    @cached_property
    def stored(self) -> dict[str, DataFrame]:
        return tables.read_all_stored(self.spark, self.data_dir)

    @cached_property
    def feature_map_df(self) -> DataFrame:
        return tables.read_feature_map(self.spark, self.data_dir)

    @cached_property
    def fmap(self) -> FeatureMap:
        return FeatureMap.from_df(self.feature_map_df)

    @cached_property
    def metric_info(self) -> DataFrame:
        return tables.read_metric_info(self.spark, self.data_dir)

    @cached_property
    def advice_rules(self) -> DataFrame:
        return tables.read_advice_rules(self.spark, self.data_dir)

    @cached_property
    def watermarks(self) -> DataFrame:
        return tables.read_watermarks(self.spark, self.data_dir)

    # -- feed -------------------------------------------------------------------
    @cached_property
    def conformed_feed(self) -> DataFrame:
        return conform.conform_feed(self.feed)

    @cached_property
    def valid_feed(self) -> DataFrame:
        """Valid conformed lines; copies are left in (every consumer is copy-proof or de-duplicates)."""
        return conform.valid_lines(conform.conform_feed(self.feed, distinct_lines=False))

    @cached_property
    def feed_winners(self) -> DataFrame:
        """The last-arriving valid line per (table, team, date), parsed after the reduction."""
        raw = conform.valid_lines(conform.feed_keys(self.feed))
        return conform.parse_metrics(merge.keep_last_arrival(raw))

    # -- stored -----------------------------------------------------------------
    @cached_property
    def stored_rows(self) -> DataFrame:
        return conform.stored_rows(self.stored, drop_blank_keys=True)

    def rows_of(self, *names: str) -> DataFrame:
        """Stored rows of the named tables; the others are not read."""
        return conform.stored_rows({t: self.stored[t] for t in names})

    def scored_from(self, rows: DataFrame, quartiles: str | None = None, materialize: bool = False) -> "Scored":
        return Scored(rows, self.fmap, self.rules, quartiles, materialize=materialize)

    @cached_property
    def current(self) -> DataFrame:
        return merge.current_rows(self.stored_rows)

    @cached_property
    def scored(self) -> "Scored":
        return Scored(self.stored_rows, self.fmap, self.rules, None)

    @cached_property
    def quartiles(self) -> str:
        """How to find exact quartiles: within single tasks as long as the stored tables are small."""
        size = self.stored_rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        return "exact" if int(size) <= QUARTILES_IN_TASK else "selected"

    @cached_property
    def scored_q(self) -> "Scored":
        return Scored(self.stored_rows, self.fmap, self.rules, self.quartiles)

    @cached_property
    def scored_m(self) -> "Scored":
        """Scoring whose carded rows are checkpointed, for jobs that branch several times from them."""
        return Scored(self.stored_rows, self.fmap, self.rules, None, materialize=True)

    @cached_property
    def scored_qm(self) -> "Scored":
        return Scored(self.stored_rows, self.fmap, self.rules, self.quartiles, materialize=True)


class Scored:
    """Scoring of one set of daily rows (table_name, team, date, metrics)."""

    def __init__(self, rows: DataFrame, fmap: FeatureMap, rules: ScoreRules, quartiles: str | None,
                 keys: tuple[str, ...] = ("team",), materialize: bool = False, current: DataFrame | None = None):
        self.rows = rows
        self.materialize = materialize
        self.fmap = fmap
        self.rules = rules
        self.quartiles = quartiles
        self.keys = keys
        self.pop = tuple(k for k in keys if k != "team")
        if current is not None:
            self.current = current

    @cached_property
    def current(self) -> DataFrame:
        return merge.current_rows(self.rows, self.keys)

    @cached_property
    def category_rows(self) -> DataFrame:
        return merge.category_rows(self.current, self.keys, self.fmap.category_tables)

    @cached_property
    def stats(self) -> DataFrame:
        return scoring.population_stats(self.category_rows, self.fmap, self.pop, self.quartiles, self.rules)

    @cached_property
    def card(self) -> scoring.Card:
        return scoring.Card(self.fmap, self.rules)

    @cached_property
    def carded(self) -> DataFrame:
        """Entity rows with their population statistics.

        With ``materialize`` they are checkpointed into the shared folder
        (one row per entity and category, far smaller than the inputs), so
        jobs that derive scores, findings, warnings and advice from them read
        them once, and lost executors recompute from the checkpoint rather
        than from the raw tables.
        """
        carded = scoring.with_stats(self.category_rows, self.stats, self.pop)
        if self.materialize:
            shared_root(carded.sparkSession)
            carded = carded.checkpoint()
        return carded

    @cached_property
    def scores(self) -> DataFrame:
        return scoring.area_scores(self.carded, self.card, self.keys)
