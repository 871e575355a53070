"""Reading the declared tables of a data folder.

Every table is read with its declared schema, so columns bind by name, a
missing column reads as NULL, and Parquet column pruning and filter pushdown
apply.  Paths are always arguments; nothing here knows where data lives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pennant import spec


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feed lines (``stat_feed``), every value still text."""
    return read_table(spark, data_dir, "stat_feed", spec.FEED_SCHEMA)


def read_stored(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One stored daily table, e.g. ``hit`` -> ``hit_daily``."""
    return read_table(spark, data_dir, spec.stored_name(table), spec.stored_schema(table))


def read_all_stored(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: read_stored(spark, data_dir, t) for t in spec.TABLES}


def read_feature_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_map", spec.FEATURE_MAP_SCHEMA)


def read_metric_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_info", spec.METRIC_INFO_SCHEMA)


def read_advice_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "advice_rules", spec.ADVICE_RULES_SCHEMA)


def read_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watermarks", spec.WATERMARKS_SCHEMA)
