"""Writing job outputs into fresh run folders and reading them back.

A job's table is written under a new folder of its own run (see
``pennant.session``), then read back, which also cuts the lineage for
whatever follows.  Readers find complete outputs by Spark's ``_SUCCESS``
marker, which the committer writes only after every file is in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pennant.session import new_run_dir


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def publish(spark: SparkSession, df: DataFrame, job: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new run folder for ``job`` and return it read back."""
    path = new_run_dir(spark, job)
    write_parquet(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path) if not partition_by else spark.read.parquet(path).select(*df.columns)


def snapshot_root(spark: SparkSession, name: str) -> str:
    from pennant.session import shared_root

    return f"{shared_root(spark)}/pennant/{name}"


def publish_snapshot(spark: SparkSession, df: DataFrame, name: str, as_of) -> DataFrame:
    """Publish ``df`` as the snapshot of ``name`` for one date, then return the current snapshot.

    Each publication is a new folder under ``<name>/as_of=<date>/``; the newest
    complete folder is the current snapshot for that date, so a later
    publication replaces an earlier one for readers while nothing is removed.
    """
    from pennant.session import run_id

    path = f"{snapshot_root(spark, name)}/as_of={as_of.isoformat()}/{run_id()}"
    write_parquet(df, path)
    return read_snapshot(spark, name, as_of, df.schema)


def read_snapshot(spark: SparkSession, name: str, as_of, schema=None) -> DataFrame:
    """The current (newest complete) snapshot of ``name`` for ``as_of``."""
    from pennant.sources.export import latest_complete

    newest = latest_complete(spark, f"{snapshot_root(spark, name)}/as_of={as_of.isoformat()}")
    if newest is None:
        raise FileNotFoundError(f"no published {name} snapshot for {as_of}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(newest)
