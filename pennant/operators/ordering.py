"""Global 1-based positions without funnelling the table through one task.

``row_number()`` over an unpartitioned window runs in a single task.  Here the
rows are range-partitioned on the sort key, numbered inside each partition,
and shifted by the row counts of the partitions before them (a table of one
row per partition, broadcast back).  A row id is the last sort key, so rows
equal in every sort column -- exact copies of a hot key -- can still be split
across partitions; such rows are interchangeable, so any order among them is
a valid answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pennant.sources.outputs import publish


def with_position(df: DataFrame, order: list[Column], name: str = "pos", partitions: int | None = None) -> DataFrame:
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [*order, F.col("_tie")]
    ranged = (
        df.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(n, *order)
        .withColumn("_pid", F.spark_partition_id())
    )
    # written, as range partitioning run twice may cut the rows in different places
    ranged = publish(df.sparkSession, ranged, "ordered")
    local = ranged.withColumn("_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    counts = ranged.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    return (
        local.join(F.broadcast(offsets), on="_pid")
        .withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_rn")).cast("long"))
        .drop("_pid", "_rn", "_off", "_tie")
    )
