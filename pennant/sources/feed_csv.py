"""Deliveries written as headed CSV: bind columns by header name, then conform like feed lines.

Files of one folder may order their columns differently, leave one out or
add extras.  Spark's CSV reader applies one header to every file of a read,
so files are grouped by their header line (read from the first line of each
file) and each group is read in one distributed scan; the groups are then
aligned by column name.  Quoted line breaks inside fields are kept.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant import spec
from pennant.operators import conform
from pennant.sources.export import CSV_READ


def _csv_files(spark: SparkSession, folder: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = fs.listFiles(p, True)
    out = []
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if name.endswith(".csv") and not name.startswith(("_", ".")):
            out.append(st.getPath().toString())
    return sorted(out)


def _header(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine() or ""
    finally:
        stream.close()


def read_feed_csv(spark: SparkSession, folder: str, probe_threads: int = 16) -> DataFrame:
    """Raw feed lines (declared feed schema) from headed CSV files below ``folder``."""
    files = _csv_files(spark, folder)
    with ThreadPoolExecutor(max_workers=probe_threads) as pool:
        headers = list(pool.map(lambda f: _header(spark, f), files))
    groups: dict[str, list[str]] = {}
    for f, h in zip(files, headers):
        groups.setdefault(h, []).append(f)
    frames = []
    for paths in groups.values():
        raw = spark.read.options(**CSV_READ).csv(paths)
        cols = []
        for field in spec.FEED_SCHEMA.fields:
            c = F.col(f"`{field.name}`") if field.name in raw.columns else F.lit(None).cast("string")
            if field.dataType.typeName() == "string":
                c = F.when(c != "", c)
            elif field.dataType.typeName() == "timestamp_ntz":
                c = F.to_timestamp_ntz(c)
            cols.append(c.cast(field.dataType).alias(field.name))
        frames.append(raw.select(*cols))
    if not frames:
        return spark.createDataFrame([], spec.FEED_SCHEMA)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def import_feed_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed feed rows (one per seq) read from a folder of CSV deliveries."""
    return conform.conform_feed(read_feed_csv(spark, folder))
