"""Start-up load of a stored table: primary, else seed, else empty.

A readable primary always wins, even with no rows.  When the primary is
missing, the seed (or an empty table with the declared schema) is saved as
the new primary, which is created, never overwritten.  A primary that exists
but cannot be read is treated as missing for this load and left in place.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession

from pennant import spec
from pennant.operators import conform
from pennant.sources.tables import table_path


def _read(spark: SparkSession, path: str, table: str, fmt: str) -> DataFrame:
    if fmt == "csv":
        from pennant.sources.export import read_csv_by_header

        return read_csv_by_header(spark, path, spec.stored_schema(table))
    return spark.read.schema(spec.stored_schema(table)).parquet(path)


def _path(folder: str, table: str, fmt: str) -> str:
    name = spec.stored_name(table)
    return f"{folder.rstrip('/')}/{name}" if fmt == "csv" else table_path(folder, name)


def _readable(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame | None:
    try:
        df = _read(spark, path, table, fmt)
        df.limit(1).count()
        return df
    except (AnalysisException, PySparkException, Py4JJavaError):
        # a missing path fails analysis; a corrupt file fails the read job
        return None


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def load_with_fallback(
    spark: SparkSession, data_dir: str, seed_dir: str | None, table: str, fmt: str = "parquet"
) -> DataFrame:
    """Rows of one stored table from the first readable of primary, seed, empty.

    ``fmt`` is ``"parquet"`` (``<dir>/<name>.parquet``) or ``"csv"`` (a folder
    ``<dir>/<name>`` of headed CSV, bound by header name); primary and seed
    share the format.  A fallback is saved as the primary in that format.
    """
    primary = _path(data_dir, table, fmt)
    rows = _readable(spark, primary, table, fmt)
    if rows is None:
        seed = _readable(spark, _path(seed_dir, table, fmt), table, fmt) if seed_dir else None
        rows = seed if seed is not None else spark.createDataFrame([], spec.stored_schema(table))
        if not _exists(spark, primary):
            if fmt == "csv":
                from pennant.sources.export import write_csv

                write_csv(rows, primary)
            else:
                rows.write.mode("errorifexists").parquet(primary)
            rows = _read(spark, primary, table, fmt)
    return conform.conform_stored(rows, table, drop_blank_keys=False)
