"""A small table that every micro-batch writes anew, each version exactly once for its readers.

The version of a micro-batch is worked out from the newest one before it, so a batch
that runs again after a restart gives the same rows.  Versions lie in folders of their
own, complete once they hold Spark's ``_SUCCESS`` marker, and can be read as plain
Parquet tables; nothing is overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pennant.session import run_id

#: Version that a table starts from, before any micro-batch.
START = -1


class Snapshots:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> dict[int, str]:
        """The newest complete folder of each micro-batch, in order."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        root = hadoop.Path(self.path)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return {}
        names = sorted(s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory())
        done = [n for n in names if fs.exists(hadoop.Path(f"{self.path}/{n}/_SUCCESS"))]
        return dict(sorted((int(n.split("-")[0][1:]) - 1, f"{self.path}/{n}") for n in done))

    def write(self, df: DataFrame, epoch: int) -> DataFrame:
        path = f"{self.path}/v{epoch + 1:012d}-{run_id()}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def before(self, epoch: int) -> DataFrame | None:
        """The newest version of an earlier micro-batch, if there is any."""
        earlier = [path for e, path in self.versions().items() if e < epoch]
        return self.spark.read.parquet(earlier[-1]) if earlier else None

    def all(self, schema: str | StructType) -> DataFrame:
        """The rows of every micro-batch, for a table to which each adds its own."""
        folders = list(self.versions().values())
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def current(self) -> DataFrame:
        return self.spark.read.parquet(list(self.versions().values())[-1])
