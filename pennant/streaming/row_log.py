"""An append-only log of row versions whose current state is a max-merge.

Keeping the last-arriving row per key is a max over (priority, seq, ...),
which is idempotent, commutative and associative.  So each micro-batch only
appends its own per-key winners as a new folder; the current table is the
same max over everything appended.  A micro-batch replayed after a restart
appends the same winners again and changes nothing, a half-written folder
holds a subset of correct winners, and no file is ever overwritten or
removed.

Compaction keeps reads from growing with the number of micro-batches: it
writes the current table as a new snapshot folder, and a read then takes
the newest complete snapshot plus the folders appended after it.  Because
the merge is idempotent, a snapshot that overlaps later folders is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pennant.session import run_id

BASE = "base"


def _label(kind: str, epoch: int) -> str:
    return f"{kind}{epoch:012d}"


class RowLog:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _write(self, df: DataFrame, label: str) -> None:
        df.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(f"{self.path}/{label}-{run_id()}")

    def append(self, df: DataFrame, epoch: int | str) -> None:
        """Append rows of one micro-batch (``epoch``) or the base (``"base"``)."""
        self._write(df, _label("e", epoch) if isinstance(epoch, int) else str(epoch))

    def compact(self, current: DataFrame, epoch: int) -> None:
        """Write ``current`` (the merged table after ``epoch``) as a snapshot."""
        self._write(current, _label("c", epoch))

    def _folders(self) -> list[tuple[str, bool]]:
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        out = []
        for st in fs.listStatus(root):
            if st.isDirectory():
                name = st.getPath().getName()
                done = fs.exists(jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}/_SUCCESS"))
                out.append((name, done))
        return out

    def read(self) -> DataFrame:
        folders = self._folders()
        snapshots = sorted(n for n, done in folders if n.startswith("c") and done)
        if snapshots:
            newest = snapshots[-1]
            since = int(newest[1:13])
            keep = [newest] + [n for n, _ in folders if n.startswith("e") and int(n[1:13]) > since]
        else:
            keep = [n for n, _ in folders if n.startswith(("e", BASE))]
        if not keep:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{n}" for n in keep])
