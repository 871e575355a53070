"""Reading the feed as a stream and keeping daily tables, marks, quarantine and scores current.

Sources are file streams with the declared feed schema; progress lives in a
checkpoint folder, so a stopped query resumes where it left off.  No event-time
watermark is used: a line is never dropped for arriving late.  Every output can be
written twice by a replayed micro-batch without a change: the daily tables record the
micro-batch together with its rows, the others are versions worked out from the one
before (``Snapshots``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant import spec
from pennant.operators import conform, merge
from pennant.operators.config import FeatureMap
from pennant.operators.merge import KEY
from pennant.plans.league import Scored
from pennant.sources.outputs import publish
from pennant.sources.store import DailyStore
from pennant.spec import ScoreRules
from pennant.streaming.snapshots import START, Snapshots


def read_feed_stream(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    reader = spark.readStream.schema(spec.FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(folder)


def _run(writer, checkpoint: str, available_now: bool = True):
    q = writer.option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="10 seconds")
    return q.start()


def finish(query) -> None:
    """Wait until a query has read all there is."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_winners(batch: DataFrame) -> DataFrame:
    """Per key, the last-arriving valid line of one micro-batch (metric text parsed after reduction)."""
    return conform.parse_metrics(merge.keep_last_arrival(conform.valid_lines(conform.feed_keys(batch))))


@dataclass
class StreamPaths:
    """Folders of one streaming job: its checkpoint and its output tables."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


def stream_upsert(
    spark: SparkSession,
    feed_stream: DataFrame,
    paths: StreamPaths,
    fmap: FeatureMap | None = None,
    rules: ScoreRules = ScoreRules(),
    available_now: bool = True,
    quarantine: bool = True,
):
    """Upsert valid lines into the daily tables and set the others aside; optionally rescore everyone.

    The tables lie in a ``DailyStore``, started beforehand or else empty.  Each micro-batch
    writes the game dates it touches anew; its rows, its unusable lines and its number
    are recorded at once, and a micro-batch that is already recorded is not merged again.
    With a feature map, the current score table is written after each micro-batch.
    """
    store = DailyStore(spark, paths.table("daily"))

    def per_batch(batch: DataFrame, epoch: int) -> None:
        if store.record.epoch is None or store.record.epoch < epoch:
            new = publish(spark, batch_winners(batch), "stream-batch")
            dates = [r["date"] for r in new.select("date").distinct().collect()]
            bad = conform.quarantine(batch) if quarantine else None
            store.commit(merge.upsert(store.rows(dates), new, by_arrival=True), bad, epoch=epoch)
        if fmap is not None:
            Snapshots(spark, paths.table("scores")).write(Scored(store.rows(), fmap, rules, None).scores, epoch)

    return _run(feed_stream.writeStream.foreachBatch(per_batch), paths.checkpoint, available_now)


def read_daily(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Current rows of the daily tables, with the ``seq`` they came with."""
    return DailyStore(spark, paths.table("daily")).rows()


def read_stream_quarantine(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return DailyStore(spark, paths.table("daily")).quarantined()


def read_stream_marks(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """High-water mark per table of the upserted daily tables."""
    latest = DailyStore(spark, paths.table("daily")).record.latest
    return spark.createDataFrame(list(latest), "table_name string, high_watermark date")


def read_scores(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return Snapshots(spark, paths.table("scores")).current()


#: Arrival numbers that one bitmap covers.
BITMAP_BITS = 8 * 4096


def stream_marks(spark: SparkSession, feed_stream: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Per table: greatest valid game date, valid line count (copies once) and last seq.

    Which lines have been counted is kept as bitmaps over ``seq``, one bit per arrival
    number: copies and replays set bits that are set already.  Both tables, the bitmaps
    and the marks drawn from them, are written after each micro-batch.
    """
    seen, marks = Snapshots(spark, paths.table("seen")), Snapshots(spark, paths.table("marks"))

    def per_batch(batch: DataFrame, epoch: int) -> None:
        valid = conform.valid_lines(conform.feed_keys(batch))
        new = valid.groupBy("table_name", F.bitmap_bucket_number("seq").alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("seq")).alias("bits"), F.max("date").alias("date"), F.max("seq").alias("seq")
        )
        old = seen.before(epoch)
        both = new if old is None else old.unionByName(new)
        now = seen.write(
            both.groupBy("table_name", "bucket").agg(F.bitmap_or_agg("bits").alias("bits"), F.max("date").alias("date"), F.max("seq").alias("seq")), epoch
        )
        marks.write(
            now.groupBy("table_name").agg(
                F.max("date").alias("high_watermark"), F.sum(F.bitmap_count("bits")).alias("valid_lines"), F.max("seq").alias("last_seq")
            ),
            epoch,
        )

    return _run(feed_stream.writeStream.foreachBatch(per_batch), paths.checkpoint, available_now)


def read_marks(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return Snapshots(spark, paths.table("marks")).current()


def stream_quarantine(spark: SparkSession, feed_stream: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Divert unusable lines to a quarantine sink, once per seq, and pass valid ones on unchanged.

    Each sink is a Parquet table with a folder per micro-batch, of which readers take the
    newest complete one; valid lines keep all their raw columns and copies.  Lines are
    written as they are read, without sorting them by sink.
    """
    bad, valid = Snapshots(spark, paths.table("quarantine")), Snapshots(spark, paths.table("valid"))

    def per_batch(batch: DataFrame, epoch: int) -> None:
        bad.write(conform.unusable_lines(batch), epoch)
        valid.write(batch.where(conform.unusable_reason().isNull()), epoch)

    return _run(feed_stream.writeStream.foreachBatch(per_batch), paths.checkpoint, available_now)


def read_quarantine(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return Snapshots(spark, paths.table("quarantine")).all(conform.QUARANTINE_SCHEMA).dropDuplicates(["seq"])


def read_valid_lines(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The lines passed on, as they were sent."""
    return Snapshots(spark, paths.table("valid")).all(spec.FEED_SCHEMA)


# -- scores after every day of arrivals ---------------------------------------------

#: A day of arrivals lies in files of at most so many lines, since one task reads a file.
LINES_PER_FILE = 100_000


def split_by_arrival(spark: SparkSession, feed: DataFrame, path: str) -> list[str]:
    """Write the feed into one folder per arrival date; returns the folders in order of the dates.

    Each comes as a pattern that matches it alone, as a stream may go on from one such
    pattern to the next.  A busy day lies in many files, so that all cores can share its
    micro-batch.
    """
    lines = feed.drop("note").withColumn("arrival_date", F.to_date("fetched_at"))
    writer = lines.hint("rebalance", "arrival_date").write.mode("errorifexists").option("maxRecordsPerFile", LINES_PER_FILE)
    writer.partitionBy("arrival_date").parquet(path)
    days = spark.read.parquet(path).select("arrival_date").distinct().orderBy("arrival_date").collect()
    return [f"{path}/arrival_date={str(d[0])[:-1]}[{str(d[0])[-1]}]" for d in days]


def stream_history(spark: SparkSession, folders: list[str], stored_rows: DataFrame, paths: StreamPaths) -> None:
    """Read one folder after the other as a micro-batch, and keep what scores are made of after each.

    Scores need only every team's latest row of each table.  Taking the latest is a
    maximum over (game date, feed before stored, seq), so a micro-batch folds its lines
    into those rows, whatever their dates, and writes them as its snapshot.  Call it
    again with the same folders to resume after a stop.
    """
    latest = Snapshots(spark, paths.table("latest"))
    if not latest.versions():
        latest.write(merge.latest_ranked(stored_rows.withColumn("seq", F.lit(None).cast("long"))).withColumn("arrival_date", F.lit(None).cast("date")), START)
    # built once, not for every micro-batch
    (stripped, keys), (parsed, typed), rank = conform.key_columns(), conform.metric_columns(), merge.latest_rank()
    head = [F.col(c) for c in ("table_name", "team", "date", "seq")]
    text = F.max(F.struct("date", "seq", *spec.METRICS)).alias("row")
    valid = F.col("team").isNotNull() & F.col("date").isNotNull()
    newest = F.max("row").alias("row")

    def per_batch(batch: DataFrame, epoch: int) -> None:
        day = batch.select(F.to_date("fetched_at")).first()[0]
        last = batch.select(stripped).select(keys).where(valid).groupBy("table_name", "team").agg(text).select("table_name", "team", "row.*")
        new = last.select(head + parsed).select(head + typed).select("table_name", "team", rank)
        both = latest.before(epoch).drop("arrival_date").unionByName(new)
        latest.write(both.groupBy("table_name", "team").agg(newest).withColumn("arrival_date", F.lit(day)), epoch)

    for folder in folders:
        finish(_run(read_feed_stream(spark, folder).writeStream.foreachBatch(per_batch), paths.checkpoint))


def read_score_history(spark: SparkSession, paths: StreamPaths, fmap: FeatureMap, rules: ScoreRules = ScoreRules()) -> DataFrame:
    """The score table after every micro-batch so far, each over its own whole population, in one pass."""
    versions = Snapshots(spark, paths.table("latest")).versions()
    rows = merge.ranked_rows(spark.read.parquet(*[path for epoch, path in versions.items() if epoch != START]), "arrival_date")
    scores = Scored(rows, fmap, rules, None, keys=("arrival_date", "team")).scores
    return scores.select("arrival_date", "category", "team", "area", "area_pos", "score")
