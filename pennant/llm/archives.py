"""Web archives (WARC) compressed with a Zstandard dictionary, and reading them back.

Each task writes the pages it holds into archive files.  For every file it
trains a dictionary on the records that go into it, puts the dictionary into a
skippable frame at the very beginning, and compresses each record as a frame of
its own, so that a reader can start at any record.  Pages of one payload are
archived once; the others refer to it.

Archives are written through Arrow's file systems to the shared folder.  A file
counts only if it is listed in the manifest, which Spark commits; what a lost or
repeated task leaves behind is not listed and never read.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant.session import new_run_dir
from pennant.sources.outputs import publish
from pennant.sources.tables import read_table

SKIPPABLE = 0x184D2A5D
#: Bytes of records in one archive, before compression; they are held in memory to train on.
ARCHIVE_BYTES = 16 << 20
DICTIONARY_BYTES = 64 << 10
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def record(page_id, url: str | None, payload: bytes, refers_to=None) -> bytes:
    """A response record, or a revisit record without the payload if ``refers_to`` names another page."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    body = http if refers_to is not None else http + payload
    target = "".join((url or "").split())
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id), "WARC-Page-ID": "" if page_id is None else page_id,
        "WARC-Target-URI": target or "urn:unknown", "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
    }
    if refers_to is not None:
        head |= {"WARC-Refers-To": record_id(refers_to), "WARC-Refers-To-Page-ID": refers_to, "WARC-Profile": PROFILE}
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(body)}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + body + b"\r\n\r\n"


def train(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for these records; none if they are too few or too small to train on."""
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, records)) // 8), records, k=256, d=8)
    except (zstandard.ZstdError, ValueError):
        return None


def write_archive(sink, records: list[bytes], level: int = 3) -> None:
    dictionary = train(records)
    if dictionary:
        raw = zstandard.ZstdCompressor(level=level).compress(dictionary.as_bytes())
        sink.write(SKIPPABLE.to_bytes(4, "little") + len(raw).to_bytes(4, "little") + raw)
    compressor = zstandard.ZstdCompressor(level=level, dict_data=dictionary, write_checksum=True)
    for r in records:
        sink.write(compressor.compress(r))


def read_archive(source) -> Iterator[tuple[dict, bytes]]:
    """Each record's headers and payload, one at a time."""
    start, dictionary = source.read(8), None
    if start[:4] == SKIPPABLE.to_bytes(4, "little"):
        dictionary = zstandard.ZstdCompressionDict(zstandard.ZstdDecompressor().decompress(source.read(int.from_bytes(start[4:], "little"))))
    else:
        source.seek(0)
    stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(source, read_across_frames=True, closefd=False), 1 << 16)
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        head = {}
        while (line := stream.readline()) != b"\r\n":
            name, _, value = line.decode().rstrip("\r\n").partition(": ")
            head[name] = value
        body = stream.read(int(head["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError("a WARC record has another length than it says")
        http, _, payload = body.partition(b"\r\n\r\n")
        head["Payload-Length"] = http.rpartition(b"Content-Length: ")[2].decode()
        yield head, payload


def arrow_uri(folder: str) -> str:
    """Spark's name of a folder as Arrow knows it: object stores that Spark calls s3a or s3n are s3 there."""
    scheme, mark, path = folder.partition("://")
    return f"s3{mark}{path}" if scheme in ("s3a", "s3n") else folder


def _write(folder: str):
    def run(batches):
        where, path = fs.FileSystem.from_uri(arrow_uri(folder))
        where.create_dir(path, recursive=True)
        held, size = [], 0

        def flush():
            name = f"{path}/{uuid.uuid4().hex}.warc.zst"
            with where.open_output_stream(name, compression=None) as sink:
                write_archive(sink, held)
            return pa.RecordBatch.from_arrays([pa.array([name.removeprefix(path + "/")]), pa.array([len(held)], pa.int64())], ["file", "records"])

        for batch in batches:
            for page_id, url, html, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to")), strict=True):
                held.append(record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), refers_to.as_py()))
                size += len(held[-1])
                if size >= ARCHIVE_BYTES:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    return run


def _read(folder: str):
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"]

    def run(batches):
        where, path = fs.FileSystem.from_uri(arrow_uri(folder))

        def batch_of(rows):
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

        number = lambda x: int(x) if x else None
        for batch in batches:
            for file in batch.column("file").to_pylist():
                rows = []
                with where.open_input_file(f"{path}/{file}") as source:
                    for head, payload in read_archive(source):
                        stated = head["WARC-Payload-Digest"].removeprefix("sha1:")
                        if head["WARC-Type"] == "response" and digest(payload) != stated:
                            raise ValueError(f"{file}: the payload of {head['WARC-Record-ID']} is damaged")
                        rows.append((number(head["WARC-Page-ID"]), head["WARC-Target-URI"], int(head["Payload-Length"]), stated, head["WARC-Type"], number(head.get("WARC-Refers-To-Page-ID")), file))
                        if len(rows) == 5000:
                            yield batch_of(rows)
                            rows = []
                if rows:
                    yield batch_of(rows)

    return run


def write_archives(pages: DataFrame) -> tuple[str, DataFrame]:
    """Archive ``pages(page_id, url, html)``: the folder, and its manifest ``(file, records)``.

    The payload is the html in UTF-8, empty for null.  Of pages with equal payloads
    the one with the smallest page_id is archived in full and the others revisit it;
    further rows with that same page_id, and rows without a page_id whose payload no
    other page has, are archived in full too.  Other columns are not read.
    """
    spark = pages.sparkSession
    pages = pages.select("page_id", "url", "html").withColumn("sha1", F.sha1(F.coalesce("html", F.lit(""))))
    # only payloads that occur more than once: for most pages nothing has to be looked up
    first = publish(spark, pages.groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("sha1", "first"), "repeated_pages")
    revisit = F.when(F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    # a revisit record needs its payload's length and digest, which the writing task takes from the html
    rows = pages.join(first, "sha1", "left").select("page_id", "url", "html", revisit.alias("refers_to"))
    folder = new_run_dir(spark, "archives")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    manifest = publish(spark, rows.mapInArrow(_write(folder), "file string, records long"), "archive_manifest")
    return folder, manifest


def read_archives(folder: str, manifest: DataFrame) -> DataFrame:
    """One row per archived record, payloads checked against their digests."""
    files = manifest.select("file").repartition(F.col("file"))
    return files.mapInArrow(_read(folder), "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, file string")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and report what the archives hold."""
    found = read_archives(*write_archives(read_table(spark, data_dir, "pages")))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "file")
