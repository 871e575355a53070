"""Personal data in documents: fixed formats, and identifiers found by their context.

E-mail addresses, IP addresses, card and phone numbers have formats of their own
and are always reported.  Other identifiers look like any code or number and
only their surroundings give them away.  Those surroundings are learned:

1. Entities in a fixed format, and quoted keys of at least 32 hexadecimal
   digits, are the seeds.  The words before each seed form lexical patterns.
2. Patterns and the values they introduce, seeds or not, form a graph.  A pattern
   is as trustworthy as the values it introduces, and a value as its best
   pattern; Spark works out both in turns.
3. Values that a trustworthy pattern introduces are reported as identifiers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant.llm.words import by_size
from pennant.sources.outputs import publish
from pennant.sources.tables import read_table

# A match is looked for only where a run of its first characters begins, so that very long runs take linear time.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
FIRST_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])" + EMAIL.pattern)
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
#: A value that may be an identifier: a run of at least six such characters with two digits or more.
VALUE = re.compile(r"(?<![A-Za-z0-9_/+.@-])(?=[A-Za-z_/+-]*[0-9][A-Za-z_/+-]*[0-9])[A-Za-z0-9_/+-]{6,}")
SECRET = re.compile(r"[0-9A-Fa-f]{32,}")
KINDS = ["email", "ip", "card", "phone"]
FOUND = "identifier"
ROUNDS = 4
#: Patterns at least this trustworthy discover identifiers.
CONFIDENCE = 0.7


def _luhn(digits: str) -> bool:
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in twice)) % 10 == 0


def _emails(text: str) -> Iterator[re.Match]:
    """Addresses from the left; one may begin right where another ends, inside a run."""
    at = 0
    while m := EMAIL.match(text, at) or FIRST_EMAIL.search(text, at):
        yield m
        at = m.end()


def fixed_formats(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every entity in a fixed format, by start, then kind."""
    out = []
    if "@" in text:
        out += [("email", *m.span()) for m in _emails(text)]
    if DIGIT.search(text):
        out += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p) <= 3 and int(p or "0") <= 255 for p in (q.lstrip("0") for q in m.group().split(".")))]
        for m in CARD.finditer(text):
            digits = re.sub("[^0-9]", "", m.group())
            if 14 <= len(digits) <= 19 and _luhn(digits):
                out.append(("card", *m.span()))
        if "+" in text:
            out += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= len(DIGIT.findall(m.group())) <= 15]
    return sorted(out, key=lambda s: (s[1], KINDS.index(s[0])))


def _pattern(text: str, start: int) -> str | None:
    """The two words before a place on the same line, in lower case, with the marks that stand right before it.

    Where the line has only one word before the place, a line feed stands for the other.
    """
    reach = 80
    while True:
        near = text[max(0, start - reach) : start]
        left = near.rsplit("\n", 1)[-1]
        words = left.rstrip("\"'(<[")
        marks, before = left[len(words) :], words.split()
        whole_line = reach >= start or "\n" in near
        if whole_line or len(before) > 2:  # the first of the words may be cut
            break
        reach *= 4
    if len(before) == 1:
        before.insert(0, "\n")
    return " ".join([*before[-2:], marks]).lower() if len(before) >= 2 else None


def _scan(batches):
    """All spans in fixed formats, and all values with the pattern before them; ``seed`` marks the seeds."""
    from pyspark import TaskContext

    row = TaskContext.get().partitionId() << 33
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    value = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("value", pa.string()), ("pattern", pa.string()), ("seed", pa.bool_())]))
    for batch in by_size(batches, "text"):
        spans, values = [], []
        for text in batch.column("text").to_pylist():
            text = text or ""
            own = fixed_formats(text)
            seen = [(start, end, text[start:end], _pattern(text, start), True) for _, start, end in own]
            if DIGIT.search(text):
                at = 0
                for m in VALUE.finditer(text):
                    while at < len(own) and own[at][2] <= m.start():
                        at += 1
                    if not any(s[1] < m.end() and s[2] > m.start() for s in own[at : at + 4]):
                        seen.append((*m.span(), m.group(), _pattern(text, m.start()), bool(SECRET.fullmatch(m.group())) and text[m.start() - 1 : m.start()] in ('"', "'")))
            spans.append([dict(zip(("kind", "start", "end"), s, strict=True)) for s in own])
            values.append([dict(zip(("start", "end", "value", "pattern", "seed"), v, strict=True)) for v in seen])
        rows = pa.array(range(row, row + batch.num_rows), pa.int64())
        row += batch.num_rows
        yield pa.RecordBatch.from_arrays([rows, batch.column("doc_id"), batch.column("row_key"), pa.array(spans, span), pa.array(values, value)], ["row", "doc_id", "row_key", "fixed", "values"])


def row_key(docs: DataFrame) -> Column:
    """Names a row by its doc_id and text; equal rows have equal keys."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def trusted_patterns(spark: SparkSession, edges: DataFrame, rounds: int = ROUNDS, confidence: float = CONFIDENCE) -> DataFrame:
    """Patterns worth trusting, from the graph ``(pattern, value, seed)``, as ``pattern, trust``.

    A pattern's trust is the mean trust of its values, with two unknown values
    added so that a few seeds alone prove little.
    """
    edges = publish(spark, edges.where("pattern IS NOT NULL").groupBy("pattern", F.xxhash64("value").alias("value")).agg(F.max("seed").alias("seed")), "identifier_graph")
    scored = edges.withColumn("trust", F.col("seed").cast("double"))
    for turn in range(rounds):
        patterns = publish(spark, scored.groupBy("pattern").agg((F.sum("trust") / (F.count("*") + 2)).alias("trust")), "identifier_patterns")
        if turn < rounds - 1:
            values = edges.join(patterns, "pattern").groupBy("value").agg(F.when(F.max("seed"), 1.0).otherwise(F.max("trust")).alias("trust"))
            scored = edges.join(values, "value")
    return patterns.where(F.col("trust") >= confidence)


def find_identifiers(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, row_key, fixed, spans``.

    ``fixed`` holds the spans in fixed formats, ``spans`` these and the identifiers
    found by context, as arrays of ``(kind, start, end)`` in code points, the end
    exclusive, by start and then kind.  Found identifiers never overlap fixed ones.

    A null text is empty and has none.  Equal texts have equal spans.  Other columns
    of ``docs`` are not read.
    """
    spark = docs.sparkSession
    spans = "array<struct<kind:string,start:int,end:int>>"
    schema = f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, row_key long, fixed {spans}, values array<struct<start:int,end:int,value:string,pattern:string,seed:boolean>>"
    seen = publish(spark, docs.select("doc_id", "text", row_key(docs).alias("row_key")).mapInArrow(_scan, schema), "identifiers")
    values = seen.select("row", F.explode("values").alias("v"), "fixed").select("row", "v.*", F.exists("fixed", lambda s: s["start"] == F.col("v.start")).alias("known"))
    trusted = trusted_patterns(spark, values.select("pattern", "value", "seed"))
    found = values.where("NOT known").join(trusted.select("pattern", "trust"), "pattern", "left").where("seed OR trust IS NOT NULL")
    found = found.groupBy("row").agg(F.collect_list(F.struct(F.lit(FOUND).alias("kind"), "start", "end")).alias("found"))
    return seen.select("row", "doc_id", "row_key", "fixed").join(found, "row", "left").select("doc_id", "row_key", "fixed", in_order(F.concat("fixed", F.coalesce("found", F.array().cast(spans)))).alias("spans"))


def in_order(spans: Column) -> Column:
    """Sorted by start, then kind as listed."""
    keyed = F.transform(spans, lambda s: F.struct(s["start"], F.array_position(F.array(*map(F.lit, [*KINDS, FOUND])), s["kind"]).alias("k"), s["end"], s["kind"]))
    return F.transform(F.array_sort(keyed), lambda s: F.struct(s["kind"], s["start"], s["end"]))


def as_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; of overlapping spans the first wins."""
    apart = F.aggregate(
        spans, F.array().cast("array<struct<kind:string,start:int,end:int>>"),
        lambda acc, s: F.when((F.size(acc) == 0) | (F.element_at(acc, F.when(F.size(acc) == 0, 1).otherwise(F.size(acc)))["end"] <= s["start"]), F.array_append(acc, s)).otherwise(acc),
    )
    return F.aggregate(F.reverse(apart), text, lambda t, s: F.overlay(t, F.concat(F.lit("<"), s["kind"], F.lit(">")), s["start"] + 1, s["end"] - s["start"]))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in every document: counts per format and the place of each span."""
    found = find_identifiers(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(as_text(F.col("fixed")), 256).alias("base_sha256"), as_text(F.col("spans")).alias("spans"))
