"""Converts legacy ARC web archives to WARC, and reads WARC back.

An ARC file opens with a record that describes the file: its version, origin and
field names.  Version 1 gives five fields for each record, version 2 ten; the last
one is the length of what follows.  WARC wants more, so identifiers are derived
from a record's place in its archive, times and types from the ARC fields and the
block, and digests from the payload, the part behind the HTTP header.

Archives are read as whole files, one at a time in a task; both formats keep them
to some hundred megabytes.  Records are written by Spark's text writer, with the
two line ends that close a WARC record as its line separator.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

# Fields of a record's header line by version; an address may itself hold blanks.
ARC_FIELDS = {1: 5, 2: 10}
# Archives are compressed fast rather than small.
COMPRESSION = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
# Rows that a task holds before it passes them on, in bytes of payload.
HELD = 8_000_000

ARC_SCHEMA = "record_id string, type string, url string, ip string, time string, content_type string, head binary, payload binary, payload_bytes long, digest string, cut boolean"
WARC_SCHEMA = "record_id string, type string, url string, time string, refers_to string, head string, payload binary, payload_bytes long, digest string"


def iso_time(digits: str) -> str | None:
    """An archive's 14 digits (or fewer, from the year on) as a WARC time."""
    if not re.fullmatch(r"\d{4,14}", digits):
        return None
    full = digits + "00000101000000"[len(digits) :]
    return "{}-{}-{}T{}:{}:{}Z".format(full[:4], *(full[i : i + 2] for i in range(4, 14, 2)))


def http_parts(block: bytes) -> tuple[bytes, bytes]:
    """An HTTP message's header, blank line included, and its body; other blocks have no header."""
    end = re.search(rb"\r?\n\r?\n", block) if block.startswith(b"HTTP/") else None
    return (block[: end.end()], block[end.end() :]) if end else (b"", block)


def arc_records(file: BinaryIO, name: str) -> Iterator[tuple]:
    """Rows of ``ARC_SCHEMA`` of an archive.  Lines between records that aren't header lines are skipped."""
    fields, opened = ARC_FIELDS[1], None
    offset = 0
    while line := file.readline():
        at, offset = offset, offset + len(line)
        parts = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", fields - 1)
        if line.startswith(b"filedesc://"):
            parts = line.decode("utf-8", "replace").split()
        if len(parts) < 5 or not parts[-1].isdigit():
            continue
        length = int(parts[-1])
        block = file.read(length)
        offset += len(block)
        url, ip, digits, kind = parts[:4]
        if url.startswith("filedesc://"):
            version = block.split(b" ", 1)[0]
            fields = ARC_FIELDS.get(int(version) if version.isdigit() else 1, ARC_FIELDS[1])
            opened = iso_time(digits)
        head, payload = http_parts(block)
        role = "warcinfo" if url.startswith("filedesc://") else "response" if head else "resource"
        # The same on every run: the file's name, the place in it and the header line.
        identity = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{at} {line!r}')}>"
        time = iso_time(digits) or opened or iso_time("1970")
        yield identity, role, url, ip, time, kind, head, payload, len(payload), hashlib.sha1(payload).hexdigest(), len(block) < length


def named_fields(file: BinaryIO) -> dict[str, str]:
    """The fields of a header up to its blank line, by lower-case name."""
    lines = iter(lambda: file.readline().rstrip(b"\r\n"), b"")
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def warc_records(file: BinaryIO, name: str) -> Iterator[tuple]:
    """Rows of ``WARC_SCHEMA`` of an archive."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        field = named_fields(file).get
        head, payload = http_parts(file.read(int(field("content-length", "0"))))
        digest = field("warc-payload-digest", "").removeprefix("sha1:")
        same = field("warc-refers-to")
        size = None if same else len(payload)
        yield field("warc-record-id"), field("warc-type"), field("warc-target-uri"), field("warc-date"), same, head.decode("utf-8", "replace"), payload, size, digest


def read_archives(spark: SparkSession, path: str, parse: Callable[[BinaryIO, str], Iterator[tuple]], schema: str) -> DataFrame:
    """The records of all archives under ``path``, compressed or not."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")
    fields = to_arrow_schema(spark.createDataFrame([], schema).schema)
    payload = fields.get_field_index("payload")

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), fields)], schema=fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files in batches:
            for place, content in zip(*files.columns):
                file = io.BytesIO(content.as_buffer())
                if content.as_buffer()[:2].to_pybytes() == b"\x1f\x8b":
                    file = io.BufferedReader(gzip.GzipFile(fileobj=file))
                held, size = [], 0
                for record in parse(file, place.as_py().rsplit("/", 1)[-1]):
                    held.append(record)
                    size += len(record[payload]) + 1000
                    if size > HELD:
                        yield batch(held)
                        held, size = [], 0
                if held:
                    yield batch(held)

    return files.mapInArrow(run, schema)


def with_revisits(records: DataFrame, latest: Column, least_bytes: int) -> DataFrame:
    """Add ``refers_to``: the response that holds the payload of a later-found equal one.

    Of responses with equal payloads of ``least_bytes`` or more, the one with the
    largest ``latest`` keeps its payload (NULL is smallest, ties go to the larger
    identifier).  All others refer to it.
    """
    long_enough = (F.col("type") == "response") & (F.col("payload_bytes") >= least_bytes)
    kept = (
        records.filter(long_enough)
        .groupBy("digest")
        .agg(F.max(F.struct(latest.alias("latest"), "record_id")).alias("last"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .select("digest", F.col("last.record_id").alias("original"))
    )
    refers = F.when(long_enough & (F.col("original") != F.col("record_id")), F.col("original"))
    return records.join(kept, "digest", "left").withColumn("refers_to", refers).drop("original")


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as compressed WARC files under ``path``.  Revisits keep only their HTTP header."""
    revisit = F.col("refers_to").isNotNull()
    block = F.concat("head", F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    kind = (
        F.when(F.col("type") == "warcinfo", "text/plain")
        .when(F.col("type") == "response", "application/http; msgtype=response")
        .otherwise(F.col("content_type"))
    )
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise(F.col("type"))),
        line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Date", F.col("time")),
        F.when(F.col("type") == "warcinfo", line("WARC-Filename", F.regexp_replace("url", "^filedesc://", ""))).otherwise(line("WARC-Target-URI", F.col("url"))),
        F.when(F.col("type") != "warcinfo", line("WARC-IP-Address", F.col("ip"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("WARC-Refers-To", F.col("refers_to")),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.when(F.col("cut"), "WARC-Truncated: unspecified"),
        line("Content-Type", kind),
        line("Content-Length", F.length(block).cast("string")),
        F.lit("\r\n"),
    )
    written = records.select(F.concat(header.cast("binary"), block).cast("string").alias("value"))
    written.write.options(lineSep="\r\n\r\n", **COMPRESSION).text(path)


def convert_archives(spark: SparkSession, arc_path: str, warc_path: str, latest: Column | None = None, least_bytes: int = 1000) -> None:
    """Convert all ARC archives under ``arc_path`` to WARC archives under the new folder ``warc_path``.

    Records become ``response`` if they hold an HTTP message, else ``resource``;
    an archive's opening record becomes ``warcinfo``.  Equal payloads are stored
    once (see :func:`with_revisits`), by default with the latest time.  A record
    cut off by the end of its archive is kept and marked.  An empty file gives no
    records, and an empty payload is a record like any other.
    """
    records = read_archives(spark, arc_path, arc_records, ARC_SCHEMA)
    write_warc(with_revisits(records, F.col("time") if latest is None else latest, least_bytes), warc_path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all WARC archives under ``path``.

    A revisit has the length of the payload it refers to, and ``original`` is the
    HTTP header of that record; both are NULL if the archives don't hold it.
    """
    records = read_archives(spark, path, warc_records, WARC_SCHEMA)
    referred = records.filter("type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("original_bytes"), F.col("head").alias("original")
    )
    return records.join(referred, "refers_to", "left").select(
        *[F.coalesce("payload_bytes", "original_bytes").alias(c) if c == "payload_bytes" else c for c in records.columns], "original"
    )
