r"""Convert legacy ARC web archives to WARC, and read both.

An ARC file starts with a version block; each record is one header line, then as
many bytes as the line declares. Version 1 lines have five fields::

    URL IP-address date type length

and version 2 lines ten, with result code, checksum, location, offset and file
name before the length. The converter makes what WARC asks for beyond that:
record identifiers (name-based UUIDs of file and position), ISO timestamps,
record types, and SHA-1 digests in base 32. Records with equal payloads may be
written once and referred to by *revisit* records.

A task walks the records of whole files, decompressing as it goes; everything
else are Spark functions over rows. Archives are files of ordinary size: Spark
reads at most 2 GB of one. Files are written by Spark, so any file system works.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glosaflow.llm.lookup import spread_lookup
from glosaflow.llm.stored import stored

#: Fields of a header line per ARC version; a URL may hold spaces, so it takes what the others leave.
ARC_LINES = {
    1: r"^(\S.*) (\S+) (\d{8,14}) (\S+) (\d+)$",
    2: r"^(\S.*) (\S+) (\d{8,14}) (\S+) \S+ \S+ \S+ \S+ \S+ (\d+)$",
}
_ARC_HEADER = re.compile(rb"\S.* \S+ \d{8,14} \S+ (?:.* )?(\d+)$")
_WARC_LENGTH = re.compile(rb"^content-length:\s*(\d+)", re.I | re.M)
_HTTP_END = re.compile(rb"\r?\n\r?\n")

#: Bytes of records handed to Spark at a time, about.
BATCH_BYTES = 1 << 23
RECORDS_PER_FILE = 5000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "file string, offset long, version int, head string, http binary, payload binary, missing long"


def _split_http(block: bytes) -> tuple[bytes | None, bytes]:
    """The HTTP head with its blank line, and the payload; no head unless the block starts with one."""
    end = _HTTP_END.search(block) if block.startswith(b"HTTP/") else None
    return (block[:end.end()], block[end.end():]) if end else (None, block)


def _walk_arc(file: io.BufferedIOBase) -> Iterator[tuple]:
    version, offset = 1, 0
    for line in iter(file.readline, b""):
        start, offset = offset, offset + len(line)
        head = _ARC_HEADER.match(line.strip())
        if not head:
            continue
        block = file.read(int(head[1]))
        offset += len(block)
        if line.startswith(b"filedesc://"):
            version = 2 if block.startswith(b"2") else 1
        else:
            yield (start, version, line.strip(), *_split_http(block), int(head[1]) - len(block))


def _walk_warc(file: io.BufferedIOBase) -> Iterator[tuple]:
    offset = 0
    for line in iter(file.readline, b""):
        start, offset = offset, offset + len(line)
        if not line.startswith(b"WARC/"):
            continue
        head = b"".join(iter(lambda: file.readline().strip(b"\r\n") + b"\n", b"\n"))
        declared = _WARC_LENGTH.search(head)
        length = int(declared[1]) if declared else 0
        block = file.read(length)
        offset = file.tell()
        yield (start, 1, head, *_split_http(block), length - len(block))


def _records(files: DataFrame, walk: Callable) -> DataFrame:
    def read(batches):
        rows, size = [], 0
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                file = io.BytesIO(content.as_buffer() if content.is_valid else b"")
                if file.getbuffer()[:2] == b"\x1f\x8b":
                    file = gzip.GzipFile(fileobj=file)
                try:
                    for offset, version, head, http, payload, missing in walk(file):
                        rows.append((path.as_py(), offset, version, head.decode("utf-8", "replace"), http, payload, missing))
                        size += len(payload)
                        if size > BATCH_BYTES:
                            yield pa.record_batch(list(map(pa.array, zip(*rows), TYPES)), names=NAMES)
                            rows, size = [], 0
                except (EOFError, OSError, zlib.error):
                    pass  # the rest of a damaged file can't be unpacked; what came before is kept
        if rows:
            yield pa.record_batch(list(map(pa.array, zip(*rows), TYPES)), names=NAMES)

    return files.select("path", "content").mapInArrow(read, RECORD)


NAMES = [field.split()[0] for field in RECORD.split(", ")]
TYPES = [pa.string(), pa.int64(), pa.int32(), pa.string(), pa.binary(), pa.binary(), pa.int64()]


def archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Path and content of every file under ``path``, one row each."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")


def digest(data: Column) -> Column:
    """SHA-1 in upper-case base 32, as archives write it."""
    fives = [F.lpad(F.conv(F.substring(F.sha1(data), at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*fives), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _uuid(name: Column) -> Column:
    return F.concat(F.lit("urn:uuid:"), F.regexp_replace(
        F.sha1(name.cast("binary")), "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*$", "$1-$2-5$3-8$4-$5"))


def arc_records(files: DataFrame) -> DataFrame:
    """The records of ARC files under WARC terms.

    ``files`` has ``path`` and ``content``, plain or gzip. Columns: record_id,
    record_type (response for an HTTP answer, else resource), url, ip, date,
    mime, http (its head, null if none), payload, payload_bytes,
    payload_digest, and truncated (whether bytes that the line declares are
    missing). Lines that are no header are skipped; of a damaged or empty file
    the readable records count, and a null content has none.
    """
    def field(number: int) -> Column:
        by_version = [F.regexp_extract("head", ARC_LINES[version], number) for version in (1, 2)]
        return F.when(F.col("version") == 2, by_version[1]).otherwise(by_version[0])

    stamp = F.regexp_replace(F.rpad(field(3), 14, "0"), r"(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)", "$1-$2-$3T$4:$5:$6Z")
    return _records(files, _walk_arc).select(
        _uuid(F.concat_ws(" ", "file", "offset")).alias("record_id"),
        F.when(F.col("http").isNull(), "resource").otherwise("response").alias("record_type"),
        field(1).alias("url"), field(2).alias("ip"), stamp.alias("date"), field(4).alias("mime"), "http", "payload",
        F.octet_length("payload").cast("long").alias("payload_bytes"), digest(F.col("payload")).alias("payload_digest"),
        (F.col("missing") > 0).alias("truncated"))


def with_revisits(records: DataFrame, prefer: Column, least_bytes: int = 0) -> DataFrame:
    """Turn responses whose payload another response has into revisits of it.

    Of equal payloads of at least ``least_bytes``, the record with the highest
    ``prefer`` stays a response; ties go to the highest record_id. Adds
    refers_to, refers_url and refers_date, null for all but revisits. Only
    digests are compared and counted, whatever the number of copies.
    """
    able = (F.col("record_type") == "response") & (F.col("payload_bytes") >= least_bytes)
    short = stored(records.where(able).select("record_id", "url", "date", "payload_digest", prefer.alias("_prefer")), "payloads")
    kept = (short.groupBy("payload_digest")
            .agg(F.max(F.struct("_prefer", "record_id", "url", "date")).alias("_kept"), F.count(F.lit(1)).alias("_copies"))
            .where("_copies > 1").select("payload_digest", "_kept"))
    revisits = (spread_lookup(short.select("record_id", "payload_digest"), kept, "payload_digest", "record_id")
                .where("_kept.record_id <> record_id")
                .select("record_id", F.col("_kept.record_id").alias("refers_to"), F.col("_kept.url").alias("refers_url"),
                        F.col("_kept.date").alias("refers_date")))
    return (records.join(revisits, "record_id", "left")
            .withColumn("record_type", F.when(F.col("refers_to").isNotNull(), "revisit").otherwise(F.col("record_type"))))


def write_warc(records: DataFrame, path: str, per_file: int = RECORDS_PER_FILE) -> None:
    """Write records as gzip-packed WARC 1.1 files under ``path``, each led by a warcinfo record.

    ``records`` is as :func:`arc_records` gives it, with or without
    :func:`with_revisits`. A revisit keeps its HTTP head, not its payload.
    """
    records = reduce(lambda df, name: df if name in df.columns else df.withColumn(name, F.lit(None).cast("string")),
                     ("refers_to", "refers_url", "refers_date"), records)
    revisit, http = F.col("record_type") == "revisit", F.coalesce("http", F.lit(b""))
    block = F.concat(http, F.when(revisit, F.lit(b"")).otherwise(F.coalesce("payload", F.lit(b""))))

    def line(name: str, value: Column | str) -> Column:
        return F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value), F.lit(""))

    head = F.concat(
        F.lit("WARC/1.1"), line("WARC-Type", "record_type"), line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        line("WARC-Date", "date"), line("WARC-Target-URI", "url"), line("WARC-IP-Address", "ip"),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("WARC-Block-Digest", F.concat(F.lit("sha1:"), digest(block))),
        line("WARC-Truncated", F.when(F.col("truncated"), "unspecified")),
        line("WARC-Refers-To", F.concat(F.lit("<"), "refers_to", F.lit(">"))),
        line("WARC-Refers-To-Target-URI", "refers_url"), line("WARC-Refers-To-Date", "refers_date"),
        line("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        line("Content-Type", F.when(F.col("http").isNotNull(), "application/http; msgtype=response").otherwise(F.col("mime"))),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n\r\n"))
    about = "software: glosaflow\r\nformat: WARC File Format 1.1\r\n"
    info = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: warcinfo"), line("WARC-Record-ID", F.concat(F.lit("<"), _uuid(F.concat(F.lit("info "), "record_id")), F.lit(">"))),
        line("WARC-Date", "date"), F.lit(f"\r\nContent-Type: application/warc-fields\r\nContent-Length: {len(about)}\r\n\r\n{about}\r\n\r\n"))
    first = F.monotonically_increasing_id() % (1 << 33) % per_file == 0
    text = F.concat(F.when(first, info).otherwise("").cast("binary"), head.cast("binary"), block).cast("string")
    (records.select(text.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", per_file).text(path))


def warc_records(files: DataFrame) -> DataFrame:
    """The records of WARC files but for warcinfo, in the columns of :func:`with_revisits`.

    Length and digest of a payload are those of the bytes found; a revisit has
    no payload, so its digest is the one it declares and its length null.
    """
    def field(name: str, pattern: str = ".*?") -> Column:
        value = F.regexp_extract("head", rf"(?im)^{name}:\s*({pattern})\s*$", 1)
        return F.when(value != "", value)

    def named(name: str) -> Column:
        return F.regexp_extract("head", rf"(?im)^{name}:\s*<([^>]*)>", 1)

    revisit = F.col("record_type") == "revisit"
    return (_records(files, _walk_warc).withColumn("record_type", field("WARC-Type")).where("record_type <> 'warcinfo'")
            .select(named("WARC-Record-ID").alias("record_id"), "record_type", field("WARC-Target-URI").alias("url"),
                    field("WARC-IP-Address").alias("ip"), field("WARC-Date").alias("date"), field("Content-Type").alias("mime"),
                    "http", F.when(~revisit, F.col("payload")).alias("payload"),
                    F.when(~revisit, F.octet_length("payload").cast("long")).alias("payload_bytes"),
                    F.when(revisit, F.regexp_replace(field("WARC-Payload-Digest"), "^sha1:", ""))
                    .otherwise(digest(F.col("payload"))).alias("payload_digest"),
                    (F.col("missing") > 0).alias("truncated"),
                    F.nullif(named("WARC-Refers-To"), F.lit("")).alias("refers_to"),
                    field("WARC-Refers-To-Target-URI").alias("refers_url"), field("WARC-Refers-To-Date").alias("refers_date")))


def resolved(records: DataFrame, *columns: str) -> DataFrame:
    """``records`` without texts, and ``original``: the named columns of the record that a revisit refers to."""
    short = stored(records.select("record_id", "refers_to", *columns), "archived")
    originals = short.where("refers_to is null").select(F.col("record_id").alias("refers_to"), F.struct(*columns).alias("original"))
    responses = short.where("refers_to is null").withColumn("original", F.lit(None).cast(originals.schema["original"].dataType))
    return responses.unionByName(spread_lookup(short.where("refers_to is not null"), originals, "refers_to", "record_id"))
