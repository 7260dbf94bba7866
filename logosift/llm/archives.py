"""Legacy ARC web archives converted to WARC, and WARC archives read back.

An ARC archive opens with a block that names its version, which decides the fields
of the line before each record; the last field declares the record's length.  The
converter makes up what WARC wants beyond that: record ids that stay the same when
a task runs again, timestamps, record types and payload digests.  Of several
records with one payload, later ones become revisits of the first.

Archives are read as streams, compressed or not, one file in memory at a time.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logosift.session import ship_package

LEAST_REVISIT = 100  # payloads of fewer bytes are always stored
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_BATCH = 4 << 20
_PIECE = 1 << 20

#: The line before an ARC record by version: URL, IP address, date and type, in version 2 result code, checksum,
#: location, offset and file name as well, then the length.
_ARC_LINES = {1: re.compile(rb"(\S.*?) (\S+) (\d{8,17}) (\S.*?) (\d+)"),
              2: re.compile(rb"(\S.*?) (\S+) (\d{8,17}) (\S.*?) \S+ \S+ \S+ \S+ \S+ (\d+)")}


class _Stream:
    """Lines and stretches of a possibly gzipped archive; it ends where the data are cut off or damaged."""

    def __init__(self, data: bytes) -> None:
        self.chunks = self._unzipped(data) if data[:2] == b"\x1f\x8b" else iter([data])
        self.held, self.at, self.offset = b"", 0, 0

    @staticmethod
    def _unzipped(data: bytes) -> Iterator[bytes]:
        member = zlib.decompressobj(31)
        rest, at = b"", 0
        while at < len(data) or rest:
            if not rest:
                rest, at = data[at:at + _PIECE], at + _PIECE
            try:
                out = member.decompress(rest, _PIECE)
            except zlib.error:
                return
            if out:
                yield out
            rest = member.unconsumed_tail
            if member.eof:
                rest = member.unused_data
                member = zlib.decompressobj(31)

    def _more(self) -> bool:
        chunk = next(self.chunks, None)
        if chunk is None:
            return False
        self.held, self.at = self.held[self.at:] + chunk, 0
        return True

    def line(self) -> bytes | None:
        """The next line without its end, or None at the end of the archive."""
        start = self.at
        while (end := self.held.find(b"\n", start)) < 0:
            seen = len(self.held) - self.at
            if not self._more():
                end = len(self.held)
                if self.at >= end:
                    return None
                break
            start = seen
        found = self.held[self.at:end]
        self.offset += end + 1 - self.at
        self.at = end + 1
        return found.rstrip(b"\r")

    def take(self, size: int) -> bytes:
        """The next ``size`` bytes, or what is left of them."""
        parts, missing = [], size
        while missing:
            part = self.held[self.at:self.at + missing]
            parts.append(part)
            self.at += len(part)
            missing -= len(part)
            if missing and not self._more():
                break
        self.offset += size - missing
        return b"".join(parts)


def _message(block: bytes) -> tuple[bytes | None, bytes]:
    """The header (with its closing empty line) and the payload of an HTTP response; other blocks are all payload."""
    if not block.startswith(b"HTTP/"):
        return None, block
    ends = [(at, len(end)) for end in (b"\r\n\r\n", b"\n\n") if (at := block.find(end)) >= 0]
    if not ends:
        return block, b""
    at, length = min(ends)
    return block[:at + length], block[at + length:]


def arc_records(data: bytes) -> Iterator[tuple]:
    """(offset, url, ip, date, content_type, http, payload, truncated) of each record of an ARC archive.

    Lines between records that don't describe one are skipped.
    """
    stream, version = _Stream(data), 1
    while (start := stream.offset, line := stream.line())[1] is not None:
        m = _ARC_LINES[version].fullmatch(line)
        if not m:
            continue
        url, ip, date, kind, length = m.groups()
        block = stream.take(int(length))
        if url.startswith(b"filedesc:"):
            version = 2 if block[:1] == b"2" else 1
            url, ip, date, kind, length = (_ARC_LINES[version].fullmatch(line) or m).groups()
        http, payload = _message(block)
        yield (start, *(f.decode("utf-8", "replace") for f in (url, ip, date, kind)), http, payload, len(block) < int(length))


def warc_records(data: bytes) -> Iterator[tuple]:
    """(offset, fields, http, payload) of each record of a WARC archive; field names are in lower case."""
    stream = _Stream(data)
    while (start := stream.offset, line := stream.line())[1] is not None:
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while field := stream.line():
            name, _, value = field.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield start, list(fields.items()), *_message(stream.take(int(fields.get("content-length", 0))))


def _parsed(files: DataFrame, parse, fields: list[tuple[str, pa.DataType]], schema: str) -> DataFrame:
    ship_package(files.sparkSession)
    names = ["path", *(name for name, _ in fields)]
    kinds = [pa.string(), *(kind for _, kind in fields)]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files in batches:
            for at in range(files.num_rows):
                path, rows, size = files.column("path")[at].as_py(), [], 0
                for record in parse(files.column("content")[at].as_py() or b""):
                    rows.append((path, *record))
                    size += len(record[-1] if isinstance(record[-1], bytes) else record[-2]) + 200
                    if size > _BATCH:
                        yield batch(rows)
                        rows, size = [], 0
                if rows:
                    yield batch(rows)
    return files.select("path", "content").mapInArrow(read, f"path string, {schema}")


def read_arc(files: DataFrame) -> DataFrame:
    """The records of ARC archives: ``files`` has ``path`` and ``content``, as Spark's binaryFile source gives them.

    Returns (path, offset, url, ip, date, content_type, http, payload, truncated).  ``offset`` is the place in the
    uncompressed archive, ``http`` the response header if there is one, and ``truncated`` marks a record that ends
    before its declared length.  Null and empty files have no records.
    """
    text, binary = pa.string(), pa.binary()
    fields = [("offset", pa.int64()), ("url", text), ("ip", text), ("date", text), ("content_type", text),
              ("http", binary), ("payload", binary), ("truncated", pa.bool_())]
    return _parsed(files, arc_records, fields, "offset long, url string, ip string, date string, content_type string, "
                                               "http binary, payload binary, truncated boolean")


def read_warc(files: DataFrame) -> DataFrame:
    """The records of WARC archives: (path, offset, fields, http, payload), ``fields`` a map by lower-case name."""
    fields = [("offset", pa.int64()), ("fields", pa.map_(pa.string(), pa.string())), ("http", pa.binary()),
              ("payload", pa.binary())]
    return _parsed(files, warc_records, fields, "offset long, fields map<string,string>, http binary, payload binary")


def convert(records: DataFrame, first_by: Column | None = None) -> DataFrame:
    """ARC records (see :func:`read_arc`) with the identifiers, timestamps, types and digests of WARC.

    Returns (record_id, type, date, uri, ip, content_type, digest, refers_to, refers_uri, refers_date, truncated, http,
    payload).  Archive descriptions become ``warcinfo``, HTTP responses ``response`` and all else ``resource``.  Of
    responses with equal payloads of LEAST_REVISIT bytes or more, the first by ``first_by`` (default: date, then
    place) stays, and the others become a ``revisit`` of it with a null payload.
    """
    place = F.md5(F.concat_ws("\n", "path", F.col("offset").cast("string"), "url", "date").cast("binary"))
    uuid = F.concat(F.lit("urn:uuid:"), F.left(place, F.lit(8)), F.lit("-"), F.substring(place, 9, 4), F.lit("-3"),
                    F.substring(place, 14, 3), F.lit("-8"), F.substring(place, 18, 3), F.lit("-"), F.right(place, F.lit(12)))
    date = F.regexp_replace(F.rpad("date", 14, "0"), r"^(....)(..)(..)(..)(..)(..).*$", r"$1-$2-$3T$4:$5:$6Z")
    kind = (F.when(F.startswith("url", F.lit("filedesc:")), "warcinfo").when(F.col("http").isNotNull(), "response")
            .otherwise("resource"))
    order = F.struct("date", "path", "offset") if first_by is None else first_by
    whole = records.select(uuid.alias("record_id"), kind.alias("type"), date.alias("date"), F.col("url").alias("uri"), "ip",
                           "content_type", F.sha2("payload", 256).alias("digest"), "truncated", "http", "payload",
                           order.alias("_order"))
    # Copies are found on ids and digests; payloads travel once, by id, so a common payload makes no large task.
    narrow = whole.where((F.col("type") == "response") & (F.length("payload") >= LEAST_REVISIT)).select(
        "digest", "record_id", F.struct("_order", "record_id", "uri", "date").alias("own"))
    first = narrow.groupBy("digest").agg(F.min("own").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = narrow.join(first, "digest").where(F.col("record_id") != F.col("first.record_id")).select(
        "record_id", F.col("first.record_id").alias("refers_to"), F.col("first.uri").alias("refers_uri"),
        F.col("first.date").alias("refers_date"))
    again = F.col("refers_to").isNotNull()
    return whole.join(later, "record_id", "left").select(
        "record_id", F.when(again, "revisit").otherwise(F.col("type")).alias("type"), "date", "uri", "ip", "content_type",
        "digest", "refers_to", "refers_uri", "refers_date", "truncated", "http",
        F.when(~again, F.col("payload")).alias("payload"))


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write converted records as WARC archives in a new folder, one for each partition.

    With gzip, an archive is compressed as a whole; pass "none" for readers that want each record compressed alone.
    """
    block = F.concat(F.coalesce("http", F.lit(b"")), F.coalesce("payload", F.lit(b"")))

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(name + ": "), value)

    def bracketed(name: str) -> Column:
        return F.concat(F.lit("<"), F.col(name), F.lit(">"))
    kind = F.when(F.col("type").isin("response", "revisit"), "application/http; msgtype=response").otherwise(F.col("content_type"))
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), field("WARC-Type", F.col("type")), field("WARC-Record-ID", bracketed("record_id")),
        field("WARC-Date", F.col("date")), field("WARC-Target-URI", F.when(F.col("type") != "warcinfo", F.col("uri"))),
        field("WARC-Filename", F.when(F.col("type") == "warcinfo", F.col("uri"))), field("WARC-IP-Address", F.col("ip")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        field("WARC-Refers-To", bracketed("refers_to")), field("WARC-Refers-To-Target-URI", F.col("refers_uri")),
        field("WARC-Refers-To-Date", F.col("refers_date")),
        F.when(F.col("refers_to").isNotNull(), f"WARC-Profile: {REVISIT_PROFILE}"),
        F.when(F.col("truncated"), "WARC-Truncated: unspecified"),
        field("Content-Type", kind), field("Content-Length", F.length(block).cast("string")), F.lit("\r\n"))
    # A string column holds any bytes, and the text writer puts them down unchanged; records end in two empty lines.
    records.select(F.concat(head.cast("binary"), block).cast("string").alias("value")).write.option(
        "lineSep", "\r\n\r\n").option("compression", compression).text(path)


def stored_payloads(records: DataFrame) -> DataFrame:
    """The responses and revisits of :func:`read_warc`, each with the size and digest of its full payload.

    Returns (record_id, type, http, payload_bytes, payload_digest, refers_to, refers_http).  A revisit's size and the
    header in ``refers_http`` are those of the record that it refers to.
    """
    def named(field: str) -> Column:
        return F.regexp_replace(F.col("fields")[field], "^<|>$", "")
    known = records.select(named("warc-record-id").alias("record_id"), F.col("fields")["warc-type"].alias("type"),
                           named("warc-refers-to").alias("refers_to"), "http", F.length("payload").cast("long").alias("size"),
                           F.when(F.col("fields")["warc-type"] == "revisit", F.regexp_replace(
                               F.col("fields")["warc-payload-digest"], "^sha256:", "")).otherwise(F.sha2("payload", 256)).alias("digest"))
    known = known.where(F.col("type").isin("response", "revisit"))
    first = known.where("type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("http").alias("refers_http"),
                                                    F.col("size").alias("first_size"))
    return known.join(first, "refers_to", "left").select(
        "record_id", "type", "http", F.coalesce("first_size", "size").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), "refers_to", "refers_http")
