"""Writing and reading WARC archives of web pages.

A record starts with a version line, but so may any line of a page that talks
about archives.  When archives are read, every version line is therefore only a
candidate; its ``Content-Length`` says where the next record would have to
start.  These links are followed from the start of each file by pointer
jumping, and only candidates on that chain are records.  Version lines inside
payloads are put back where they belong.

Archives are gzip files in Spark's text format: the version line and the blank
lines after a record are line separators to it, so records of any size are
written and read one by one.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonelab.llm.tables import stored

VERSION_LINE = "WARC/1.1\r\n"
_END = "\r\n\r\n"
#: Most records per archive file, which bounds what one task reads.
RECORDS_PER_FILE = 10_000

_HEADER = re.compile(rb"^([A-Za-z-]+):[ \t]*(.*?)[ \t]*\r?$", re.MULTILINE)
_FIELDS = ("record_type string, record_id string, refers_to string, target_uri string, payload_digest string, "
           "intact boolean, payload_start int, payload_bytes long")
_PIECE = f"file string, at long, next long, end long, {_FIELDS}, piece binary"


def base32_sha1(content: Column) -> Column:
    """SHA-1 of a binary column in upper-case base32, 32 characters long."""
    digest = F.sha1(content)
    groups = [F.lpad(F.conv(F.substring(digest, start + 1, size), 16, 32), size * 4 // 5, "0")
              for start, size in ((0, 15), (15, 15), (30, 10))]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to gzipped archives below ``path``.

    Of pages with equal payloads the one with the largest id is a response; the
    others are revisits that refer to it and carry no payload.  Pages that
    share the largest id are all responses, and so are pages without an id
    that no other page repeats.  A null payload is empty.  Other columns are
    not written.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("string").alias("id"), F.col("page_id"), F.col("url").cast("string").alias("url"),
                        payload.alias("payload"), base32_sha1(payload.cast("binary")).alias("digest"))
    repeated = stored(rows.groupBy("digest").agg(F.count("*").alias("n"), F.max("page_id").alias("latest"))
                      .where("n > 1 and latest is not null").select("digest", "latest"), "repeated-payloads")
    rows = rows.join(repeated, "digest", "left")
    revisit = F.col("latest").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("latest"))

    def name(value: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.url_encode(F.coalesce(value, F.lit(""))), F.lit(">\r\n"))

    uri = F.regexp_replace("url", r"[\x00-\x20]+", "%20")
    block = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                     F.octet_length("payload").cast("string"), F.lit(_END), F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    record = F.concat(
        F.lit(VERSION_LINE + "WARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit("\r\nWARC-Record-ID: "), name(F.col("id")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name(F.col("latest").cast("string")), F.lit(
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"))).otherwise(F.lit("")),
        F.coalesce(F.concat(F.lit("WARC-Target-URI: "), uri, F.lit("\r\n")), F.lit("")),
        F.lit(f"WARC-Date: {date}\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length("block").cast("string"), F.lit(_END), F.col("block"))
    (rows.withColumn("block", block).select(record.alias("value")).write.option("lineSep", _END)
     .option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _parsed(piece: bytes) -> tuple[int | None, tuple]:
    """Length of the record that a piece after a version line starts with, and its fields; null if it isn't one.

    The fields stay null as long as the content is not complete.
    """
    none = (None,) * 8
    head = piece.find(b"\r\n\r\n")
    headers = {k.lower(): v for k, v in _HEADER.findall(piece[:head])} if head >= 0 else {}
    if not headers.get(b"content-length", b"").isdigit() or b"warc-type" not in headers:
        return None, none
    start = head + 4
    end = start + int(headers[b"content-length"])
    if end > len(piece):
        return end + 4, none
    inner = piece.find(b"\r\n\r\n", start, end)
    is_http = headers.get(b"content-type", b"").startswith(b"application/http") and inner >= 0
    begin = inner + 4 if is_http else start
    stated = headers.get(b"warc-payload-digest", b"").removeprefix(b"sha1:").decode("ascii", "replace")
    kind = headers[b"warc-type"].decode("utf-8", "replace")
    if kind == "revisit":
        http = {k.lower(): v for k, v in _HEADER.findall(piece[start:begin])}
        length = http.get(b"content-length", b"")
        digest, size = stated or None, int(length) if length.isdigit() else None
    else:
        digest, size = base64.b32encode(hashlib.sha1(piece[begin:end]).digest()).decode(), end - begin

    def text(name: bytes) -> str | None:
        return headers[name].decode("utf-8", "replace") if name in headers else None

    return end + 4, (kind, text(b"warc-record-id"), text(b"warc-refers-to"), text(b"warc-target-uri"), digest,
                     not stated or stated == digest, begin, size)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = {"file": pa.string(), "at": pa.int64(), "next": pa.int64(), "end": pa.int64(), "intact": pa.bool_(),
             "payload_start": pa.int32(), "payload_bytes": pa.int64(), "piece": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(c, kinds.get(n, pa.string())) for n, c in
                                       zip(names, zip(*rows, strict=True), strict=True)], names=names)


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """What follows each version line of the archives, with the place of that line and of its successor."""
    line = len(VERSION_LINE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, at = None, 0
        for batch in batches:
            rows = []
            for name, begin, value in zip(*batch.columns, strict=True):
                name, piece = name.as_py(), value.as_py()
                if begin.as_py():
                    raise ValueError(f"{name} is cut into parts; archives have to be compressed with gzip")
                if name != file:  # what stands before the first version line
                    file, at = name, len(piece)
                    continue
                length, fields = _parsed(piece)
                end = at + line + len(piece)
                rows.append((file, at, None if length is None else at + line + length, end, *fields, piece))
                at = end
            if rows:
                yield _batch(rows, _names(_PIECE))

    text = spark.read.option("lineSep", VERSION_LINE).text(path)
    return text.select("_metadata.file_path", "_metadata.file_block_start", F.col("value").cast("binary")).mapInArrow(run, _PIECE)


def _on_chain(candidates: DataFrame) -> DataFrame:
    """``(file, at)`` of the candidates that are reached from the start of their file.

    Neighbours that link to each other form a run, so pointers jump from run to
    run; a file without version lines in its payloads is a single one.  Every
    turn doubles the length of the jumps.
    """
    in_file = Window.partitionBy("file").orderBy("at")
    fresh = F.when(F.lag("next").over(in_file) == F.col("at"), 0).otherwise(1)
    placed = stored(candidates.withColumn("fresh", fresh).select("file", "at", "next", F.sum("fresh").over(in_file).alias("run")),
                    "archive-candidates")
    exits = placed.groupBy("file", "run").agg(F.max_by("next", "at").alias("exit"))
    targets = placed.select("file", F.col("at").alias("exit"), F.col("run").alias("to"))
    jumps = stored(exits.join(targets, ["file", "exit"]).select("file", "run", "to", F.col("exit").alias("entry")), "archive-jumps")
    reached = placed.where("at = 0").select("file", "run", F.col("at").alias("entry"))
    while not jumps.isEmpty():
        onward = reached.select("file", "run").join(jumps, ["file", "run"]).select("file", F.col("to").alias("run"), "entry")
        reached = stored(reached.union(onward).distinct(), "archive-reached")
        further = jumps.select("file", F.col("run").alias("to"), F.col("to").alias("end"), F.col("entry").alias("last"))
        jumps = stored(jumps.join(further, ["file", "to"]).select("file", "run", F.col("end").alias("to"),
                                                                  F.col("last").alias("entry")), "archive-jumps")
    return placed.join(reached, ["file", "run"]).where("at >= entry").select("file", "at")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives below ``path``.

    Returns ``record_type``, ``record_id``, ``refers_to``, ``target_uri``,
    ``payload_digest``, ``payload_bytes``, ``intact`` (the payload has the digest
    its header states) and ``payload``.  A revisit has the digest and length of
    the payload it refers to, and an empty payload.  Records count only if they
    end where another record or the end of the file is, so nothing is read from
    a damaged place to the end of its file.
    """
    pieces = stored(_pieces(spark, path), "archive-pieces")
    ends = pieces.select("file", "at", "next", "end")
    chain = _on_chain(ends.where("next is not null").select("file", "at", "next")).withColumn("on_chain", F.lit(True))
    in_file = Window.partitionBy("file")
    upto = in_file.orderBy("at")
    after = upto.rowsBetween(1, Window.unboundedFollowing)
    own = F.when(F.col("on_chain"), F.col("at"))
    placed = (ends.join(chain, ["file", "at"], "left")
              .withColumn("record", F.last(own, ignorenulls=True).over(upto))
              .withColumn("until", F.coalesce(F.first(own, ignorenulls=True).over(after), F.max("end").over(in_file)))
              .withColumn("stated", F.last(F.when(F.col("on_chain"), F.col("next")), ignorenulls=True).over(upto)))
    whole = F.coalesce(F.col("on_chain") & (F.col("next") == F.col("end")) & (F.col("next") == F.col("until")), F.lit(False))
    odd = stored(placed.where(~whole).select("file", "at", F.when(F.col("stated") == F.col("until"), F.col("record")).alias("record")),
                 "archive-odd-pieces")
    fields = _names(_FIELDS)
    plain = pieces.join(odd.select("file", "at"), ["file", "at"], "left_anti").select(*fields, "piece")
    parts = pieces.select("file", "at", "piece").join(odd.where("record is not null"), ["file", "at"])
    joined = parts.groupBy("file", "record").agg(F.array_sort(F.collect_list(F.struct("at", "piece"))).alias("parts")).select(
        F.array_join(F.transform("parts", lambda p: p["piece"].cast("string")), VERSION_LINE).cast("binary").alias("piece"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _batch([(*_parsed(piece)[1], piece) for piece in batch.column(0).to_pylist()], [*fields, "piece"])

    records = plain.union(joined.mapInArrow(parse, f"{_FIELDS}, piece binary"))
    kept = F.when(F.col("record_type") == "revisit", F.lit(0)).otherwise(F.col("payload_bytes").cast("int"))
    return records.select("record_type", _page_name("record_id"), _page_name("refers_to"), "target_uri", "payload_digest",
                          "payload_bytes", "intact", F.substring("piece", F.col("payload_start") + 1, kept).alias("payload"))


def _page_name(column: str) -> Column:
    """The id inside ``<urn:page:...>``; other names stay whole, an empty id is null."""
    inner = F.regexp_extract(column, "^<urn:page:(.*)>$", 1)
    return F.when(F.col(column).startswith("<urn:page:"), F.nullif(F.url_decode(inner), F.lit(""))).otherwise(
        F.col(column)).alias(column)
