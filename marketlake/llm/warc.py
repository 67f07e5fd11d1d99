"""Web archives (WARC 1.1): write pages as captures, read archives, put the records of a capture together.

A capture is a request, a response (or a revisit, if an equal payload is
stored already) and a metadata record.  The request and the metadata name the
response in ``WARC-Concurrent-To``.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Captures in one archive file; a file is read whole by one task.
CAPTURES_PER_FILE = 2_000
RECORD_SCHEMA = ("record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, "
                 "payload_digest string, http_length long, fields map<string,string>, payload binary")


def base32_sha1(data: Column) -> Column:
    """Bare upper-case base32 SHA-1: every five hex digits are four base32 digits."""
    def of(digest: Column) -> Column:
        parts = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
        return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
    return F.element_at(F.transform(F.array(F.sha1(data)), of), 1)


def _record_id(kind: str, capture: Column) -> Column:
    key = F.md5(F.concat_ws(":", F.lit(kind), capture))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(key, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"), F.lit(">"))


def _record(headers: dict[str, Column | str | None], block: Column) -> Column:
    """One record up to, not including, its two closing line ends; headers without a value are left out."""
    lines = [F.concat(F.lit(f"{name}: "), F.lit(x) if isinstance(x, str) else x, F.lit(END)) for name, x in headers.items()]
    return F.concat(F.lit("WARC/1.1" + END), *[F.coalesce(x, F.lit("")) for x in lines],
                    F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(END + END), block)


def write_archives(pages: DataFrame, path: str, captured_at: str = "2025-01-01T00:00:00Z") -> None:
    """Write each row of ``pages`` (``page_id``, ``url``, ``html``) as a capture into archives under ``path``.

    Of equal payloads the one with the smallest ``page_id`` is stored, the
    others are revisits that refer to it.  A missing page is an empty payload,
    a missing address is left out.  Rows that agree in all three columns are
    one capture when read back; a page that comes with several contents or
    addresses has a capture for each.
    """
    html, url = F.coalesce("html", F.lit("")), F.regexp_replace("url", r"[\r\n]", "")
    rows = pages.select("page_id", url.alias("url"), html.alias("html"), base32_sha1(html).alias("digest"))
    named = F.when(F.col("page_id").isNotNull(), F.struct("page_id", F.coalesce("url", F.lit("")).alias("url")))
    firsts = rows.groupBy("digest").agg(F.min(named).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    rows = rows.join(firsts, "digest", "left")
    repeats = F.coalesce(F.col("first.page_id") < F.col("page_id"), F.lit(False))

    def capture(page_id: str, url: str) -> Column:
        return F.concat_ws(":", F.coalesce(F.col(page_id).cast("string"), F.lit("")), "digest", F.coalesce(url, F.lit("")))

    own, date = capture("page_id", "url"), captured_at
    response_id = _record_id("response", own)
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
                    F.octet_length("html").cast("string"), F.lit(END + END))
    common = {"WARC-Date": date, "WARC-Target-URI": F.col("url")}
    request = _record({"WARC-Type": "request", "WARC-Record-ID": _record_id("request", own),
                       "WARC-Concurrent-To": response_id, **common, "Content-Type": "application/http;msgtype=request"},
                      F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(f" HTTP/1.1{END}{END}")))
    response = _record({"WARC-Type": F.when(repeats, "revisit").otherwise("response"), "WARC-Record-ID": response_id, **common,
                        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
                        "WARC-Refers-To": F.when(repeats, _record_id("response", capture("first.page_id", "first.url"))),
                        "WARC-Profile": F.when(repeats, REVISIT_PROFILE), "Content-Type": "application/http;msgtype=response"},
                       F.when(repeats, http).otherwise(F.concat(http, "html")))
    metadata = _record({"WARC-Type": "metadata", "WARC-Record-ID": _record_id("metadata", own),
                        "WARC-Concurrent-To": response_id, **common, "Content-Type": "application/warc-fields"},
                       F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(END)))
    # The text writer ends each row with the record end, which makes every file a plain archive.
    (rows.select(F.concat_ws(END + END, request, response, metadata))
     .write.option("lineSep", END + END).option("maxRecordsPerFile", CAPTURES_PER_FILE)
     .option("compression", "gzip").text(path))


def parse_archive(data: bytes) -> Iterator[tuple[dict[str, str], memoryview]]:
    """Headers, with lower-case names, and block of every record; stops with an error where the format is broken."""
    at, view = 0, memoryview(data)
    while at < len(data):
        end = data.find(b"\r\n\r\n", at)
        if end < 0 or not data.startswith(b"WARC/", at):
            raise ValueError(f"no WARC record at byte {at}")
        lines = data[at:end].decode("utf-8", "replace").split(END)[1:]
        headers = {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
        start = end + 4
        at = start + int(headers["content-length"])
        yield headers, view[start:at]
        at += 4


def _http_parts(block: memoryview) -> tuple[int | None, memoryview]:
    """Declared length and body of an HTTP message."""
    head, gap, _ = bytes(block[:65536]).partition(b"\r\n\r\n")
    lengths = [x.partition(b":")[2] for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:")]
    return int(lengths[0]) if lengths else None, block[len(head) + len(gap):]


def _row(headers: dict[str, str], block: memoryview) -> dict:
    kind = headers.get("warc-type")
    length, payload, fields = None, None, None
    if kind in ("response", "revisit"):
        length, body = _http_parts(block)
        payload = bytes(body) if kind == "response" else None
    elif kind == "metadata":
        lines = bytes(block).decode("utf-8", "replace").split(END)
        fields = [(name.strip(), value.strip()) for name, gap, value in (x.partition(":") for x in lines) if gap]
    digest = headers.get("warc-payload-digest")
    return {"record_id": headers.get("warc-record-id"), "record_type": kind, "concurrent_to": headers.get("warc-concurrent-to"),
            "refers_to": headers.get("warc-refers-to"), "target_uri": headers.get("warc-target-uri"),
            "payload_digest": digest and digest.removeprefix("sha1:"), "http_length": length, "fields": fields, "payload": payload}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives under ``path``, plain or compressed with gzip, one row each; see RECORD_SCHEMA."""
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("concurrent_to", pa.string()),
                        ("refers_to", pa.string()), ("target_uri", pa.string()), ("payload_digest", pa.string()),
                        ("http_length", pa.int64()), ("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                data = content.as_py()
                for headers, block in parse_archive(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                    rows.append(_row(headers, block))
                    size += len(block)
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id`` and the structs ``request``, ``response`` and ``metadata``.

    A request or metadata record belongs to the record it names in
    ``concurrent_to``; ``response`` holds the response or revisit.  A record
    without a partner gives a capture with the others missing, and of repeated
    records of one kind one remains.  All columns of ``records`` go into the
    structs, whatever their names; leave out large ones that aren't needed.
    """
    own = F.struct(*[F.col(f"`{c}`") for c in records.columns])
    kind = F.col("record_type")

    def of(name: str, *kinds: str) -> Column:
        return F.first(F.when(kind.isin(*kinds), own), ignorenulls=True).alias(name)

    return (records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id"))
            .agg(of("request", "request"), of("response", "response", "revisit"), of("metadata", "metadata")))


def page_captures(pages: DataFrame, path: str) -> DataFrame:
    """Write ``pages`` as archives under ``path``, read them back and describe each page's capture.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` of the full
    payload, ``record_type``, and in ``refers_to`` the page that holds the
    payload of a revisit.
    """
    write_archives(pages, path)
    records = read_archives(pages.sparkSession, path)
    stored = F.col("payload").isNotNull()
    # The digest of a stored payload is computed anew; only a revisit's is taken from its header.
    small = records.select("record_id", "record_type", "concurrent_to", "refers_to", "fields",
                           F.when(stored, F.octet_length("payload")).otherwise(F.col("http_length")).cast("long").alias("bytes"),
                           F.when(stored, base32_sha1(F.col("payload"))).otherwise(F.col("payload_digest")).alias("digest"))
    captures = assemble_captures(small).select(
        "capture_id", F.col("metadata.fields")["page-id"].try_cast("long").alias("page_id"), "response")
    held = captures.select(F.col("capture_id").alias("held_id"), F.col("page_id").alias("held_page"))
    revisits = captures.where("response.record_type = 'revisit'").select("capture_id", F.col("response.refers_to").alias("held_id"))
    found = revisits.join(held, "held_id").select("capture_id", F.col("held_page").alias("refers_to"))
    return captures.join(found, "capture_id", "left").select(
        "page_id", F.col("response.bytes").alias("payload_bytes"), F.col("response.digest").alias("payload_digest"),
        F.col("response.record_type").alias("record_type"), "refers_to")
