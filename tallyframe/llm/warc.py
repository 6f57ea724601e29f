"""Web archives: read WARC files, derive metadata and plain text from responses, and write them.

Records are separated by Spark's own text reader and writer, so archives can lie in any store
Spark reaches, compressed or not, and a task reads one file part at a time.
"""

from __future__ import annotations

import re
import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.html_text import text_blocks

END = "\r\n\r\n"
VERSION = "WARC/1."
CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")


def header(headers: Column, name: str) -> Column:
    """Value of a header in a block of header lines; null if it is missing."""
    value = F.regexp_extract(headers, rf"(?im)^{re.escape(name)}:[ \t]*(.*?)[ \t]*\r?$", 1)
    return F.when(headers.rlike(rf"(?im)^{re.escape(name)}:"), value)


def _split_headers(block: Column) -> tuple[Column, Column]:
    """Header lines as text, and the bytes behind the empty line that ends them."""
    headers = F.substring_index(block.cast("string"), END, 1)
    return headers, F.substring(block, F.octet_length(headers) + len(END) + 1, F.octet_length(block))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC files under ``path``: ``headers`` (lines as text) and ``block`` (bytes).

    A record ends where the next one's version line begins, and its block has the length it
    declares. Files may be gzipped as a whole or record by record.
    """
    records = spark.read.option("lineSep", f"{END}{VERSION}").text(path).where(F.length(F.trim("value")) > 0)
    headers, block = _split_headers(F.col("value").cast("binary"))
    length = header(headers, "Content-Length").cast("int")
    return records.select(headers.alias("headers"), F.substring(block, F.lit(1), length).alias("block"))


def responses(records: DataFrame) -> DataFrame:
    """The HTTP responses among ``records``, in the columns that ``derive_records`` takes."""
    http_headers, payload = _split_headers(F.col("block"))
    return records.where(F.lower(header(F.col("headers"), "WARC-Type")) == "response").select(
        header(F.col("headers"), "WARC-Record-ID").alias("record_id"),
        header(F.col("headers"), "WARC-Target-URI").alias("target_uri"),
        header(F.col("headers"), "WARC-Date").alias("date"),
        header(F.col("headers"), "WARC-Payload-Digest").alias("payload_digest"),
        http_headers.alias("http_headers"),
        payload.alias("payload"),
    )


def _join_chunks(body: bytes) -> bytes:
    """A body sent in chunks as a whole; one that is stored whole stays as it is."""
    parts, at = [], 0
    while size := CHUNK_SIZE.match(body, at):
        at = size.end() + int(size[1], 16)
        if at == size.end():
            return b"".join(parts)
        parts.append(body[size.end() : at])
        at += 2
    # Only a few bytes can be left of a body that is cut off.
    return b"".join(parts) if parts and len(body) - at < 10 else body


def _decompress(body: bytes, *formats: int) -> bytes:
    """A compressed body unpacked, also if it is cut off; one that is stored unpacked stays as it is."""
    for bits in formats:
        parts, rest = [], body
        try:
            while rest:
                stream = zlib.decompressobj(bits)
                parts.append(stream.decompress(rest))
                rest = stream.unused_data
        except zlib.error:
            if not parts:
                continue
        return b"".join(parts)
    return body


def decoded_body(body: bytes, transfer: str | None, encoding: str | None) -> bytes:
    """A response's body without the transfer and content encodings that its headers state."""
    for name in reversed(re.findall(r"[\w-]+", f"{encoding or ''},{transfer or ''}".lower())):
        if name == "chunked":
            body = _join_chunks(body)
        elif name in ("gzip", "x-gzip"):
            body = _decompress(body, zlib.MAX_WBITS | 16)
        elif name == "deflate":  # sent with or without the zlib header
            body = _decompress(body, zlib.MAX_WBITS, -zlib.MAX_WBITS)
    return body


def plain_texts(payload: pd.Series, content_type: pd.Series, transfer: pd.Series, encoding: pd.Series) -> pd.Series:
    """Visible text of payloads, one line per block, decoded as their HTTP headers say."""

    def convert(content: bytes | None, kind: str | None, *encodings: str | None) -> str:
        content = decoded_body(bytes(content or b""), *encodings)
        charset = re.search(r"charset=[\"']?([\w.:-]+)", kind or "", re.I)
        try:
            text = content.decode(charset[1] if charset else "utf-8", "replace")
        except LookupError:
            text = content.decode("utf-8", "replace")
        return text if (kind or "").lower().startswith("text/plain") else "\n".join(t for _, t in text_blocks(text))

    return pd.Series([convert(*row) for row in zip(payload, content_type, transfer, encoding, strict=True)], dtype=object)


def _record_id(source: Column, kind: str) -> Column:
    """An identifier that depends on the source record only, so that reruns agree."""
    digest = F.sha2(F.concat_ws(" ", F.lit(kind), source).cast("binary"), 256)
    parts = [F.substring(digest, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _digest(block: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(block.cast("binary"), 256))


def derive_records(source: DataFrame) -> DataFrame:
    """A metadata and a conversion record for each response.

    ``source`` has ``record_id``, ``target_uri``, ``date``, ``payload_digest``, ``http_headers``
    and ``payload``. Both records refer to the response, keep its URI, date and payload digest
    (computed where it is missing), and the metadata record keeps its HTTP headers and names the
    conversion record, which holds the plain text. A null payload counts as empty. Repeated
    responses give repeated records, and other columns of ``source`` are not read.
    """
    payload = F.coalesce("payload", F.lit(b""))
    http = F.coalesce("http_headers", F.lit(""))
    base = source.select(
        F.col("record_id").alias("refers_to"),
        "target_uri",
        "date",
        F.coalesce("payload_digest", _digest(payload)).alias("payload_digest"),
        http.alias("source_headers"),
        F.pandas_udf(plain_texts, "string")(payload, *(header(http, n) for n in ("Content-Type", "Transfer-Encoding", "Content-Encoding"))).alias("text"),
    )
    fields = F.concat(
        F.lit("conversion: "),
        _record_id(F.col("refers_to"), "conversion"),
        F.lit("\r\nsource-payload-digest: "),
        F.col("payload_digest"),
        F.regexp_replace("source_headers", r"(?:^|\r?\n)(?=[^\r\n])", "\r\nsource-http: "),
        F.lit("\r\n"),
    )

    def record(kind: str, content_type: str, block: Column) -> Column:
        return F.struct(
            _record_id(F.col("refers_to"), kind).alias("record_id"),
            F.lit(kind).alias("warc_type"),
            F.lit(content_type).alias("content_type"),
            block.alias("block"),
            _digest(block).alias("block_digest"),
        )

    both = F.array(record("metadata", "application/warc-fields", fields), record("conversion", "text/plain; charset=utf-8", F.col("text")))
    return base.withColumn("r", F.explode(both)).select("r.*", "refers_to", "target_uri", "date", "payload_digest", "source_headers")


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write derived records as WARC files into the new folder ``path``."""
    names = {
        "WARC-Type": "warc_type",
        "WARC-Record-ID": "record_id",
        "WARC-Refers-To": "refers_to",
        "WARC-Target-URI": "target_uri",
        "WARC-Date": "date",
        "WARC-Block-Digest": "block_digest",
        "Content-Type": "content_type",
    }
    lines = F.concat_ws("\r\n", F.lit("WARC/1.1"), *(F.concat(F.lit(f"{k}: "), F.col(v)) for k, v in names.items()))
    length = F.concat(F.lit("\r\nContent-Length: "), F.octet_length("block").cast("string"), F.lit(END))
    # The writer ends each line with the separator, which gives the second of two line ends.
    value = F.concat(lines, length, F.col("block"), F.lit("\r\n"))
    records.select(value.alias("value")).write.option("lineSep", "\r\n").option("compression", compression).text(path)
