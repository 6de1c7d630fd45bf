"""Build, read and write WARC 1.1 records as DataFrames with two binary columns.

``header`` is everything before the payload: the WARC fields and, if the record holds an HTTP
message, the HTTP header. A serialized record is its header, its ``payload`` and two CRLFs.
"""

import gzip
import io
import re
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.llm.documents import text_or_empty
from yardbook.operators.expand import repeat_rows
from yardbook.operators.joins import join_summary
from yardbook.runtime import materialize_table

RECORD_END = "\r\n\r\n"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Spark's conv() uses the base32hex alphabet; digests use the standard RFC 4648 Base32 alphabet.
_BASE32HEX_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*([0-9]+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)
_HTTP_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")
_RECORDS_PER_BATCH = 200


def sha1_base32(payload: Column | str) -> Column:
    """Return the SHA-1 digest as 32 uppercase Base32 characters, the format WARC tools use."""
    hex_digest = F.sha1(payload)
    chunks = [
        F.lpad(F.conv(hex_digest.substr(pos, 10), 16, 32), 8, "0")
        for pos in (1, 11, 21, 31)
    ]
    return F.translate(F.concat(*chunks), _BASE32HEX_ALPHABET, _BASE32_ALPHABET)


def sha256_digest(payload: Column | str) -> Column:
    """Return the SHA-256 digest used to deduplicate payloads, since SHA-1 has known collisions."""
    return F.unhex(F.sha2(payload, 256))


def header_field(name: str) -> Column:
    """Extract a WARC field's value from ``header``, or null if it is missing or empty."""
    fields = F.substring_index(F.col("header").cast("string"), RECORD_END, 1)
    value = F.regexp_extract(fields, rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r]*)", 1)
    return F.nullif(value, F.lit(""))


def encode_page_payload() -> Column:
    """Encode a page's ``html`` as UTF-8, treating null as empty."""
    return text_or_empty("html").cast("binary").alias("payload")


def build_page_headers(
    pages: DataFrame, min_revisit_bytes: int = 0, captured_at: str = UNKNOWN_DATE
) -> DataFrame:
    """Build a WARC record ``header`` and payload ``digest`` for every row of ``pages``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the largest ``page_id``
    becomes the response record and the others become revisit records. Ties are broken by the
    largest url, with nulls sorting lowest, and only one copy of a duplicate row is the response.
    A null url is written as ``about:blank``, and control characters in a url are percent-encoded.
    ``Page-ID`` holds the page's ID, and ``Refers-To-Page-ID`` holds the page ID of a revisit's
    response. Other columns are ignored, and the HTML is never shuffled.
    """
    payload = encode_page_payload()
    page_metadata = pages.select(
        F.struct("page_id", "url").alias("page"),
        sha256_digest(payload).alias("digest"),
        sha1_base32(payload).alias("sha1"),
        F.length(payload).alias("size"),
    )
    page_counts = materialize_table(
        page_metadata.groupBy(*page_metadata.columns).count()
    )
    responses = page_counts.filter(F.col("size") >= min_revisit_bytes).groupBy("digest")
    responses = responses.agg(F.max("page").alias("response"))
    captures = repeat_rows(page_counts, F.col("count"), "copy")
    captures = join_summary(captures, responses, ["digest"], "left")
    return captures.select(_format_page_header(captured_at).alias("header"), "digest")


def _format_page_header(captured_at: str) -> Column:
    page = F.col("page")
    response = F.col("response")
    copy_index = F.col("copy")
    is_revisit = response.isNotNull() & ((page != response) | (copy_index > 0))
    http_header = _format_header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.col("size"),
        },
    )
    revisit_fields = {
        "WARC-Profile": F.lit(_REVISIT_PROFILE),
        "WARC-Refers-To": _build_record_id(response, F.lit(0), captured_at),
        "WARC-Refers-To-Target-URI": _format_target_uri(response["url"]),
        "WARC-Refers-To-Date": F.lit(captured_at),
        "Refers-To-Page-ID": response["page_id"],
    }
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _build_record_id(page, copy_index, captured_at),
        "WARC-Date": F.lit(captured_at),
        "WARC-Target-URI": _format_target_uri(page["url"]),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "Page-ID": page["page_id"],
        **{name: F.when(is_revisit, value) for name, value in revisit_fields.items()},
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    return F.concat(_format_header_block("WARC/1.1", fields), http_header).cast(
        "binary"
    )


def _format_header_block(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block, omitting fields with null values."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat(F.concat_ws("\r\n", F.lit(first_line), *lines), F.lit(RECORD_END))


def _build_record_id(page: Column, copy_index: Column, captured_at: str) -> Column:
    """Build a deterministic name-based UUID, so task retries and reruns write identical bytes."""
    name = F.concat_ws(
        " ", F.to_json(page), F.hex("digest"), copy_index, F.lit(captured_at)
    )
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(F.md5(name), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _format_target_uri(url: Column) -> Column:
    unsafe = r"[\x00-\x20\x7F]"
    parts = F.split(url, f"(?={unsafe})|(?<={unsafe})")
    escaped = F.transform(
        parts,
        lambda p: F.when(p.rlike(unsafe), F.concat(F.lit("%"), F.hex(p))).otherwise(p),
    )
    return F.coalesce(F.array_join(escaped, ""), F.lit("about:blank"))


def write_warc(
    records: DataFrame, output_dir: str, records_per_file: int = 10_000
) -> None:
    """Write ``header`` and ``payload`` to a new directory as gzipped files of whole WARC records."""
    # The text writer passes bytes through unchanged, even if they are not valid UTF-8.
    content = records.select(F.concat("header", "payload").cast("string"))
    writer = content.write.option("maxRecordsPerFile", records_per_file)
    writer.text(output_dir, compression="gzip", lineSep=RECORD_END)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``header`` and ``payload`` of every record in plain or gzipped WARC files.

    A task loads a file's raw bytes into memory and decompresses them record by record. A malformed
    or truncated record fails the job with an error that includes the file path.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_split_files, "header binary, payload binary")


def _split_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            if stream.peek(2).startswith(_GZIP_MAGIC):
                stream = gzip.GzipFile(fileobj=stream)
            for records in batched(
                _split_records(stream, path.as_py()), _RECORDS_PER_BATCH
            ):
                yield pa.record_batch(
                    list(map(list, zip(*records))), ["header", "payload"]
                )


def _split_records(stream: BinaryIO, path: str) -> Iterator[tuple[bytes, bytes]]:
    while fields := stream.readline():
        while (line := stream.readline()).strip():
            fields += line
        fields += line
        length_match = fields.startswith(b"WARC/") and _CONTENT_LENGTH_PATTERN.search(
            fields
        )
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(RECORD_END)) != RECORD_END.encode():
            raise ValueError(
                f"{path} has a malformed or cut-off record: {fields[:200]!r}"
            )
        payload_start = (
            _HTTP_HEADER_END_PATTERN.search(block).end()
            if _HTTP_CONTENT_TYPE_PATTERN.search(fields)
            else 0
        )
        yield fields + block[:payload_start], block[payload_start:]
