"""Tests for WARC records, WARC file I/O and the payload-deduplicating archive."""

import base64
import gzip
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_matches_sql,
    create_table_df,
    with_colliding_columns,
    write_corpus,
)
from tests.support.compare import assert_rows
from yardbook.llm import warc
from yardbook.llm.archive import Archive
from yardbook.llm.queries import archived_pages

# Synthetic payloads that a naive parser would split at the wrong record boundary.
EDGE_CASE_TEXTS = [
    "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n",
    "é😀\0",
    "",
    None,
    "x" * 3_000_000,
]


def make_warc_record(block: bytes, content_type: bytes = b"application/http") -> bytes:
    header_template = (
        b"WARC/1.0\r\ncontent-type: %b\r\nX-Odd:  \xff\r\ncontent-length: %d\r\n\r\n"
    )
    return header_template % (content_type, len(block)) + block + b"\r\n\r\n"


def test_sample_pages_match_sql(spark, corpus_dir):
    assert_matches_sql(archived_pages, spark, corpus_dir)


def test_duplicate_and_edge_case_payloads_match_sql(spark, tmp_path):
    pages = [
        (n, f"http://a.example/{n}", html)
        for n, html in enumerate(EDGE_CASE_TEXTS * 2, -2)
    ]
    assert_matches_sql(archived_pages, spark, write_corpus(tmp_path, pages=pages))


def test_last_page_per_payload_is_the_response_record(spark, tmp_path):
    payloads = {
        page_id: f"<p>é {page_id * page_id % 7}".encode() for page_id in range(30)
    }
    responses = {payload: page_id for page_id, payload in payloads.items()}
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if responses[payload] == page_id
            else ("revisit", responses[payload])
        )
        for page_id, payload in payloads.items()
    ]
    pages = [(page_id, "u", payload.decode()) for page_id, payload in payloads.items()]
    assert_rows(archived_pages(spark, write_corpus(tmp_path, pages=pages)), expected)


def test_page_metadata_is_derived_from_reconstructed_records(
    spark, tmp_path, monkeypatch
):
    # Inject a fault into record reconstruction; the reported metadata must reflect it.
    corrupted = F.concat("header", F.lit(b"other\r\n\r\n"))
    original_read = Archive.read
    monkeypatch.setattr(
        Archive,
        "read",
        lambda self: original_read(self).withColumn("record", corrupted),
    )
    metadata_df = archived_pages(
        spark, write_corpus(tmp_path, pages=[(1, "u", "page")])
    )
    digest = base64.b32encode(hashlib.sha1(b"other").digest()).decode()
    assert_rows(metadata_df, [(1, 5, digest, "response", None)])


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert archived_pages(spark, write_corpus(tmp_path)).collect() == []


def test_writes_one_record_per_row_and_one_response_per_payload(spark, tmp_path):
    rows = [
        (1, "u", "page"),
        (1, "u", "page"),
        (None, None, "page"),
        (2, "a\r\nb: c", ""),
    ]
    pages = with_colliding_columns(
        create_table_df(spark, "pages", [*rows, (3, "v", None)])
    )
    archive = Archive(spark, f"{tmp_path}/archive")
    archive.write_pages(pages, min_revisit_bytes=1)
    assert pq.read_table(tmp_path / "archive/payloads").num_rows == 2

    warc.write_warc(archive.read(), f"{tmp_path}/files")
    records = warc.read_warc(spark, f"{tmp_path}/files")
    header_names = ["Page-ID", "WARC-Target-URI", "WARC-Type", "Refers-To-Page-ID"]
    header_cols = map(warc.header_field, header_names)
    expected = [
        ("1", "u", "response", None, b"page"),
        ("1", "u", "revisit", "1", b""),
        (None, "about:blank", "revisit", "1", b""),
        ("2", "a%0D%0Ab:%20c", "response", None, b""),
        ("3", "v", "response", None, b""),
    ]
    assert_rows(records.select(*header_cols, "payload"), expected)
    id_cols = map(warc.header_field, ["WARC-Record-ID", "WARC-Refers-To"])
    refs = dict(records.select(*id_cols).collect())
    assert len(refs) == 5 and all(
        refs[target] is None for target in refs.values() if target
    )


def test_external_records_round_trip_byte_for_byte(spark, tmp_path):
    image_bytes = bytes(range(256))
    records = [
        make_warc_record(b"HTTP/1.1 200 OK\r\nA: 1\r\n\r\n" + image_bytes),
        make_warc_record(b"HTTP/1.0 404 Gone\n\n" + image_bytes),
        make_warc_record(image_bytes, b"image/png"),
        make_warc_record(b"GET / HTTP/1.1\r\n\r\n"),
        make_warc_record(b"", b"text/plain"),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc").write_bytes(b"".join(records))
    (tmp_path / "in/b.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    archive = Archive(spark, f"{tmp_path}/archive")
    archive.write_records(warc.read_warc(spark, f"{tmp_path}/in"))
    assert pq.read_table(tmp_path / "archive/payloads").num_rows == 2
    assert sorted(row["record"] for row in archive.read().collect()) == sorted(
        records * 2
    )

    warc.write_warc(archive.read(), f"{tmp_path}/out", records_per_file=1)
    written = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("out/part-*")
    ]
    assert sorted(filter(None, written)) == sorted(records * 2)


def test_truncated_file_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record(b"payload", b"text/plain")[:-6]
    )
    with pytest.raises(Exception, match="cut.warc has a malformed or cut-off record"):
        warc.read_warc(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("complaint", ["is altered", "is missing"])
def test_read_fails_on_corrupt_or_missing_payload(spark, tmp_path, complaint):
    Archive(spark, f"{tmp_path}/sound").write_pages(
        create_table_df(spark, "pages", [(1, "u", "page")])
    )
    # Deliberately corrupt or remove the payload.
    payloads = pq.read_table(tmp_path / "sound/payloads")
    payloads = payloads.set_column(1, "content", pa.array([b"rage"]))
    pq.write_table(
        payloads if complaint == "is altered" else payloads[:0], tmp_path / "payloads"
    )
    pq.write_table(pq.read_table(tmp_path / "sound/headers"), tmp_path / "headers")
    with pytest.raises(Exception, match=f"The payload [0-9A-F]+ {complaint}"):
        Archive(spark, str(tmp_path)).read().select("header").collect()
