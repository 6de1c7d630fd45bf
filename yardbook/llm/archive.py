"""A content-addressed web archive with deduplicated payloads and verbatim record headers.

``payloads`` stores each distinct payload keyed by its SHA-256 digest, and ``headers`` stores one
row per record with its payload digest. Joining the two reconstructs the records byte for byte.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.llm import warc
from yardbook.operators.joins import join_summary

_SCHEMAS = {
    "payloads": "digest binary, content binary",
    "headers": "header binary, digest binary",
}


@dataclass(frozen=True)
class Archive:
    """A write-once archive in ``folder``. Headers are written last and nothing is overwritten."""

    spark: SparkSession
    folder: str

    def write_records(self, records_df: DataFrame) -> None:
        """Write ``header`` and ``payload`` rows, such as the output of :func:`warc.read_warc`.

        Null payloads are stored as empty bytes. Duplicate rows are kept as separate records.
        """
        df = records_df.select(
            "header", F.coalesce("payload", F.lit(b"")).alias("payload")
        )
        self._write(
            df.select("header", warc.sha256_digest("payload").alias("digest")), df
        )

    def write_pages(self, pages_df: DataFrame, **options: int | str) -> None:
        """Write one record per row of ``page_id``, ``url`` and ``html``.

        Headers come from :func:`warc.build_page_headers`. Payloads are never truncated, and empty
        input produces an empty archive.
        """
        self._write(
            warc.build_page_headers(pages_df, **options),
            pages_df.select(warc.encode_page_payload()),
        )

    def read(self) -> DataFrame:
        """Reconstruct all records, failing the job if a payload is missing or corrupted.

        ``header``, ``payload`` and the full ``record`` hold the original bytes. ``payload_bytes``
        and ``payload_digest`` are computed from the stored payload, which a revisit record
        references but does not contain. Selecting only those two columns verifies the payloads
        without shuffling them.
        """
        digest_matches = warc.sha256_digest("content") == F.col("digest")
        payloads_df = (
            self._table("payloads")
            .filter(_assert_or_fail(digest_matches, "is altered"))
            .withColumns(
                {
                    "payload_bytes": F.length("content").cast("long"),
                    "payload_digest": warc.sha1_base32("content"),
                }
            )
        )
        joined_df = join_summary(
            self._table("headers"), payloads_df, ["digest"], "left"
        )
        # Content-Length counts the bytes after the WARC fields, so it shows whether the record
        # includes a payload.
        warc_fields = F.substring_index(
            F.col("header").cast("string"), warc.RECORD_END, 1
        )
        http_bytes = (
            F.length("header") - F.octet_length(warc_fields) - len(warc.RECORD_END)
        )
        is_header_only = (
            warc.header_field("Content-Length").try_cast("long") == http_bytes
        )
        payload = F.when(is_header_only, F.lit(b"")).otherwise(F.col("content"))
        return joined_df.filter(
            _assert_or_fail(F.isnotnull("payload_bytes"), "is missing")
        ).select(
            "header",
            payload.alias("payload"),
            F.concat("header", payload, F.lit(warc.RECORD_END.encode())).alias(
                "record"
            ),
            "payload_bytes",
            "payload_digest",
        )

    def _write(self, headers_df: DataFrame, payloads_df: DataFrame) -> None:
        hashed_df = payloads_df.select(
            warc.sha256_digest("payload").alias("digest"),
            F.col("payload").alias("content"),
        )
        # Deduplication compares full content, so any remaining duplicate digest is a collision.
        hashed_df.distinct().write.parquet(
            f"{self.folder}/payloads", compression="zstd"
        )
        if (
            not self._table("payloads")
            .groupBy("digest")
            .count()
            .filter("count > 1")
            .isEmpty()
        ):
            raise ValueError("Different payloads have the same digest.")
        headers_df.write.parquet(f"{self.folder}/headers", compression="zstd")

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.schema(_SCHEMAS[name]).parquet(f"{self.folder}/{name}")


def _assert_or_fail(condition: Column, reason: str) -> Column:
    message = F.format_string(f"The payload %s {reason}.", F.hex("digest"))
    return F.isnull(F.assert_true(condition, message))
