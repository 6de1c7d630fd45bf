"""Queries that run the operators with production settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.llm import warc
from yardbook.llm.archive import Archive
from yardbook.llm.decontamination import find_contamination
from yardbook.llm.documents import read_corpus_table, text_or_empty
from yardbook.llm.importance import draw, fit_importance
from yardbook.llm.labelled import held_out
from yardbook.llm.line_dedup import dedup_lines
from yardbook.llm.main_text import extract_main_text
from yardbook.llm.near_duplicates import find_duplicate_clusters
from yardbook.llm.packing import pack_pieces
from yardbook.llm.quality import fit_quality
from yardbook.llm.sentence_pieces import encode_texts
from yardbook.llm.tokens import tokenize_into_pieces
from yardbook.llm.toxicity import THRESHOLD, fit_toxicity
from yardbook.runtime import new_scratch_path

QUALITY_THRESHOLD = 0.3


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, with its length in code points."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return _predict_labels(fit_quality(docs, labels).score(docs), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return _predict_labels(fit_toxicity(docs, labels).score(docs), THRESHOLD)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, and flag the one to keep."""
    return find_duplicate_clusters(read_corpus_table(spark, data_dir, "documents"))


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of dropped duplicate lines and a hash of the remaining text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    deduplicated = dedup_lines(docs.select("doc_id", "text"))
    text_digest = F.sha2(text_or_empty("document.text"), 256).alias("kept_sha256")
    return deduplicated.select("document.doc_id", "n_lines", "n_dropped", text_digest)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to a content-addressed archive and extract metadata from the rebuilt records.

    Revisit records have no payload, so they report the size and digest of the referenced payload.
    """
    archive = Archive(spark, new_scratch_path(spark, "archive"))
    archive.write_pages(read_corpus_table(spark, data_dir, "pages"))
    record = F.col("record")
    header_bytes = F.length("header")
    body_bytes = F.length(record) - header_bytes - len(warc.RECORD_END)
    records = archive.read().select(
        record.substr(F.lit(1), header_bytes).alias("header"),
        record.substr(header_bytes + 1, body_bytes).alias("payload"),
        "payload_bytes",
        "payload_digest",
    )
    record_type = warc.header_field("WARC-Type")
    is_revisit = record_type == "revisit"
    size = F.when(is_revisit, F.col("payload_bytes")).otherwise(F.length("payload"))
    digest = F.when(is_revisit, F.col("payload_digest")).otherwise(
        warc.sha1_base32("payload")
    )
    return records.select(
        warc.header_field("Page-ID").cast("long").alias("page_id"),
        size.alias("payload_bytes"),
        digest.alias("payload_digest"),
        record_type.alias("record_type"),
        warc.header_field("Refers-To-Page-ID").cast("long").alias("refers_to"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: matched words, matched items and longest match."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    item_ids = F.array_distinct("matches.item_id")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.coalesce(F.array_max("matches.length"), F.lit(0)).alias("longest_match"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum."""
    pieces = tokenize_into_pieces(read_corpus_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def importance_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by its similarity to the benchmark, and rank those in the 10% sample."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    ranked = draw(fit_importance(docs, benchmark).weigh(docs))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and hashes of its ids and decoded text."""
    return encode_texts(
        read_corpus_table(spark, data_dir, "documents"), decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _predict_labels(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(), "score", predicted)
