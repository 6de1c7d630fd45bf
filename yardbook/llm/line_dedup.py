"""Deduplicate lines shared by many documents, such as menus and notices."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardbook.llm.documents import document_key, join_document_results, text_or_empty
from yardbook.llm.line_runs import LineHashIndex
from yardbook.operators.joins import join_summary
from yardbook.runtime import materialize_table, new_scratch_path, repartition_if_small

MIN_CHARS = 20
MIN_DOCS = 3
_WHITESPACE = " \t\n\v\f\r"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def dedup_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_docs: int = MIN_DOCS,
    batches: int = 4,
) -> DataFrame:
    """Index a corpus in ``batches`` by descending ``doc_id`` and drop its duplicate lines.

    A line of at least ``min_chars`` that appears in ``min_docs`` or more documents is kept only in
    the one with the largest ``doc_id``, which retains every occurrence. Returns the output of
    :func:`apply_index`, which does not depend on the number of batches.

    Null or empty text counts as one empty line and is left unchanged. Rows with the same ``doc_id``
    count as one document, but each produces an output row. Null is treated as the smallest id. Text
    is never truncated, and empty input returns no rows.
    """
    spark = docs.sparkSession
    lines = materialize_table(hash_lines(docs, min_chars))
    index = LineHashIndex(spark, new_scratch_path(spark, "line-runs"))
    for batch_filter in _descending_batches(lines, batches):
        index.add(lines.filter(batch_filter))
    return apply_index(docs, lines, index, min_docs)


def drop_duplicate_lines(docs: DataFrame, **options: int) -> DataFrame:
    """Run :func:`dedup_lines` and return the input columns, updating ``n_chars`` if present."""
    deduped = dedup_lines(docs, **options).select("document.*")
    if "n_chars" not in docs.columns:
        return deduped
    n_chars = F.length(text_or_empty()).cast(docs.schema["n_chars"].dataType)
    return deduped.withColumn("n_chars", n_chars)


def hash_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return ``doc_id``, ``key``, ``line_no`` and a 128-bit ``line_hash`` for each line.

    Lines are normalised by trimming ASCII whitespace and lowercasing A-Z. Those shorter than
    ``min_chars`` after trimming are skipped.
    """
    keyed = repartition_if_small(docs.select("doc_id", "text")).select(
        "*", document_key()
    )
    lines = keyed.select(
        "doc_id", "key", F.posexplode_outer(_split_lines()).alias("line_no", "line")
    )
    trimmed = F.btrim("line", F.lit(_WHITESPACE))
    line_hash = F.unhex(F.md5(F.translate(trimmed, _UPPER_CASE, _UPPER_CASE.lower())))
    return lines.filter(F.length(trimmed) >= min_chars).select(
        "doc_id", "key", "line_no", line_hash.alias("line_hash")
    )


def apply_index(
    docs: DataFrame, lines: DataFrame, index: LineHashIndex, min_docs: int = MIN_DOCS
) -> DataFrame:
    """Drop duplicate lines from documents whose :func:`hash_lines` output is already indexed.

    Returns ``n_lines`` (before deduplication), ``n_dropped`` and a ``document`` struct. The struct
    holds all input columns, whatever their names, with ``text`` replaced by the retained lines.
    """
    frequent_lines = index.read().filter(F.col("n_docs") >= min_docs)
    duplicates = join_summary(lines, frequent_lines, ["line_hash"]).filter(
        "NOT (doc_id <=> keeper)"
    )
    dropped = duplicates.groupBy("key").agg(F.collect_set("line_no").alias("dropped"))
    joined = join_document_results(docs, materialize_table(dropped), "left")
    joined = joined.withColumn("lines", _split_lines("document.text"))

    retained = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    deduped_text = F.array_join(
        F.transform(retained, lambda line_no: F.get("lines", line_no)), "\n"
    )
    text = F.when(F.isnull("dropped"), F.col("document.text")).otherwise(deduped_text)
    return joined.select(
        F.col("document").withField("text", text).alias("document"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def _split_lines(text_col: str = "text") -> Column:
    return F.split(F.coalesce(text_col, F.lit("")), "\n")


def _descending_batches(lines: DataFrame, batches: int) -> list[Column]:
    """Return filters for descending ``doc_id`` ranges of roughly equal size, with nulls last."""
    quantiles = [batch / batches for batch in range(1, batches)]
    bounds = (
        quantiles
        and lines.agg(F.percentile_approx("doc_id", quantiles, 100)).first()[0]
    )
    doc_id = F.col("doc_id")
    above = [
        doc_id.isNotNull() & (doc_id > bound)
        for bound in sorted(set(bounds or []), reverse=True)
    ]
    return [
        lower & ~upper for upper, lower in pairwise([F.lit(False), *above, F.lit(True)])
    ]
