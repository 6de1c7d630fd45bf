"""From raw documents to packed training sequences, in five stages.

Each stage takes the SparkSession, the previous stage's output, and the data directory containing
the ``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns,
regardless of their names. Every stage processes texts of any length without truncation and returns
an empty DataFrame for empty input.

    python corpus_pipeline.py /data /out
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.jvm import Storage
from yardbook.llm.decontamination import decontaminate
from yardbook.llm.documents import read_corpus_table
from yardbook.llm.line_dedup import drop_duplicate_lines
from yardbook.llm.near_duplicates import drop_near_duplicates
from yardbook.llm.packing import pack_pieces
from yardbook.llm.tokens import tokenize_into_pieces
from yardbook.llm.toxicity import fit_toxicity
from yardbook.runtime import new_scratch_path
from yardbook.session import build_session


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity classifier on the labelled corpus in ``sf_dir`` and drop toxic documents.

    Null and empty texts are retained. Duplicate rows are either all kept or all dropped.
    """
    corpus, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return fit_toxicity(corpus, labels).drop_toxic(docs)


def without_shared_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines that occur in many documents, keeping each line in one document.

    All rows are retained, even if their text is null or becomes empty.
    """
    return drop_duplicate_lines(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Null and empty texts form a single cluster."""
    return drop_near_duplicates(docs)


def without_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows contaminated with benchmark text. Null and empty texts never match and are kept."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces and pack the pieces into training sequences.

    Returns every piece with its token ``ids``, their CRC32 checksum and its position in a sequence.
    A null or empty text produces a single piece containing only the end-of-text token ID.
    """
    return pack_pieces(tokenize_into_pieces(docs)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_shared_lines),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_quotes),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, each reading the previous stage's Parquet output.

    Output is written to ``<out_dir>/<stage>``; ``out_dir`` defaults to a new path in the shared
    scratch directory. A stage's output is committed only once fully written, so rerunning a failed
    job with the same ``out_dir`` resumes after the last completed stage. Empty input produces an
    empty DataFrame.
    """
    out_dir = out_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        storage = Storage(spark, f"{out_dir}/{name}")
        if not storage.exists(storage.root):
            with storage.drafts() as staging_dir:
                stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
                storage.move(f"{staging_dir}/{name}", storage.root)
        docs = spark.read.parquet(storage.root)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with documents, labels and benchmark")
    parser.add_argument("out", help="folder for the result of each stage")
    options = parser.parse_args()
    run(build_session(), options.data, options.out)
