"""Tests for line deduplication and the levelled sorted runs of the line hash index."""

import random
from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_matches_sql,
    create_docs_df,
    prose,
    with_colliding_values,
    write_corpus,
)
from tests.support.compare import assert_rows
from yardbook.llm.line_dedup import drop_duplicate_lines, hash_lines
from yardbook.llm.line_runs import LineHashIndex
from yardbook.llm.queries import line_dedup_report

NOTICE = "All rights reserved."


def test_sample_corpus_matches_sql(spark, corpus_dir):
    assert_matches_sql(line_dedup_report, spark, corpus_dir)


def test_edge_cases_match_sql(spark, tmp_path):
    short = "😀" * 19
    in_two_docs = "in two documents only"
    accented = "É" * 20
    texts = [
        f"{NOTICE}\n{short}\n{in_two_docs}\n{in_two_docs}\n{accented}\n",
        f"\t {NOTICE.upper()}\r\n{short}\n{in_two_docs}\n{accented.lower()}\n\xa0{NOTICE}",
        NOTICE,
        None,
        "",
        "\n".join(prose(line % 20_000, 8) for line in range(50_000)),
        prose(7, 8),
        f"{NOTICE}\n\n{NOTICE}\n{short}\n{accented}\n{prose(7, 8)}",
    ]
    data_dir = write_corpus(tmp_path, documents=enumerate(texts, -3))
    assert_matches_sql(line_dedup_report, spark, data_dir)


def test_random_documents_match_reference(spark, tmp_path):
    rng = random.Random(5)
    doc_ids_by_line = defaultdict(set)
    expected = []
    line_pool = [prose(seed, 2 + seed % 5) for seed in range(60)]
    formatters = [str, str.upper, " \t{}\r".format]
    docs = [
        [
            rng.choice(formatters)(line)
            for line in rng.choices(line_pool, k=rng.randint(1, 8))
        ]
        for _ in range(50)
    ]
    for doc_id, lines in enumerate(docs):
        for line in lines:
            doc_ids_by_line[line.encode().strip().lower()].add(doc_id)

    def should_keep(line: str, doc_id: int) -> bool:
        doc_ids = doc_ids_by_line[line.encode().strip().lower()]
        return len(line.strip()) < 20 or len(doc_ids) < 3 or doc_id == max(doc_ids)

    for doc_id, lines in enumerate(docs):
        retained_lines = [line for line in lines if should_keep(line, doc_id)]
        digest = sha256("\n".join(retained_lines).encode()).hexdigest()
        expected.append((doc_id, len(lines), len(lines) - len(retained_lines), digest))
    data_dir = write_corpus(tmp_path, documents=enumerate(map("\n".join, docs)))
    assert any(row[2] for row in expected)
    assert_rows(line_dedup_report(spark, data_dir), expected)


def test_duplicate_and_null_ids_count_as_one_document_each(spark):
    rare_line = "a line that three rows of two documents have"
    rows = [
        (None, f"x\n{NOTICE}"),
        (1, f"{NOTICE}\n{rare_line}"),
        (1, f"{NOTICE}\n{rare_line}"),
    ]
    rows += [(1, f"y\n{NOTICE}\nz"), (2, f"{rare_line}\n{NOTICE}"), (3, None)]
    expected = [(None, "x"), (1, rare_line), (1, rare_line), (1, "y\nz"), *rows[-2:]]
    assert_rows(
        drop_duplicate_lines(create_docs_df(spark, rows), batches=2),
        with_colliding_values(expected),
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert line_dedup_report(spark, write_corpus(tmp_path)).collect() == []


def test_runs_are_compacted_reopened_and_joined_without_a_shuffle(spark, tmp_path):
    for doc_id in (5, 9, 2):
        index = LineHashIndex(spark, f"{tmp_path}/it's here")
        index.add(
            hash_lines(
                create_docs_df(spark, [(doc_id, f"{NOTICE}\n{prose(doc_id, 9)}")])
            )
        )
    assert len(index.levels) == 2 and all(index.levels)
    entries = index.read()
    assert_rows(entries.drop("line_hash"), [(3, 5), (1, 5), (1, 9), (1, 2)])
    assert "Exchange" not in entries._jdf.queryExecution().executedPlan().toString()
    assert spark.catalog.listTables() == []

    run_df = spark.read.parquet(f"{index.folder}/{index.levels[1]}")
    hashes_by_file = run_df.groupBy(F.col("_metadata.file_name")).agg(
        F.collect_list("line_hash")
    )
    assert all(hashes == sorted(hashes) for _, hashes in hashes_by_file.collect())
