"""End-to-end tests for the five pipeline stages on a synthetic corpus with one case per stage."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import COLLIDING_COLUMNS, prose, write_corpus


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    notice = prose("notice", 12)
    benchmark_text = prose("item", 20)
    texts = {doc_id: prose(doc_id, 120) for doc_id in range(100)} | {100: None}
    texts[101], duplicate_id = prose("long", 60_000), 50
    texts |= {doc_id: f"{texts[doc_id]} idiot scum loser" for doc_id in range(10)}
    texts |= {doc_id: f"{notice}\n{texts[doc_id]}" for doc_id in (20, 21, 22)}
    texts |= {
        31: texts[30],
        32: f"{texts[30]} more",
        40: f"{texts[40]} {benchmark_text}",
    }
    rows = [(doc_id, text, len(text or "")) for doc_id, text in texts.items()]
    data_dir = write_corpus(
        tmp_path,
        documents=[*rows, rows[duplicate_id]],
        labels=[(doc_id, 1, int(doc_id < 10)) for doc_id in range(5, 60)],
        benchmark=[(1, benchmark_text)],
    )
    documents = pq.read_table(tmp_path / "documents.parquet")
    for name in COLLIDING_COLUMNS:
        documents = documents.append_column(name, documents["doc_id"])
    pq.write_table(documents, tmp_path / "documents.parquet")
    packed_df = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")

    expected_ids = [*texts, duplicate_id]
    for (stage, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(10), [], [31, 32, duplicate_id], [40]]
    ):
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        stage_output = pq.read_table(tmp_path / "out" / stage)
        assert stage_output.column_names == documents.column_names
        assert sorted(stage_output["doc_id"].to_pylist()) == sorted(expected_ids)
    texts |= {doc_id: prose(doc_id, 120) for doc_id in (20, 21)}
    for row in stage_output.to_pylist():
        assert (row["text"], row["n_chars"]) == (
            texts[row["doc_id"]],
            len(row["text"] or ""),
        )
    assert sorted(
        row["doc_id"] for row in packed_df.filter("piece = 0").collect()
    ) == sorted(expected_ids)


def test_resumes_after_failure_and_handles_empty_tables(spark, tmp_path, monkeypatch):
    def fail(*_):
        raise OSError("stopped")

    def run_pipeline(stages: list[tuple]):
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")

    data_dir = write_corpus(tmp_path)
    original_stages = corpus_pipeline.STAGES
    failing_stages = [(name, fail) for name, _ in original_stages]
    with pytest.raises(OSError, match="stopped"):
        run_pipeline(original_stages[:3] + failing_stages[3:])
    assert run_pipeline(failing_stages[:3] + original_stages[3:]).collect() == []
