"""Tests for the corpus pipeline, running each stage on the output of the previous one."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from gridtally.llm.tables import materialize
from tests.llm.conftest import (
    collect_by_id,
    generate_text,
    get_tokenizer_path,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_removes_only_targeted_content(spark, table, tmp_path):
    clean_texts = {doc_id: generate_text(doc_id, 150) for doc_id in range(10)} | {
        10: generate_text(10, 30_000)
    }
    texts = {doc_id: f"{text}\nShare this page" for doc_id, text in clean_texts.items()}
    texts |= {
        20: None,
        21: "",
        22: "too short",
        23: "over and over " * 50,
        24: generate_text(24, 50, "1 2 3 4 5 6 7 8 9"),
    }
    texts |= {
        30: clean_texts[0],
        31: clean_texts[1] + " more",
        40: f"{generate_text(40, 150)}é{clean_texts[2][100:500]}é",
    }
    rows = [
        (doc_id, text, None if doc_id == 3 else "aa", None, None)
        for doc_id, text in texts.items()
    ]
    docs = with_clashing_columns(
        table(SCHEMA, *rows, rows[0], (None, generate_text(50, 50), "aa", "web", 1))
    )

    dropped_per_stage, input_ids = [], set(texts)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        rows_by_id = collect_by_id(docs)
        assert docs.columns == corpus_pipeline.COLUMNS and all(
            row.n_chars == len(row.text) for row in rows_by_id.values()
        )
        dropped_per_stage = [*dropped_per_stage, input_ids - set(rows_by_id)]
        input_ids = set(rows_by_id)
    assert dropped_per_stage == [{20, 21, 22, 23}, {24}, {30, 31}, set()]
    assert {doc_id: row.text for doc_id, row in rows_by_id.items()} == clean_texts | {
        40: f"{generate_text(40, 150)}éé"
    }
    assert rows_by_id[3].lang == "aa"

    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    pieces = (
        corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
        .orderBy("piece")
        .collect()
    )
    for doc_id, row in rows_by_id.items():
        token_ids = np.frombuffer(
            b"".join(piece.ids for piece in pieces if piece.doc_id == doc_id), "<u4"
        ).tolist()
        assert (tokenizer.decode(token_ids[:-1]), token_ids[-1]) == (row.text, 0)


def test_empty_corpus_produces_empty_output(spark, table, tmp_path):
    table(SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_shared_folder_retains_only_current_stage_input(spark, tmp_path, monkeypatch):
    shared_dir, table_counts = tmp_path / "shared", []
    for module in ("gridtally.execution", "gridtally.llm.tables"):
        monkeypatch.setattr(f"{module}.shared_folder", lambda spark: str(shared_dir))

    def stage(spark, docs, sf_dir):
        table_counts.append(len(list(shared_dir.rglob("_SUCCESS"))))
        return materialize(docs)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, stage) for name, _ in corpus_pipeline.STAGES]
    )
    spark.range(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 3
    assert table_counts == [0, 1, 1, 1, 1]


def test_publish_resumes_from_failed_stage_and_restarts_on_new_input(
    spark, tmp_path, monkeypatch
):
    started_stages = []
    failing_stages = {2}
    source_path = str(tmp_path / "documents.parquet")

    def make_filter_stage(stage_id):
        def stage(spark, docs, sf_dir):
            started_stages.append(stage_id)
            if stage_id in failing_stages:
                raise RuntimeError
            return docs.filter(f"id != {stage_id}")

        return f"without_{stage_id}", stage

    def publish() -> tuple[list, list]:
        started_stages.clear()
        summary_df = corpus_pipeline.publish_corpus(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return started_stages, [row.row_count for row in summary_df.collect()]

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_filter_stage(stage_id) for stage_id in (1, 2, 3)],
    )
    spark.range(5).write.parquet(source_path)
    with pytest.raises(RuntimeError):
        publish()
    failing_stages.clear()
    assert publish() == ([2, 3], [4, 3, 2])
    assert publish() == ([], [4, 3, 2])
    spark.range(5, 7).write.parquet(source_path, mode="append")
    assert publish() == ([1, 2, 3], [6, 5, 4])


def test_pipeline_retains_most_of_sample_and_removes_duplicates(
    spark, sample_dir, sample_texts
):
    output_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, sample_dir).select("doc_id").collect()
    }
    assert (
        0.75 * len(sample_texts)
        < len(output_ids)
        == len({sample_texts[doc_id] for doc_id in output_ids})
    )
