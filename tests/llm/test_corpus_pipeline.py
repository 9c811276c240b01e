from collections import Counter

import pytest
from brute_force import cluster_fingerprints, remove_repeated_spans
from corpus_builder import (
    EDGE_CASE_TEXTS,
    documents,
    physical_plan,
    generate_prose,
    read_stored_rows,
    with_conflicting_columns,
)

import corpus_pipeline
from tillflow.llm.corpus import read_table, staged
from tillflow.llm.near_duplicates import shingle_simhash
from tillflow.llm.word_cache import packed


def test_each_stage_consumes_previous_stage_output(
    spark, as_on_a_cluster, sample_dir, tokenizer, monkeypatch
):
    stage_outputs = []

    def capture_staged(df, label):
        stage_outputs.append(staged(df, label))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "staged", capture_staged)
    encoded = corpus_pipeline.run(spark, sample_dir).collect()
    assert [df.dtypes for df in stage_outputs[:4]] == [
        read_table(spark, sample_dir, "documents").dtypes
    ] * 4
    filtered, deduped, trimmed = (
        {row.doc_id: row.text for row in df.collect()} for df in stage_outputs[:3]
    )
    mixed = corpus_pipeline.mix_sources(spark, stage_outputs[2], sample_dir).collect()

    labels = read_stored_rows(sample_dir, "labels")
    assert sum(
        (row["doc_id"] in filtered) == row["quality"] for row in labels
    ) >= 0.98 * len(labels)
    fingerprints = {
        doc_id: shingle_simhash(text.encode(), 3) for doc_id, text in filtered.items()
    }
    assert (
        deduped
        == {
            doc_id: filtered[doc_id]
            for doc_id in cluster_fingerprints(fingerprints, 2).values()
        }
        != filtered
    )
    remaining = {
        doc_id: data.decode(errors="ignore")
        for doc_id, (_, data) in remove_repeated_spans(deduped, 100).items()
    }
    assert (
        trimmed
        == {doc_id: text for doc_id, text in remaining.items() if text.strip()}
        != deduped
    )
    assert all(
        (row.text, row.n_chars) == (trimmed[row.doc_id], len(row.text)) for row in mixed
    )
    assert max(Counter(row.doc_id for row in mixed).values()) in (2, 3)
    expected = [
        (row.doc_id, packed(tokenizer.encode(row.text, add_special_tokens=False).ids))
        for row in mixed
    ]
    assert [(row.doc_id, row.token_ids) for row in encoded] == expected


def test_substring_dedup_and_filter_use_one_python_worker_per_task(spark, sample_dir):
    deduped_df = corpus_pipeline.cut_repeated_passages(
        spark, documents(spark, {1: "short"}), sample_dir
    )
    assert physical_plan(deduped_df).count("ArrowEvalPython") == 1


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_every_stage_handles_edge_case_rows_and_empty_input(
    spark, sample_dir, name, stage
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 30_000)]),
        (None, generate_prose(2)),
        (99, generate_prose(3)),
        (99, generate_prose(3)),
    ]
    edge_case_df = stage(
        spark,
        with_conflicting_columns(
            documents(spark, rows), "score", "position", "kept_text", "token_ids"
        ),
        sample_dir,
    )
    empty_df = stage(spark, documents(spark, {}), sample_dir)
    assert 99 in {row.doc_id for row in edge_case_df.collect()}, name
    assert (empty_df.collect(), empty_df.dtypes) == ([], edge_case_df.dtypes)
