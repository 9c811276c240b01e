from collections import Counter, defaultdict

import pytest
from brute_force import compute_capped_targets, split_words
from corpus_builder import (
    documents,
    physical_plan,
    generate_prose,
    read_stored_rows,
    with_conflicting_columns,
)
from pyspark.errors import PySparkException

from tillflow.llm import jobs
from tillflow.llm.curriculum import plan_curriculum


def make_schedules_df(spark, schedules: dict):
    rows = [
        (source, [float(weight) for weight in weights])
        for source, weights in schedules.items()
    ]
    return spark.createDataFrame(rows, "source string, weights array<double>")


def make_one_word_documents(spark, counts: dict):
    sources = [source for source, count in counts.items() for _ in range(count)]
    return documents(
        spark, [(doc_id, "word", None, source) for doc_id, source in enumerate(sources)]
    )


def test_source_mix_follows_schedule_throughout_training(spark, as_on_a_cluster):
    docs = make_one_word_documents(spark, {"early": 800, "late": 200})
    mixed_df = plan_curriculum(
        docs, make_schedules_df(spark, {"early": [1, 0], "late": [0, 0.5, 1]})
    ).arrange(docs)
    assert "Python" not in physical_plan(
        mixed_df
    ) and "rangepartitioning(position" in physical_plan(mixed_df)
    rows = mixed_df.collect()
    assert [row.position for row in rows] == pytest.approx(
        [(n + 0.5) / 1000 for n in range(1000)], abs=0.002
    )
    late_counts = [
        sum(row.source == "late" for row in rows[start : start + 200])
        for start in range(0, 1000, 200)
    ]
    assert late_counts == pytest.approx([20, 60, 100, 140, 180], abs=2)
    first_epoch = [row.doc_id for row in rows if row.source == "late"][:200]
    assert len(set(first_epoch)) == 200


def test_no_documents_are_scheduled_in_zero_weight_intervals(spark):
    docs = make_one_word_documents(spark, {"a": 100})
    mixed = (
        plan_curriculum(docs, make_schedules_df(spark, {"a": [1, 0, 0, 0, 1]}))
        .arrange(docs)
        .collect()
    )
    assert len(mixed) == 100 and not any(0.25 < row.position < 0.75 for row in mixed)


def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes = {"tiny": 2, "small": 14, "large": 60, None: 24}
    weights = {"tiny": 5, "small": 4, "large": 1, None: 2}
    plan = plan_curriculum(
        make_one_word_documents(spark, sizes),
        make_schedules_df(spark, {s: [w] for s, w in weights.items()}),
    )
    planned = plan.documents.collect()
    assert {row.source: row.target for row in planned} == pytest.approx(
        compute_capped_targets(sizes, weights, 3)
    )
    sampled_counts = Counter(row.source for row in planned for _ in row.positions)
    assert sampled_counts == {"tiny": 6, "small": 42, "large": 17, None: 35}


def test_prefers_short_documents_when_long_one_would_overshoot_target(spark):
    sources = [f"source {n}" for n in range(12)]
    texts = [
        (generate_prose(0, size), source)
        for source in sources
        for size in [1000, *[4] * 50]
    ]
    docs = documents(
        spark,
        [(doc_id, text, None, source) for doc_id, (text, source) in enumerate(texts)],
    )
    uniform_schedules_df = make_schedules_df(spark, dict.fromkeys(sources, [1]))

    def sampled_word_counts(words_per_source: int) -> set[int]:
        word_counts = Counter()
        for row in plan_curriculum(
            docs, uniform_schedules_df, budget_share=words_per_source / 1200
        ).documents.collect():
            assert all(0 < position <= 1 for position in row.positions)
            word_counts[row.source] += row.size * len(row.positions)
        return set(word_counts.values())

    assert sampled_word_counts(180) == {180}
    assert sampled_word_counts(1380) == {1380}
    assert all(1000 <= count <= 1200 for count in sampled_word_counts(990))


def test_handles_edge_case_and_duplicate_rows(spark):
    included = [
        (1, "a b", None, "a"),
        (1, "a b", None, "a"),
        (1, "c", None, "a"),
        (None, "d", None, None),
    ]
    excluded = [
        (2, None, None, "a"),
        (3, " ", None, "blank"),
        (4, "e", None, "muted"),
        (5, generate_prose(1, 50_000), None, "new"),
    ]
    docs = with_conflicting_columns(
        documents(spark, included + excluded),
        "draw",
        "row",
        "size",
        "count",
        "position",
    )
    plan = plan_curriculum(
        docs,
        make_schedules_df(spark, {"a": [1], None: [1], "blank": [1], "muted": [0, 0]}),
    )
    mixed = plan.arrange(docs).collect()
    assert Counter(row[:4] for row in mixed) == Counter(included * 3)
    assert {
        row[name] for row in mixed for name in ("draw", "row", "size", "odd.name")
    } == {"extra"}


def test_empty_input_returns_empty_mix(spark):
    empty_df = documents(spark, {})
    assert jobs.plan_training_curriculum(empty_df).arrange(empty_df).count() == 0


def test_rejects_negative_weight(spark):
    with pytest.raises(PySparkException, match="negative"):
        plan_curriculum(
            make_one_word_documents(spark, {"a": 1}),
            make_schedules_df(spark, {"a": [2, -1]}),
        )


def test_sample_mix_is_deterministic_and_within_half_a_document_of_targets(
    spark, sample_dir
):
    planned = {
        row.doc_id: row for row in jobs.curriculum_mix(spark, sample_dir).collect()
    }
    rows_by_source = defaultdict(list)
    for row in read_stored_rows(sample_dir, "documents"):
        assert planned[row["doc_id"]].size == len(split_words(row["text"]))
        rows_by_source[row["source"]].append(planned[row["doc_id"]])
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    targets = compute_capped_targets(
        sizes, {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted(sizes))}, 3
    )
    for source, rows in rows_by_source.items():
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(targets[source]))
            for row in rows
        )
        assert all(row.taken in range(0, 3 * row.size + 1, row.size) for row in rows)
        abs_error = abs(sum(row.taken for row in rows) - targets[source])
        assert (
            abs_error <= max(row.size for row in rows) / 2
            and abs_error <= 0.05 * targets[source]
        )
    assert {
        row.doc_id: row for row in jobs.curriculum_mix(spark, sample_dir).collect()
    } == planned
