import math
import re

import pytest
from brute_force import base_counts
from corpus_builder import (
    EDGE_CASE_TEXTS,
    documents,
    generate_corrupted_text,
    physical_plan,
    generate_prose,
    read_stored_rows,
    read_stored_texts,
    with_conflicting_columns,
)
from pyspark.sql import functions as F

from tillflow.llm import jobs
from tillflow.llm.divergence import (
    apply_quality_rules,
    character_histogram,
    fit_language_profiles,
    jensen_shannon_distance,
)


@pytest.fixture(scope="module")
def references(spark):
    rows = [
        (n, generate_prose(n, lang=lang), lang)
        for n, lang in enumerate(["en", "de"] * 15)
    ]
    return fit_language_profiles(documents(spark, rows))


def test_jensen_shannon_distance_is_zero_for_equal_and_one_for_disjoint(spark):
    pairs = [([1, 3], [2, 6]), ([1, 0], [0, 5]), ([1, 0], [1, 1]), ([0, 0], [1, 1])]
    distances = (
        spark.range(1)
        .select(*(jensen_shannon_distance(F.lit(p), F.lit(q)) for p, q in pairs))
        .first()
    )
    assert list(distances) == [
        0,
        1,
        pytest.approx(math.sqrt(1.5 - 0.75 * math.log2(3))),
        None,
    ]


def test_histogram_counts_each_character_in_exactly_one_class(spark):
    assert spark.range(1).select(character_histogram(F.lit("aé灯 \nÄ7,.$🙂"))).first()[
        0
    ] == [3, 2, 1, 1, 2, 2]


def test_language_profiles_contain_word_and_character_counts(spark):
    rows = [
        (1, "a b a, a lengthy", "x"),
        (1, "b a", "x"),
        (2, "too few", "y"),
        (3, "a " * 9, None),
        (4, None, "z"),
    ]
    ((lang, profile),) = fit_language_profiles(
        documents(spark, rows), common_words=2, min_words=3
    ).items()
    assert (lang, profile.common_words, profile.word_counts) == (
        "x",
        ("a", "b"),
        [3, 2, 2],
    )
    assert profile.character_counts == [13, 5, 0, 0, 1, 0]


def test_base_counts_match_brute_force_for_edge_case_long_and_duplicate_rows(
    spark, references
):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, generate_prose(1, 30_000) * 2, "a b c d e x a b c d e"]
        ),
        (None, "one"),
        (3, "one"),
    ]
    result_df = apply_quality_rules(
        with_conflicting_columns(documents(spark, rows), "words", "reference", "kept"),
        references,
    )
    assert [tuple(row[:6]) for row in result_df.collect()] == [
        (doc_id, *base_counts(text)) for doc_id, text in rows
    ]
    assert not re.findall("Python|Exchange", physical_plan(result_df))


def test_rejects_corrupted_or_wrong_language_text_but_keeps_short_or_unlabelled_prose(
    spark, references
):
    valid_rows = [
        (generate_prose(100), "en"),
        (generate_prose(101, 12), "en"),
        (generate_prose(102, lang="de"), None),
        (generate_prose(103), "unknown"),
    ]
    invalid_rows = [
        *((generate_corrupted_text(n), "en") for n in range(3)),
        (generate_prose(104, lang="de"), "en"),
        (generate_prose(105, 9), "en"),
        (None, "en"),
    ]
    results = apply_quality_rules(
        documents(spark, [(0, *row) for row in valid_rows + invalid_rows]), references
    ).collect()
    assert [row.kept for row in results] == [True] * len(valid_rows) + [False] * len(
        invalid_rows
    )
    assert results[1].word_distance is None


def test_falls_back_to_base_rules_without_language_profiles(spark):
    empty_df = documents(spark, {})
    assert fit_language_profiles(empty_df) == {}
    assert apply_quality_rules(empty_df, {}).count() == 0
    result_df = apply_quality_rules(
        documents(spark, {1: generate_corrupted_text(1), 2: "x"}), {}
    )
    assert [row.kept for row in result_df.collect()] == [True, False]


def test_quality_rules_agree_with_sample_labels(spark, sample_dir):
    results = {
        row.doc_id: row for row in jobs.divergence_rules(spark, sample_dir).collect()
    }
    texts = read_stored_texts(sample_dir)
    assert {doc_id: tuple(row[1:6]) for doc_id, row in results.items()} == {
        doc_id: base_counts(texts[doc_id]) for doc_id in texts
    }
    labels = [
        row
        for row in read_stored_rows(sample_dir, "labels")
        if not results[row["doc_id"]].base_failed
    ]
    assert sum(
        results[row["doc_id"]].kept == row["quality"] for row in labels
    ) >= 0.99 * len(labels)
