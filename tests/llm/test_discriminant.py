import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from corpus_builder import (
    EDGE_CASE_TEXTS,
    documents,
    generate_corrupted_text,
    generate_prose,
    read_stored_rows,
    with_conflicting_columns,
)

from tillflow.llm import jobs
from tillflow.llm.discriminant import extract_document_features, fit_quality_model

TEXTS = {
    n: generate_prose(n, 30 + 5 * n) if n % 4 else generate_corrupted_text(n)
    for n in range(80)
}


def make_labels_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def compute_features(texts) -> np.ndarray:
    return extract_document_features(pa.array([text.encode() for text in texts]))


@pytest.fixture(scope="module")
def model(spark):
    labels_df = make_labels_df(
        spark,
        [*((n, int(n % 4 > 0)) for n in TEXTS), (None, 1), (1, None), (2, 7), (999, 0)],
    )
    docs = with_conflicting_columns(
        documents(spark, [*TEXTS.items(), (None, None)]), "x", "quality"
    )
    return fit_quality_model(docs, labels_df, pooling=0, shrinkage=0)


def test_fit_estimates_class_mean_and_covariance(model):
    good_features = compute_features(text for n, text in TEXTS.items() if n % 4)
    assert model.good.prior == pytest.approx(61 / 82)
    assert model.good.mean == pytest.approx(good_features.mean(axis=0))
    assert model.good.covariance == pytest.approx(
        np.cov(good_features.T, bias=True) + 1e-4 * np.eye(good_features.shape[1]),
        abs=1e-9,
    )


def test_scores_match_gaussian_posterior(model):
    points = np.linspace(model.good.mean, model.bad.mean, 200)

    def weighted_density(gaussian) -> np.ndarray:
        mahalanobis_sq = np.einsum(
            "ij,jk,ik->i",
            points - gaussian.mean,
            np.linalg.inv(gaussian.covariance),
            points - gaussian.mean,
        )
        return (
            gaussian.prior
            * np.exp(-mahalanobis_sq / 2)
            / np.sqrt(np.linalg.det(gaussian.covariance))
        )

    good_density = weighted_density(model.good)
    bad_density = weighted_density(model.bad)
    assert model.probabilities(points) == pytest.approx(
        good_density / (good_density + bad_density)
    )


def test_scores_every_row_using_only_its_text(spark, model):
    rows = [
        (1, generate_prose(500), "en", "a"),
        (None, generate_prose(500), None, "b"),
        (2, generate_corrupted_text(501)),
        (3, generate_prose(1, 50_000)),
    ]
    scored = model.score(
        with_conflicting_columns(
            documents(spark, [*rows, *enumerate(EDGE_CASE_TEXTS)]), "score"
        )
    ).collect()
    assert (
        scored[0].score == pytest.approx(scored[1].score)
        and scored[0].score > 0.99 > 0.01 > scored[2].score
    )
    assert [0 <= row.score <= 1 for row in scored] == [True] * (
        len(rows) + len(EDGE_CASE_TEXTS)
    )
    assert model.score(documents(spark, {})).count() == 0


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (1, 1)], 0.75)])
def test_falls_back_to_priors_when_a_class_is_missing(spark, labels, score):
    model = fit_quality_model(
        documents(spark, {1: generate_prose(1)} if labels else {}),
        make_labels_df(spark, labels),
    )
    assert model.probabilities(
        compute_features([generate_corrupted_text(1), ""])
    ) == pytest.approx([score, score])


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 4 == 2

    labels = read_stored_rows(sample_dir, "labels")
    # Flip the held-out labels to detect leakage: a model trained on them would produce different scores.
    flipped_labels = [
        row | {"quality": row["quality"] ^ is_held_out(row["doc_id"])} for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(Path(sample_dir, "documents.parquet"))
    scored, scored_flipped = (
        sorted(jobs.quality_scores(spark, data_dir).collect())
        for data_dir in (sample_dir, str(tmp_path))
    )
    assert [row.score for row in scored_flipped] == pytest.approx(
        [row.score for row in scored]
    )
    assert all(row.held_out == is_held_out(row.doc_id) for row in scored)
    predicted = {row.doc_id: row.predicted for row in scored}
    assert (
        np.mean(
            [
                predicted[row["doc_id"]] == row["quality"]
                for row in labels
                if is_held_out(row["doc_id"])
            ]
        )
        >= 0.97
    )
