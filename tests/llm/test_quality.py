"""Test the quality classifier's held-out accuracy and compare its scores with a NumPy reference."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from hailstone.llm.quality import FOLDS, Shrinkage, fit_quality_model, filter_by_quality
from hailstone.llm.queries import train_quality_model, score_document_quality
from hailstone.llm.text_statistics import text_statistics
from hailstone.sources.inputs import read_inputs
from tests.compare import assert_rows_equal
from tests.llm.texts import DOCS_SCHEMA, generate_words, generate_text

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def corpus(spark, sample_dir):
    return read_inputs(spark, sample_dir, "documents", "labels")


def collect_scores(model, docs) -> list[float]:
    return [
        row[0]
        for row in docs.orderBy("doc_id").select(model.score(col("text"))).collect()
    ]


def expected_posteriors(
    features, labels, shrinkage: Shrinkage, test_features
) -> np.ndarray:
    """Compute posteriors using explicit inverses and determinants instead of Cholesky factors."""
    pooling = shrinkage.pooling
    ridge = shrinkage.ridge
    classes = [features[labels == label] for label in (0, 1)]
    pooled_cov = sum(
        len(samples) * np.cov(samples.T, bias=True) for samples in classes
    ) / len(features)
    log_scores = []
    for samples in classes:
        blended_cov = (1 - pooling) * np.cov(
            samples.T, bias=True
        ) + pooling * pooled_cov
        covariance = (1 - ridge) * blended_cov + ridge * np.diag(
            features.var(axis=0) + 1e-4
        )
        deviations = test_features - samples.mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", deviations, np.linalg.inv(covariance), deviations
        )
        log_scores.append(
            np.log(len(samples) + 1)
            - (np.linalg.slogdet(covariance)[1] + distances) / 2
        )
    return np.exp(log_scores[1] - np.logaddexp(*log_scores))


def test_accuracy_on_held_out_labels(spark, sample_dir, corpus):
    scored = (
        score_document_quality(spark, sample_dir).join(corpus[1], "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored
    )
    for label in (0, 1):
        predictions = [
            row.predicted for row in scored if row.held_out and row.quality == label
        ]
        assert predictions.count(label) >= 0.95 * len(predictions) > 0


def test_held_out_labels_do_not_leak_into_training(corpus):
    docs, labels = corpus
    flipped = expr("if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    flipped_model = train_quality_model(docs, labels.withColumn("quality", flipped))
    assert np.allclose(
        train_quality_model(docs, labels).poor.cholesky, flipped_model.poor.cholesky
    )


def test_scores_match_gaussian_posteriors_with_shrinkage(corpus):
    examples = corpus[0].join(corpus[1], "doc_id")
    features_df = examples.orderBy("doc_id").select(
        "quality", text_statistics(col("text"))
    )
    labels, features = map(np.array, zip(*features_df.collect()))
    model = fit_quality_model(*corpus, [Shrinkage(pooling=0.3, ridge=0.5)])
    expected = expected_posteriors(features, labels, model.shrinkage, features)
    assert np.allclose(collect_scores(model, examples), expected, rtol=1e-6, atol=0)


def test_selects_shrinkage_with_lowest_cross_validation_error(spark, tiny_dir):
    docs, labels = read_inputs(spark, tiny_dir, "documents", "labels")
    fold = pmod(xxhash64("text"), lit(FOLDS))
    features_df = docs.join(labels, "doc_id").select(
        fold, "quality", text_statistics(col("text"))
    )
    folds, targets, features = map(np.array, zip(*features_df.collect()))

    def compute_cv_error(shrinkage: Shrinkage) -> float:
        residuals = (
            expected_posteriors(
                features[~held_out], targets[~held_out], shrinkage, features[held_out]
            )
            - targets[held_out]
            for held_out in folds == np.arange(FOLDS)[:, None]
        )
        return sum(residual @ residual for residual in residuals)

    best, worst = sorted(
        [Shrinkage(0, 0.001), Shrinkage(0.75, 0.1)], key=compute_cv_error
    )
    assert compute_cv_error(worst) > compute_cv_error(best) + 0.1
    for candidates in ([best, worst], [worst, best]):
        assert fit_quality_model(docs, labels, candidates).shrinkage == best


def test_max_labels_limits_training_sample(corpus):
    model = fit_quality_model(*corpus, max_labels=48)
    n_positive = np.exp(model.good.log_prior) * 50 - 1
    assert n_positive == pytest.approx(round(n_positive))


def test_scoring_handles_edge_cases_and_uses_full_text(corpus, frame):
    prefix = generate_text(1, 3000)
    noise = "%%% ".join(generate_words(2, 200_000))
    texts = [
        None,
        "",
        " \n",
        "\0",
        "字" * 500,
        "🙂 é\u0301",
        "x" * 3_000_000,
        f"{prefix} {noise}",
    ]
    scores = collect_scores(
        fit_quality_model(*corpus), frame(enumerate(texts), DOCS_SCHEMA)
    )
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1]
    assert scores[-1] < 0.01


def test_each_corruption_type_drops_score_below_threshold(corpus, frame):
    good_docs = (
        corpus[0].join(corpus[1], "doc_id").filter("quality = 1 AND n_chars > 1000")
    )
    text = good_docs.orderBy("doc_id").first().text
    corrupted = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        f"{text[:60]}\n" * 30,
    ]
    scores = collect_scores(
        fit_quality_model(*corpus), frame(enumerate([text, *corrupted]), DOCS_SCHEMA)
    )
    assert [score >= 0.5 for score in scores] == [True, False, False, False]


def test_falls_back_to_priors_with_fewer_than_two_classes(frame):
    rows = [(1, "a b c", "x"), (1, "a b c", "x"), (2, "$$$", None), (None, None, "y")]
    docs = frame(rows, f"{DOCS_SCHEMA}, quality string")
    single_class_model = fit_quality_model(
        docs, frame([(1, 1), (2, None), (None, 0), (2, 7)], LABELS_SCHEMA)
    )
    assert collect_scores(single_class_model, docs) == pytest.approx([0.75] * 4)
    assert_rows_equal(filter_by_quality(docs, single_class_model), rows)
    untrained_model = fit_quality_model(docs.limit(0), frame([], LABELS_SCHEMA))
    assert collect_scores(untrained_model, docs) == [0.5] * 4
    assert filter_by_quality(docs.limit(0), untrained_model).isEmpty()
