import random

import numpy as np
import pyarrow as pa
import pytest

from meterworks.llm import quality
from meterworks.llm.batches import as_bytes
from meterworks.llm.quality import (
    QualityModel,
    score_quality,
    train_on_labels,
    train_on_preferences,
)
from meterworks.llm.quality_features import measure_texts
from meterworks.runtime import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    junk,
    keeps_clashing_columns,
    prose,
    with_conflicting_columns,
)

TRUE_LABELS = [int(n % 4 > 0) for n in range(200)]


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    return documents(
        spark,
        [
            (prose if label else junk)(rng, rng.randint(60, 300))
            for label in TRUE_LABELS
        ],
    )


def test_features_match_manually_computed_values():
    _, features, blank_features = measure_texts(
        as_bytes(pa.array(["no no no", "No no no no 42, #tag!", " "]))
    ).to_pylist()
    assert blank_features is None
    assert list(features.values()) == pytest.approx(
        [
            2 / 22,
            1 / 22,
            2 / 22,
            1 / 22,
            1 / 6,
            1 / 6,
            1 / 6,
            5 / 6,
            0,
            2 / 5,
            2 / 6,
            0,
            6**-0.5,
        ]
    )


def test_logistic_fit_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    first_wins = rng.random(20_000) < 1 / (1 + np.exp(-differences @ true_weights))
    fitted_weights = quality._minimise_logistic_loss(
        np.where(first_wins[:, None], differences, -differences)
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.08)


def test_classifies_unlabelled_documents_and_ignores_duplicates_and_invalid_labels(
    spark, docs
):
    train_labels = list(enumerate(TRUE_LABELS[:120]))
    model = train_on_labels(docs, labels(spark, train_labels), max_rows=50)
    assert collect_by_doc_id(score_quality(docs, model), "predicted") == TRUE_LABELS
    dirty_labels_df = labels(
        spark, [*train_labels, *train_labels[:9], (None, 1), (150, None), (999, 0)]
    )
    duplicated_docs_df = with_conflicting_columns(
        docs.union(docs.filter("doc_id < 30")), "quality"
    ).repartition(2)
    assert train_on_labels(duplicated_docs_df, dirty_labels_df, max_rows=50) == model


def test_threshold_is_a_quantile_of_all_document_scores(spark, docs):
    pairs_df = create_small_dataframe(
        spark,
        [(n + 1, n) for n in range(0, 120, 4)] + [(None, 1)],
        "winner_id long, loser_id long",
    )
    scored_rows = collect_by_doc_id(
        score_quality(docs, train_on_preferences(docs, pairs_df, reject_share=0.4)),
        "score",
        "predicted",
    )
    assert sum(predicted for _, predicted in scored_rows) == 120
    assert all(
        predicted == (score >= 0.3) <= label
        for (score, predicted), label in zip(scored_rows, TRUE_LABELS, strict=True)
    )


def test_scores_duplicate_edge_case_texts_equally_and_preserves_extra_columns(spark):
    texts = [*EDGE_CASE_TEXTS, "word " * 400_000]
    edge_case_df = with_conflicting_columns(
        documents(spark, texts * 2), "score", "predicted"
    )
    scored_df = score_quality(
        edge_case_df, QualityModel(tuple(np.linspace(-9, 9, 13)), 0.5)
    )
    scores = collect_by_doc_id(scored_df, "score")
    assert scores[:3] == [0, 0, 0] and all(
        0 < score <= 1 for score in scores[3 : len(texts)]
    )
    assert scores[: len(texts)] == scores[len(texts) :]
    assert keeps_clashing_columns(scored_df.first())


def test_missing_label_class_falls_back_to_accepting_all_non_blank_texts(spark, docs):
    assert train_on_labels(docs, labels(spark, [(1, 1)])) == QualityModel()
    assert train_on_labels(documents(spark, []), labels(spark, [])) == QualityModel()
    assert collect_by_doc_id(
        score_quality(documents(spark, ["###", ""]), QualityModel()), "predicted"
    ) == [1, 0]
