"""Tests for the quality classifier against the reference formula and held-out labels."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from tablewright.llm.quality import fit_quality_model
from tablewright.llm.queries import quality_model, quality_scores, read
from tablewright.llm.text_statistics import text_statistics
from tests.llm.support import make_corpus_df, make_edge_case_documents, read_stored_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_scores_match_reference_fit_on_training_split_and_predict_held_out_labels(
    spark, tables
):
    features_by_id = {
        doc_id: text_statistics(text.encode())
        for doc_id, text in read_stored_rows(tables, "documents", "doc_id", "text")
    }
    labels = read_stored_rows(tables, "labels", "doc_id", "quality")
    features_by_class = [
        np.array(
            [
                features_by_id[doc_id]
                for doc_id, label in labels
                if label == class_label and not is_held_out(doc_id)
            ]
        )
        for class_label in (0, 1)
    ]
    train_features = np.vstack(features_by_class)
    log_scores = []
    pooled_covariance = sum(
        len(features) * np.cov(features.T, bias=True) for features in features_by_class
    ) / len(train_features)
    for features in features_by_class:
        covariance = 0.95 * (
            0.9 * np.cov(features.T, bias=True) + 0.1 * pooled_covariance
        ) + 0.05 * np.diag(train_features.var(0) + 1e-4)
        deviations = np.array(list(features_by_id.values())) - features.mean(0)
        squared_distances = (deviations @ np.linalg.inv(covariance) * deviations).sum(1)
        log_scores.append(
            np.log(len(features))
            - np.linalg.slogdet(covariance)[1] / 2
            - squared_distances / 2
        )
    expected = dict(
        zip(features_by_id, np.exp(log_scores[1] - np.logaddexp(*log_scores)))
    )

    actual = {row.doc_id: row for row in quality_scores(spark, tables).collect()}
    assert {doc_id: row.score for doc_id, row in actual.items()} == pytest.approx(
        expected, rel=1e-6, abs=0
    )
    assert all(
        row.predicted == (row.score >= 0.7) and row.held_out == is_held_out(doc_id)
        for doc_id, row in actual.items()
    )
    for class_label in (0, 1):
        assert (
            np.mean(
                [
                    actual[doc_id].predicted == class_label
                    for doc_id, label in labels
                    if label == class_label and is_held_out(doc_id)
                ]
            )
            >= 0.95
        )


def test_edge_case_texts_get_valid_scores(spark, small_tables):
    model = quality_model(read(spark, small_tables, "documents"), small_tables)
    rows = (
        make_corpus_df(spark, make_edge_case_documents())
        .select("text", model.score(col("text")))
        .collect()
    )
    assert len(rows) == len(make_edge_case_documents()) and all(
        0 <= score <= 1 for _, score in rows
    )
    assert dict(rows)[None] == dict(rows)[""]


def test_handles_edge_case_labels_and_column_name_collisions(spark):
    texts = [
        (1, "Plain words."),
        (2, "$$$ ###"),
        (3, "disputed"),
        (4, "unlabelled"),
        (5, "miscoded"),
        (None, "no id"),
    ]
    documents_df = make_corpus_df(
        spark,
        [(*row, 0, 0) for row in texts],
        "doc_id bigint, text string, quality int, label int",
    )
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (3, 0),
        (3, 1),
        (4, None),
        (5, 7),
        (None, 0),
        (99, 0),
    ]
    model = fit_quality_model(
        documents_df, make_corpus_df(spark, labels, LABELS_SCHEMA)
    )
    assert model.accepted.log_weight == model.rejected.log_weight
    assert model.accepted.mean == pytest.approx(text_statistics(b"Plain words."))
    assert model.rejected.mean == pytest.approx(text_statistics(b"$$$ ###"))


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1.0), ([(1, 1)], 1.0), ([(1, 0)], 0.0)]
)
def test_model_with_missing_class_returns_constant_score(spark, labels, score):
    documents_df = make_corpus_df(spark, [(1, "a text"), (2, None)])
    model = fit_quality_model(
        documents_df, make_corpus_df(spark, labels, LABELS_SCHEMA)
    )
    assert documents_df.select(model.score(col("text"))).collect() == [
        (score,),
        (score,),
    ]
