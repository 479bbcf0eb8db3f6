"""Tests that the compression-based classifier separates held-out prose from synthetic junk."""

import zlib

import pytest

from cartcast.llm import queries
from cartcast.llm.quality import QualityModel
from tests.llm.support import (
    make_documents_df,
    make_df,
    prose,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
    words,
)


def junk(count, seed):
    return "!! $$$ ".join(words(count, seed)).upper()


TRAINING_DOCS = [
    (doc_id, (junk, prose)[doc_id % 2](150, doc_id)) for doc_id in range(120)
]


def make_labels_df(spark, rows):
    return make_df(spark, rows, doc_id="BIGINT", quality="INT")


def scores(spark, model, texts):
    rows = (
        make_documents_df(spark, enumerate(texts))
        .select("doc_id", model.score("text"))
        .collect()
    )
    return [score for _, score in sorted(rows)]


@pytest.fixture(scope="module")
def model(session):
    labels_df = make_labels_df(
        session, [(doc_id, doc_id % 2) for doc_id, _ in TRAINING_DOCS]
    )
    return QualityModel.fit(make_documents_df(session, TRAINING_DOCS), labels_df)


def test_classifies_unseen_texts_of_varying_length(session, model):
    lengths = [40, 400, 100_000]
    assert min(scores(session, model, [prose(length, 500) for length in lengths])) > 0.5
    assert max(scores(session, model, [junk(length, 501) for length in lengths])) < 0.5


def test_scores_full_text_not_just_prefix(session, model):
    assert scores(session, model, [prose(2_000, 1) + junk(20_000, 2)])[0] < 0.5


def test_empty_texts_score_zero(session, model):
    assert scores(session, model, [None, ""]) == [0.0, 0.0]
    assert scores(session, model, []) == []


def test_edge_case_rows_and_conflicting_columns_do_not_change_model(session, model):
    edge_case_docs = [
        (None, "no id"),
        (200, None),
        (201, ""),
        (202, "disputed"),
        (203, "unlabelled"),
    ]
    docs_df = make_documents_df(
        session,
        [
            *edge_case_docs,
            *TRAINING_DOCS[::-1],
            *TRAINING_DOCS[:9],
            (204, TRAINING_DOCS[0][1]),
        ],
    )
    edge_case_labels = [(None, 1), (200, 1), (201, 1), (202, 0), (202, 1), (203, None)]
    edge_case_labels += [(204, 0), (999, 0)]
    labels_df = make_labels_df(
        session,
        [(doc_id, doc_id % 2) for doc_id, _ in TRAINING_DOCS * 2] + edge_case_labels,
    )
    fitted_model = QualityModel.fit(
        with_conflicting_columns(docs_df, "quality"),
        with_conflicting_columns(labels_df, "text"),
    )
    assert fitted_model == model


def test_fit_handles_missing_classes(session):
    docs_df = make_documents_df(session, TRAINING_DOCS)
    text = prose(50, 900)
    assert scores(
        session, QualityModel.fit(docs_df, make_labels_df(session, [])), [text]
    ) == [0.5]
    positive_labels_df = make_labels_df(
        session, [(doc_id, 1) for doc_id in range(1, 40, 2)]
    )
    assert (
        scores(session, QualityModel.fit(docs_df, positive_labels_df), [text])[0] > 0.5
    )


def test_query_is_accurate_on_held_out_split(spark, corpus):
    true_labels = {row["doc_id"]: row["quality"] for row in table(corpus, "labels")}
    rows = queries.quality_scores(spark, str(corpus)).collect()
    assert len(rows) == len(table(corpus, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for label, min_recall in ((1, 0.95), (0, 0.8)):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


def test_query_does_not_train_on_held_out_labels(spark, corpus, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(corpus / "documents.parquet")
    flipped_labels = [
        (row["doc_id"], row["quality"] ^ (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1))
        for row in table(corpus, "labels")
    ]
    make_labels_df(spark, flipped_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    flipped_df, original_df = (
        queries.quality_scores(spark, str(path)) for path in (tmp_path, corpus)
    )
    assert collect_sorted_tuples(flipped_df) == collect_sorted_tuples(original_df)
