import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from stockflow.errors import ValidationError
from stockflow.llm.language_id import (
    TrainingConfig,
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from stockflow.llm.queries import document_languages, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    column,
    documents,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string"
LABELLED_ROWS = [
    (3 * n + k, generate_text(n, 1 + n % 6, lang), lang)
    for n in range(150)
    for k, lang in enumerate(SYLLABLES)
]
INVALID_ROWS = [(900, None, "xx"), (901, "123", "yy"), (902, "no label", None)]


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame(LABELLED_ROWS + INVALID_ROWS, SCHEMA).coalesce(2)


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(
        with_conflicting_columns(labelled, "label", "hash"),
        TrainingConfig(documents_per_shard=150),
    )


def make_holdout_set(num_words):
    labels = [language for language in SYLLABLES for _ in range(200)]
    return pa.array(
        [
            generate_text(1000 + n, num_words, language)
            for n, language in enumerate(labels)
        ]
    ), np.array(labels)


def test_predicts_language_of_unseen_texts(model):
    texts, labels = make_holdout_set(8)
    assert model.languages == ("de", "en", "ru")
    assert (model.predict(texts)[0] == labels).mean() > 0.99


def test_rejects_more_labels_than_max_languages(labelled):
    with pytest.raises(ValidationError, match="lang has more than 2 values"):
        train_language_model(labelled, TrainingConfig(max_languages=2))


def test_calibrated_confidence_matches_accuracy_with_noisy_labels(spark):
    rng = np.random.default_rng(1)
    languages = list(SYLLABLES) * 1200
    noisy_labels = np.where(
        rng.random(len(languages)) < 0.3,
        rng.choice(languages, len(languages)),
        languages,
    ).tolist()
    rows = [
        (n, generate_text(n, 6, language), noisy_labels[n])
        for n, language in enumerate(languages)
    ]
    model = train_language_model(spark.createDataFrame(rows[:1800], SCHEMA).coalesce(2))
    texts = pa.array([text for _, text, _ in rows[1800:]])
    labels = noisy_labels[1800:]

    def compute_log_loss(candidate):
        logits = candidate.logits(*candidate.vectorizer(texts))
        target_logits = logits[
            np.arange(len(labels)), np.searchsorted(model.languages, labels)
        ]
        return (np.logaddexp.reduce(logits, axis=1) - target_logits).mean()

    assert compute_log_loss(model) < compute_log_loss(replace(model, temperature=1.0))
    predicted, scores = model.predict(texts)
    assert scores.mean() == pytest.approx((predicted == labels).mean(), abs=0.06)


def test_stronger_l1_penalty_increases_sparsity(labelled, model):
    sparse_model = train_language_model(
        labelled, TrainingConfig(l1=3.0, documents_per_language=100)
    )
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 2
    )


def test_prediction_is_independent_of_other_rows_in_batch(model):
    texts = ["a", "", "üß th", "пр"]
    assert list(model.predict(pa.array(texts))[1]) == [
        model.predict(pa.array([text]))[1][0] for text in texts
    ]


def test_prediction_does_not_truncate_long_text(model):
    assert (
        model.predict(
            pa.array(
                [generate_text(1, 2000, "en") + " " + generate_text(1, 40_000, "ru")]
            )
        )[0][0]
        == "ru"
    )


def test_handles_edge_case_rows(spark, model):
    result_df = identify_languages(
        with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS), "score"), model
    )
    rows = sorted(result_df.collect())
    assert [row.lang_pred == "und" for row in rows] == [
        not any(map(str.isalpha, t or "")) for t in EDGE_CASE_TEXTS
    ]
    assert all(0 <= row.score <= 1 and row["_record0"] == "mine" for row in rows)
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_filter_keeps_requested_languages_and_preserves_columns(spark, model):
    docs_df = with_conflicting_columns(
        documents(
            spark, [generate_text(1), generate_text(2, language="de"), "42", None]
        ),
        "score",
    )
    assert column(drop_unidentified(docs_df, model), "score") == ["mine", "mine"]
    assert column(drop_unidentified(docs_df, model, languages=["de"]), "doc_id") == [1]


def test_empty_model_predicts_undetermined_and_drops_only_non_alphabetic_texts(spark):
    empty_model = train_language_model(spark.createDataFrame(INVALID_ROWS, SCHEMA))
    docs_df = documents(spark, ["some words", "42"])
    assert column(identify_languages(docs_df, empty_model), "lang_pred") == [
        "und",
        "und",
    ]
    assert column(drop_unidentified(docs_df, empty_model), "doc_id") == [0]


def test_holdout_accuracy_on_sample_data(spark, sample_dir):
    rows = (
        document_languages(spark, sample_dir)
        .join(read_table(spark, sample_dir, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97
