"""Tests for byte-level CNN language identification on synthetic languages."""

import numpy as np
import pytest

from lotwise.llm.byte_cnn import (
    PADDING,
    ByteNetwork,
    NetworkSettings,
    split_into_windows,
)
from lotwise.llm.language_id import UNDETERMINED, LanguageIdentifier
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_colliding_columns_preserved,
    to_multiset,
    generate_text,
    create_df,
    with_colliding_columns,
)

LABELLED_SCHEMA = "text string, lang string"
# The first two languages use the same letters and differ only in letter order.
SYLLABLES = {"ab": "ka lo mi tu", "ba": "ak ol im ut", "ru": "да не то мы"}
TRAINING_ROWS = [
    (generate_text(seed, 40, syllables), lang)
    for lang, syllables in SYLLABLES.items()
    for seed in range(80)
]
FAST_SETTINGS = NetworkSettings(steps=120)


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [*TRAINING_ROWS, (None, "ab"), ("123", "digits"), ("no label", None)]
    return LanguageIdentifier.fit(
        create_df(spark, rows, LABELLED_SCHEMA), settings=FAST_SETTINGS
    )


def test_gradients_match_finite_differences():
    settings = NetworkSettings(window_bytes=12, filters_per_width=3)
    random_network = ByteNetwork.random(3, settings)
    embedding, *filter_banks, filter_bias, output, output_bias = (
        weights.astype(float) for weights in random_network.parameters
    )
    network = ByteNetwork(embedding, filter_banks, filter_bias, output, output_bias)
    rng = np.random.default_rng(0)
    windows = rng.integers(0, 257, (9, 12))
    labels = rng.integers(0, 3, 9)

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(9), labels]).mean()

    for weights, gradient in zip(
        network.parameters, network.gradients(windows, labels)
    ):
        loss_before = compute_loss()
        perturbation = 1e-7 * rng.standard_normal(weights.shape)
        weights += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_windows_cover_every_filter_width_ngram():
    settings = NetworkSettings(window_bytes=16)
    data = np.arange(100, 203, dtype=np.uint8)
    windows, doc_indices = split_into_windows(
        data, np.array([0, 0, 100, 103]), settings
    )
    ngrams = {
        tuple(window[start : start + 5])
        for window in windows[doc_indices == 1]
        for start in range(12)
    }
    assert ngrams >= {tuple(data[start : start + 5]) for start in range(96)}
    assert windows[doc_indices != 1].tolist() == [
        [PADDING] * 16,
        [200, 201, 202, *[PADDING] * 13],
    ]


def test_identifies_unseen_documents_using_full_text(spark, identifier):
    rows = [
        (generate_text(seed, 15, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(500, 530)
    ]
    rows.append(
        (
            f"{generate_text(1, 2000, SYLLABLES['ab'])} {generate_text(1, 5000, SYLLABLES['ba']).upper()}",
            "ba",
        )
    )
    assert identifier.languages == list(SYLLABLES)
    assert (
        identifier.predict(create_df(spark, rows, LABELLED_SCHEMA))
        .filter("lang_pred != lang")
        .count()
        == 0
    )


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, identifier):
    rows = [*EDGE_CASE_DOCUMENTS, (1, "12 + 3 = 15 € 😀")]
    documents_df = with_colliding_columns(create_df(spark, rows)).selectExpr(
        "*", "'stale' AS score"
    )
    predictions = identifier.predict(documents_df).collect()
    rows_with_letters = [row for row in rows if any(map(str.isalpha, row[1] or ""))]
    assert to_multiset(
        row[:2] for row in predictions if row.lang_pred != UNDETERMINED
    ) == to_multiset(rows_with_letters)
    assert all(
        0 < row.score <= 1 if row.lang_pred != UNDETERMINED else row.score == 0
        for row in predictions
    )
    assert_colliding_columns_preserved(predictions)

    identified_df = identifier.keep_identified(documents_df, min_score=0)
    assert (
        identified_df.dtypes,
        to_multiset(identified_df.select("doc_id", "text")),
    ) == (documents_df.dtypes, to_multiset(rows_with_letters))


def test_training_sample_is_independent_of_row_order(spark):
    models = (
        LanguageIdentifier.fit(
            create_df(spark, rows, LABELLED_SCHEMA), 50, FAST_SETTINGS
        )
        for rows in (TRAINING_ROWS, TRAINING_ROWS[::-1])
    )
    assert np.array_equal(*(model.network.output for model in models))


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    identifier = LanguageIdentifier.fit(create_df(spark, [], LABELLED_SCHEMA))
    assert identifier.predict(create_df(spark, [(1, "text")])).collect() == [
        (1, "text", UNDETERMINED, 0)
    ]
    assert identifier.predict(create_df(spark, [])).collect() == []
