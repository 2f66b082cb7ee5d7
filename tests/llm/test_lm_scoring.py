"""Tests for the maximum-entropy language model: normalization, gradients and learning word order."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwise.llm.lm_scoring import LanguageModel, TrainingSettings
from lotwise.llm.maxent import CLASS_SIZE, MaxEntModel, WordClasses
from lotwise.llm.word_index import WordIndex, count_words
from tests.llm.support import EDGE_CASE_DOCUMENTS, create_df, with_colliding_columns

SMALL_SETTINGS = TrainingSettings(
    max_words=100, table_bits=14, steps=2, tokens_per_task=50_000
)


def make_random_model(vocab_size, table_rows=64):
    rng = np.random.default_rng(vocab_size)
    weights = rng.standard_normal((table_rows, CLASS_SIZE)).astype(np.float32) / 2
    return MaxEntModel(
        WordClasses.by_frequency(rng.zipf(1.5, vocab_size)),
        SMALL_SETTINGS.features,
        weights,
    )


def generate_markov_text(seed):
    """Generate text in which each word is determined by the word two positions earlier."""
    words = random.Random(seed).choices(range(40), k=2)
    for _ in range(100):
        words.append((words[-2] + 1) % 40)
    return " ".join(f"w{word}" for word in words)


@pytest.mark.parametrize("words", [1, 2, 16, 17, 31, 700])
def test_next_word_probabilities_sum_to_one(words):
    sequences = np.column_stack(
        [np.zeros(words, int), np.full(words, words - 1), np.arange(words)]
    )
    log_probs = make_random_model(words).log_probabilities(
        sequences.ravel(), np.full(words, 3)
    )
    assert np.exp(log_probs[2::3]).sum() == pytest.approx(1, abs=1e-5)


def test_sampled_feature_counts_approximate_numerical_gradient():
    model = make_random_model(20, table_rows=4)
    doc_lengths = np.full(400, 100)
    ids = np.random.default_rng(0).integers(0, 20, doc_lengths.sum())
    counts = np.zeros((2, *model.weights.shape), np.int64)
    numerical_gradient = np.zeros(model.weights.shape)
    model.add_feature_counts(ids, doc_lengths, counts)
    for index in np.ndindex(numerical_gradient.shape):
        # Weights are quantized to bytes, so take the finite difference between the two adjacent quantization levels.
        adjacent_weights = 4 * np.log(
            (np.rint(64 * np.exp(model.weights[index] / 4)) + [-1, 1]) / 64
        )
        log_likelihoods = []
        for weight in adjacent_weights:
            perturbed_model = replace(model, weights=model.weights.copy())
            perturbed_model.weights[index] = weight
            log_likelihoods.append(
                perturbed_model.log_probabilities(ids, doc_lengths).sum()
            )
        numerical_gradient[index] = (log_likelihoods[1] - log_likelihoods[0]) / (
            adjacent_weights[1] - adjacent_weights[0]
        )
    assert np.linalg.norm(
        counts[0] - counts[1] - numerical_gradient
    ) < 0.03 * np.linalg.norm(numerical_gradient)


def test_feature_counts_do_not_overflow_at_16_bits():
    model = make_random_model(2)
    counts = np.zeros((2, *model.weights.shape), np.uint32)
    model.add_feature_counts(np.zeros(70_000, int), np.array([70_000]), counts)
    assert counts.sum(axis=(1, 2)).tolist() == [70_000 * len(model.features)] * 2


@settings(deadline=None)
@given(
    st.lists(st.binary(max_size=3), unique=True),
    st.lists(st.binary(max_size=3) | st.binary(min_size=300)),
)
def test_word_index_matches_only_vocabulary_words(vocabulary, other_words):
    word_ids = WordIndex(pa.array(vocabulary, pa.binary())).numbers(
        pa.array(vocabulary + other_words, pa.large_binary())
    )
    assert word_ids.tolist() == [
        vocabulary.index(word) + 1 if word in vocabulary else 0
        for word in vocabulary + other_words
    ]


def test_word_index_distinguishes_words_by_single_byte_or_length():
    words = [bytes(size) for size in range(20)]
    words += [
        bytes(position) + b"\xff" + bytes(size - position)
        for size in range(20)
        for position in range(size + 1)
    ]
    word_ids = WordIndex(pa.array(words[::2], pa.binary())).numbers(
        pa.array(words, pa.large_binary())
    )
    assert word_ids.tolist() == [0 if i % 2 else i // 2 + 1 for i in range(len(words))]


@settings(deadline=None)
@given(
    st.lists(
        st.binary(max_size=1)
        | st.integers(0, 20).map(bytes)
        | st.binary(min_size=6, max_size=9)
    )
)
def test_count_words_returns_exact_counts(words):
    counts = count_words(pa.array(words, pa.large_binary())).to_pydict()
    assert sorted(zip(counts["token"], counts["count"])) == sorted(
        Counter(words).items()
    )


def test_learns_word_order_regardless_of_row_order_and_partitioning(spark, monkeypatch):
    monkeypatch.setattr("lotwise.llm.lm_scoring._FAN_IN", 2)
    rows = [(seed, generate_markov_text(seed)) for seed in range(300)]
    model = LanguageModel.fit(create_df(spark, rows).coalesce(1), SMALL_SETTINGS)
    repartitioned_model = LanguageModel.fit(
        create_df(spark, rows[::-1]).repartition(3),
        replace(SMALL_SETTINGS, tokens_per_task=100),
    )
    assert np.array_equal(model.model.weights, repartitioned_model.model.weights)
    reversed_text = " ".join(generate_markov_text(1000).split()[::-1])
    forward_result, reversed_result = sorted(
        model.score(
            create_df(spark, [(1, generate_markov_text(1000)), (2, reversed_text)])
        ).collect()
    )
    assert forward_result.base_score == pytest.approx(reversed_result.base_score)
    assert (
        reversed_result.score < reversed_result.base_score < 1.5 * forward_result.score
    )


def test_out_of_vocabulary_tokens_keep_exact_counts(spark):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), "end"]

    counts = Counter(
        token for _, text in EDGE_CASE_DOCUMENTS for token in tokenize(text)
    )
    documents = [*EDGE_CASE_DOCUMENTS, (1, "never seen ONE")]
    model = LanguageModel.fit(create_df(spark, EDGE_CASE_DOCUMENTS), SMALL_SETTINGS)
    assert (
        len(model.words)
        <= SMALL_SETTINGS.max_words
        < model.distinct_tokens
        == len(counts)
    )

    scored_rows = model.score(
        with_colliding_columns(create_df(spark, documents))
    ).collect()
    expected = []
    for doc_id, text in documents:
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 1) / (model.train_tokens + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                np.count_nonzero(token_counts),
                round(base_score, 3),
            )
        )
    assert model.train_tokens == counts.total()
    assert Counter(
        (*row[:3], round(row.base_score, 3)) for row in scored_rows
    ) == Counter(expected)
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_model_fit_on_empty_input_scores_zero(spark):
    model = LanguageModel.fit(create_df(spark, []), SMALL_SETTINGS)
    assert model.score(create_df(spark, [(1, "a b")])).collect() == [(1, 3, 0, 0, 0)]
    assert model.score(create_df(spark, [])).collect() == []
