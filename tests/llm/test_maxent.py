"""Tests for the maximum entropy language model, using exact counts and text with skip-gram dependencies."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from edgetally.llm.class_softmax import (
    NUM_OUTCOMES,
    ClassSoftmax,
    Features,
    WordClasses,
)
from edgetally.llm.maxent import (
    NGRAM_AND_SKIP_FEATURES,
    score_texts,
    train_language_model,
)
from edgetally.operators import materialize
from tests.comparison import assert_rows, rows
from tests.llm.corpus import make_edge_case_rows, documents, generate_words, tokenize


def unigram_scores(train_rows: list[tuple], eval_rows: list[tuple]) -> list[tuple]:
    counts = Counter(
        token for _, text in train_rows for token in [*tokenize(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    counts_by_doc = [
        (doc_id, [counts[token] for token in [*tokenize(text), None]])
        for doc_id, text in eval_rows
    ]
    return [
        (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            math.fsum(
                math.log10((count + 0.1) / smoothed_total) for count in token_counts
            ),
        )
        for doc_id, token_counts in counts_by_doc
    ]


def generate_skip_bigram_text(rng: random.Random) -> str:
    """Generate text in which every third word repeats the numeric suffix of the word two positions earlier."""
    pairs = [(rng.randrange(20), rng.randrange(2000)) for _ in range(40)]
    return " ".join(
        f"call{number} noise{noise} echo{number}" for number, noise in pairs
    )


@pytest.mark.parametrize("vocabulary_size, broadcast_limit", [(5000, 2**25), (30, 100)])
def test_counts_are_exact_for_in_vocabulary_and_oov_tokens(
    spark, monkeypatch, vocabulary_size, broadcast_limit
):
    monkeypatch.setattr(materialize, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    rng = random.Random(1)
    base_rows = [
        (doc_id, " ".join(generate_words(rng, 50, 3000))) for doc_id in range(150)
    ]
    train_rows = [*base_rows[:100], *make_edge_case_rows()]
    eval_rows = [*base_rows, *make_edge_case_rows()]
    model = train_language_model(
        documents(spark, train_rows), vocabulary_size=vocabulary_size, hash_bits=12
    )
    actual = rows(score_texts(documents(spark, eval_rows), model))
    assert len(model.vocabulary.words) <= vocabulary_size + 1
    assert model.train_tokens == sum(len(tokenize(text)) + 1 for _, text in train_rows)
    assert_rows([row[:4] for row in actual], unigram_scores(train_rows, eval_rows))
    assert all(-math.inf < row[4] < 0 for row in actual)


def test_only_skip_features_learn_skip_bigram_dependency(spark):
    rng = random.Random(2)
    train_df, eval_df = (
        documents(spark, enumerate(generate_skip_bigram_text(rng) for _ in range(n)))
        for n in (200, 20)
    )

    def compute_gain_per_target(features) -> float:
        scores_df = score_texts(
            eval_df, train_language_model(train_df, features, hash_bits=16)
        )
        return sum(
            score - base for base, score in rows(scores_df, "base_score", "score")
        ) / (20 * 40)

    ngram_features = Features([(1,), (1, 2)], [(1,), (1, 2)])
    assert compute_gain_per_target(NGRAM_AND_SKIP_FEATURES) > compute_gain_per_target(
        ngram_features
    ) + 0.8 * math.log10(20)


def test_next_token_probabilities_sum_to_one(spark):
    rng = random.Random(3)
    train_rows = [
        (doc_id, " ".join(generate_words(rng, 30, 300))) for doc_id in range(100)
    ]
    model = train_language_model(
        documents(spark, train_rows), vocabulary_size=100, hash_bits=10, updates=2
    )
    token_ids = np.arange(len(model.vocabulary.words) + 1)
    masses = np.append(
        model.vocabulary.counts + 0.1,
        model.mass - (model.vocabulary.counts + 0.1).sum(),
    )

    history = np.array([5, 9, 2])
    sequences = np.column_stack([np.tile(history, (len(token_ids), 1)), token_ids])
    gains = model.softmax.gains(sequences.ravel(), np.arange(0, sequences.size + 1, 4))
    gains -= model.softmax.gains(history, np.array([0, 3]))
    assert np.abs(gains).max() > 0.01
    assert (10**gains * masses / model.mass).sum() == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize("words", [2, NUM_OUTCOMES, NUM_OUTCOMES + 1, 3000])
def test_class_path_probabilities_multiply_to_unigram_probability(words):
    masses = np.random.default_rng(0).permutation(1 / np.arange(1, words + 1) ** 1.5)
    classes = WordClasses.of(masses)
    positions, slots = classes.inner_choices(np.arange(words))
    within_class = np.exp(
        np.bincount(positions, np.log(classes.shares.take(slots)), minlength=words)
    )
    assert classes.shares[0, classes.main_classes] * within_class == pytest.approx(
        masses / masses.sum(), rel=1e-4
    )
    untrained = ClassSoftmax.untrained(masses, NGRAM_AND_SKIP_FEATURES, hash_bits=8)
    assert untrained.gains(np.arange(words), np.array([0, words])) == pytest.approx(
        0, abs=1e-3
    )


def test_training_and_scoring_handle_empty_input(spark):
    model = train_language_model(documents(spark, []), hash_bits=8)
    assert score_texts(documents(spark, []), model).isEmpty()
    assert_rows(
        score_texts(documents(spark, [(1, "a b")]), model), [(1, 3, 0, 0.0, 0.0)]
    )
