import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from civicsky.llm import language_model, queries
from civicsky.llm.log_bilinear import CONTEXT_TOKENS, DIMENSIONS, LogBilinear
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    ascii_lower,
    generate_words,
    with_conflicting_columns,
    words_of,
)


def tokens_of(text):
    return [*words_of(ascii_lower(text)), None]


@pytest.mark.parametrize("shortlist", [10**6, 20, 0])
def test_counts_and_unigram_scores_match_brute_force(spark, monkeypatch, shortlist):
    monkeypatch.setattr(language_model, "SHORTLIST_TOKENS", shortlist)
    rng = random.Random(0)
    vocabulary = generate_words(0, 900)
    zipf_weights = [1 / rank for rank in range(1, 901)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices(vocabulary, zipf_weights, k=80)) for _ in range(60)),
    ]
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    model = language_model.train_language_model(docs.filter("doc_id % 2 = 0"))
    counts = Counter(token for text in texts[::2] for token in tokens_of(text))
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    assert model.shortlist.value.class_weights.sum() == counts.total() + len(counts) + 1

    scores = collect_by_id(language_model.score_texts(docs, model))
    for doc_id, tokens in enumerate(map(tokens_of, texts)):
        unigram_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        row = scores[doc_id]
        assert (row["n_tokens"], row["n_known"]) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert row["base_score"] == pytest.approx(unigram_score, rel=1e-10)
        assert row["score"] < 0


def test_model_learns_word_order(spark):
    rng = random.Random(0)
    phrases = [" ".join(generate_words(seed, 4)) for seed in range(15)]
    corpus = documents(spark, [(n, rng.choices(phrases, k=200)) for n in range(200)])
    model = language_model.train_language_model(corpus)
    words = " ".join(phrases).split()
    scores = collect_by_id(
        language_model.score_texts(
            documents(spark, [(0, words), (1, words[::-1])]), model
        )
    )
    assert scores[0]["base_score"] == pytest.approx(scores[1]["base_score"])
    assert scores[0]["perplexity"] < 5 and scores[1]["perplexity"] > 60


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, typical):
    held_out_df = queries.language_model_scores(spark, typical).filter("held_out")
    score, base_score = held_out_df.groupBy().sum("score", "base_score").first()
    assert score > base_score


def test_token_probabilities_sum_to_one():
    counts = 5000 // np.arange(1, 3001)
    unlisted_weight = 40
    shortlist = language_model.Shortlist.of(
        np.arange(3000), counts, (counts + 1).sum() + unlisted_weight
    )
    network = LogBilinear.untrained(
        shortlist.class_weights / shortlist.class_weights.sum(), 5, seed=0
    )
    network = replace(network, weights=network.weights * 4)
    class_probs = np.exp(
        network.log_probabilities(np.full((3001, CONTEXT_TOKENS), 3), shortlist.classes)
    )
    within_class_probs = (
        np.append(counts + 1, unlisted_weight)
        / shortlist.class_weights[shortlist.classes]
    )
    assert class_probs @ within_class_probs == pytest.approx(1, abs=1e-5)


def test_noise_contrastive_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    model = LogBilinear.untrained(np.full(6, 1 / 6), 4, seed=0)
    contexts = rng.integers(4, size=(9, CONTEXT_TOKENS))
    classes = rng.integers(6, size=9)
    noise = [0, 4]

    def compute_loss(weights):
        inputs, positions, outputs = np.split(weights.reshape(-1, DIMENSIONS), [4, -6])
        logits = (
            inputs[contexts].reshape(9, -1) @ positions @ outputs.T
            + model.log_priors
            - np.log(2 / 6)
        )
        return (
            np.logaddexp(0, -logits[np.arange(9), classes]).sum()
            + np.logaddexp(0, logits[:, noise]).sum()
        )

    step = rng.normal(0, 1e-6, len(model.weights))
    central_difference = (
        compute_loss(model.weights + step) - compute_loss(model.weights - step)
    ) / 2
    assert model.gradient(contexts, classes, np.array(noise)) @ step == pytest.approx(
        central_difference, rel=1e-3
    )


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    model = language_model.train_language_model(documents(spark, []))
    assert language_model.score_texts(documents(spark, []), model).count() == 0
    scores_df = language_model.score_texts(documents(spark, [(None, "a")] * 2), model)
    assert scores_df.collect() == [(None, 2, 0, 0, 0, 1)] * 2
