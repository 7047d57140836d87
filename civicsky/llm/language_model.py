"""Score texts with a class-factored log-bilinear language model trained on the full corpus.

Texts are tokenized into ASCII-lowercased words plus an end token, each identified by a 64-bit hash. The network
predicts a token's class, and probabilities within a class use add-one smoothed counts. Frequent tokens get
their own classes, and all unseen tokens count as one out-of-vocabulary token, so probabilities sum to one.

The vocabulary is a DataFrame with no size limit. Only a bounded shortlist of the most frequent tokens is
broadcast, which also keeps hot keys out of the join that looks up the counts of the remaining tokens.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicsky.llm.log_bilinear import CONTEXT_TOKENS, AdagradTrainer, LogBilinear
from civicsky.llm.tasks import (
    ColumnBatch,
    map_batches,
    apply_text_udf,
    text_or_empty,
    iter_text_slices,
)
from civicsky.llm.words import (
    Words,
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    totals,
)
from civicsky.scratch import materialize

# Maximum number of tokens to broadcast, at 20 bytes each.
SHORTLIST_TOKENS = 1_000_000

SINGLE_TOKEN_CLASSES = 192
SHARED_CLASSES = 63
EMBEDDED_TOKENS = 2048
LEARNING_RATE = 0.15

_END = 0
_TEXT_SCORES_SCHEMA = "n_tokens long, n_listed long, log_counts double, log_rest double, unlisted array<long>"


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens for a batch of texts: text `i` has `distinct[ids[offsets[i]:offsets[i + 1]]]`."""

    distinct: np.ndarray
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        words = Words.of(texts, lower=True)
        distinct = np.append(words.vocabulary_hashes().view(np.int64), _END)
        return cls(
            distinct,
            np.insert(words.ids, words.offsets[1:], len(distinct) - 1),
            lengths_to_offsets(words.counts + 1),
        )


@dataclass(frozen=True)
class Shortlist:
    """Sorted `tokens` with their counts, classes and embedding indices, plus a fallback entry for unlisted tokens."""

    tokens: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    inputs: np.ndarray
    class_weights: np.ndarray

    @classmethod
    def of(cls, tokens: np.ndarray, counts: np.ndarray, total_weight: int) -> Self:
        token_order = np.argsort(tokens)
        tokens = tokens[token_order]
        counts = counts[token_order]
        count_order = np.argsort(-counts, kind="stable")
        ranks = np.argsort(count_order)
        # Single-token classes come first, then frequency bins of about equal weight, then one for unlisted tokens.
        cumulative_counts = lengths_to_offsets(counts[count_order])
        bin_ids = SINGLE_TOKEN_CLASSES + cumulative_counts[
            ranks
        ] * SHARED_CLASSES // max(cumulative_counts[-1], 1)
        labels = np.append(
            np.where(ranks < SINGLE_TOKEN_CLASSES, ranks, bin_ids),
            SINGLE_TOKEN_CLASSES + SHARED_CLASSES,
        )
        classes = np.unique(labels, return_inverse=True)[1]
        weights = np.bincount(
            classes, np.append(counts + 1, total_weight - (counts + 1).sum())
        )
        # Embedding index 0 marks the start of a text. Tokens without their own embedding use that of their class.
        ranks = np.append(ranks, EMBEDDED_TOKENS)
        inputs = 1 + np.where(ranks < EMBEDDED_TOKENS, len(weights) + ranks, classes)
        return cls(
            tokens,
            np.append(counts, 0),
            classes.astype(np.int16),
            inputs.astype(np.int16),
            weights,
        )

    def entries(self, tokens: Tokens) -> np.ndarray:
        """Return the shortlist index of each token, in text order."""
        indices = np.searchsorted(self.tokens, tokens.distinct)
        is_listed = np.append(self.tokens, _END)[indices] == tokens.distinct
        return np.where(is_listed, indices, len(self.tokens))[tokens.ids]

    def examples(
        self, entries: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's context (embedding indices of the preceding tokens in its text) and target class."""
        positions = np.arange(len(entries)) + CONTEXT_TOKENS * (
            offsets_to_segment_ids(offsets) + 1
        )
        padded = np.zeros(positions[-1] + 1, np.int16)
        padded[positions] = self.inputs[entries]
        contexts = np.stack(
            [padded[positions - lag] for lag in range(CONTEXT_TOKENS, 0, -1)], axis=1
        )
        return contexts, self.classes[entries]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `vocabulary` holds counts for the corpus's `n_distinct` tokens, which sum to `n_tokens`."""

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    shortlist: Broadcast
    network: LogBilinear


def train_language_model(
    docs: DataFrame, steps: int = 3, seed: int = 0
) -> LanguageModel:
    """Count all tokens in `docs` and train for one epoch.

    The texts are hashed into `steps` shards. For each shard, every task trains the network on its own
    partition and the results are averaged, so the weights depend slightly on the input partitioning.
    Duplicate rows count each time. With empty input, every token is unseen and has probability one.
    """
    texts = docs.select(text_or_empty())
    partial_counts = map_batches(texts, _count_tokens, "token long, count long")
    vocabulary = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )

    # Bucket counts into at most 512 log-scale bands; the shortlist takes as many of the top bands as fit.
    band = F.floor(F.log2("count") * 8)
    bands = vocabulary.groupBy(band.alias("band")).agg(
        F.count("*").alias("distinct"), F.sum("count").alias("tokens")
    )
    bands = bands.toArrow().sort_by([("band", "descending")])
    n_distinct, n_tokens = (
        int(bands[name].to_numpy().sum()) for name in ("distinct", "tokens")
    )
    top_bands = bands["band"].to_numpy()[
        np.cumsum(bands["distinct"].to_numpy()) <= SHORTLIST_TOKENS
    ]
    top_tokens = vocabulary.filter(band.isin(top_bands.tolist())).toArrow()
    shortlist = Shortlist.of(
        top_tokens["token"].to_numpy(),
        top_tokens["count"].to_numpy(),
        n_tokens + n_distinct + 1,
    )

    priors = shortlist.class_weights / shortlist.class_weights.sum()
    network = LogBilinear.untrained(priors, int(shortlist.inputs.max()) + 1, seed)
    broadcast_shortlist = docs.sparkSession.sparkContext.broadcast(shortlist)
    for step in range(steps):
        shard = texts.filter(F.pmod(F.xxhash64("text"), F.lit(steps)) == step)
        network = _train_step(network, shard, broadcast_shortlist, step, seed)
    return LanguageModel(vocabulary, n_tokens, n_distinct, broadcast_shortlist, network)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's doc_id, n_tokens, n_known (tokens seen in training) and two log10 probabilities of its text.

    `score` comes from the model and determines `perplexity`; `base_score` is an add-one unigram baseline.
    An empty text consists of just the end token. Each row is scored independently, regardless of its doc_id.
    """
    shortlist = model.shortlist
    network = model.network
    scores = apply_text_udf(
        docs.sparkSession,
        lambda texts: _score_batch(texts, shortlist.value, network),
        _TEXT_SCORES_SCHEMA,
    )
    scored_docs = materialize(
        docs.select("doc_id", scores.alias("scores")).select(
            "doc_id", "scores.*", F.monotonically_increasing_id().alias("row")
        )
    )
    rare_token_stats = (
        scored_docs.select("row", F.explode("unlisted").alias("token"))
        .join(model.vocabulary, "token")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") + 1)).alias("log_rare_counts"),
        )
    )
    log_counts = F.col("log_counts") + F.coalesce("log_rare_counts", F.lit(0.0))
    log_total = F.log10(F.lit(model.n_tokens + model.n_distinct + 1))
    score = log_counts + F.col("log_rest")
    return scored_docs.join(rare_token_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_listed") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    for batch in iter_text_slices(batches):
        tokens = Tokens.of(batch["text"])
        yield {"token": tokens.distinct, "count": np.bincount(tokens.ids)}


def _train_step(
    network: LogBilinear, texts: DataFrame, shortlist: Broadcast, step: int, seed: int
) -> LogBilinear:
    """Train a copy of the network on each partition and average the parameters, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        rng = np.random.default_rng([seed, step, TaskContext.get().partitionId()])
        trainer = AdagradTrainer(network, LEARNING_RATE / (step + 1), rng)
        for batch in iter_text_slices(batches):
            tokens = Tokens.of(batch["text"])
            trainer.learn(
                *shortlist.value.examples(
                    shortlist.value.entries(tokens), tokens.offsets
                )
            )
        if trainer.n_tokens:
            yield {"n_tokens": [trainer.n_tokens], "weights": [trainer.model.weights]}

    avg_weights = (
        map_batches(texts, train_partition, "n_tokens long, weights array<float>")
        .select("n_tokens", F.posexplode("weights").alias("place", "weight"))
        .groupBy("place")
        .agg(
            (
                F.sum(F.col("weight").cast("double") * F.col("n_tokens"))
                / F.sum("n_tokens")
            ).alias("weight")
        )
        .toArrow()
        .sort_by("place")
    )
    return (
        replace(network, weights=avg_weights["weight"].to_numpy().astype(np.float32))
        if len(avg_weights)
        else network
    )


def _score_batch(
    texts: pa.Array, shortlist: Shortlist, network: LogBilinear
) -> ColumnBatch:
    """Compute each text's log probability terms, except the count terms of tokens outside the shortlist."""
    tokens = Tokens.of(texts)
    entries = shortlist.entries(tokens)
    contexts, classes = shortlist.examples(entries, tokens.offsets)
    log_rest = (
        network.log_probabilities(contexts, classes) / np.log(10)
        - np.log10(shortlist.class_weights)[classes]
    )
    is_unlisted = entries == len(shortlist.tokens)
    return {
        "n_tokens": np.diff(tokens.offsets),
        "n_listed": totals(~is_unlisted, tokens.offsets),
        "log_counts": np.add.reduceat(
            np.log10(shortlist.counts[entries] + 1), tokens.offsets[:-1]
        ),
        "log_rest": np.add.reduceat(log_rest, tokens.offsets[:-1]),
        "unlisted": to_list_array(
            tokens.distinct[tokens.ids[is_unlisted]],
            lengths_to_offsets(is_unlisted)[tokens.offsets],
        ),
    }
