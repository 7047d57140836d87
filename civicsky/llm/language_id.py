"""Document-level language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled excerpts. Inference scores every window of every text
in one scan without a shuffle, then averages the window probabilities, weighted by letter count.
"""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicsky.llm.byte_network import (
    PADDING_BYTE,
    Architecture,
    ByteNetwork,
    split_byte_windows,
)
from civicsky.llm.tasks import ColumnBatch, apply_text_udf
from civicsky.llm.words import offsets_to_segment_ids

UNDETERMINED_LANGUAGE = "und"
EXCERPT_CHARS = 512

_LETTER_PATTERN = r"\pL"
_IS_LETTER_BYTE = np.array(
    [
        chr(byte).islower() if byte < 0x80 else byte != PADDING_BYTE
        for byte in range(256)
    ]
)


@dataclass(frozen=True)
class LanguageClassifier:
    """Classifies texts into `languages`. `network` is None if there was no labelled training data."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    def predict(self, texts: pa.Array) -> ColumnBatch:
        if not self.network:
            return {
                "lang_pred": [UNDETERMINED_LANGUAGE] * len(texts),
                "score": np.zeros(len(texts)),
            }
        windows, offsets = split_byte_windows(
            pc.utf8_lower(texts), self.network.architecture.window_bytes
        )
        scores = self.network.probabilities(windows) * (
            _IS_LETTER_BYTE[windows].sum(axis=1, keepdims=True) + 1e-6
        )
        scores = np.add.reduceat(scores, offsets[:-1])
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN)
        return {
            "lang_pred": pc.if_else(
                has_letter,
                pa.array(self.languages).take(scores.argmax(axis=1)),
                UNDETERMINED_LANGUAGE,
            ),
            "score": pc.if_else(
                has_letter, scores.max(axis=1) / scores.sum(axis=1), 0.0
            ),
        }

    def prediction(self, spark: SparkSession) -> Column:
        """Return a struct column (lang_pred, score) computed from the `text` column."""
        return apply_text_udf(spark, self.predict, "lang_pred string, score double")


def train_language_classifier(
    labelled_docs: DataFrame,
    max_examples: int = 8_000,
    steps: int = 600,
    architecture: Architecture = Architecture(),
    seed: int = 0,
) -> LanguageClassifier:
    """Train on one excerpt from each of up to `max_examples` rows (text, lang), with an equal quota per language.

    Rows with a null lang or no letters are ignored, and excerpts are deduplicated. The sample depends
    only on texts and labels, not on ids, row order or partitioning. For many languages, increase the
    number of examples, steps and filters.
    """
    examples = _sample_training_examples(labelled_docs, max_examples, seed)
    if not len(examples):
        return LanguageClassifier((), None)
    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    windows, offsets = split_byte_windows(
        pc.utf8_lower(examples["excerpt"].combine_chunks()), architecture.window_bytes
    )
    rng = np.random.default_rng(seed)
    network = ByteNetwork(architecture, len(languages), rng)
    network.fit(windows, labels[offsets_to_segment_ids(offsets)], steps, rng)
    return LanguageClassifier(tuple(languages), network)


def identify_languages(docs: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    """Predict each row's language from its text alone, returning doc_id, `lang_pred` and its probability, `score`.

    Texts without letters get `und` with score 0, as do all texts if the classifier is untrained.
    Ties are broken by taking the first language in code point order.
    """
    predictions = docs.select(
        "doc_id", classifier.prediction(docs.sparkSession).alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def filter_by_language(
    docs: DataFrame,
    classifier: LanguageClassifier,
    min_score: float = 0.4,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows classified as one of `languages` (default: all trained languages) with at least `min_score`.

    An untrained classifier only filters out texts without letters.
    """
    if not classifier.languages:
        return docs.filter(F.col("text").rlike(_LETTER_PATTERN))
    prediction = classifier.prediction(docs.sparkSession)
    allowed_languages = set(
        classifier.languages if languages is None else languages
    ) - {UNDETERMINED_LANGUAGE}
    return docs.filter(
        prediction["lang_pred"].isin(sorted(allowed_languages))
        & (prediction["score"] >= min_score)
    )


def _sample_training_examples(
    labelled_docs: DataFrame, max_examples: int, seed: int
) -> pa.Table:
    valid_docs = labelled_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    ).select("lang", "text")
    text_hash = F.xxhash64("text", F.lit(seed))
    lang_counts = valid_docs.groupBy("lang").agg(
        F.approx_count_distinct(text_hash).alias("n_texts")
    )
    lang_counts = lang_counts.limit(max_examples + 1).toArrow()
    if len(lang_counts) > max_examples:
        raise ValueError(f"there are more languages than max_examples={max_examples}")
    quota = max_examples // max(len(lang_counts), 1)

    # Downsample each language to about twice its quota first, so a dominant language cannot skew a partition.
    start = F.pmod(
        text_hash, F.greatest(F.length("text") - EXCERPT_CHARS + 1, F.lit(1))
    ).cast("int")
    excerpts = (
        valid_docs.join(
            F.broadcast(labelled_docs.sparkSession.createDataFrame(lang_counts)), "lang"
        )
        .filter((text_hash / 2.0**64 + 0.5) * F.col("n_texts") <= 2 * quota + 20)
        .select("lang", F.substring("text", start + 1, EXCERPT_CHARS).alias("excerpt"))
        .distinct()
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("lang").orderBy(F.xxhash64("excerpt"))
            ),
        )
        .filter(F.col("rank") <= quota)
    )
    return excerpts.toArrow().sort_by([("lang", "ascending"), ("rank", "ascending")])
