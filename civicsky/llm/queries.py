"""Predefined corpus queries. Each runs one operator over full tables in a directory and returns per-document results.

Large outputs, such as texts and span lists, are hashed so that results can be compared across runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicsky.llm import (
    chat,
    decontamination,
    language_id,
    language_model,
    mixing,
    near_duplicates,
    personal_data,
    quality,
    substrings,
    token_files,
)
from civicsky.llm.encoding import Encoder, resolve_tokenizer_path
from civicsky.llm.token_shards import ShardLayout
from civicsky.llm.words import WORD
from civicsky.scratch import new_scratch_folder

TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def standard_encoder() -> Encoder:
    return Encoder(
        resolve_tokenizer_path(TOKENIZER_FILENAME), by_word=True, fold_words=True
    )


def standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix with cyclic source weights (5, 2, 1), a 150% word budget and at most two copies per document."""
    return mixing.plan_mix(
        docs,
        mixing.assign_cyclic_weights(docs, (5, 2, 1)),
        total_share=1.5,
        max_repeats=2,
    )


def token_round_trip(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Write token files (to the shared scratch folder by default) and read back per-document metadata."""
    folder = folder or new_scratch_folder(docs.sparkSession, "tokens")
    token_files.write_token_files(
        docs, folder, standard_encoder(), ShardLayout(EOS_TOKEN_ID)
    )
    return token_files.read_token_files(docs.sparkSession, folder, with_ids=False).drop(
        "shard"
    )


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Format conversations as training windows and compute per-conversation digests from those windows."""
    return chat.digest_conversations(
        chat.format_conversations(conversations, standard_encoder())
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items matched."""
    contamination = decontamination.measure_contamination(
        _documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.array_sort(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix, with its source's size and target."""
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    plan = standard_mix(_documents(spark, data_dir))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20 or more words and return word counts and a hash of each document's remaining text."""
    normalized_text = F.array_join(F.regexp_extract_all("text", F.lit(WORD), 0), " ")
    deduplicated = substrings.deduplicate_substrings(
        _documents(spark, data_dir), min_words=20
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash for the four high-confidence kinds."""
    high_confidence_kinds = [
        recognizer.kind for recognizer in personal_data.HIGH_CONFIDENCE_RECOGNIZERS
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column | str) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    return personal_data.find_personal_data(_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        serialize_spans("spans").alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained on 6/7 of the corpus."""
    docs = _documents(spark, data_dir)
    held_out = _is_held_out(folds=7)
    model = language_model.train_language_model(docs.filter(~held_out))
    return language_model.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and a Jaccard threshold of 0.85."""
    return near_duplicates.group_near_duplicates(
        _documents(spark, data_dir), percent=85
    )


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position, length and checksum in the corpus token files."""
    return token_round_trip(_documents(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on 3/4 of the labeled documents."""
    docs = _documents(spark, data_dir)
    held_out = _is_held_out(folds=4)
    predictions = language_id.identify_languages(
        docs, language_id.train_language_classifier(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text measures and whether it passes the fixed rules and per-group outlier checks."""
    measure_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality.evaluate_quality(_documents(spark, data_dir)).select(
        "doc_id",
        *measure_cols,
        "base_failed",
        "kept",
        F.array_join("failed_signals", ",").alias("failed_signals"),
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _is_held_out(folds: int) -> Column:
    """Flag one of `folds` hash buckets of doc_id as the holdout set. Rows with a null doc_id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(2)
