"""Corpus pipeline: language filtering, near-deduplication, decontamination, source mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last return unmodified rows of `documents`, including any extra columns. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from civicsky.llm import decontamination, language_id, mixing, near_duplicates, queries
from civicsky.scratch import ScratchScope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not confidently classified as a labeled language."""
    return language_id.filter_by_language(
        docs, language_id.train_language_classifier(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping one row with the smallest doc_id per cluster."""
    return near_duplicates.drop_near_duplicates(docs, percent=80)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each row zero, one or two times so that every source, including null, reaches its target weight."""
    return mixing.apply_mix(docs, queries.standard_mix(docs))


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token files and read back doc_id, start, n_tokens and ids_crc32."""
    return queries.token_round_trip(docs, folder)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results as Parquet.

    Token files are written to `token_folder`, which must be new, or to the shared scratch directory by default.
    """
    *selection_stages, (_, output_stage) = STAGES
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in selection_stages:
        with ScratchScope() as scope:
            docs = scope.keep(stage(spark, docs, sf_dir))
    return output_stage(spark, docs, sf_dir, token_folder)
