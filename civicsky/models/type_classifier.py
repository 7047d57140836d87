"""Decision list classifier that predicts a complaint's type from its descriptor and agency.

Each feature (a unigram, a bigram, the agency, or the agency crossed with either n-gram) yields a rule
that predicts its most frequent type. A complaint is assigned the type of its most reliable matching rule.
Unlike a model that scores every type, this needs one lookup per feature regardless of the number of types.
See D. Yarowsky, "Decision Lists for Lexical Ambiguity Resolution", ACL 1994.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicsky.functions.stats import most_frequent, total
from civicsky.functions.text import normalize_words
from civicsky.operators.skew import join_lookup
from civicsky.scratch import materialize, releases_scratch

STAGED_COLUMNS = (
    "unique_key",
    "complaint_date",
    "complaint_type",
    "descriptor",
    "agency",
)


@releases_scratch
def propose_types(staged: DataFrame, first_day: date) -> DataFrame:
    """Predict types for unlabeled complaints and, for validation, all those filed on or after `first_day`."""
    label = F.nullif("complaint_type", F.lit(""))
    complaints_df = materialize(
        staged.select(
            "unique_key",
            "agency",
            normalize_words(F.col("descriptor")).alias("words"),
            label.alias("actual_type"),
            (F.col("complaint_date") < F.lit(first_day)).alias("is_past"),
        )
    )
    is_training_row = F.col("is_past") & F.col("actual_type").isNotNull()
    rules_df = materialize(learn_rules(complaints_df.filter(is_training_row)))
    return apply_rules(complaints_df.filter(~is_training_row), rules_df).select(
        "unique_key", "predicted_type", "actual_type"
    )


def learn_rules(train_df: DataFrame) -> DataFrame:
    """Learn one rule per feature from rows with `agency`, `words` and `actual_type`."""
    text_counts_df = train_df.groupBy("agency", "words", "actual_type").count()
    feature_counts_df = (
        _explode_hashed_features(text_counts_df)
        .groupBy("clue", "actual_type")
        .agg(total("count").alias("votes"))
    )
    # Use precision minus roughly one standard error so that rare features do not rank first by chance.
    reliability = (F.max("votes") - F.sqrt(F.max("votes"))) / F.sum("votes")
    return feature_counts_df.groupBy("clue").agg(
        most_frequent("actual_type", "votes").alias("predicted_type"),
        reliability.alias("reliability"),
    )


def apply_rules(df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Add `predicted_type` to rows with `agency` and `words`, classifying each distinct pair once.

    `rules_df` must be materialized. The empty n-gram's rule, which would match every text, is the default.
    """
    is_default = F.col("clue") == F.xxhash64(F.lit(""))
    df = df.withColumn("text_id", F.xxhash64("words", "agency"))
    texts_df = materialize(df.select("text_id", "agency", "words").distinct())
    features_df = (
        _explode_hashed_features(texts_df).select("text_id", "clue").filter(~is_default)
    )
    predictions_df = (
        join_lookup(features_df, rules_df, ["clue"])
        .filter(F.col("reliability").isNotNull())
        .groupBy("text_id")
        .agg(most_frequent("predicted_type", "reliability").alias("predicted_type"))
    )
    default_type = rules_df.filter(is_default).select("predicted_type").scalar()
    classified_df = join_lookup(df, materialize(predictions_df), ["text_id"]).drop(
        "text_id"
    )
    return classified_df.withColumn(
        "predicted_type", F.coalesce("predicted_type", default_type)
    )


def _explode_hashed_features(texts_df: DataFrame) -> DataFrame:
    """Return one row per text and hashed feature, including the empty n-gram so that a rule always matches."""

    def hash_features(ngram: Column) -> Column:
        return F.array(F.xxhash64(ngram), F.xxhash64(ngram, F.col("agency")))

    bigrams = F.regexp_extract_all("words", F.lit(r"(?<![^ ])(?=([^ ]+ [^ ]+))"), 1)
    ngrams = F.concat(F.array(F.lit("")), F.split("words", " "), bigrams)
    return texts_df.withColumn(
        "clue",
        F.explode(F.array_distinct(F.flatten(F.transform(ngrams, hash_features)))),
    )
