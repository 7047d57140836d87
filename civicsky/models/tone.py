"""Lexicon-based sentiment scoring of complaint descriptors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicsky.functions.stats import total
from civicsky.plans.mart import BOROUGH_DAY, with_weather
from civicsky.plans.slicers import SLICERS, UNSET

STAGED_COLUMNS = (*BOROUGH_DAY, "descriptor")
NO_READING = "No reading"

# Sentiment words and phrases, grouped by weight. Words that only describe the problem, such as
# 'broken' or 'noise', are excluded because they would measure the complaint type mix, not sentiment.
SENTIMENT_LEXICON = {
    -3: (
        "appalling",
        "awful",
        "disgusting",
        "fed up",
        "furious",
        "horrible",
        "terrible",
        "unacceptable",
    ),
    -2: (
        "angry",
        "frustrated",
        "ignored",
        "no one",
        "no response",
        "nobody",
        "rude",
        "useless",
        "worst",
    ),
    -1: (
        "again",
        "annoying",
        "bad",
        "second time",
        "slow",
        "still",
        "third time",
        "urgent",
        "worse",
    ),
    1: ("better", "fine", "good", "please", "prompt", "quick"),
    2: (
        "appreciate",
        "appreciated",
        "friendly",
        "helpful",
        "polite",
        "thank you",
        "thanks",
    ),
    3: ("excellent", "grateful", "great", "wonderful"),
}
# Terms that keep their polarity after a negation, as in 'not fixed again'.
NON_NEGATABLE_TERMS = (
    "again",
    "no one",
    "no response",
    "nobody",
    "please",
    "second time",
    "still",
    "third time",
)

# A negation, or a word ending in n't, applies to the next NEGATION_WINDOW tokens within the same clause.
NEGATIONS = ("cannot", "hardly", "never", "no", "not")
NEGATION_WINDOW = 3
CLAUSE_DELIMITERS = ("but", *".,;:!?\n")

# 'Not good' is milder than 'bad', so negation flips a term's sign and halves its weight.
_NEGATION_FACTOR = -0.5
# The total weight at which the normalized score reaches half its limit.
_HALF_SATURATION = 2


def score_sentiment(text: Column) -> Column:
    """Return a sentiment score between -1 (negative) and 1 (positive), or 0 if the text has no lexicon terms."""
    term_weights = {
        term: weight for weight, terms in SENTIMENT_LEXICON.items() for term in terms
    }
    weight_map = F.map_from_arrays(
        F.lit(list(term_weights)), F.lit(list(term_weights.values()))
    )
    phrase_pattern = "|".join(term for term in term_weights if " " in term)
    token_pattern = (
        rf"(?:{phrase_pattern})(?!\p{{L}})|\p{{L}}++(?:'\p{{L}}++)*+|[.,;:!?\n]"
    )

    def aggregate_token_scores(tokens: Column) -> Column:
        def score_token(token: Column, index: Column) -> Column:
            is_negated = ~token.isin(*NON_NEGATABLE_TERMS) & _follows_negation(
                tokens, index
            )
            return F.try_element_at(weight_map, token) * F.when(
                is_negated, _NEGATION_FACTOR
            ).otherwise(1.0)

        return F.aggregate(
            F.array_compact(F.transform(tokens, score_token)),
            F.lit(0.0),
            lambda acc, x: acc + x,
            lambda score: score / (F.abs(score) + _HALF_SATURATION),
        )

    # Bind the tokens to a lambda argument so the text is tokenized once, not on every negation lookback.
    normalized_text = F.regexp_replace(F.lower(text), "[’‘ʼ`´]", "'")
    return F.get(
        F.transform(
            F.array(F.regexp_extract_all(normalized_text, F.lit(token_pattern), 0)),
            aggregate_token_scores,
        ),
        0,
    )


def _follows_negation(tokens: Column, index: Column) -> Column:
    is_negated = F.lit(False)
    for distance in range(NEGATION_WINDOW, 0, -1):
        token = F.get(tokens, index - distance)
        is_negated = (
            token.isin(*NEGATIONS)
            | token.endswith("n't")
            | (is_negated & ~token.isin(*CLAUSE_DELIMITERS))
        )
    return is_negated


def aggregate_sentiment_by_slicers(
    staged: DataFrame, daily_weather: DataFrame
) -> DataFrame:
    """Compute mean sentiment and the shares of negative and positive descriptors for every slicer combination.

    Complaints without a descriptor are excluded. `tone_error` is the standard error of the mean, which
    helps distinguish real differences between groups from noise.
    """
    score = F.col("tone")
    metrics = {
        "complaints": F.lit(1),
        "negative": (score < 0).cast("int"),
        "positive": (score > 0).cast("int"),
        "tone_sum": score,
        "tone_squares": score * score,
    }
    daily_df = (
        staged.filter(F.trim("descriptor") != "")
        .withColumn("tone", score_sentiment(F.col("descriptor")))
        .groupBy(*BOROUGH_DAY)
        .agg(*(total(metric).alias(name) for name, metric in metrics.items()))
    )
    enriched_df = with_weather(daily_df, daily_weather, strict_buckets=True).fillna(
        NO_READING, list(SLICERS)
    )
    cube_df = enriched_df.cube(*SLICERS).agg(
        *(total(name).alias(name) for name in metrics)
    )
    n = F.col("complaints")
    mean = F.col("tone_sum") / n
    variance = F.greatest(F.col("tone_squares") / n - mean * mean, F.lit(0.0))
    return cube_df.fillna(UNSET, list(SLICERS)).select(
        *SLICERS,
        "complaints",
        mean.alias("mean_tone"),
        F.sqrt(F.try_divide(variance, n - 1)).alias("tone_error"),
        (F.col("negative") / n).alias("negative_share"),
        (F.col("positive") / n).alias("positive_share"),
    )
