"""Quality filtering with adaptive thresholds per language and source.

Document signals are aggregated into quantile sketches. Each group's quartiles define interquartile range
(IQR) outlier bounds, and documents outside them are rejected. Unlike a fixed percentile cutoff, this
rejects nothing when a group has no outliers.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicsky.llm import sketches
from civicsky.llm.tasks import apply_text_udf
from civicsky.llm.text_measures import MEASURES_SCHEMA, measure_texts
from civicsky.operators.skew import materialize_lookup, with_group_stats
from civicsky.scratch import materialize

# Documents that are too short or too repetitive always fail and are excluded from their group's quartiles.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Signals are noisier below this word count, so the outlier bounds widen with the standard error.
STEADY_WORDS = 100


@dataclass(frozen=True)
class Signal:
    """A quality signal defined as the ratio of two text measures.

    Outlier bounds are at least `tolerance` beyond the quartiles, since the IQR can be zero.
    """

    name: str
    part: str
    whole: str
    tolerance: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return F.try_divide(self.part, self.whole)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 1.5, two_sided=True),
    Signal("symbols", "n_symbols", "word_chars", 0.04),
    Signal("letterless_words", "n_letterless_words", "n_words", 0.15),
    Signal("capital_words", "n_capital_words", "n_words", 0.2),
    Signal("echoed_words", "n_echo_words", "n_words", 0.15),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.3),
    Signal("repeated_words", "n_repeat_words", "n_words", 0.25),
)


def evaluate_quality(
    docs: DataFrame, iqr_multiplier: float = 3.0, min_group_docs: int = 30
) -> DataFrame:
    """Return each row's doc_id, text_hash, text measures, `base_failed`, `failed_signals` and `kept` flag.

    Outlier bounds are `iqr_multiplier` IQRs beyond the quartiles of the document's (lang, source) group. Groups
    with fewer than `min_group_docs` documents fall back to the merged sketches of their language, then of the
    corpus. A null lang or source is a regular grouping value. Duplicate rows are each counted and evaluated.
    """
    measures = apply_text_udf(docs.sparkSession, measure_texts, MEASURES_SCHEMA)
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    doc_measures = materialize(
        docs.select(
            "doc_id",
            "lang",
            "source",
            F.xxhash64("text").alias("text_hash"),
            measures.alias("measures"),
        )
        .select(
            "doc_id",
            "text_hash",
            "measures.*",
            _null_safe_key("group", "lang", "source"),
            _null_safe_key("language", "lang"),
        )
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive)
    )
    failed_signals = F.array_compact(
        F.array(
            *(
                F.when(_is_outlier(signal, iqr_multiplier), signal.name)
                for signal in SIGNALS
            )
        )
    )
    return (
        with_group_stats(
            doc_measures,
            _group_quartiles(doc_measures, min_group_docs),
            "group",
            "left",
        )
        .withColumn("failed_signals", failed_signals)
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_signals") == 0))
        .drop("group", "language", "quartiles")
    )


def filter_by_quality(
    docs: DataFrame, iqr_multiplier: float = 3.0, min_group_docs: int = 30
) -> DataFrame:
    """Drop the rows rejected by `evaluate_quality`, matching on doc_id and text hash."""
    evaluated = evaluate_quality(docs, iqr_multiplier, min_group_docs)
    rejected = materialize_lookup(
        evaluated.filter(~F.col("kept")).select("doc_id", "text_hash").distinct()
    )
    join_condition = docs["doc_id"].eqNullSafe(rejected["doc_id"]) & (
        F.xxhash64(docs["text"]) == rejected["text_hash"]
    )
    return docs.join(rejected, join_condition, "left_anti")


def _null_safe_key(name: str, *columns: str) -> Column:
    """Combine the columns into a single non-null join key."""
    return F.to_json(F.struct(*columns)).alias(name)


def _group_quartiles(doc_measures: DataFrame, min_group_docs: int) -> DataFrame:
    """Return every signal's `quartiles` per `group`, using the finest aggregation level with enough documents."""
    signal_values = F.explode(
        F.create_map(
            *(expr for signal in SIGNALS for expr in (F.lit(signal.name), signal.value))
        )
    )
    signals = doc_measures.filter(~F.col("base_failed")).select(
        "group",
        "language",
        F.lit(0).alias("corpus"),
        signal_values.alias("signal", "value"),
    )
    levels = ["group", "language", "corpus"]
    group_sketches = materialize(
        sketches.build_quantile_sketches(signals, [*levels, "signal"], "value")
    )

    groups = group_sketches.select(*levels).distinct()
    for level in levels:
        groups = groups.join(
            _quartiles(group_sketches, level).toDF(
                level, f"{level}_docs", f"of_{level}"
            ),
            level,
        )
    eligible_quartiles = (
        F.when(F.col(f"{level}_docs") >= min_group_docs, F.col(f"of_{level}"))
        for level in levels
    )
    return groups.select(
        "group", F.coalesce(*eligible_quartiles, "of_corpus").alias("quartiles")
    )


def _quartiles(group_sketches: DataFrame, level: str) -> DataFrame:
    keys = [level, "signal"]
    quartiles = sketches.estimate_quantiles(
        sketches.merge(group_sketches, keys), keys, {"lower": 0.25, "upper": 0.75}
    )

    def pivot_quartiles(signal: Signal) -> Column:
        matches_signal = F.col("signal") == signal.name
        return F.struct(
            *(
                F.max(F.when(matches_signal, F.col(name))).alias(name)
                for name in ("lower", "upper")
            )
        )

    return quartiles.groupBy(level).agg(
        F.max("count"),
        F.struct(*(pivot_quartiles(signal).alias(signal.name) for signal in SIGNALS)),
    )


def _is_outlier(signal: Signal, iqr_multiplier: float) -> Column:
    q1, q3 = (F.col("quartiles")[signal.name][name] for name in ("lower", "upper"))
    noise_factor = F.sqrt(
        F.greatest(F.try_divide(F.lit(STEADY_WORDS), "n_words"), F.lit(1.0))
    )
    margin = (
        F.greatest(iqr_multiplier * (q3 - q1), F.lit(signal.tolerance)) * noise_factor
    )
    too_high = signal.value > q3 + margin
    return too_high | (signal.value < q1 - margin) if signal.two_sided else too_high
