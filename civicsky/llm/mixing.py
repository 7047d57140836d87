"""Resample sources to target mixture weights using pivotal dependent rounding.

All documents in a source have the same expected number of copies, whose fractional part is the probability
of one extra copy. Pairs of unresolved documents randomly transfer expected word count until one probability
reaches 0 or 1, preserving their expectations and their total. Bounded groups are rounded in parallel and
pass their one unresolved document up a reduction tree, so each source is within half a document of its target.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicsky.llm.tasks import ship_library, text_or_empty
from civicsky.llm.words import WORD
from civicsky.operators.ordering import with_row_index
from civicsky.operators.skew import materialize_lookup, with_group_stats
from civicsky.scratch import ScratchScope, materialize

# Target number of documents per node of the reduction tree.
FAN_IN = 1024

# Size assigned to documents without words, so that rounding preserves their probabilities too.
_MIN_SIZE = 1e-6
_ROUNDING_TOLERANCE = 1e-12


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign the weights in `pattern` round-robin to the sources, sorted in code point order with null last."""
    sources = with_row_index(
        materialize(docs.select("source").distinct()), F.col("source").asc_nulls_last()
    )
    weights = F.array(*(F.lit(float(weight)) for weight in pattern))
    return sources.select(
        "source",
        weights[(F.col("row_index") % len(pattern)).cast("int")].alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each document: doc_id, source, size, source_size, target and copies.

    Sizes and targets are in words. A budget of `total_share` of all words is allocated by `weights` (source,
    weight). Each source is capped at `max_repeats` times its size, and the excess is redistributed.
    Null is a regular source, sources without a positive weight are excluded, and duplicate weights are
    summed. Rows with the same doc_id and source, including nulls, form one document with their total size.
    The result depends on the rows and `seed`, not on row order or partitioning.
    """
    with ScratchScope() as scope:
        word_count = F.regexp_count(text_or_empty(), F.lit(WORD))
        doc_sizes = materialize(
            docs.groupBy("doc_id", "source").agg(F.sum(word_count).alias("size"))
        )
        sources = materialize(_join_source_weights(doc_sizes, weights))
        targets = sources.withColumn(
            "target", _compute_target_size(sources, total_share, max_repeats)
        )

        expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
        doc_hash = F.xxhash64("doc_id", "source", F.lit(seed))
        leaves = with_group_stats(
            doc_sizes.select("*", _source_key()), targets, "key"
        ).select(
            *doc_sizes.columns,
            "source_size",
            "target",
            F.floor(expected_copies).alias("sure"),
            (expected_copies - F.floor(expected_copies)).alias("chance"),
            doc_hash.alias("lot"),
            F.pmod(doc_hash, F.ceil(F.col("n_docs") / FAN_IN)).alias("node"),
        )
        rounded = _round_by_tree_reduction(
            leaves, sources.agg(F.max("n_docs")).first()[0] or 0
        )
        copies = F.col("sure") + F.round("chance").cast("long")
        return scope.keep(
            rounded.select(
                *doc_sizes.columns, "source_size", "target", copies.alias("copies")
            )
        )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row of `docs`, unchanged, as many times as the plan from `plan_mix` specifies."""
    selected = materialize_lookup(
        plan.filter(F.col("copies") > 0).select("doc_id", "source", "copies")
    )
    join_condition = docs["doc_id"].eqNullSafe(selected["doc_id"]) & docs[
        "source"
    ].eqNullSafe(selected["source"])
    copies = F.array_repeat(F.struct(docs["*"]), selected["copies"].cast("int"))
    return docs.join(selected, join_condition).select(F.inline(copies))


def _source_key() -> Column:
    """Encode the source as a non-null join key."""
    return F.to_json(F.struct("source")).alias("key")


def _join_source_weights(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    sources = doc_sizes.groupBy(_source_key()).agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    )
    source_weights = weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    return sources.join(source_weights, "key", "left").withColumn(
        "weight", F.greatest("weight", F.lit(0.0))
    )


def _compute_target_size(
    sources: DataFrame, total_share: float, max_repeats: int
) -> Column:
    """Compute targets by water-filling: raise the words per unit weight until no more sources reach their cap."""
    max_size = F.col("source_size") * float(max_repeats)
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= max_size
        remaining_words, uncapped_weight = sources.agg(
            F.sum("source_size") * total_share
            - F.sum(F.when(is_capped, max_size).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            return F.least(F.col("weight") * words_per_weight, max_size)
        words_per_weight = remaining_words / uncapped_weight


def _round_by_tree_reduction(
    unresolved: DataFrame, max_docs_per_source: int
) -> DataFrame:
    """Round probabilities one tree level at a time. At most one document per source keeps a fractional `chance`."""
    is_fractional = (F.col("chance") > 0) & (F.col("chance") < 1)
    resolved_by_level = []
    while True:
        rounded = materialize(
            _round_within_nodes(unresolved, level=len(resolved_by_level))
        )
        if FAN_IN ** (len(resolved_by_level) + 1) >= max_docs_per_source:
            return reduce(DataFrame.union, resolved_by_level, rounded)
        resolved_by_level.append(rounded.filter(~is_fractional))
        unresolved = rounded.filter(is_fractional).withColumn(
            "node", F.floor(F.col("node") / FAN_IN)
        )


def _round_within_nodes(unresolved: DataFrame, level: int) -> DataFrame:
    def round_node(node: pa.Table) -> pa.Table:
        node = node.sort_by([("lot", "ascending"), ("doc_id", "ascending")])
        rng = np.random.default_rng([level, node["lot"][0].as_py() % 2**64])
        probs = pivotal_rounding(
            node["chance"].to_numpy(), node["size"].to_numpy(), rng
        )
        return node.set_column(
            node.schema.get_field_index("chance"), node.field("chance"), pa.array(probs)
        )

    ship_library(unresolved.sparkSession)
    return unresolved.groupBy("source", "node").applyInArrow(
        round_node, unresolved.schema
    )


def pivotal_rounding(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round all but at most one probability to 0 or 1, preserving each expectation and `sum(probs * sizes)`."""
    probs = probs.copy()
    sizes = np.maximum(sizes, _MIN_SIZE)
    while len(unresolved := np.flatnonzero((probs > 0) & (probs < 1))) > 1:
        left, right = unresolved[:-1:2], unresolved[1::2]
        max_increase = np.minimum(
            (1 - probs[left]) * sizes[left], probs[right] * sizes[right]
        )
        max_decrease = np.minimum(
            probs[left] * sizes[left], (1 - probs[right]) * sizes[right]
        )
        delta = np.where(
            rng.random(len(left)) * (max_increase + max_decrease) < max_decrease,
            max_increase,
            -max_decrease,
        )
        probs[left] += delta / sizes[left]
        probs[right] -= delta / sizes[right]
        probs = np.where(
            np.abs(probs - probs.round()) < _ROUNDING_TOLERANCE, probs.round(), probs
        )
    return probs
