"""Pagination checks for complaint feed fetch attempts.

A valid page covers one position per record, from its offset up to its end offset (`reach`).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicsky import rules
from civicsky.functions.stats import total
from civicsky.scratch import materialize, releases_scratch
from civicsky.sources import complaint_feed, outcomes

# Offsets are 32-bit, so this bounds both the blocks per attempt and the offsets per block.
_BLOCK = 2**16


def check_completeness(
    pages: DataFrame, page_size: int = rules.FEED_PAGE_SIZE
) -> DataFrame:
    """Report whether each attempt reached the end of the feed without gaps and, if not, its resume offset.

    The first valid page with fewer than `page_size` records marks the end. A successful retry covers a failed request.
    """
    is_last_page = ~outcomes.is_rejected() & (F.col("records") < page_size)
    offsets = materialize(
        complaint_feed.audit(pages)
        .groupBy("attempt_id", "page_offset")
        .agg(
            F.max("records").alias("records"),
            F.min(F.when(is_last_page, _page_end_offset())).alias("final_reach"),
        )
    )
    end_offsets = offsets.groupBy("attempt_id").agg(
        (F.count("final_reach") > 0).alias("ended"),
        F.coalesce(F.min("final_reach"), F.max(_page_end_offset())).alias("end_offset"),
    )
    newly_covered = F.least(_page_end_offset(), "end_offset") - F.greatest(
        "page_offset", "covered_before"
    )
    missing_count = F.greatest("end_offset", F.lit(0)) - F.sum(
        F.greatest(newly_covered, F.lit(0))
    )
    first_gap = F.min(
        F.when(F.col("page_offset") > F.col("covered_before"), F.col("covered_before"))
    )
    max_covered_offset = F.max(F.greatest("covered_before", _covered_end_offset()))
    is_complete = F.col("ended") & (missing_count == 0)
    return (
        _with_covered_before(offsets)
        .join(end_offsets, "attempt_id")
        .groupBy("attempt_id", "ended", "end_offset")
        .agg(
            missing_count.alias("missing_positions"),
            is_complete.alias("complete"),
            F.when(~is_complete, F.least(first_gap, max_covered_offset)).alias(
                "resume_offset"
            ),
        )
    )


@releases_scratch
def audit(pages: DataFrame) -> DataFrame:
    """Count duplicate valid pages, duplicate complaints and skipped positions per attempt.

    The feed uses offset pagination, so newly arriving complaints shift records between pages.
    Placeholder keys do not identify a complaint and are counted separately, as are failed requests.
    """
    key = F.col("unique_key")
    is_valid_page = ~outcomes.is_rejected()
    valid_key = F.when(~key.isin(*rules.PLACEHOLDER_KEYS), key)
    parsed = materialize(
        complaint_feed.parse(pages, "struct<unique_key:string>").select(
            "attempt_id",
            "page_offset",
            "outcome",
            "records",
            "position",
            complaint_feed.field("unique_key"),
        )
    )
    responses = parsed.filter(F.zeroifnull("position") == 0)
    page_counts = responses.groupBy("attempt_id").agg(
        F.count("*").alias("pages"),
        F.count_if(~is_valid_page).alias("failed_pages"),
        (
            F.count_if(is_valid_page)
            - F.count_distinct(F.when(is_valid_page, F.col("page_offset")))
        ).alias("pages_landed_again"),
    )
    record_counts = parsed.groupBy("attempt_id").agg(
        F.count("position").alias("records"),
        (F.count("position") - F.count(key)).alias("keyless_records"),
        (F.count(key) - F.count(valid_key)).alias("placeholder_records"),
        (F.count(valid_key) - F.count_distinct(valid_key)).alias("repeated_records"),
    )
    offsets = (
        responses.filter("records > 0")
        .groupBy("attempt_id", "page_offset")
        .agg(F.max("records").alias("records"))
    )
    gap_size = F.greatest(F.col("page_offset") - F.col("covered_before"), F.lit(0))
    gaps = (
        _with_covered_before(offsets)
        .groupBy("attempt_id")
        .agg(total(gap_size).alias("skipped_positions"))
    )
    return (
        page_counts.join(record_counts, "attempt_id")
        .join(gaps, "attempt_id", "left")
        .fillna(0)
    )


def _with_covered_before(offsets: DataFrame) -> DataFrame:
    """Add `covered_before`: the maximum end offset covered by the attempt's pages at smaller offsets, at least 0."""

    def preceding_max(
        end_offset: Column | str, order_col: str, *partition_cols: str
    ) -> Column:
        return F.max(end_offset).over(
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    offsets = offsets.withColumn("block", F.floor(F.col("page_offset") / _BLOCK))
    blocks = offsets.groupBy("attempt_id", "block").agg(
        F.max(_covered_end_offset()).alias("reach")
    )
    prior_coverage = blocks.select(
        "attempt_id",
        "block",
        preceding_max("reach", "block", "attempt_id").alias("carried"),
    )
    max_in_block = preceding_max(
        _covered_end_offset(), "page_offset", "attempt_id", "block"
    )
    covered_before = F.greatest("carried", max_in_block, F.lit(0))
    return offsets.join(prior_coverage, ["attempt_id", "block"]).withColumn(
        "covered_before", covered_before
    )


def _page_end_offset() -> Column:
    return F.col("page_offset").cast("long") + F.col("records")


def _covered_end_offset() -> Column:
    return F.when(F.col("records") > 0, _page_end_offset())
