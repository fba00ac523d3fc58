"""Approximate aggregations using sketches, whose memory use is bounded regardless of data size."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from shelfrank.errors import SettingError
from shelfrank.operators.events import explode_trailing_windows

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# Per-task sketches are merged into this many intermediate sketches before the final merge.
_MERGE_FAN_IN = 128
# With this many counters per 1/share, the error of a frequent-items sketch is below a seventh of that share.
_COUNTERS_PER_ITEM = 20
MIN_FREQUENT_SHARE = 0.0001


def estimate_trailing_distinct_counts(
    df: DataFrame, columns: Mapping[str, str], days: int
) -> DataFrame:
    """Compute ``row_count`` and approximate distinct counts per trailing window of ``days`` days ending on ``as_of``.

    ``columns`` maps each output name to the column it counts. Rows are aggregated into daily sketches by
    ``event_date``, so only the sketches are replicated per window.
    """
    # Hash the values first because the sketch would ignore empty strings.
    sketches = [
        hll_sketch_agg(
            when(col(column).isNotNull(), xxhash64(column)), _HLL_BITS
        ).alias(name)
        for name, column in columns.items()
    ]
    daily_df = df.groupBy("event_date").agg(count("*").alias("row_count"), *sketches)
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in columns
    ]
    return (
        explode_trailing_windows(daily_df, days)
        .groupBy("as_of")
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )


def estimate_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of ``columns``: one row per ``signal`` and ``percentile``, with exact count, min and max."""
    unpivoted_df = df.unpivot(
        [], [col(column).cast("double") for column in columns], "signal", "value"
    )
    summary_df = unpivoted_df.groupBy("signal").agg(
        lit(list(percentiles)).alias("percentile"),
        percentile_approx(
            "value", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
        ).alias("estimate"),
        count("*").alias("row_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return summary_df.select(
        "signal",
        inline(arrays_zip("percentile", "estimate")),
        "row_count",
        "min_value",
        "max_value",
    )


def find_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return every value that occurs in at least ``min_share`` of the non-null rows, and none below half that share.

    Each result has the value's approximate count in ``estimate`` and the exact non-null row count in ``total``.
    """
    if not MIN_FREQUENT_SHARE <= min_share <= 1:
        raise SettingError(
            f"the share must lie between {MIN_FREQUENT_SHARE} and 1, not {min_share}"
        )
    num_counters = lit(math.ceil(_COUNTERS_PER_ITEM / min_share))
    # At most this many values can each reach half of min_share.
    max_candidates = lit(math.ceil(2 / min_share))
    partial_df = (
        df.filter(col(column).isNotNull())
        .select(column, (spark_partition_id() % _MERGE_FAN_IN).alias("branch"))
        .groupBy("branch")
        .agg(
            call_function("approx_top_k_accumulate", col(column), num_counters).alias(
                "sketch"
            ),
            count("*").alias("total"),
        )
    )
    # Group by a constant so that empty input yields no rows, rather than an empty sketch to estimate from.
    merged_df = partial_df.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("sketch"), num_counters).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    top_k_df = merged_df.select(
        inline(call_function("approx_top_k_estimate", col("sketch"), max_candidates)),
        "total",
    )
    return top_k_df.filter(col("count") >= 0.75 * min_share * col("total")).toDF(
        column, "estimate", "total"
    )
