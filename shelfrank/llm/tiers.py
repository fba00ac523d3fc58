"""Select which tiers of a model table to broadcast."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_tiers_within_limit(
    table: DataFrame, row_size: Column, max_size: int
) -> tuple[list[int], bool]:
    """Return the highest ``tier`` values whose total size fits in ``max_size``, and whether any tiers were excluded."""
    tier_sizes = sorted(
        table.groupBy("tier").agg(F.sum(row_size)).collect(), reverse=True
    )
    selected_count = sum(
        total <= max_size for total in accumulate(size for _, size in tier_sizes)
    )
    return [tier for tier, _ in tier_sizes[:selected_count]], selected_count < len(
        tier_sizes
    )
