"""Registry of all jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfrank.plans import (
    audits,
    brand_models,
    comparisons,
    daily_runs,
    feature_tables,
    ingestion,
    learned_scores,
    product_models,
    product_tuning,
    publishing,
    saved_models,
    score_history,
    signal_analysis,
    supplied_scores,
    totals,
)
from shelfrank.streaming import jobs as streams

_MODULES = (
    learned_scores,
    supplied_scores,
    saved_models,
    publishing,
    daily_runs,
    score_history,
    comparisons,
    ingestion,
    audits,
    totals,
    feature_tables,
    signal_analysis,
    product_models,
    product_tuning,
    brand_models,
    streams,
)

# Every public function defined in a job module is registered as a job.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if getattr(job, "__module__", None) == module.__name__ and not name.startswith("_")
}
