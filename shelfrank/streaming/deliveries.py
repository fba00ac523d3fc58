"""Product scores bootstrapped from historical data and updated incrementally with each CSV delivery."""

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfrank.operators.events import log_invalid_count, build_shop_events
from shelfrank.operators.features import select_scorable_signals
from shelfrank.operators.modes import ALL_TIME
from shelfrank.operators.scoring import SCORE_COLUMN, ScoreWeights, score_within_groups
from shelfrank.operators.signals import UNREADABLE_PAYLOADS, signal_totals
from shelfrank.runtime import materialize, run_concurrently
from shelfrank.sources.csv_files import read_feed_csv
from shelfrank.sources.intake import FeedFile, IngestionLog, LoadManifest
from shelfrank.sources.outputs import OutputStores
from shelfrank.sources.schemas import Feeds
from shelfrank.sources.tables import BatchId

log = logging.getLogger(__name__)

_KEY = "product_id"
_INGESTION_SOURCE = "deliveries"
_FEEDS_BY_NAME = {feed.name: feed for feed in ALL_TIME.feeds}


class DeliveryScores:
    """Maintains per-product totals, baseline scores from historical data, and the ``published`` table.

    The totals and the published table each record the last load applied, so either can catch up after a restart.
    """

    def __init__(self, outputs: OutputStores, weights: ScoreWeights) -> None:
        self._spark = outputs.spark
        self._weights = weights
        self._intake = IngestionLog(outputs.spark, outputs.path("intake/deliveries"))
        self._totals = outputs.keyed("delivered_product_totals", [_KEY])
        self._history_scores = outputs.snapshot("history_product_scores")
        self.published = outputs.keyed("delivered_product_scores", [_KEY])

    def start(self, read_history: Callable[[], Feeds]) -> None:
        """Load historical data if it isn't loaded yet, then finish any work pending from an earlier run."""
        if not self._totals.exists():
            totals_df = _compute_product_totals(read_history())
            self._history_scores.replace(
                self._scores(totals_df).select(
                    _KEY, col(SCORE_COLUMN).alias("previous_score")
                )
            )
            self._totals.upsert(totals_df, BatchId(_INGESTION_SOURCE, 0))
        self.take_in([])

    def take_in(self, paths: Iterable[str]) -> None:
        """Ingest new files, deduplicated by feed and file name, and publish the scores if the totals changed."""
        manifests = self._intake.record(
            filter(None, map(_parse_feed_file, sorted(paths)))
        )
        last_applied = self._totals.last_batch(_INGESTION_SOURCE)
        for load_number, manifest in enumerate(
            manifests[last_applied:], start=last_applied + 1
        ):
            if manifest:
                self._totals.upsert(
                    self._raised_totals(manifest),
                    BatchId(_INGESTION_SOURCE, load_number),
                )
                last_applied = load_number
        if self.published.last_batch(_INGESTION_SOURCE) != last_applied:
            # A single product can shift the min-max scaling bounds, so rescore all products.
            scores_df = self._scores(self._totals.read()).join(
                self._history_scores.read(), _KEY, "left"
            )
            columns = [_KEY, *ALL_TIME.signals.scored, "previous_score", SCORE_COLUMN]
            self.published.upsert(
                scores_df.select(columns), BatchId(_INGESTION_SOURCE, last_applied)
            )

    def _raised_totals(self, manifest: LoadManifest) -> DataFrame:
        feeds = [_FEEDS_BY_NAME[name] for name in manifest]
        feed_dfs = run_concurrently(
            self._spark,
            lambda feed: read_feed_csv(self._spark, manifest[feed.name], feed),
            feeds,
        )
        increments_df = _compute_product_totals(dict(zip(feeds, feed_dfs, strict=True)))
        combined_df = (
            self._totals.read()
            .join(increments_df, _KEY, "left_semi")
            .unionByName(increments_df)
        )
        return combined_df.groupBy(_KEY).agg(
            *(F.sum(signal).alias(signal) for signal in ALL_TIME.signals)
        )

    def _scores(self, totals_df: DataFrame) -> DataFrame:
        signals_df = materialize(select_scorable_signals(totals_df, ALL_TIME, _KEY))
        return score_within_groups(
            signals_df, ALL_TIME.signals.scored, self._weights, by=[]
        )


def _compute_product_totals(feeds: Feeds) -> DataFrame:
    totals_df = materialize(
        signal_totals(
            build_shop_events(feeds, [_KEY]),
            [_KEY],
            [*ALL_TIME.signals, UNREADABLE_PAYLOADS],
        )
    )
    log_invalid_count(
        "order payloads", totals_df.agg(F.sum(UNREADABLE_PAYLOADS)).first()[0] or 0
    )
    return totals_df.filter(col(_KEY).isNotNull()).drop(UNREADABLE_PAYLOADS)


def _parse_feed_file(path: str) -> FeedFile | None:
    *folders, file_name = path.split("/")
    feed_name = next(
        (folder for folder in reversed(folders) if folder in _FEEDS_BY_NAME), None
    )
    if feed_name is None:
        log.warning(
            "passing over %s, which isn't in a folder named %s",
            path,
            " or ".join(_FEEDS_BY_NAME),
        )
    return feed_name and FeedFile(feed_name, path, identity=file_name)
