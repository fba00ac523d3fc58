"""Track which feed files have been ingested.

New files are grouped into a numbered batch, which is logged before any of its rows are processed. Consumers store the
batch number with their results, so an interrupted run replays the same batch and applies it exactly once. Files are
deduplicated by identity: a file whose identity was already logged for its feed is not included in any batch.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, isnull, xxhash64

from shelfrank.errors import FeedError
from shelfrank.runtime import run_concurrently
from shelfrank.sources import files
from shelfrank.sources.feeds import StoredFeed, list_files

LoadManifest = dict[str, list[str]]
"""The file paths to process in one batch, keyed by feed name."""

FileIdentityFn = Callable[[SparkSession, StoredFeed, list[Row]], list[str]]


class FeedFile(NamedTuple):
    """One file of a feed. Its ``identity`` is only recomputed when its ``version`` changes."""

    feed: str
    path: str
    identity: str
    version: str = ""


class IngestionLog:
    """An append-only log of ingestion batches, stored as one small JSON file per batch."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        names = [
            name for name in files.list_names(spark, folder) if name.endswith(".json")
        ]
        records = run_concurrently(
            spark, lambda name: files.first_line(spark, f"{folder}/{name}"), names
        )
        self._records = [
            [FeedFile(*entry) for entry in json.loads(record)] for record in records
        ]

    def admit(
        self, feeds: Sequence[StoredFeed], identity_fn: FileIdentityFn
    ) -> list[LoadManifest]:
        """Log any new files in ``feeds`` as a batch, and return the manifests of all batches in order."""
        logged_versions = {
            (entry.path, entry.version) for record in self._records for entry in record
        }

        def find_new_files(stored: StoredFeed) -> list[FeedFile]:
            listed = sorted(list_files(self.spark, stored.path).collect())
            new_files = [
                file
                for file in listed
                if (file.path, file_version(file)) not in logged_versions
            ]
            identities = zip(
                new_files,
                identity_fn(self.spark, stored, new_files) if new_files else [],
                strict=True,
            )
            return [
                FeedFile(stored.feed.name, file.path, identity, file_version(file))
                for file, identity in identities
            ]

        return self.record(
            file
            for feed_files in run_concurrently(self.spark, find_new_files, feeds)
            for file in feed_files
        )

    def record(self, feed_files: Iterable[FeedFile]) -> list[LoadManifest]:
        """Like :meth:`admit`, with precomputed identities. Raises ``FeedError`` if a logged file's identity changed."""
        logged_by_path = {
            entry.path: entry for record in self._records for entry in record
        }
        new_files = [
            file for file in feed_files if logged_by_path.get(file.path) != file
        ]
        for file in new_files:
            if logged_by_path.get(file.path, file).identity != file.identity:
                raise FeedError(
                    f"{file.path} has changed since it was counted; deliver new rows in a new file"
                )
        if new_files:
            files.create_text_file_atomic(
                self.spark,
                f"{self.folder}/{len(self._records) + 1:010d}.json",
                json.dumps(new_files),
            )
            self._records.append(new_files)

        manifests, seen_identities = [], set()
        for record in self._records:
            manifests.append(defaultdict(list))
            for feed, path, identity, _ in record:
                if (feed, identity) not in seen_identities:
                    seen_identities.add((feed, identity))
                    manifests[-1][feed].append(path)
        return [dict(manifest) for manifest in manifests]


def file_version(file: Row) -> str:
    """Build a version string from a file's size and modification time, to detect rewrites."""
    return f"{file.size}@{file.modified}"


def by_version(spark: SparkSession, stored: StoredFeed, listed: list[Row]) -> list[str]:
    """Identify files by path and version. Every file is treated as distinct and must not be rewritten."""
    return [f"{file.path}#{file_version(file)}" for file in listed]


def by_content(spark: SparkSession, stored: StoredFeed, listed: list[Row]) -> list[str]:
    """Identify files by content hash. Files with the same rows are duplicates regardless of path, format or row order."""
    df = stored.read(spark, [file.path for file in listed])
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns)).cast("decimal(20,0)")
    file_stats = (
        df.groupBy(input_file_name()).agg(F.count("*"), F.sum(row_hash)).collect()
    )
    digests = {
        normalize_file_uri(uri): f"{count}:{hash_sum}"
        for uri, count, hash_sum in file_stats
    }
    return [digests.get(file.path, "no rows") for file in listed]


def normalize_file_uri(uri: str) -> str:
    """Normalize a URI from ``input_file_name()`` to match the paths returned by :func:`list_files`."""
    return unquote(uri).replace(":///", ":/", 1)
