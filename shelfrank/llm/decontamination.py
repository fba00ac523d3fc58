"""Finding passages of benchmark items in training documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    explode,
    flatten,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    transform,
)

from shelfrank.errors import SettingError
from shelfrank.llm.inverted_index import PositionalIndex, extract_terms
from shelfrank.runtime import materialize

WINDOW_WORDS = 10


def build_item_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Build a phrase query for each sliding window of ``window_words`` words in each item (``item_id``, ``text``).

    An item shorter than the window yields a single query, and an item with no words yields none.
    """
    if window_words < 1:
        raise SettingError(f"a window needs one word at least, not {window_words}")
    items = benchmark.select(
        "item_id", extract_terms(col("text")).alias("words")
    ).filter(size("words") > 0)
    window_starts = sequence(lit(1), greatest(lit(1), size("words") - window_words + 1))
    return items.withColumn("first", explode(window_starts)).select(
        col("item_id").alias("query_id"),
        F.slice("words", "first", window_words).alias("terms"),
    )


def find_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """For every indexed document, where windows of benchmark items occur in it, with up to ``slop`` words inserted.

    Besides the columns of :meth:`PositionalIndex.search`, ``n_hit`` counts the words inside any match, ``item_ids``
    lists the items found, sorted as text, and ``contaminated`` tells whether a word was hit. Rows that share an item
    id are one item. An item with a null id hits words, but isn't listed.
    """
    search_results = index.search(build_item_windows(benchmark, window_words), slop)
    matched_positions = flatten(
        transform("matches", lambda match: sequence(match["start"], match["end"] - 1))
    )
    return search_results.withColumns(
        {
            "n_hit": size(array_distinct(matched_positions)).cast("bigint"),
            "item_ids": sort_array(array_compact(array_distinct("matches.query_id"))),
            "contaminated": size("matches") > 0,
        }
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop documents that match any item window. Rows with the same id, including null, are kept or dropped together."""
    contamination = find_contamination(
        PositionalIndex.build(documents), benchmark, window_words, slop
    )
    contaminated_ids = materialize(
        contamination.filter("contaminated").select("doc_id")
    )
    return documents.join(
        contaminated_ids,
        documents["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )
