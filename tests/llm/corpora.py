"""Small test corpora. All languages, texts and pages are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = {
    "north": ["sk", "or", "vin", "ga", "ld", "hø", "tr", "um", "bj", "en"],
    "south": ["la", "mi", "ción", "pe", "ña", "do", "qui", "ra", "lle", "so"],
    "east": ["ко", "ва", "жи", "сть", "ры", "но", "ще", "да", "ми", "ль"],
}

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = [
    *(
        "score",
        "predicted",
        "lang_pred",
        "label",
        "toxic",
        "quality",
        "kept",
        "n_words",
        "n_lines",
        "n_tokens",
    ),
    *(
        "fingerprint",
        "component_id",
        "rank",
        "first",
        "version",
        "dropped",
        "lines",
        "high",
        "document",
        "original",
    ),
    *(
        "digest",
        "payload",
        "start",
        "length",
        "row",
        "token",
        "term",
        "contaminated",
        "uses",
        "lot",
    ),
]


def generate_text(seed, num_words=60, lang="north"):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [12, 1, 1])[0] for word in words
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Two WORDS",
    "1234 5678 !!! ### <|endoftext|>",
    "ÉCOLE İstanbul straße ΟΔΟΣ\u00a0no-break\u2003em\u0085next e\u0301 \u0301",
    "日本語のテキスト \U0001f338 nul\x00byte \x1f unit",
    "same line\nsame line\n SAME LINE \r\n\nsame line\n",
    "again " * 40,
    "x" * 70_000,
    generate_text("very long", 70_000),
]


def make_edge_case_rows():
    """Build (doc_id, text, lang) rows: edge-case texts, a duplicate row, an ID with two texts, extreme and null IDs."""
    rows = [(9000 + i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(9100, generate_text("twice"), "north")] * 2 + [
        (9101, generate_text(seed), "north") for seed in ("left", "right")
    ]
    return rows + [
        (doc_id, generate_text(f"id {i}"), None)
        for i, doc_id in enumerate([None, None, -7, 2**62])
    ]


def make_clean_rows(count=90):
    languages = list(SYLLABLES) * count
    return [
        (doc_id, generate_text(doc_id, 30 + 7 * doc_id % 200, lang), lang)
        for doc_id, lang in enumerate(languages[:count])
    ]


def table(name, rows):
    """Build an Arrow table from tuples, filling missing trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name], row, strict=False)) for row in rows],
        pa.schema(SCHEMAS[name]),
    )


def make_corpus_df(spark, rows, name="documents"):
    """Build a three-partition DataFrame with extra columns whose names could collide with an operator's own."""
    arrow_table = table(name, rows)
    for column in CONFLICTING_COLUMN_NAMES:
        if column not in arrow_table.column_names:
            arrow_table = arrow_table.append_column(
                column, pa.array(["extra"] * len(rows), pa.string())
            )
    return spark.createDataFrame(arrow_table).repartition(3)


def write_corpus(output_dir, **rows_by_table):
    """Write every table as Parquet, empty if no rows are given for it, and return the directory path."""
    for name in SCHEMAS:
        pq.write_table(
            table(name, rows_by_table.get(name, [])),
            Path(output_dir, f"{name}.parquet"),
        )
    return str(output_dir)


def sort_rows(rows):
    return sorted((tuple(row) for row in rows), key=repr)
