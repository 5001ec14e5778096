"""Small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.session import create_small_dataframe

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    result Result_ row key version copy label id digest bytes lines line line_no line_hash document
    removal earlier_matches clean_text n_hit contaminated n_removed lang_pred secrets redacted_text
    toxicity_score quality_score component kept bucket salt length start ids rank a.b""".split()


def words(count: int, seed: int, alphabet: str = "abcdefghiklmnoprstu") -> list[str]:
    """Generate random words that are very unlikely to collide with those from another seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(4, 9))) for _ in range(count)]


def make_text(count: int, seed: int) -> str:
    """Generate a single line of ``count`` random words."""
    return " ".join(words(count, seed))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs from 0 and a distinct source per text."""
    rows = [
        (n, text, "en", f"site{n}", len(text or "")) for n, text in enumerate(texts)
    ]
    return create_small_dataframe(spark, rows, DOCUMENT_SCHEMA)


LONG_TEXT = "\n".join(make_text(12, seed) for seed in range(10_000, 25_000))

EDGE_CASE_ROWS = [
    (1, None, "en", "a", None),
    (2, "", None, "a", 0),
    (3, " \n\t\n", "en", None, 4),
    (4, make_text(30, 1), "en", "a", 1),
    (4, make_text(30, 1), "en", "a", 1),
    (5, make_text(30, 1), "de", "b", 1),
    (None, make_text(30, 2), None, None, None),
    (6, "123 456 \0 😀", "de", "b", 11),
    (7, LONG_TEXT, "en", "c", len(LONG_TEXT)),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls in each column, empty and very long texts, ties and duplicates."""
    return create_small_dataframe(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.select(
        "*", *(lit("theirs").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
