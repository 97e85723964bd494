"""Helpers for building small synthetic corpora, including edge cases that every operator must handle."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "size",
    "block",
    "shard",
    "part",
    "file",
    "row",
    "start",
    "count",
    "tokens",
    "belief",
    "document",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "two words",
    " wide　gaps 😀 İstanbul ÉTÉ",
    "x" * 5000,
    "la " * 400,
]


def random_words(
    rng: random.Random, num_words: int, vocabulary: int = 3000
) -> list[str]:
    """Sample ``num_words`` words with replacement from a synthetic vocabulary of the given size."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return an edited copy of ``words``. Each edit deletes a word or replaces it with one or two random words."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = random_words(rng, rng.choice([0, 1, 1, 2]))
    return words


def split_on_whitespace(text: str | None) -> list[str]:
    """Split text on ASCII whitespace only."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()


def documents(
    spark: SparkSession,
    rows: list[tuple[int | None, str | None]],
    num_partitions: int = 3,
) -> DataFrame:
    """Create a DataFrame of ids and texts, with extra columns that collide with the operators' internal column names."""
    docs = create_df(spark, rows, "doc_id bigint, text string").repartition(
        num_partitions
    )
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})
