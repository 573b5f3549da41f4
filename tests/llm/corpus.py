"""Helpers for building small synthetic corpora."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row row_key spans count key shard start words features score toxic training digest license kept".split()


def prose(seed: int | str, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate deterministic text made of synthetic words."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ré vo zu bi".split()
    word_ids = [rng.randrange(vocabulary) for _ in range(num_words)]
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{i}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit(name)
            for name in [*CONFLICTING_COLUMNS, "odd.name"]
            if name not in df.columns
        }
    )


def make_documents_df(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text`` and passthrough columns that operators must not read or drop."""
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()
