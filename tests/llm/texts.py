"""Synthetic text generators and edge-case rows that every operator must handle."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sé", "vor", "ni", "bäl", "do")

# Column names the operators use themselves, which could collide with input columns.
CONFLICTING_COLUMN_NAMES = (
    "key digest row item label score piece start length spans words position set_id group document cut host path rule "
    "verdict role point rank curve sequence_id offset n_words n_shingles component_id template suffix"
).split()


def random_words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 5))) for _ in range(num_words)
    ]


def edited(words: list[str], num_edits: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    edited_words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited_words[index] = f"edit{rng.randrange(10**9)}"
    return edited_words


def make_edge_case_rows(long_text_word_count: int = 60_000) -> list[tuple]:
    """Return rows covering null, empty, blank and very long texts, a null id, a duplicate row and a duplicate id."""
    duplicate_row = (9004, " ".join(random_words(904, 50)))
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\v\f"),
        (9003, " ".join(random_words(903, long_text_word_count))),
        duplicate_row,
        duplicate_row,
        (9005, " ".join(random_words(905, 45))),
        (9005, "Other\u00a0text\x00 under the SAME id \U0001f600 漢字"),
        (None, " ".join(random_words(906, 40))),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )
