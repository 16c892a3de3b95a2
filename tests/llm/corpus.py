"""Small test corpora. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

Rows = list[tuple[int | None, str | None]]

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id",
    "result",
    "found",
    "row",
    "node",
    "spans",
    "score",
    "bucket",
    "place",
    "slot",
    "hash",
    "best",
    "so_far",
    "bytes",
    "kept",
    "token_ids",
    "shard",
    "leaks",
    "original",
    "component_id",
    "fingerprint",
    "_block",
    "a.b",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "Four Words ONLY here",
    "four  words\nonly HERE",
    "naïve café ΟΔΟΣ İstanbul ß 日本語のテキスト 😀 é     x　 y\x1c \x85 z",
    "it's we'll 12345 <|endoftext|> <|startoftext|>   trailing   ",
    "\x00 nul \x00\x00",
    "a" * 3000,
    "ab " * 1500,
)


def generate_text(
    seed: int, num_words: int, syllables: str = "ta ri mo ke lu sen da vo pi ne gar ul"
) -> str:
    """Generate text from random pseudowords. Texts with the same seed share a prefix."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace randomly selected words with unique tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"q{seed}x{index}"
    return " ".join(words)


def assign_ids(texts: Iterable[str | None], first: int = 1) -> Rows:
    """Return (id, text) rows with consecutive IDs starting at `first`."""
    return list(enumerate(texts, first))


def documents(spark: SparkSession, rows: Rows, *, clashing: bool = False) -> DataFrame:
    """Create a (doc_id, text) DataFrame with three partitions.

    If `clashing` is true, add each column in `CONFLICTING_COLUMNS` with its own name as the value.
    """
    df = create_df(spark, "doc_id bigint, text string", rows).repartition(3)
    return (
        df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
        if clashing
        else df
    )


def assert_other_columns_unchanged(rows: list[dict], *output_columns: str) -> None:
    """Assert that the conflicting columns, other than `output_columns`, retain their input values."""
    assert rows
    assert all(
        row[name] == name
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in output_columns
    )
