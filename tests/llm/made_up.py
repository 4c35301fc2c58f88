"""Synthetic texts and pages for the tests. None of this is real data."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ..helpers import make_df

SYLLABLES = "ba ce di fo gu la me ni or pe ra su ti vo".split()


def words(n_words: int, seed: int, syllables: list[str] = SYLLABLES) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_prose(n_words: int, seed: int) -> str:
    """Generate random text in ten-word sentences."""
    tokens = words(n_words, seed)
    return " ".join(
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    )


def generate_corrupted_text(seed: int) -> str:
    """Generate text with one of four kinds of corruption, selected by the seed."""
    tokens = words(120, seed)
    return [
        " ".join(f"{word}###" for word in tokens),
        " ".join(f"{word.upper()}!!" for word in tokens),
        " | ".join(tokens),
        " ".join(tokens[:1] * 120),
    ][seed % 4]


LONG_TEXT = generate_prose(110_000, seed=99)

# (doc_id, text) pairs, sorted by doc_id.
EDGE_CASE_DOCUMENTS = [
    (-5, "One two"),
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "one\ttwo"),
    (5, "Ünï çödé \U0001f642 a\u00a0b \x00 nul\x00 <|endoftext|> it's 123"),
    (6, "a b c a b c a b\nsame line\n\n \nsame line\n \nsame line\r\n#*$%&|<>"),
    (7, LONG_TEXT),
    (8, "x" * 3000),
    (9, generate_prose(80, seed=1)),
    (9, generate_prose(80, seed=1)),
    (2**40, generate_prose(80, seed=1)),
    (None, generate_prose(60, seed=2)),
]


def documents(spark, pairs: list[tuple], *extra_columns: str) -> DataFrame:
    """Build a documents DataFrame with extra columns that may collide with an operator's own."""
    records = [dict(zip(("doc_id", "text", "source"), pair)) for pair in pairs]
    df = make_df(spark, "doc_id long, text string, source string", records)
    column_names = ("key", "size", "row", "salt", "a.b", *extra_columns)
    return df.withColumns({name: lit("own") for name in column_names})


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted by the first column with nulls last."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, repr(row)))
