"""Helpers for building small test corpora. All text is synthetic."""

import random

DOCUMENT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Één twéé",
    "😀 \x00 \u2028 日本語",
    "12345 !?",
]


def generate_random_words(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghij"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)]


def add_conflicting_columns(df, *column_names):
    """Add string columns whose names collide with those an operator uses."""
    for name in column_names:
        df = df.withColumn(name, df[df.columns[0]].isNull().cast("string"))
    return df
