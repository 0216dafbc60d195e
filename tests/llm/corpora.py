"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Covers null, empty and blank texts, all ASCII whitespace, and 1- to 4-byte UTF-8 characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    " Two  WORDS\n",
    "a\x0bb\x0cc\rd\te\x1cf\u00a0g\u2003h",
    "ÀÉ İß ǅ 漢字 😀😀 \x00 ▁ nul",
]

_SYLLABLES = ["ta", "ne", "ri", "so", "lu", "ké", "ña", "th", "or", "in", "語", "ß"]


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words separated by spaces and occasional line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(word + rng.choices(" \n", [15, 1])[0] for word in words).rstrip()


def generate_overlapping_texts(
    seed: int, num_texts: int, max_segment_words: int, vocabulary: Sequence[str]
) -> list[str]:
    """Generate texts from random words, repeated n-grams and slices of earlier texts."""
    rng, texts = random.Random(seed), []
    for _ in range(num_texts):
        text = []
        for _ in range(rng.randint(1, 4)):
            random_value = rng.random()
            size = rng.randint(1, max_segment_words)
            if texts and random_value < 0.45:
                source_text = rng.choice(texts)
                text += source_text[rng.randrange(len(source_text)) :][:size]
            elif random_value < 0.6:
                text += (rng.choices(vocabulary, k=rng.randint(1, 3)) * size)[:size]
            else:
                text += rng.choices(vocabulary, k=size)
        texts.append(text)
    return [" ".join(text) for text in texts]


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame with up to 3 partitions from (doc_id, text[, source]) rows."""
    records = [
        (doc_id, text, "xx", source[0] if source else "web", text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    return create_df(spark, DOCUMENTS_SCHEMA, records).coalesce(3)
