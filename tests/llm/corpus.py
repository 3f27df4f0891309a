"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, Row, SparkSession

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu ña çé ßo".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate ``num_words`` random lowercase words with few duplicates."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a documents DataFrame with zero-based IDs and shuffled row order."""
    rows = list(enumerate(texts))
    random.Random(0).shuffle(rows)
    return make_df(spark, DOCUMENTS_SCHEMA, rows, lang="en", source="web")


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[Row]:
    return sorted(df.collect(), key=lambda row: (row[key] is None, row[key]))


def remove_spans(text: str | None, spans: list[Row]) -> bytes:
    content = bytearray((text or "").encode())
    for span in reversed(spans):
        del content[span.start : span.end]
    return bytes(content)
