"""Helpers for building small test corpora. All text is generated from random syllables."""

from __future__ import annotations

import random
import re
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.sources.literals import literal_table

DOCUMENTS = "doc_id bigint, text string, source string"
SYLLABLES = "ba de ki lo mu nar pel ré sti tor ül ven".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Ünï cödé 😀   İ\x00x",
    "\n\nlead  and trail \n",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate random sentences in which about a third of the words are English stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice("the of and to a in is that for with".split())
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) + rng.choice(
            ["."] + [""] * 9
        )

    return " ".join(generate_word() for _ in range(num_words))


def make_near_duplicate(text: str, seed: int, num_edits: int) -> str:
    """Return a near-duplicate of the text with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            f"edit{rng.randrange(30)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def documents(spark: SparkSession, rows, parts: int = 3) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    return literal_table(
        spark, DOCUMENTS, [(*row, "web")[:3] for row in rows]
    ).repartition(parts)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names collide with the operators' temporary columns."""
    default_names = ("row", "size", "before", "part", "key", "words", "ids", "a.b")
    return df.withColumns(
        {name: F.lit("extra") for name in (*default_names, *extra_names)}
    )


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    return {row[id_column]: row for row in df.collect()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
