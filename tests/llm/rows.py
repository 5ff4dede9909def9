"""Small tables of documents, invented for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, `kept` string, N_WORDS int, component_id int, `row` string"


def table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Documents of (id, text, lang, source), with further columns named like results."""
    return spark.createDataFrame([(*r, len(r[1] or ""), "x", "y", 1, 2, "z") for r in rows], SCHEMA)


def sentence(rng: random.Random, words: int, letters: str = "abcdefghij") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words))


def odd_rows() -> list[tuple]:
    """NULLs, empty and blank texts, a repeated row, other white space and a long text."""
    rng = random.Random(5)
    long = sentence(rng, 20_000)
    return [
        (1, None, None, None), (2, "", "en", "a"), (3, " \t\n", "en", None), (4, "a b\x1cc\x0bd  e", None, "b"), (5, "Äé 漢字 \0 x", "fr", "a"),
        (6, long, "en", "a"), (7, long, "en", "b"), (7, long, "en", "b"), (None, "no id here", "en", "a"), (None, None, None, None), (9, "12 34 !!", "de", "c"),
    ]
