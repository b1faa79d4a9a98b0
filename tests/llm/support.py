"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame

from tests.support import make_arrow_table, collect_dicts

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 34 !!",
    "\x00\x00 \x00",
    "İSTANBUL Éa\u00a0éa\u2028b",
    "日本語 😀😀",
    "y" * 70_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "score count word bits row cell quality component_id item_id token_ids start".split()


def frame(spark, rows: list[tuple], ddl: str) -> DataFrame:
    column_names = [field.split()[0] for field in ddl.split(", ")]
    return spark.createDataFrame(
        make_arrow_table([dict(zip(column_names, row)) for row in rows], ddl)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def make_corpus_df(spark, texts: list, ids: list | None = None) -> DataFrame:
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return with_conflicting_columns(
        frame(spark, rows, "doc_id bigint, text string").repartition(3)
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = collect_dicts(df)
    rows_by_id = {row.pop(key): row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def tokenize_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWERCASE_TABLE))


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "th er an on re in ed st"
) -> str:
    def generate_word() -> str:
        letters = "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        return letters + rng.choices(["", ",", ".", ".\n"], [40, 3, 3, 1])[0]

    return " ".join(generate_word() for _ in range(num_words)).capitalize()


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)
