"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pricetide.llm.queries import DOCUMENTS_SCHEMA
from pricetide.session import create_small_df
from tests.support import rows

_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu wa".split()
_FUNCTION_WORDS = "the of and to in is that".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\n\nTwo  words\n\n",
    "no\xa0break spaces\x85are letters' equals",
    "Ünïcödé İ ß ไทย 漢字 🔥🔥 é \x00 end",
    "a b c d e a b c d e a b c d e",
    "same line\nsame line\n \n \nsame line\r\nother",
    "x" * 5000,
]
# Names that the operators use for their output and intermediate columns.
COLLIDING_COLUMN_NAMES = """
    size key id row range pool words score kept epoch taken document dropped n_dropped_lines turn label text_key number
""".split()


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words that resemble natural-language text."""

    def random_word() -> str:
        return (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=3))
        )

    return [random_word() for _ in range(count)]


def random_sentence(rng: random.Random, num_words: int) -> str:
    return " ".join(random_words(rng, num_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_corpus(
    spark: SparkSession, texts: Iterable[str | None], **columns: Iterable
) -> DataFrame:
    """Build a documents DataFrame with an extra column for each name in `COLLIDING_COLUMN_NAMES`.

    Documents are numbered from 0 unless `doc_id` is given.
    """
    texts = list(texts)
    column_values = {
        "doc_id": range(len(texts)),
        "lang": [None] * len(texts),
        "source": [None] * len(texts),
        **columns,
    }
    lengths = [text and len(text) or 0 for text in texts]
    records = zip(
        column_values["doc_id"],
        texts,
        column_values["lang"],
        column_values["source"],
        lengths,
        strict=True,
    )
    return create_small_df(spark, records, DOCUMENTS_SCHEMA).withColumns(
        {name: lit("extra") for name in COLLIDING_COLUMN_NAMES}
    )


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def query_duckdb(docs: DataFrame, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.register("documents", docs.select("doc_id", "text").toArrow())
        return rows(connection.sql(sql).to_arrow_table())
