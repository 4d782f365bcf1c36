"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    transform,
)

# A word is a run of characters other than ASCII whitespace.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split text into words, returning an empty array for null."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def has_word(text: Column | str) -> Column:
    return null_to_empty(text).rlike(f"[^{WHITESPACE_CHARS}]")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    Spark re-evaluates an expression referenced inside a lambda for every array element. Wrapping it
    in a single-element array and applying `transform` binds it to a lambda variable instead.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def select_id_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the input for Python tasks: `doc_id` as a long, `text` as valid UTF-8, and `extra_cols`."""
    text = make_valid_utf8(col("text").cast("string"))
    return docs.select(col("doc_id").cast("long"), text.alias("text"), *extra_cols)
