"""Rule-based quality filtering: a table of thresholds compiled into a single column expression.

The expression uses built-in functions only, so a corpus is evaluated in one scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    left,
    length,
    lit,
    lower,
    ltrim,
    regexp_replace,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from pricetide.llm.columns import has_word, bind_once, null_to_empty, words

REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was with as be on by are this from at or have not
    der die das und zu den von mit ist nicht ein eine auf für sich dem des im auch
    le la les de et un une du en que est pour dans qui pas sur par au avec
    el los las y del se por con una para es no al lo
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on a measure, applied only to texts long enough for it to be meaningful (`from_words`)."""

    measure: str
    at_least: float = float("-inf")
    at_most: float = float("inf")
    from_words: int = 0


# Minimum requirements for any use case: reject very short or highly repetitive texts.
BASE_RULES = (
    QualityRule("n_words", at_least=10),
    QualityRule("repeat_ratio", at_most=0.2),
)
RULES = (
    *BASE_RULES,
    QualityRule("mean_word_length", at_least=2, at_most=15, from_words=1),
    QualityRule("letter_ratio", at_least=0.5, from_words=1),
    QualityRule("capital_ratio", at_most=0.5),
    QualityRule("symbol_ratio", at_most=0.1),
    QualityRule("stop_word_ratio", at_least=0.02, from_words=50),
    QualityRule("dup_line_ratio", at_most=0.5),
    QualityRule("bullet_line_ratio", at_most=0.9),
    QualityRule("ellipsis_line_ratio", at_most=0.5, from_words=50),
)


def assess_documents(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return `doc_id` and the fields of `assess_text` for each row of `docs`. Other columns are ignored."""
    return docs.select("doc_id", inline(array(assess_text("text", rules, stop_words))))


def filter_passing_documents(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass every rule, unchanged. Rows are evaluated independently and not deduplicated."""
    return docs.filter(assess_text("text", rules, stop_words)["kept"])


def assess_text(
    text: Column | str,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> Column:
    """Return a struct of the full text's counts and ratios, `failed` (the measures that violate a rule) and `kept`.

    A null text is treated as empty, and a ratio with a zero denominator is 0.
    """

    def apply_rules(counts: Column) -> Column:
        measures = {name: counts[name] for name in _COUNT_FIELDS} | _compute_ratios(
            counts
        )
        if unknown := {rule.measure for rule in rules} - set(measures):
            raise ValueError(
                f"Unknown measures {sorted(unknown)}; there are {sorted(measures)}"
            )
        violations = [
            when(
                (counts["n_words"] >= rule.from_words)
                & ~measures[rule.measure].between(rule.at_least, rule.at_most),
                rule.measure,
            )
            for rule in rules
        ]
        failed = array_compact(array(*violations).cast("array<string>"))
        return _named_struct({**measures, "failed": failed, "kept": size(failed) == 0})

    full_text = null_to_empty(text)
    tokenized = _named_struct(
        {
            "text": full_text,
            "words": words(full_text),
            "lines": F.filter(split(full_text, "\n"), has_word),
        }
    )
    return bind_once(
        bind_once(tokenized, lambda bound: _compute_counts(bound, stop_words)),
        apply_rules,
    )


_COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


def _compute_counts(tokenized: Column, stop_words: Collection[str]) -> Column:
    text = tokenized["text"]
    all_words = tokenized["words"]
    lines = tokenized["lines"]

    def count_chars(char_class: str) -> Column:
        return length(regexp_replace(text, f"[^{char_class}]+", ""))

    def is_stop_word(word: Column) -> Column:
        return lower(word).isin(
            *[
                stop_word + suffix
                for stop_word in sorted(stop_words)
                for suffix in ("", ",", ".")
            ]
        )

    counts = {
        "n_words": size(all_words),
        "word_chars": length(array_join(all_words, "")),
        "n_symbols": count_chars(SYMBOLS),
        "n_letters": count_chars(r"\p{L}\p{M}"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_stop_words": size(F.filter(all_words, is_stop_word)),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": size(
            F.filter(
                lines, lambda line: left(ltrim(line), lit(2)).isin("- ", "* ", "• ")
            )
        ),
        "n_ellipsis_lines": size(
            F.filter(lines, lambda line: right(line, lit(8)).rlike(r"(\.\.\.|…)\s*$"))
        ),
        "n_repeat_words": bind_once(
            _sliding_windows(all_words), _count_words_in_repeats
        ),
    }
    return _named_struct({name: count.cast("long") for name, count in counts.items()})


def _compute_ratios(counts: Column) -> dict[str, Column]:
    ratio_fields = {
        "mean_word_length": ("word_chars", "n_words"),
        "letter_ratio": ("n_letters", "word_chars"),
        "capital_ratio": ("n_capitals", "n_letters"),
        "symbol_ratio": ("n_symbols", "n_words"),
        "stop_word_ratio": ("n_stop_words", "n_words"),
        "repeat_ratio": ("n_repeat_words", "n_words"),
        "dup_line_ratio": ("n_dup_lines", "n_lines"),
        "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
        "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
    }
    return {
        name: counts[numerator] / greatest(counts[denominator], lit(1))
        for name, (numerator, denominator) in ratio_fields.items()
    }


def _sliding_windows(all_words: Column) -> Column:
    start_words = F.slice(
        all_words, 1, greatest(size(all_words) - REPEAT_WINDOW + 1, lit(0))
    )
    return transform(
        start_words,
        lambda _, start: concat_ws(
            " ", *[all_words[start + n] for n in range(REPEAT_WINDOW)]
        ),
    )


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by a window that occurs more than once. Sorting makes duplicate windows adjacent."""

    def count_covered_words(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                get(sorted_windows, index - 1)["window"],
                get(sorted_windows, index + 1)["window"],
            )

        positions = transform(
            F.filter(sorted_windows, is_duplicate)["at"],
            lambda start: sequence(start, start + REPEAT_WINDOW - 1),
        )
        return size(array_distinct(flatten(positions)))

    indexed_windows = transform(
        windows, lambda window, start: _named_struct({"window": window, "at": start})
    )
    return when(size(array_distinct(windows)) == size(windows), 0).otherwise(
        bind_once(sort_array(indexed_windows), count_covered_words)
    )


def _named_struct(fields: dict[str, Column]) -> Column:
    return struct(*[value.alias(name) for name, value in fields.items()])
