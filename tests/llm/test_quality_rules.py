from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, isnotnull

from pricetide.llm import queries
from pricetide.llm.__main__ import main
from pricetide.llm.definitions import RULE_COUNTS_SQL
from pricetide.llm.quality_rules import (
    BASE_RULES,
    QualityRule,
    assess_documents,
    filter_passing_documents,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus,
    random_words,
    random_sentence,
    query_duckdb,
)
from tests.support import assert_rows, get_dataset_path, get_physical_plan, rows

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def test_shared_dataset_matches_sql_and_labels(spark):
    data_dir = get_dataset_path("sf0.01")
    verdicts = queries.rule_verdicts(spark, data_dir).toArrow()
    expected = query_duckdb(queries.read_documents(spark, data_dir), RULE_COUNTS_SQL)
    assert_rows(verdicts.select([*COUNT_COLUMNS, "base_failed"]), expected)

    labels = dict(
        rows(
            spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
        )
    )
    labeled_rows = [
        row
        for row in verdicts.to_pylist()
        if row["doc_id"] in labels and not row["base_failed"]
    ]
    assert sum(
        row["kept"] == labels[row["doc_id"]] for row in labeled_rows
    ) >= 0.99 * len(labeled_rows)


def test_edge_case_and_long_texts_match_sql(spark):
    rng = random.Random(0)
    long_text = random_sentence(rng, 30_000)
    docs = make_corpus(
        spark,
        [
            *EDGE_CASE_TEXTS,
            f"{long_text}\n{long_text[:900]}",
            "a " * 20_000,
            "#*$%&|<> !? " * 3,
        ],
    )
    actual = assess_documents(docs, BASE_RULES).select(*COUNT_COLUMNS, ~col("kept"))
    assert_rows(actual, query_duckdb(docs, RULE_COUNTS_SQL))


def test_base_rule_boundary_values(spark):
    def make_text_with_ten_repeat_words(num_words):
        return " ".join([*"abcde", *(f"w{i}" for i in range(num_words - 10)), *"abcde"])

    docs = make_corpus(
        spark,
        [
            " ".join("abcdefghi"),
            " ".join("abcdefghij"),
            make_text_with_ten_repeat_words(49),
            make_text_with_ten_repeat_words(50),
        ],
    )
    assert_rows(
        filter_passing_documents(docs, BASE_RULES).select("doc_id"), [(1,), (3,)]
    )


def test_each_low_quality_text_fails_only_its_target_rule(spark):
    # These texts are deliberately corrupted for the test.
    rng = random.Random(1)
    failing_text_by_rule = {
        "capital_ratio": random_sentence(rng, 80).upper(),
        "symbol_ratio": " ".join(
            word + "#" * (i % 5 == 0) for i, word in enumerate(random_words(rng, 80))
        ),
        "stop_word_ratio": " ".join(
            word for word in random_words(rng, 120) if len(word) > 4
        ),
        "mean_word_length": " ".join(word * 5 for word in random_words(rng, 20)),
        "letter_ratio": " ".join(
            f"{word}{rng.getrandbits(40)}" for word in random_words(rng, 9) + ["a"] * 3
        )
        + " a" * 4,
        "dup_line_ratio": "".join(
            f"{word}\nyes\nno\n" for word in random_words(rng, 12)
        ),
        "bullet_line_ratio": "".join(
            f"- {random_sentence(rng, 8)}\n" for _ in range(10)
        ),
        "ellipsis_line_ratio": "".join(
            f"{random_sentence(rng, 8)}...\n" for _ in range(10)
        ),
    }
    verdicts = collect_by_doc_id(
        assess_documents(
            make_corpus(
                spark, [*failing_text_by_rule.values(), random_sentence(rng, 80)]
            )
        )
    )
    assert [verdicts[doc_id]["failed"] for doc_id in range(len(verdicts))] == [
        *([name] for name in failing_text_by_rule),
        [],
    ]


def test_preserves_rows_without_shuffle_or_python_udf(spark):
    text = random_sentence(random.Random(2), 40)
    docs = make_corpus(spark, [text, text, None, text], doc_id=[7, 7, 8, None])
    assert_rows(filter_passing_documents(docs), rows(docs.filter(isnotnull("text"))))
    plan = get_physical_plan(queries.rule_verdicts(spark, get_dataset_path("sf0.001")))
    assert "Exchange" not in plan and "Python" not in plan


def test_empty_corpus_empty_rules_and_unknown_metric(spark):
    assert assess_documents(make_corpus(spark, [])).collect() == []
    assert filter_passing_documents(make_corpus(spark, [None]), rules=[]).count() == 1
    with pytest.raises(ValueError, match="n_typos"):
        assess_documents(make_corpus(spark, []), [QualityRule("n_typos", at_most=1)])


def test_cli_writes_rule_verdicts(spark, tmp_path):
    main(
        [
            "rule_verdicts",
            "--data",
            get_dataset_path("sf0.001"),
            "--out",
            str(tmp_path / "out"),
        ],
        spark,
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "out")),
        rows(queries.rule_verdicts(spark, get_dataset_path("sf0.001"))),
    )
