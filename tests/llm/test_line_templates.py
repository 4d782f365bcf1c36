from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from unittest import mock

from pricetide.llm import line_templates, queries
from pricetide.llm.line_templates import (
    TemplateConfig,
    drop_recurring_lines,
    find_recurring_lines,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, random_sentence, split_words
from tests.support import assert_rows, get_dataset_path, rows


def reference_clean(
    documents: list[tuple], config: TemplateConfig = TemplateConfig()
) -> list[tuple]:
    def tokenize(line):
        return tuple(
            "<*>" if re.search("[0-9]", word) else word for word in split_words(line)
        )

    def get_token_keys(pattern):
        return [
            (len(pattern), pattern[: config.leading_tokens], position, token)
            for position, token in enumerate(pattern)
        ]

    lines = [
        (doc_id, tokenize(line))
        for doc_id, text in documents
        for line in (text or "").split("\n")
    ]
    patterns = {pattern for _, pattern in lines if pattern}
    support = Counter(key for pattern in patterns for key in get_token_keys(pattern))
    templates = {(): ()}
    doc_ids_by_template = defaultdict(set)
    for pattern in patterns:
        counts = [support[key] for key in get_token_keys(pattern)]
        cutoff = sorted(counts)[-math.ceil(len(pattern) * config.fixed_percent / 100)]
        templates[pattern] = tuple(
            token if 2 * n > cutoff else "<*>"
            for token, n in zip(pattern, counts, strict=True)
        )
    for doc_id, pattern in lines:
        if (
            doc_id is not None
            and len(pattern) >= config.min_tokens
            and set(templates[pattern]) - {"<*>"}
        ):
            doc_ids_by_template[templates[pattern]].add(doc_id)

    def is_recurring(pattern):
        doc_count = len(doc_ids_by_template[templates[pattern]])
        return doc_count >= config.min_documents or (
            len(pattern) >= config.long_tokens
            and doc_count >= config.min_documents_if_long
        )

    def clean_text(text):
        kept_lines = [
            line for line in text.split("\n") if not is_recurring(tokenize(line))
        ]
        return "\n".join(kept_lines), text.count("\n") + 1 - len(kept_lines)

    return [
        (doc_id, None, 0) if text is None else (doc_id, *clean_text(text))
        for doc_id, text in documents
    ]


def test_matches_reference_implementation_on_shared_dataset(spark):
    data_dir = get_dataset_path("sf0.01")
    expected = reference_clean(
        rows(queries.read_documents(spark, data_dir).select("doc_id", "text"))
    )
    assert any(num_dropped for _, _, num_dropped in expected)
    assert_rows(queries.texts_without_boilerplate(spark, data_dir), expected)


def test_masks_variable_fields_and_preserves_prose(spark):
    rng = random.Random(0)
    days = ["Monday", "Tuesday", "Friday", "Sunday"]
    passage = random_sentence(rng, 70)
    bodies = [random_sentence(rng, 30) for _ in range(1200)]
    texts = [
        f"Posted by {random_sentence(rng, 1)} on {days[i % 4]} in the forum\n{body}\n Page {i} of\t9\n{passage}"
        for i, body in enumerate(bodies)
    ]
    docs = make_corpus(spark, texts)
    templates = ["Posted by <*> on <*> in the forum", "Page <*> of <*>", passage]
    recurring_df = (
        find_recurring_lines(docs)
        .select("template", "n_documents", "first_doc_id")
        .distinct()
    )
    assert_rows(recurring_df, [(template, 1200, 0) for template in templates])
    deduplicated_df = drop_recurring_lines(docs, keep_first=True)
    assert_rows(
        deduplicated_df.select("doc_id", "text"), enumerate([texts[0], *bodies[1:]])
    )


def test_edge_case_rows_and_min_documents_threshold(spark):
    rng = random.Random(1)
    config = TemplateConfig(min_documents=3)
    long_text = "\n".join(
        ["in three", random_sentence(rng, 5)][i % 2] for i in range(20_000)
    )
    documents = [(doc_id, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS * 3)]
    documents += [
        (50, "in two\nin three\n1 2 3\nin two"),
        (51, "in two\n\nin  three\r\n4 5 6\n"),
        (52, long_text),
    ]
    documents += [
        (51, "in two\n\nin  three\r\n4 5 6\n"),
        (51, "same id\nin three"),
        (None, "in two\nin three\n7 8 9"),
    ]
    docs = make_corpus(
        spark,
        [text for _, text in documents],
        doc_id=[doc_id for doc_id, _ in documents],
    )
    cleaned_df = drop_recurring_lines(docs, config)
    assert cleaned_df.columns == docs.columns
    actual = rows(cleaned_df.select("doc_id", "text", "n_dropped_lines"))
    assert Counter(actual) == Counter(reference_clean(documents, config))
    assert (50, "in two\n1 2 3\nin two", 1) in actual


def test_handles_empty_corpus(spark):
    assert drop_recurring_lines(make_corpus(spark, [])).collect() == []


def test_duplicate_rows_do_not_change_template(spark):
    lines = [
        f"Posted by {name} in the forum"
        for name in ("ann", "ann", "ann", "bo", "cy", "di", "ed")
    ]
    recurring_df = find_recurring_lines(
        make_corpus(spark, lines, doc_id=[0, 0, 0, 1, 2, 3, 4])
    )
    assert_rows(
        recurring_df.select("template", "n_documents"),
        [("Posted by <*> in the forum", 5)] * 7,
    )


def test_two_document_threshold_applies_only_to_long_lines(spark):
    rng = random.Random(2)
    passage, ten_words, nine_words, single_doc_line, prefix = (
        random_sentence(rng, count) for count in (60, 10, 9, 30, 12)
    )
    texts = [
        f"{passage}\n{nine_words}",
        f"{nine_words}\n{passage}",
        f"{ten_words}\n{nine_words}",
        f"{nine_words}\n{ten_words}",
        f"{single_doc_line}\n{single_doc_line}",
    ]
    texts += [f"{prefix} ann", f"{prefix} bo"]
    cleaned_df = drop_recurring_lines(make_corpus(spark, texts))
    assert_rows(
        cleaned_df.select("doc_id", "text"),
        enumerate([*[nine_words] * 4, texts[4], "", ""]),
    )


def test_only_large_leaves_use_per_token_counting(spark):
    rng = random.Random(3)
    posts = [
        f"Posted by {random_sentence(rng, 1)} on day {i} in the forum"
        for i in range(300)
    ]
    edits = [
        f"Edited by {random_sentence(rng, 1)} on day {i} in the wiki" for i in range(10)
    ]
    texts = [
        f"{line}\nIt is {random_sentence(rng, 8 + i % 40)}"
        for i, line in enumerate([*posts, *edits])
    ]
    with mock.patch.object(
        line_templates, "_large_templates", wraps=line_templates._large_templates
    ) as large_templates_spy:
        with mock.patch.object(line_templates, "_LEAF_TOKENS", 1000):
            cleaned_df = drop_recurring_lines(make_corpus(spark, texts))
    assert_rows(
        cleaned_df.select("doc_id", "text", "n_dropped_lines"),
        reference_clean(list(enumerate(texts))),
    )
    assert {
        line.split()[0]
        for (line,) in rows(large_templates_spy.call_args.args[0].select("line"))
    } == {"Posted"}
