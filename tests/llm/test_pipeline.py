from __future__ import annotations

import random
from collections import Counter

from pyspark.sql.functions import count_distinct, lit, xxhash64

import corpus_pipeline
from pricetide.llm import queries
from pricetide.llm.pieces import decode_pieces
from pricetide.llm.vocabularies import read_vocabulary
from pricetide.storage.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus,
    random_sentence,
    split_words,
)
from tests.support import assert_rows, rows


def test_each_stage_produces_expected_output(spark):
    rng = random.Random(0)
    clean_texts = [random_sentence(rng, 120) for _ in range(12)]
    boilerplate = random_sentence(rng, 60)
    texts = [*clean_texts[:6], *(f"{text}\n{boilerplate}" for text in clean_texts[6:])]
    texts += [
        *[clean_texts[0]] * 6,
        f"{clean_texts[1]} again",
        clean_texts[2].upper(),
        None,
        "too short",
    ]
    docs = make_corpus(
        spark, texts, source=[["a", "b", None][i % 3] for i in range(len(texts))]
    )
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], "")))
    _, filtered_df, line_deduped_df, doc_deduped_df, mixed_df, encoded_df = results

    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert sorted(collect_by_doc_id(filtered_df)) == list(range(19))
    expected = dict(enumerate([*texts[:7], *clean_texts[7:]]))
    assert_rows(
        line_deduped_df.select("doc_id", "text"), [*expected.items(), (18, texts[18])]
    )
    assert_rows(doc_deduped_df.select("doc_id", "text"), expected.items())
    assert sum(
        len(split_words(text)) for (text,) in rows(mixed_df.select("text"))
    ) == 1.5 * (12 * 120 + 60)
    assert mixed_df.filter(
        "n_chars != length(text) OR epoch != 'extra' OR n_dropped_lines != 'extra'"
    ).isEmpty()

    decoded_df = decode_pieces(
        encoded_df, read_vocabulary(queries.SENTENCEPIECE_MODEL_FILE)
    )
    assert_rows(
        decoded_df.select("doc_id", "source", "text"),
        rows(mixed_df.select("doc_id", "source", "text")),
    )
    assert (
        max(Counter(tuple(ids) for (ids,) in rows(encoded_df.select("ids"))).values())
        == 1
    )


def test_each_stage_handles_edge_case_rows_in_isolation(spark):
    docs = make_corpus(
        spark,
        [*EDGE_CASE_TEXTS, "twice", "twice", "no id"],
        doc_id=[*range(len(EDGE_CASE_TEXTS)), 50, 50, None],
    )
    counts = {
        name: stage(spark, docs, "").count() for name, stage in corpus_pipeline.STAGES
    }
    assert counts.pop("source_mix") > 10
    assert counts == {
        "quality_rules": 0,
        "line_dedup": 13,
        "near_duplicates": 12,
        "sentencepiece": 13,
    }


def test_encodes_many_copies_of_long_text_without_running_out_of_memory(spark):
    text = random_sentence(random.Random(1), 4000)
    num_copies = 5000
    docs = spark.range(num_copies).select(
        lit(7).alias("doc_id"), lit("a").alias("source"), lit(text).alias("text")
    )
    encoded_df = corpus_pipeline.encode_pieces(spark, docs, "")
    epoch_counts_df = encoded_df.groupBy(xxhash64("ids"), "is_lossless").agg(
        count_distinct("epoch").alias("epochs")
    )
    assert_rows(
        epoch_counts_df.select("is_lossless", "epochs"), [(True, num_copies // 2)] * 2
    )


def test_handles_empty_corpus(spark, tmp_path):
    make_corpus(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
