"""Queries that apply the corpus operators to a dataset directory with `documents` and `labels` Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from pricetide.llm import (
    language,
    line_templates,
    mixing,
    pieces,
    quality_classifier,
    quality_rules,
)
from pricetide.llm.secret_scan import PATTERN_DETECTORS, find_secrets
from pricetide.llm.token_files import read_tokens, write_tokens
from pricetide.llm.vocabularies import read_vocabulary
from pricetide.storage.workspace import new_temp_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2
TRAINING_MIX = mixing.MixConfig(weights=(5, 2, 1), scale=1.5, max_epochs=2)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability. There are no URLs, so `source` is used as host and `lang` as path."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return quality_classifier.score_quality(
        read_documents(spark, data_dir), labels, host="source", path="lang"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans. The third marked `held_out` is excluded from training."""
    docs = read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions_df = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it fails a base rule, whether it is kept, and its failed measures."""
    assessed_df = quality_rules.assess_documents(read_documents(spark, data_dir))
    base_failed = arrays_overlap(
        "failed", lit([rule.measure for rule in quality_rules.BASE_RULES])
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return assessed_df.select(
        "doc_id", *count_columns, base_failed.alias("base_failed"), "kept", "failed"
    )


def token_stream_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as compressed token ids and read back each document's location and checksum."""
    output_dir = new_temp_path(spark, "tokens")
    tokenizer = read_vocabulary(BYTE_TOKENIZER_FILE, tokenizer_dir)
    write_tokens(
        read_documents(spark, data_dir), output_dir, tokenizer, END_OF_DOCUMENT_ID
    )
    return read_tokens(spark, output_dir, with_ids=False)


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines whose templates recur across documents."""
    return line_templates.drop_recurring_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and SHA-256 of pattern-detected secret spans, and all spans as `kind:start:end`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    pattern_kinds = [detector.kind for detector in PATTERN_DETECTORS]
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ],
        sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mix takes from each document."""
    return mixing.plan_mix(read_documents(spark, data_dir), TRAINING_MIX)


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample distinct SentencePiece encodings of each document, one per epoch up to the training mix's `max_epochs`."""
    model = read_vocabulary(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    return pieces.sample_segmentations(
        read_documents(spark, data_dir), model, TRAINING_MIX.max_epochs
    )
