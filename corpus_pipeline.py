"""Pipeline that turns crawled documents into token ids for training.

Every stage takes `(spark, docs, sf_dir)`, where `docs` is the output of the previous stage. All stages
except the last preserve the document schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    length,
    lit,
    sequence,
    size,
    struct,
)

from pricetide.llm import jaccard, line_templates, mixing, pieces, quality_rules
from pricetide.llm.queries import SENTENCEPIECE_MODEL_FILE, TRAINING_MIX, read_documents
from pricetide.llm.vocabularies import read_vocabulary
from pricetide.storage.workspace import materialize


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass all quality rules, unchanged. Null and empty texts are dropped."""
    return quality_rules.filter_passing_documents(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines and drop the documents that become blank as a result.

    The first document containing a line template keeps it; otherwise a heavily duplicated text would
    be removed entirely. Texts that were already null or empty pass through.
    """
    cleaned = line_templates.drop_recurring_lines(_pack_rows(docs), keep_first=True)
    is_only_boilerplate = (col("n_dropped_lines") > 0) & ~col("text").rlike(r"\S")
    return _unpack_rows(cleaned.filter(~is_only_boilerplate))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document (nulls last) per near-duplicate cluster, plus all texts without words."""
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the training mix, preserving their ids. Texts without words are dropped."""
    return _unpack_rows(mixing.mix_documents(_pack_rows(docs, "source"), TRAINING_MIX))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `source`, `epoch` and sampled piece `ids` verified by decoding.

    Each copy of a document is one epoch and gets a different segmentation where one is available.
    A null text has no ids.
    """
    distinct_docs = docs.groupBy("doc_id", "source", "text").agg(
        count("*").alias("copies")
    )
    model = read_vocabulary(SENTENCEPIECE_MODEL_FILE)
    sampled = pieces.sample_segmentations(
        distinct_docs, model, TRAINING_MIX.max_epochs, keep=["source", "copies"]
    )
    epochs = sequence(lit(0), col("copies").cast("int") - 1)
    samples = col("samples")
    exploded = sampled.withColumn("epoch", explode(epochs))
    with_sample = exploded.withColumn("sample", samples[col("epoch") % size(samples)])
    return with_sample.select("doc_id", "source", "epoch", "sample.*")


STAGES = [
    ("quality_rules", filter_by_rules),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result in shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_rows(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select an operator's inputs and nest the original row in a struct to avoid column name collisions."""
    return docs.select(
        "doc_id",
        "text",
        *extra_cols,
        struct("*").withField("text", lit("")).alias("original"),
    )


def _unpack_rows(packed: DataFrame) -> DataFrame:
    """Restore the original rows with their updated text, recomputing `n_chars` if present."""
    docs = packed.select(inline(array(col("original").withField("text", col("text")))))
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
