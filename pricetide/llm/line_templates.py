"""Boilerplate line removal, including lines that differ only in a name, date or number.

Lines are parsed like log messages (He et al., "Drain: an online log parsing approach with fixed
depth tree", 2017). Tokens containing digits are masked, and each line is assigned to a leaf of a
fixed-depth tree by its token count and leading tokens. Within a leaf, fixed tokens are distinguished
from variable fields by frequency rather than arrival order, so templates are independent of
partitioning and no leaf has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    element_at,
    exists,
    inline,
    isnull,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from pricetide.llm.arrays import (
    to_list_array,
    rebatch_by_size,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from pricetide.llm.columns import bind_once
from pricetide.operators.relational import with_column_no_pushdown
from pricetide.operators.skew import salted_join
from pricetide.storage.workspace import materialize

WILDCARD = "<*>"

# Leaves whose distinct lines total more tokens than this are aggregated across multiple tasks.
_LEAF_TOKENS = 100_000


@dataclass(frozen=True)
class TemplateConfig:
    """Settings for template extraction and boilerplate detection.

    Lines in a leaf share their token count and first `leading_tokens` tokens. At least `fixed_percent`
    of a line's tokens stay in its template. A template is recurring if it appears in at least
    `min_documents` documents. Lines with `long_tokens` or more tokens, including variable fields, are
    unlikely to repeat by chance and only need `min_documents_if_long`. Lines shorter than `min_tokens`,
    such as a lone "Yes.", repeat by chance and are ignored.
    """

    leading_tokens: int = 2
    fixed_percent: int = 60
    min_documents: int = 5
    min_tokens: int = 2
    long_tokens: int = 10
    min_documents_if_long: int = 2


def find_recurring_lines(
    docs: DataFrame, tree: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Return lines with a recurring template: `doc_id`, zero-based `line_no`, `template`, `n_documents`, `first_doc_id`.

    Documents are counted by distinct non-null `doc_id`. `text_key` distinguishes rows with the same ID
    but different text. Blank lines and lines with only variable fields have no template.
    """
    lines = materialize(_parse_lines(docs, tree))
    templates = materialize(
        _extract_templates(materialize(_find_candidate_shapes(docs, lines, tree)), tree)
    )
    template_keys = templates.select("shape", xxhash64("template").alias("key"))
    keyed_lines = materialize(
        salted_join(
            lines.drop("leaf", "needed"), template_keys, ["shape"], "text_key"
        ).drop("shape")
    )
    doc_counts = keyed_lines.groupBy("key").agg(
        count_distinct("doc_id").alias("n_documents"),
        F.min("doc_id").alias("first_doc_id"),
    )
    template_lookup = templates.select(
        xxhash64("template").alias("key"), "template", "needed"
    ).distinct()
    candidates = doc_counts.where(
        col("n_documents") >= min(tree.min_documents, tree.min_documents_if_long)
    )
    recurring = (
        candidates.join(template_lookup, "key")
        .where(col("n_documents") >= col("needed"))
        .drop("needed")
    )
    return salted_join(keyed_lines, recurring, ["key"], "text_key").drop("key")


def drop_recurring_lines(
    docs: DataFrame, tree: TemplateConfig = TemplateConfig(), keep_first: bool = False
) -> DataFrame:
    """Remove recurring lines from each row's `text` and record their count in `n_dropped_lines`.

    With `keep_first`, the smallest `doc_id` keeps a template's lines, so one copy of heavily duplicated
    text is retained. All other lines are unchanged. Null text stays null, and a text that loses every
    line becomes empty. Duplicate rows are preserved and processed identically. Other columns are
    kept, but an existing `n_dropped_lines` column is overwritten.
    """
    lines = find_recurring_lines(docs, tree)
    if keep_first:
        lines = lines.where(~col("doc_id").eqNullSafe(col("first_doc_id")))
    dropped_lines = lines.groupBy(_document_key()).agg(
        collect_set("line_no").alias("dropped")
    )

    def join_remaining_lines(all_lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), F.size(all_lines) - 1), "dropped")
        return array_join(
            transform(line_numbers, lambda line_no: all_lines[line_no]), "\n"
        )

    text = when(isnull("dropped"), col("row.text")).otherwise(
        bind_once(split("row.text", "\n"), join_remaining_lines)
    )
    dropped_count = coalesce(array_size("dropped"), lit(0))
    row = col("row").withField("text", text).withField("n_dropped_lines", dropped_count)
    return _join_line_lists(
        docs, struct("*").alias("row"), dropped_lines, "left"
    ).select(inline(array(row)))


def _parse_lines(docs: DataFrame, tree: TemplateConfig) -> DataFrame:
    """Return each line's location, `leaf` and `shape` (the hash of its masked tokens), without its text."""
    keyed_docs = docs.select("doc_id", _text_key().alias("text_key"), "text")
    lines = keyed_docs.select(
        "doc_id", "text_key", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    lines = with_column_no_pushdown(lines, "tokens", _mask_tokens("line"))
    lines = lines.where(
        (col("tokens")[0] != "") & (F.size("tokens") >= tree.min_tokens)
    )
    leaf = xxhash64(F.size("tokens"), F.slice("tokens", 1, tree.leading_tokens))
    shape = xxhash64("tokens").alias("shape")
    return lines.select(
        "doc_id",
        "text_key",
        "line_no",
        leaf.alias("leaf"),
        shape,
        _required_doc_count(F.size("tokens"), tree),
    )


def _required_doc_count(size: Column, tree: TemplateConfig) -> Column:
    """Return the minimum document count for a template of `size` tokens to recur. It is constant within a leaf."""
    long_line_threshold = min(tree.min_documents, tree.min_documents_if_long)
    return (
        when(size >= tree.long_tokens, long_line_threshold)
        .otherwise(tree.min_documents)
        .alias("needed")
    )


def _find_candidate_shapes(
    docs: DataFrame, lines: DataFrame, tree: TemplateConfig
) -> DataFrame:
    """Return each distinct masked `line` and its `size` in tokens, for leaves with enough lines for a recurring template."""
    candidate_leaves = (
        lines.groupBy("leaf", "needed")
        .count()
        .where(col("count") >= col("needed"))
        .select("leaf")
    )
    shapes = salted_join(
        lines, candidate_leaves, ["leaf"], "text_key", "left_semi"
    ).groupBy("leaf", "shape")
    first_occurrences = shapes.agg(
        F.min(struct(_document_key(), "line_no")).alias("place")
    )
    line_ref = struct("leaf", "shape", "place.line_no")
    refs_by_doc = first_occurrences.groupBy("place.document").agg(
        collect_list(line_ref).alias("at")
    )
    texts = _join_line_lists(docs, col("text"), refs_by_doc, "inner")

    def tokenize_referenced_lines(all_lines: Column) -> Column:
        return transform(
            "at",
            lambda ref: ref.withField(
                "tokens", _mask_tokens(all_lines[ref["line_no"]])
            ),
        )

    candidates = texts.select(
        inline(bind_once(split("text", "\n"), tokenize_referenced_lines))
    )
    candidates = candidates.select(
        "leaf",
        "shape",
        F.size("tokens").alias("size"),
        array_join("tokens", " ").alias("line"),
    )
    # Deduplicate, since duplicate input rows each match the join.
    return candidates.distinct()


def _extract_templates(shapes: DataFrame, tree: TemplateConfig) -> DataFrame:
    """Extract the `template` of each `shape`.

    A token's support is the number of distinct lines in the leaf that have it at that position. The
    top `fixed_percent` of a line's tokens by support are always fixed. A token with at most half the
    minimum support of those tokens is a variable field.

    Nearly all leaves are small and are shuffled as a single row. Only large leaves need a row per token.
    """
    leaf_sizes = shapes.groupBy("leaf").agg(F.sum("size").alias("total"))
    large_leaves = materialize(
        leaf_sizes.where(col("total") > _LEAF_TOKENS).select("leaf")
    )
    small_leaves = shapes.join(large_leaves, "leaf", "left_anti").groupBy(
        "leaf", "size"
    )
    small_leaves = small_leaves.agg(
        collect_list(struct("shape", "line")).alias("lines")
    )
    small_leaves = small_leaves.select(
        "size",
        col("lines.shape").alias("shapes"),
        array_join("lines.line", " ").alias("text"),
    )
    fixed_percent = tree.fixed_percent
    templates = small_leaves.mapInArrow(
        lambda batches: _extract_small_leaf_templates(batches, fixed_percent),
        "shape long, template string, size int",
    )
    if not large_leaves.isEmpty():
        templates = templates.unionByName(
            _large_templates(shapes.join(large_leaves, "leaf", "left_semi"), tree)
        )
    return templates.select("shape", "template", _required_doc_count(col("size"), tree))


def _extract_small_leaf_templates(
    batches: Iterator[pa.RecordBatch], fixed_percent: int
) -> Iterator[pa.RecordBatch]:
    """Extract templates from one row per leaf, where `text` holds `size` tokens for each entry in `shapes`."""
    for batch in rebatch_by_size(batches):
        tokens = pc.split_pattern(batch["text"], " ").flatten()
        tokens_per_line = batch["size"].to_numpy()
        lines_per_leaf = batch["shapes"].value_lengths().to_numpy()
        line_sizes = np.repeat(tokens_per_line, lines_per_leaf)
        offsets = lengths_to_offsets(line_sizes)
        line_indices = offsets_to_row_indices(offsets)
        position_ids = (
            np.arange(len(tokens))
            + (
                np.repeat(lengths_to_offsets(tokens_per_line)[:-1], lines_per_leaf)
                - offsets[:-1]
            )[line_indices]
        )
        group_ids, _ = pd.factorize(
            position_ids * len(tokens) + tokens.dictionary_encode().indices.to_numpy()
        )
        support = np.bincount(group_ids)[group_ids]
        num_fixed = np.ceil(line_sizes.astype(np.int64) * fixed_percent / 100).astype(
            np.int64
        )
        min_fixed_support = (
            np.sort(line_indices << 32 | support)[offsets[1:] - num_fixed] & 0xFFFFFFFF
        )
        template_tokens = pc.if_else(
            2 * support > min_fixed_support[line_indices], tokens, WILDCARD
        )
        has_fixed_token = np.logical_or.reduceat(
            pc.not_equal(template_tokens, WILDCARD).to_numpy(zero_copy_only=False),
            offsets[:-1],
        )
        templates = pc.binary_join(
            to_list_array(template_tokens, offsets),
            pa.scalar(" ", template_tokens.type),
        )
        result = pa.record_batch(
            {
                "shape": batch["shapes"].flatten(),
                "template": templates,
                "size": line_sizes,
            }
        )
        yield result.filter(has_fixed_token)


def _large_templates(shapes: DataFrame, tree: TemplateConfig) -> DataFrame:
    """Extract templates from leaves of any size, using token-level aggregation and joins."""
    shapes = shapes.withColumn("tokens", split("line", " "))
    tokens = shapes.select("leaf", "shape", posexplode("tokens").alias("at", "token"))
    tokens = tokens.select("shape", "at", xxhash64("leaf", "at", "token").alias("slot"))
    token_counts = salted_join(
        tokens, tokens.groupBy("slot").count(), ["slot"], "shape"
    )
    counts_by_position = sort_array(collect_list(struct("at", "count")))["count"]
    supports = token_counts.groupBy("shape").agg(counts_by_position.alias("supports"))

    def mask_variable_tokens(min_fixed_support: Column) -> Column:
        return zip_with(
            "tokens",
            "supports",
            lambda token, support: when(
                2 * support > min_fixed_support, token
            ).otherwise(WILDCARD),
        )

    num_fixed = ceil(F.size("tokens").cast("long") * tree.fixed_percent / 100).cast(
        "int"
    )
    template = bind_once(
        element_at(sort_array("supports", asc=False), num_fixed), mask_variable_tokens
    )
    templates = with_column_no_pushdown(
        shapes.join(supports, "shape"), "template", template
    )
    valid_templates = templates.where(
        exists("template", lambda token: token != WILDCARD)
    )
    return valid_templates.select(
        "shape", array_join("template", " ").alias("template"), "size"
    )


def _mask_tokens(line: Column | str) -> Column:
    """Tokenize a line, replacing tokens that contain digits with the wildcard. A blank line yields one empty token.

    Most lines have only single spaces and no digits, so they skip the regex replacements.
    """
    line = trim(line)
    normalized = trim(regexp_replace(line, r"[\x20\x09-\x0D]+", " "))
    masked = regexp_replace(normalized, r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", WILDCARD)
    return split(
        when(line.contains("  ") | line.rlike(r"[0-9\x09-\x0D]"), masked).otherwise(
            line
        ),
        " ",
    )


def _join_line_lists(
    docs: DataFrame, content: Column, line_lists: DataFrame, how: str
) -> DataFrame:
    """Join each row's `content` to its document's line list, using a shuffle hash join to avoid sorting the texts.

    The lists are much larger in memory than on disk, so the hint also prevents a broadcast based on their stored size.
    """
    return docs.select(_document_key(_text_key()), content).join(
        materialize(line_lists).hint("shuffle_hash"), "document", how
    )


def _text_key() -> Column:
    return xxhash64("doc_id", "text")


def _document_key(text_key: Column | None = None) -> Column:
    """Return the join key identifying a row's text. Wrapping it in a struct makes joins null-safe on `doc_id`."""
    return struct(
        "doc_id", (col("text_key") if text_key is None else text_key).alias("text_key")
    ).alias("document")
