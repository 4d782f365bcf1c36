"""Read and write a tokenized corpus as a single token ID stream in compressed, checksummed blocks.

    <folder>/blocks/   one row per block: `shard`, `offset` in the shard, `doc_ids`, `lengths`, and the `block`
    <folder>/shards/   one row per shard with its `start` in the stream; written last as the success marker

Blocks contain whole documents and decode independently; see `range_coder` for the format. Parquet is
only the container, so that task retries cannot leave partial files and the files are splittable.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, broadcast, col, lit, xxhash64
from tokenizers import Tokenizer

from pricetide.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_ragged_array,
    rebatch_by_size,
    lengths_to_offsets,
)
from pricetide.llm.columns import select_id_and_text
from pricetide.llm.range_coder import (
    CorruptBlockError,
    decode_block,
    encode_block,
    ids_crc32,
)
from pricetide.llm.workers import cache_per_worker
from pricetide.operators.skew import exclusive_running_sum

_BLOCK_SCHEMA = (
    "shard int, offset long, doc_ids array<long>, lengths array<int>, block binary"
)
# Blocks are already compressed, and a row group should hold only a few of them.
_PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}
# About 100 MB per worker.
_WORD_CACHE_SIZE = 690_000


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_json: bytes,
    end_id: int,
    block_ids: int = 1 << 21,
) -> None:
    """Tokenize each text, append `end_id`, and write the token IDs to a new folder in ascending `doc_id` order.

    A block is flushed once it reaches `block_ids` tokens. Special token strings are encoded as ordinary
    text, and null text is treated as empty. Null `doc_id`s sort first; rows with a duplicate `doc_id` are
    all written, ordered deterministically by text hash. Other columns are ignored.
    """
    spark = docs.sparkSession
    get_tokenizer = cache_per_worker(spark, CachingTokenizer, tokenizer_json)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenized_batches = (
            pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": get_tokenizer().encode(batch["text"], end_id),
                }
            )
            for batch in rebatch_by_size(batches, 6 << 20)
        )
        shard = pa.array([TaskContext.get().partitionId()], pa.int32())
        offset = 0
        for block in _group_into_blocks(tokenized_batches, block_ids):
            ids = block["ids"].flatten().to_numpy()
            list_offsets = [0, len(block)]
            index = [
                to_list_array(block["doc_id"], list_offsets),
                to_list_array(block["ids"].value_lengths(), list_offsets),
            ]
            columns = [shard, [offset], *index, [encode_block(ids)]]
            yield pa.record_batch(
                columns, ["shard", "offset", "doc_ids", "lengths", "block"]
            )
            offset += len(ids)

    sort_keys = ["doc_id", xxhash64("text")]
    sorted_docs = (
        docs.select("doc_id", "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    select_id_and_text(sorted_docs).mapInArrow(
        encode_partition, _BLOCK_SCHEMA
    ).write.options(**_PARQUET_WRITE_OPTIONS).parquet(f"{folder}/blocks")

    shards = _sum_tokens_per_shard(_read_block_sizes(spark, folder))
    shards.withColumn(
        "start", exclusive_running_sum("n_tokens", [], ["shard"])
    ).write.parquet(f"{folder}/shards")


def read_tokens(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Decode all blocks to one row per document: `doc_id`, `start` in the stream, `n_tokens`, `ids_crc32`, and `ids`.

    If `with_ids` is false, the token IDs are decoded and verified but not returned. A corrupt block fails
    the job, and a missing or extra block file raises `CorruptBlockError`.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start, doc_ids, lengths, block in (
            row for batch in batches for row in zip(*batch.columns, strict=True)
        ):
            ids, offsets = decode_block(block.as_py()), lengths_to_offsets(
                lengths.values.to_numpy()
            )
            if offsets[-1] != len(ids):
                raise CorruptBlockError(
                    "A token block does not hold the documents that are listed with it"
                )
            columns = {
                "doc_id": doc_ids.values,
                "start": start.as_py() + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids_crc32": [
                    ids_crc32(ids[doc_start:doc_end])
                    for doc_start, doc_end in pairwise(offsets.tolist())
                ],
            }
            yield pa.record_batch(
                columns | ({"ids": to_list_array(ids, offsets)} if with_ids else {})
            )

    shards = spark.read.schema("shard int, n_tokens long, start long").parquet(
        f"{folder}/shards"
    )
    count_diffs = _sum_tokens_per_shard(
        _read_block_sizes(spark, folder).union(shards.select("shard", -col("n_tokens")))
    )
    if (
        corrupt_shard := count_diffs.filter(col("n_tokens") != 0)
        .agg(F.min("shard"))
        .first()[0]
    ) is not None:
        raise CorruptBlockError(
            f"Shard {corrupt_shard} of {folder} does not have the blocks that were written"
        )
    # The shard table is safe to broadcast: it has one small row per write task.
    blocks = _read_blocks(spark, folder).join(broadcast(shards), "shard")
    blocks = blocks.select(
        (col("start") + col("offset")).alias("start"), "doc_ids", "lengths", "block"
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return blocks.mapInArrow(
        decode_partition, f"{schema}, ids array<int>" if with_ids else schema
    )


class CachingTokenizer:
    """Wrapper around the tokenizers library that produces the same token IDs but caches them per word.

    Caching is valid for a plain byte-level tokenizer, which never merges across the start of a word or
    past the end of its letters. Any other tokenizer falls back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: bytes) -> None:
        # Each task has one core, so a thread pool only adds overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.is_wordwise = _is_plain_byte_level(json.loads(tokenizer_json))
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """Return the token IDs of each text, followed by `end_id`."""
        texts = texts.fill_null("")
        if self.is_wordwise:
            data, text_starts = to_ragged_array(texts)
            split_offsets = _find_safe_split_offsets(data, text_starts)
            ids, offsets = to_ragged_array(
                self._ids_of(to_binary_array(data, split_offsets)), np.int32
            )
            offsets = offsets[np.searchsorted(split_offsets, text_starts)]
        else:
            encoded = [
                self.tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            ids = np.fromiter(chain(*encoded), np.int32)
            offsets = lengths_to_offsets(list(map(len, encoded)))
        return to_list_array(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the packed token IDs of each word. Frequent words appear early, so the cache never evicts."""
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(
            list(map(self.known.get, distinct_words)), pa.large_binary()
        )
        is_cache_miss = cached_ids.is_null()
        new_ids = self._tokenize(
            *to_ragged_array(dict_encoded.dictionary.filter(is_cache_miss))
        )
        if free_slots := _WORD_CACHE_SIZE - len(self.known):
            new_words = distinct_words[is_cache_miss.to_numpy(zero_copy_only=False)]
            self.known.update(
                zip(
                    new_words[:free_slots],
                    new_ids[:free_slots].to_numpy(zero_copy_only=False),
                    strict=True,
                )
            )
        return pc.replace_with_mask(cached_ids, is_cache_miss, new_ids).take(
            dict_encoded.indices
        )

    def _tokenize(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Tokenize each word, concatenating words where safe because the library is faster on continuous text."""
        is_joined = _is_space_before_word(data)[offsets[:-1]] & (np.diff(offsets) > 1)
        is_joined[::100] = False
        texts = (
            to_binary_array(data, np.append(offsets[:-1][~is_joined], len(data)))
            .cast(pa.large_string())
            .to_pylist()
        )
        batches = (texts[start : start + 50] for start in range(0, len(texts), 50))
        encodings = chain.from_iterable(
            self.tokenizer.encode_batch_fast(batch, False, False) for batch in batches
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        # A byte-level token string has one character per byte, so byte offsets map tokens back to words.
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets)
        )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and all(token["special"] for token in config.get("added_tokens", []))
        and "merges" in model
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
    )


def _find_safe_split_offsets(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return byte offsets that no token spans: between texts, after ASCII letter runs, and before a word's leading space."""
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[:-1] |= _is_space_before_word(data)
    is_boundary[text_starts] = True
    return np.flatnonzero(is_boundary)


def _is_space_before_word(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces followed by a byte that cannot start a whitespace character."""
    # In UTF-8, all non-ASCII whitespace starts with byte C2 or E1 to E3.
    is_non_whitespace = (data > 0x20) & (data != 0xC2) & (data - np.uint8(0xE1) > 2)
    return (data == 0x20) & np.append(is_non_whitespace, False)[1:]


def _group_into_blocks(
    batches: Iterator[pa.RecordBatch], block_ids: int
) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        remaining = pa.concat_batches([*pending, batch])
        while (
            offsets := lengths_to_offsets(
                pc.list_value_length(remaining["ids"]).to_numpy()
            )
        )[-1] >= block_ids:
            doc_count = np.searchsorted(offsets, block_ids)
            yield remaining[:doc_count]
            remaining = remaining[doc_count:]
        pending = [remaining]
    yield from filter(len, pending)


def _read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(f"{folder}/blocks")


def _read_block_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each block's `shard` and `n_tokens`, reading only the index columns."""
    token_count = aggregate(
        "lengths", lit(0).cast("long"), lambda acc, length: acc + length
    )
    return _read_blocks(spark, folder).select("shard", token_count.alias("n_tokens"))


def _sum_tokens_per_shard(block_sizes: DataFrame) -> DataFrame:
    return block_sizes.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
