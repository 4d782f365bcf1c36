from __future__ import annotations

import random
import shutil
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pricetide.llm import queries
from pricetide.llm.range_coder import (
    MAX_TOKEN_ID,
    CorruptBlockError,
    _ContextModel,
    decode_block,
    encode_block,
)
from pricetide.llm.token_files import CachingTokenizer, read_tokens, write_tokens
from pricetide.llm.vocabularies import read_vocabulary
from pricetide.session import settings as session_settings
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, random_sentence
from tests.support import assert_rows, get_dataset_path, rows

VOCABULARY = read_vocabulary(queries.BYTE_TOKENIZER_FILE)
WORDWISE_TOKENIZER = CachingTokenizer(VOCABULARY)
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x7f\x85\xa0  　'.,-1é漢🔥",
    "  ",
    "'s",
    "'ll",
    "the",
    "Zq",
    "<|endoftext|>",
]


def library_ids(
    text: str | None, tokenizer: Tokenizer = WORDWISE_TOKENIZER.tokenizer
) -> list[int]:
    return [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        queries.END_OF_DOCUMENT_ID,
    ]


def expected_stream(documents: list[tuple]) -> list[tuple]:
    stream, offset = [], 0
    for doc_id, text in documents:
        ids = library_ids(text)
        stream.append(
            (
                doc_id,
                offset,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
                ids,
            )
        )
        offset += len(ids)
    return stream


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        max_size=6,
    )
)
def test_wordwise_tokenization_matches_full_text_tokenization(texts):
    assert WORDWISE_TOKENIZER.is_wordwise
    assert WORDWISE_TOKENIZER.encode(
        pa.array(texts, pa.string()), 2
    ).to_pylist() == list(map(library_ids, texts))


def test_non_wordwise_tokenizer_falls_back_to_full_text():
    fallback_tokenizer = CachingTokenizer(read_vocabulary("word_bpe_49k.json"))
    expected = [
        library_ids(text, fallback_tokenizer.tokenizer) for text in EDGE_CASE_TEXTS
    ]
    assert (
        fallback_tokenizer.encode(pa.array(EDGE_CASE_TEXTS), 2).to_pylist() == expected
    )


@pytest.mark.parametrize("count", [1, 2, 5, 511, 512, 513, 1025, 70_001])
@pytest.mark.parametrize("kinds", [1, 3, 300, MAX_TOKEN_ID + 1])
def test_blocks_round_trip(count, kinds):
    ids = MAX_TOKEN_ID - np.random.default_rng(count).integers(kinds, size=count)
    assert decode_block(encode_block(ids)).tolist() == ids.tolist()


def test_compresses_sources_of_each_context_order():
    def bits_per_id(next_id):
        rng, ids = random.Random(0), [0, 1]
        while len(ids) < 200_000:
            ids.append(
                next_id(ids[-2], ids[-1]) if rng.random() < 0.98 else rng.randrange(16)
            )
        block = encode_block(np.array(ids))
        assert decode_block(block).tolist() == ids
        return 8 * len(block) / len(ids)

    # To any lower-order context model, each source looks uniform over 16 ids (4 bits per id).
    for source in (
        lambda prev2, prev1: 7,
        lambda prev2, prev1: (prev1 + 1) % 16,
        lambda prev2, prev1: (prev1 + prev2) % 16,
    ):
        assert bits_per_id(source) < 0.7


def test_rejects_corrupt_blocks_and_out_of_range_ids():
    # The block is deliberately corrupted for the test.
    block = encode_block(np.arange(100) % 7)
    bit_flipped_blocks = [
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in range(len(block))
    ]
    for corrupt_block in [b"", block[:-1], *bit_flipped_blocks]:
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)
    with pytest.raises(ValueError, match="from 0 to"):
        encode_block(np.array([MAX_TOKEN_ID + 1]))


def test_token_stream_round_trips_across_shards_and_blocks(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        random_sentence(rng, 30_000),
        *(random_sentence(rng, 50) for _ in range(60)),
    ]
    documents = [
        (None, "no id"),
        *[(-(2**62), "twice")] * 2,
        *((i * 3, text) for i, text in enumerate(texts)),
    ]
    doc_ids, texts = zip(*rng.sample(documents, len(documents)), strict=True)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_tokens(
            make_corpus(spark, texts, doc_id=doc_ids),
            str(tmp_path),
            VOCABULARY,
            2,
            block_ids=500,
        )
    assert spark.read.parquet(str(tmp_path / "shards")).count() > 1
    assert_rows(read_tokens(spark, str(tmp_path)), expected_stream(documents))


def test_read_rejects_missing_or_duplicate_blocks(spark, tmp_path):
    write_tokens(
        make_corpus(spark, ["one two", "three", "four five"]),
        f"{tmp_path}/whole",
        VOCABULARY,
        2,
        block_ids=1,
    )
    blocks = spark.read.parquet(f"{tmp_path}/whole/blocks")
    for name, modified_blocks in [
        ("lost", blocks.filter("doc_ids[0] != 1")),
        ("surplus", blocks.union(blocks)),
    ]:
        modified_blocks.write.parquet(f"{tmp_path}/{name}/blocks")
        shutil.copytree(tmp_path / "whole" / "shards", tmp_path / name / "shards")
        with pytest.raises(CorruptBlockError, match="blocks that were written"):
            read_tokens(spark, f"{tmp_path}/{name}")


def test_token_stream_index_on_shared_dataset(spark):
    data_dir = get_dataset_path("sf0.001")
    documents = sorted(
        rows(queries.read_documents(spark, data_dir).select("doc_id", "text"))
    )
    assert_rows(
        queries.token_stream_index(spark, data_dir),
        [row[:4] for row in expected_stream(documents)],
    )


def test_empty_corpus(spark, tmp_path):
    write_tokens(make_corpus(spark, []), str(tmp_path), VOCABULARY, 2)
    assert read_tokens(spark, str(tmp_path)).collect() == []


def test_context_model_lookup_tables_use_24_bytes_per_entry():
    model = _ContextModel(1000)
    assert model.states.nbytes + model._intervals.nbytes == 24 * 1000
