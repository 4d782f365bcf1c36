from __future__ import annotations

import math
import random
import struct
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import inline

from pricetide.llm import queries
from pricetide.llm.lattice import Vocabulary
from pricetide.llm.pieces import decode_pieces, sample_batch, sample_segmentations
from pricetide.llm.vocabularies import read_vocabulary
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, random_sentence
from tests.support import assert_rows, get_dataset_path, rows

MODEL = read_vocabulary(queries.SENTENCEPIECE_MODEL_FILE)
VOCABULARY = Vocabulary(MODEL)
REFERENCE_PROCESSOR = VOCABULARY.processor
ALPHA = 0.2


def draw(texts, num_samples, keys=None):
    return sample_batch(
        VOCABULARY,
        pa.array(texts, pa.string()),
        keys or range(len(texts)),
        num_samples,
        ALPHA,
    ).to_pylist()


def enumerate_segmentations(text: str) -> dict[tuple, float]:
    def segment(suffix):
        if not suffix:
            yield ()
        for end in range(1, len(suffix) + 1):
            if piece_id := REFERENCE_PROCESSOR.piece_to_id(suffix[:end]):
                yield from ((piece_id, *tail_ids) for tail_ids in segment(suffix[end:]))

    weights = {
        ids: math.exp(ALPHA * VOCABULARY.scores[list(ids)].sum())
        for ids in segment(REFERENCE_PROCESSOR.normalize(text))
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_oversampling_returns_each_segmentation_once_with_inclusion_probability_one():
    expected = enumerate_segmentations("the  rain")
    (samples,) = draw(["the  rain"], len(expected) + 5)
    assert len(samples) == len(expected) > 100
    assert {
        tuple(s["ids"]): math.exp(s["log_probability"]) for s in samples
    } == pytest.approx(expected)
    assert {sample["log_inclusion"] for sample in samples} == {0}


def test_distribution_matches_sampling_without_replacement():
    probs = enumerate_segmentations("to see")
    trials = 6000
    sample_pairs = draw(["to see"] * trials, 2)
    pair_counts = Counter(
        (tuple(first["ids"]), tuple(second["ids"])) for first, second in sample_pairs
    )
    for a, b in ((a, b) for a in probs for b in probs):
        expected = trials * (a != b) * probs[a] * probs[b] / (1 - probs[a])
        assert abs(pair_counts[a, b] - expected) <= 4 * math.sqrt(expected) + 2 * (
            a != b
        )

    # Weighting by inverse inclusion probability makes the sum over samples an unbiased estimator.
    total = sum(
        len(s["ids"]) * math.exp(s["log_probability"] - s["log_inclusion"])
        for pair in sample_pairs
        for s in pair
    )
    assert total / trials == pytest.approx(
        sum(len(ids) * prob for ids, prob in probs.items()), rel=0.04
    )


def test_samples_are_distinct_and_round_trip_through_sentencepiece():
    texts = [
        *EDGE_CASE_TEXTS,
        " lead  and trail ",
        "<s> </s> <0x41> <unk>",
        random_sentence(random.Random(0), 20_000),
    ]
    for text, samples in zip(texts, draw(texts, 3), strict=True):
        assert (
            len({tuple(sample["ids"]) for sample in samples})
            == len(samples)
            >= (3 if (text or "").strip() else 1)
        )
        for sample in samples:
            assert (
                REFERENCE_PROCESSOR.decode(sample["ids"]) == (text or "")
                and sample["is_lossless"]
            )
            assert (
                -math.inf < sample["log_probability"] <= 0
                and -math.inf < sample["log_inclusion"] <= 0
            )


def test_text_changed_by_normalization_is_flagged_as_lossy():
    assert [sample["is_lossless"] for (sample,) in draw(["a▁b", None], 1)] == [
        False,
        True,
    ]


def test_oov_character_maps_to_single_unk_without_byte_fallback(monkeypatch):
    monkeypatch.setattr(VOCABULARY, "byte_pieces", [])
    ((sample,),) = draw(["a\U000e0041b"], 1)
    assert (
        sample["ids"].count(REFERENCE_PROCESSOR.unk_id()) == 1
        and not sample["is_lossless"]
    )


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize the given pieces as a SentencePiece model protobuf. Each piece has a text, a score and a type."""
    normal_type, unknown_type = 1, 2
    pieces = [
        (b"<unk>", 0.0, unknown_type),
        *((text.encode(), score, normal_type) for text, score in scores.items()),
    ]
    records = [
        b"\n%c%b\x15%b\x18%c" % (len(text), text, struct.pack("<f", score), piece_type)
        for text, score, piece_type in pieces
    ]
    return b"".join(b"\n%c%b" % (len(record), record) for record in records)


def test_unigram_sampling_uses_model_scores():
    vocabulary = Vocabulary(
        build_unigram_model(
            {"▁": -2.1, "a": -2.7, "b": -3.4, "ab": -2.3, "ba": -4.9, "▁a": -1.6}
        )
    )
    processor, text = vocabulary.processor, "abab aba"
    (samples,) = sample_batch(
        vocabulary, pa.array([text]), [0], 100, alpha=1.0
    ).to_pylist()
    probs = {
        tuple(sample["ids"]): math.exp(sample["log_probability"]) for sample in samples
    }
    weights = {
        tuple(ids): math.exp(sum(processor.get_score(ids)))
        for ids in processor.nbest_encode_as_ids(text, 100)
    }
    assert probs == pytest.approx(
        {ids: weight / sum(weights.values()) for ids, weight in weights.items()}
    )
    assert list(max(probs, key=probs.get)) == processor.encode(text) and all(
        s["is_lossless"] for s in samples
    )


def test_samples_depend_on_key_not_batch():
    rng = random.Random(1)
    text = random_sentence(rng, 300)
    other_text = random_sentence(rng, 300)
    single = draw([text], 3, [7])
    batched = draw([other_text, text, None, text], 3, [1, 7, 2, 8])
    assert single[0] == batched[1] != batched[3]


def test_decode_matches_sentencepiece():
    id_lists = [
        *(REFERENCE_PROCESSOR.encode(text or "") for text in EDGE_CASE_TEXTS),
        [1, 22557, 0, 2],
        [3 + 0xE0, 272],
    ]
    assert VOCABULARY.decode(pa.array([*id_lists, None])).to_pylist() == [
        *map(REFERENCE_PROCESSOR.decode, id_lists),
        None,
    ]


def test_shared_dataset_round_trips(spark):
    data_dir = get_dataset_path("sf0.001")
    samples_df = queries.sampled_segmentations(spark, data_dir).select(
        "doc_id", inline("samples")
    )
    expected = rows(queries.read_documents(spark, data_dir).select("doc_id", "text"))
    assert_rows(decode_pieces(samples_df, MODEL).select("doc_id", "text"), expected * 2)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs = make_corpus(spark, ["some words", "some words", None], doc_id=[1, 1, None])
    first, second, null_row = rows(
        sample_segmentations(docs, MODEL, keep=["key", "kept"])
    )
    assert (
        first == second
        and null_row[:3] == (None, "extra", "extra")
        and [s["ids"] for s in null_row[3]] == [[]]
    )
    assert sample_segmentations(make_corpus(spark, []), MODEL).collect() == []
