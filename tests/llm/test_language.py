from __future__ import annotations

from itertools import pairwise, product
from statistics import mean
from zlib import crc32

import numpy as np
import pytest

from pricetide.llm import queries
from pricetide.llm.arrays import lengths_to_offsets
from pricetide.llm.language import fit_language_model, identify_languages, viterbi
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_doc_id, make_corpus
from tests.support import get_dataset_path

# Synthetic sentences, one per language.
SENTENCES = {
    "en": "the weather is fine and they think that nothing will change with the wind",
    "de": "das wetter ist schön und sie glauben nicht dass sich etwas ändern wird",
    "ru": "погода хорошая и они думают что ничего не изменится",
    "th": "วันนี้อากาศดี และพวกเขาคิดว่าจะไม่มีอะไรเปลี่ยน",
}


@pytest.fixture(scope="module")
def model(spark):
    texts = [*SENTENCES.values(), None, "123", "unlabelled"]
    languages = [*SENTENCES, "xx", "yy", None]
    return fit_language_model(make_corpus(spark, texts, lang=languages))


def test_identifies_language_of_held_out_documents(spark):
    data_dir = get_dataset_path("sf0.01")
    predictions = collect_by_doc_id(queries.document_languages(spark, data_dir))
    docs = collect_by_doc_id(queries.read_documents(spark, data_dir))
    assert {doc_id: row["held_out"] for doc_id, row in predictions.items()} == {
        doc_id: crc32(b"%d" % doc_id) % 3 == 1 for doc_id in docs
    }
    assert (
        mean(
            row["lang_pred"] == docs[doc_id]["lang"]
            for doc_id, row in predictions.items()
            if row["held_out"]
        )
        >= 0.98
    )
    assert all(0 <= row["score"] <= 1 for row in predictions.values())


@pytest.mark.parametrize("penalty", [0.0, 0.7, 5.0])
def test_viterbi_matches_brute_force_optimum(penalty):
    offsets = lengths_to_offsets([0, 5, 1, 0, 6, 3, 6, 0])
    scores = np.random.default_rng(0).normal(size=(offsets[-1], 3))
    labels = viterbi(scores, offsets, penalty)
    for start, end in pairwise(offsets):
        path_scores = {
            path: scores[range(start, end), path].sum()
            - penalty * sum(a != b for a, b in pairwise(path))
            for path in product(range(3), repeat=end - start)
        }
        assert path_scores[tuple(labels[start:end])] == pytest.approx(
            max(path_scores.values())
        )


def test_splits_mixed_language_text_into_spans(spark, model):
    parts = [
        SENTENCES["en"],
        f"{SENTENCES['de']} {SENTENCES['de']}",
        "ничего",
        SENTENCES["th"],
    ]
    mixed_text = " 🔥 ".join(parts)
    loanword_text = SENTENCES["de"].replace(" und ", " the ")
    predictions = collect_by_doc_id(
        identify_languages(make_corpus(spark, [mixed_text, loanword_text]), model)
    )
    spans = [
        (span["lang"], mixed_text[span["start"] : span["end"]])
        for span in predictions[0]["spans"]
    ]
    assert spans == list(zip(SENTENCES, parts, strict=True))
    assert predictions[0]["lang_pred"] == "de" and 0.4 < predictions[0]["score"] < 0.6
    assert predictions[1]["spans"] == [
        {"lang": "de", "start": 0, "end": len(loanword_text)}
    ]


def test_handles_edge_case_texts_and_unknown_scripts(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "12 + 3 = 15!",
        "́",
        "Ελληνικά",
        "ЖЮЦ",
        f"{SENTENCES['en']} " * 3000,
    ]
    predictions = collect_by_doc_id(
        identify_languages(make_corpus(spark, texts), model)
    )
    assert model.languages == sorted(SENTENCES)
    for doc_id, text in enumerate(texts):
        assert predictions[doc_id]["lang_pred"] in (
            SENTENCES if any(map(str.isalpha, text or "")) else ["und"]
        )
        assert 0 <= predictions[doc_id]["score"] <= 1
    assert [predictions[len(texts) - offset]["lang_pred"] for offset in (2, 1)] == [
        "ru",
        "en",
    ]


def test_empty_inputs_duplicate_rows_and_language_limit(spark, model):
    blank_docs = make_corpus(spark, [None, "", ""], doc_id=[None, 1, 1])
    assert [
        row.lang_pred for row in identify_languages(blank_docs, model).collect()
    ] == ["und"] * 3
    assert identify_languages(make_corpus(spark, []), model).collect() == []
    untrained_model = fit_language_model(make_corpus(spark, []))
    assert identify_languages(
        make_corpus(spark, ["text"]), untrained_model
    ).collect() == [(0, "und", 0, [])]
    with pytest.raises(ValueError, match="more than 1"):
        fit_language_model(
            make_corpus(spark, ["a", "b"], lang=["x", "y"]), max_languages=1
        )
