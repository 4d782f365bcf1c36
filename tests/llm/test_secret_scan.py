"""Tests for the secret scanner. Every credential in this file is fake."""

from __future__ import annotations

import hashlib
import math
import random
import string
from collections import Counter
from statistics import mean

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetide.llm import queries
from pricetide.llm.secret_scan import find_secrets, scan_text, window_entropies
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus
from tests.support import assert_rows, get_dataset_path, rows

# Fake test values; neither is a real key.
ACCESS_KEY = "AKIA" + "MADEUP0FOR1TEST2"
RANDOM_KEY = "q7Zp2LmX9vKc4RtB8nWy3HsD6fGj"


def found(text: str) -> list[tuple[str, str]]:
    return [(kind, text[start:end]) for kind, start, end in scan_text(text)]


@settings(deadline=None, database=None)
@given(st.text("abcdef", max_size=40), st.integers(1, 12))
def test_sliding_window_entropy_matches_brute_force(text, window_size):
    window_counts = [
        Counter(text[i : i + window_size]).values()
        for i in range(len(text) - window_size + 1)
    ]
    expected = [
        -sum(count / window_size * math.log2(count / window_size) for count in counts)
        for counts in window_counts
    ]
    assert list(window_entropies(text, window_size)) == pytest.approx(
        expected, abs=1e-9
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('"Api_Key" : "abc.de" x', [("assign", 'Api_Key" : "abc.de')]),
        ("password=abcde token=token=", [("assign", "token=token=")]),
        ("secret: token :abcdefgh", []),
        ("paſſword=abcdefgh toKen=abcdefgh secret\t=abcdefgh", []),
        (f"{ACCESS_KEY[:-1]} x{ACCESS_KEY}y", [("access", ACCESS_KEY)]),
        (f"{'a' * 23} {'b' * 24}G", [("hex", "b" * 24)]),
        (f"token={'0' * 24}", [("assign", f"token={'0' * 24}"), ("hex", "0" * 24)]),
        (f"bearer ({RANDOM_KEY}).", [("entropy_base64", RANDOM_KEY)]),
        (f"secret={RANDOM_KEY}", [("assign", f"secret={RANDOM_KEY}")]),
        ("9F3A7C1E5B8D2046AC7E", [("entropy_hex", "9F3A7C1E5B8D2046AC7E")]),
    ],
)
def test_pattern_boundaries_and_high_entropy_strings(text, expected):
    assert found(text) == expected


def test_allowlist_suppresses_entropy_findings_but_not_pattern_matches():
    non_secrets = [
        "3f2b8c1e-9a7d-4e56-b0c3-71d5f8a26e94",
        f"data:image/png;base64,{RANDOM_KEY}",
        f"sha256-{RANDOM_KEY}",
    ]
    non_secrets += [
        f"{RANDOM_KEY}EXAMPLE",
        "Donaudampfschifffahrtsgesellschaftskapitaen",
        "z1" * 30,
    ]
    assert found(" ".join(non_secrets)) == []
    assert found(f"sha1: {'c' * 40}") == [("hex", "c" * 40)]
    assert scan_text(RANDOM_KEY, allowed=[r"q7Z\w+"]) == []


@pytest.mark.parametrize(
    "alphabet",
    [
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
        string.ascii_letters + string.digits,
    ],
)
def test_detects_random_keys_with_high_recall(alphabet):
    rng = random.Random(0)
    assert (
        mean(
            bool(scan_text(f"see {''.join(rng.choices(alphabet, k=32))} here"))
            for _ in range(500)
        )
        > 0.97
    )


@pytest.mark.parametrize(
    ("length", "padding", "least"), [(16, "", 0.85), (20, "", 0.9), (22, "==", 0.9)]
)
def test_detects_full_span_of_keys_shorter_than_window(length, padding, least):
    rng = random.Random(0)
    # Fake test values; none is a real key.
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits + "+/", k=length))
        for _ in range(500)
    ]
    assert (
        mean(
            found(f"see {key}{padding} here") == [("entropy_base64", key)]
            for key in keys
        )
        > least
    )
    assert (
        found(f"{'z1Y' * (length // 3 + 1)} {'internationalizationsABC'[:length]}")
        == []
    )


def test_no_entropy_false_positives_on_prose(spark):
    spans = [
        spans
        for (spans,) in rows(
            queries.secret_findings(spark, get_dataset_path("sf0.01")).select("spans")
        )
    ]
    assert any(spans) and not any("entropy" in doc_spans for doc_spans in spans)


def test_report_uses_code_point_offsets_and_hashes_only_pattern_matches(
    spark, tmp_path
):
    docs = make_corpus(spark, [None, f"🔥 {RANDOM_KEY} apikey={'a' * 24} {ACCESS_KEY}"])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    pattern_spans = "assign:31:62,hex:38:62,access:63:83"
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in ("", pattern_spans)
    ]
    expected = [
        (0, 0, 0, 0, digests[0], ""),
        (1, 1, 1, 1, digests[1], f"entropy_base64:2:30,{pattern_spans}"),
    ]
    assert_rows(queries.secret_findings(spark, str(tmp_path)), expected)


def test_edge_case_long_and_duplicate_rows(spark):
    texts = [*EDGE_CASE_TEXTS, *["word " * 200_000 + ACCESS_KEY] * 2]
    spans = find_secrets(make_corpus(spark, texts, doc_id=[None] * len(texts)))
    trailing_key_spans = [{"kind": "access", "start": 1_000_000, "end": 1_000_020}]
    assert_rows(
        spans, [(None, [])] * len(EDGE_CASE_TEXTS) + [(None, trailing_key_spans)] * 2
    )
    assert find_secrets(make_corpus(spark, [])).collect() == []
