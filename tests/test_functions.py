from __future__ import annotations

import hashlib
import sys
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from pricetide.functions import csv_records, names, stamps
from pricetide.functions.pack_sizes import pack_size
from pricetide.session import create_small_df
from tests.awkward import reference_key_text
from tests.support import utc


def evaluate(spark, column_fn, *texts):
    """Apply a column function to each input string and return the results in order."""
    df = create_small_df(spark, [(text,) for text in texts], "text string")
    return df.select(column_fn(col("text"))).toArrow().column(0).to_pylist()


@pytest.mark.parametrize(
    ("raw", "clean", "key_text"),
    [
        ("  Aqua Gel 50ML!! ", "aqua gel 50ml", "aqua gel 50ml"),
        ("Aqua Gel (50ml)", "aqua gel (50ml)", "aqua gel 50ml"),
        ("\tAqua Gel 50ml\r\n", "aqua gel 50ml", "aqua gel 50ml"),
        ("Aqua Gel ★ 50ml", "aqua gel  50ml", "aqua gel  50ml"),
        ("Zinc+C & B-12", "zinc+c & b-12", "zinc+c & b-12"),
        ("ครีมกันแดด ๕๐ มล.", "ครีมกันแดด ๕๐ มล", "ครีมกันแดด ๕๐ มล"),
        ("Soap ฿99🔥", "soap 99", "soap 99"),
        ("Café 1.5L", "caf 15l", "caf 15l"),
        ("a\xa0b\x0bc", "abc", "abc"),
        ("( x )", "( x )", "x"),
        ("!!!", "", ""),
    ],
)
def test_name_cleaning_and_hashing(spark, raw, clean, key_text):
    assert evaluate(spark, names.clean_name, raw, None) == [clean, None]
    assert evaluate(spark, names.name_key, raw, None) == [
        hashlib.sha256(key_text.encode()).digest(),
        None,
    ]
    assert evaluate(spark, names.raw_hash, raw, None) == [
        hashlib.sha256(raw.encode()).hexdigest(),
        None,
    ]


def test_key_text_matches_python_reference_for_all_of_unicode(spark):
    text = "".join(
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    )
    assert evaluate(spark, names.key_text, text) == [reference_key_text(text)]


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.text(st.sampled_from("aZ9 \t\n()+.!กİ฿🔥")) | st.text(),
        min_size=1,
        max_size=30,
    )
)
def test_clean_name_is_idempotent_and_preserves_key(spark, raw_names):
    clean_names = evaluate(spark, names.clean_name, *raw_names)
    assert evaluate(spark, names.clean_name, *clean_names) == clean_names
    assert evaluate(spark, names.key_text, *clean_names) == [
        reference_key_text(name) for name in raw_names
    ]


def test_timestamp_format_variants_parse_to_same_utc_time(spark):
    variants = ["2024-01-02 4:05:06", "2024-01-02 04:05:06", " 2024-1-2 4:5:6 "]
    assert evaluate(spark, stamps.parse_timestamp, *variants, None) == [
        utc("2024-01-02 04:05:06")
    ] * 3 + [None]
    assert evaluate(spark, stamps.batch_label, *variants) == ["20240102T040506"] * 3
    assert (
        evaluate(
            spark, lambda s: stamps.to_utc_date(stamps.parse_timestamp(s)), *variants
        )
        == [date(2024, 1, 2)] * 3
    )


def test_timestamp_in_session_time_zone_dst_gap_is_not_shifted(spark):
    assert evaluate(spark, stamps.parse_timestamp, "2025-03-09 2:30:00") == [
        utc("2025-03-09 02:30:00")
    ]
    assert evaluate(spark, stamps.batch_label, "2025-03-09 2:30:00") == [
        "20250309T023000"
    ]


def test_invalid_timestamps_are_rejected(spark):
    invalid = [
        "",
        "junk",
        "2025-06-01",
        "2025-02-29 1:00:00",
        "2025-06-01 24:00:00",
        "2025-06-01 1:00:60",
    ]
    invalid += [
        "2025-06-01T01:00:00",
        "2025-06-01  1:00:00",
        "2025-06-01 1:00:00\n",
        "25-06-01 1:00:00",
    ]
    assert evaluate(spark, stamps.is_unreadable, *invalid, None) == [True] * len(
        invalid
    ) + [False]
    assert set(evaluate(spark, stamps.try_parse_timestamp, *invalid)) == {None}
    with pytest.raises(Exception, match="Unreadable stamp: 'junk'"):
        evaluate(spark, stamps.parse_timestamp, "junk")


def fields(line):
    return transform(csv_records.split_record(line), csv_records.field_value)


def test_csv_records_are_parsed_strictly(spark):
    assert evaluate(spark, fields, 'a,,"", b ', '"x,""y""",""""') == [
        ["a", None, "", " b "],
        ['x,"y"', '"'],
    ]
    assert evaluate(spark, fields, '"open', 'in"side', '"a"b', ' "a"') == [None] * 4


def test_long_csv_record_does_not_overflow_the_stack(spark):
    assert evaluate(spark, fields, '"' + 'a""' * 200_000 + '",1') == [
        ['a"' * 200_000, "1"]
    ]


@pytest.mark.parametrize(
    ("title", "size"),
    [
        ("Gel 50ML w/ Refill 10ml", (50, "ml")),
        ("Water 1.5 L", (1500, "ml")),
        ("ผง ๒.๕ กก.", (2500, "g")),
        ("B5 Gummies 24 pcs", (24, "piece")),
        ("5 lozenges 8g", (8, "g")),
        ("Steamer M3l", None),
        ("Gel 1.2.3ml", None),
        ("Gel 50  ml", None),
        ("Gel 0ml 5g", None),
    ],
)
def test_pack_size_parsing(spark, title, size):
    assert evaluate(spark, pack_size, title) == [
        size and {"quantity": size[0], "base_unit": size[1]}
    ]
