"""Generate a small dataset dense in edge cases. All values, including the malformed text, are synthetic."""

from __future__ import annotations

import hashlib
import json
import random
import re
from datetime import date, timedelta

from pricetide.schemas import RAW_SCHEMA
from tests.support import HEADER, utc

NAMES = [
    "Aqua Gel Mint 50ML",
    "aqua gel mint (50ml)",
    "Aqua Gel Mint 50ml Staff Pick",
    "Aqua Gel Mint 50ml Staff Pick 2",
    "Aqua Mint  Gel 50ml",
    "Aqua Gel Lime 50ml",
    "Aqua Fresh Water 1.5L",
    "Aqua Fresh Water 15L",
    "Aqua เจล มินต์ ๕๐ มล.",
    'Zinc "Plus", 0 g \\',
    "Zinc\r\nTabs 30 pcs\r",
    "\tİris Café ฿9 2.2KG🔥\x0b",
    "Soap",
    "#REF!",
    "NULL",
    "007",
    "( )",
    " ",
    "",
    None,
]
PRICES = [
    100.0,
    100.0,
    100.0,
    100.0,
    75.0,
    90.0,
    89.99,
    20.0,
    450.5,
    10000.0,
    10000.01,
    0.0,
    -1.0,
    1e21,
    None,
]
PRICES += [float("nan"), float("inf")]
SHOPS = (
    ["ecommerce_01"] * 7
    + ["ecommerce_02"] * 7
    + ["ECOMMERCE_01", "ecommerce_02 ", "", None]
)
INVALID_TIMESTAMPS = [
    "",
    "pending",
    "2025-06-09",
    "2025-02-30 3:03:30",
    "2025-06-09 24:00:00",
    "2025-06-09T03:03:30",
]
DAYS = [date(2025, 6, day) for day in (1, 2, 3, 4, 5, 9, 14, 15, 19, 20, 21, 22, 23)]

HEADERS = [
    HEADER,
    HEADER,
    "\N{ZERO WIDTH NO-BREAK SPACE}" + HEADER,
    '"product_name","sale_price",ingest_timestamp_utc,ecommerce_name',
    "ingest_timestamp_utc,sale_price,ecommerce_name,product_name",
    "product_name,sale_price,sale_price,ecommerce_name",
    HEADER + ",currency",
    "title,,crawled_at,shop",
    '"unclosed',
    "",
]
VALID_LINES = [
    "Aqua Gel,100.5,2025-06-01 3:03:30,ecommerce_01",
    '"Zinc, ""Plus""",7,"2025-6-1 3:3:30 ",ecommerce_02',
    '"",0,2025-06-02 3:03:30,ecommerce_01',
    " Lone\rReturn ,10000,2025-06-01 03:03:30,ecommerce_02",
    'เจล 🔥,"-1.0",2025-06-01 3:03:30,ecommerce_01',
    "Soap,1234567890123456789,2025-06-01 3:03:30,ecommerce_01",
    "Soap,5,2025-06-01 3:03:30,ecommerce_99",
    "Soap,5,pending,ecommerce_01",
    'Soap,5,"",ecommerce_01',
    "Soap,,2025-06-01 3:03:30,ecommerce_01",
    ",,,",
    "",
]
INVALID_LINES = [
    HEADER,
    " ",
    "Soap,5",
    "Soap,5,2025-06-01 3:03:30,ecommerce_01,THB",
    "Soap,1e3,2025-06-01 3:03:30,ecommerce_01",
    "Soap, 5,2025-06-01 3:03:30,ecommerce_01",
    'Soap,"",2025-06-01 3:03:30,ecommerce_01',
    '5" Comb,5,2025-06-01 3:03:30,ecommerce_01',
    '"Soap"y,5,2025-06-01 3:03:30,ecommerce_01',
    '"Soap,5,2025-06-01 3:03:30,ecommerce_01',
]


def reference_key_text(name: str) -> str:
    """Normalize a product name to its key text, as a pure-Python reference implementation."""
    return re.sub(
        "[^a-z0-9 \t\n\f\r\u0e01-\u0e3a\u0e40-\u0e5b+&-]", "", name.lower()
    ).strip(" \t\n\f\r")


def reference_key(name: str | None) -> bytes | None:
    return (
        None
        if name is None
        else hashlib.sha256(reference_key_text(name).encode()).digest()
    )


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    feed = _generate_feed(rng)
    return {
        "price_feed": feed,
        "stored_prices": _generate_stored_prices(rng),
        "landing_lines": _generate_landing_lines(rng),
        **_generate_lake(rng, feed),
        "match_labels": _generate_match_labels(rng),
        "load_runs": _generate_load_runs(rng),
    }


def _generate_feed(rng: random.Random) -> list[tuple]:
    rows = []
    for ingest_date in DAYS:
        for _ in range(rng.choice([20, 60, 90])):
            event_date = ingest_date + timedelta(
                days=rng.choice([0] * 30 + [-1, -1, -2, -8])
            )
            time_of_day = rng.choice(
                ["3:03:30"] * 4
                + ["03:03:30", "3:3:30 ", "15:03:30", "0:00:00", "23:59:59"]
            )
            timestamp = rng.choice(
                [f"{event_date} {time_of_day}"] * 20
                + [None]
                + (INVALID_TIMESTAMPS if ingest_date.day == 9 else [])
            )
            file_name = f"crawl{rng.randrange(2)}_{ingest_date:%Y%m%d}T030330.csv"
            rows.append(
                (
                    rng.choice(NAMES),
                    rng.choice(PRICES),
                    timestamp,
                    rng.choice(SHOPS),
                    ingest_date,
                    file_name,
                )
            )
    rows.append(
        (
            "Early Balm",
            30.0,
            "2025-06-04 9:00:00",
            "ecommerce_01",
            date(2025, 6, 3),
            "early.csv",
        )
    )
    rows.append(
        (
            "New Aqua Balm 10g",
            30.0,
            "2025-06-21 9:00:00",
            "ecommerce_02",
            date(2025, 6, 21),
            "new.csv",
        )
    )
    for placeholder in (
        "0001-01-02 00:00:00",
        "1969-12-31 23:59:59",
        "9999-12-31 23:59:59",
    ):
        rows.append(
            (
                "Soap",
                5.0,
                placeholder,
                "ecommerce_01",
                date(2025, 6, 9),
                "placeholders.csv",
            )
        )
    return rows + rng.sample(rows, 60)


def _generate_stored_prices(rng: random.Random) -> list[tuple]:
    timestamps = [
        utc("2025-05-31 03:03:30"),
        utc("2025-05-31 03:03:30"),
        utc("2025-04-01 00:00:00"),
        None,
    ]
    names = rng.choices([*NAMES[3:], "Long Gone"], k=40)
    rows = [
        (
            reference_key(name),
            rng.choice([name] * 9 + [None]),
            *map(rng.choice, (PRICES, SHOPS, timestamps)),
        )
        for name in names
    ]
    shops = ["ecommerce_01", "ecommerce_01", "ecommerce_99"]
    return (
        rows
        + rows[:6]
        + [
            (reference_key("Soap"), "soap", 100.0, shop, timestamps[0])
            for shop in shops
        ]
    )


def _generate_landing_lines(rng: random.Random) -> list[tuple]:
    uploads = {}
    for i in range(24):
        stem = f"up load+{i}%" + rng.choice(
            ["_20250601T030330", "_20250602T030330", ""]
        )
        extension = rng.choice([".csv"] * 5 + [".txt", ".csv.tmp"])
        candidate_lines = VALID_LINES + (INVALID_LINES if i % 3 == 0 else [])
        lines = [
            HEADERS[i % len(HEADERS)],
            *rng.choices(candidate_lines, k=rng.choice([0, 1, 5, 15])),
        ]
        uploads[f"ingest_date=2025-06-0{i % 4 + 1}/{stem}{extension}"] = list(
            enumerate(lines, start=1)
        )
    uploads["original.csv"] = list(enumerate([HEADER, *VALID_LINES[:2]], start=1))
    uploads["resent_with_gaps.csv"] = list(
        zip((1, 4, 9), [HEADER, *VALID_LINES[:2]], strict=True)
    )
    uploads["shuffled.csv"] = list(enumerate([HEADER, *VALID_LINES[1::-1]], start=1))
    uploads["headless.csv"] = list(enumerate(VALID_LINES[:3], start=2))
    return [
        (path, line_number, text)
        for path, lines in uploads.items()
        for line_number, text in lines
    ]


def _generate_lake(rng: random.Random, feed: list[tuple]) -> dict[str, list[tuple]]:
    data_files = [f"part {i}+[%].parquet" for i in range(9)]
    commits = [
        (
            version,
            utc("2025-06-01 08:00:00") + timedelta(days=version - 3),
            rng.choice(["WRITE", None]),
            None,
            None,
        )
        for version in range(4, 10)
    ]
    logged_files = [*data_files[1:], "gone"]
    log_lines = [
        json.dumps({action: {"path": path}})
        for action in ("add", "add", "remove")
        for path in logged_files
    ]
    log_lines += ['{"commitInfo": {}}', '{"add": {"path": null}}', "not json"]
    archived_rows = feed[:60] + feed[300:330]
    return {
        "lake_commits": [
            (3, utc("2025-06-01 08:00:00"), "WRITE", 1, RAW_SCHEMA.json()),
            *commits,
        ],
        "lake_actions": sorted(
            {(rng.randint(2, 10), rng.choice(log_lines)) for _ in range(50)}
        ),
        "lake_rows": [
            (rng.choice(data_files), *row[:4])
            for row in rng.choices(archived_rows, k=200)
        ],
    }


def _generate_match_labels(rng: random.Random) -> list[tuple]:
    return [
        (
            pair_id,
            *rng.choices(NAMES, k=2),
            utc(f"2025-06-{18 + pair_id % 8}"),
            rng.choice([True, False, None]),
        )
        for pair_id in range(60)
    ]


def _generate_load_runs(rng: random.Random) -> list[tuple]:
    start_times = [
        utc(f"2025-06-{day:02} 23:30:00") for day in (1, 2, 2, 3, 4, 6, 9, 14)
    ]
    return [
        (
            run_id,
            started_at,
            rng.choice([None, None, None, date(2025, 6, 2)]),
            rng.random() < 0.2,
        )
        for run_id, started_at in enumerate(start_times)
    ]
