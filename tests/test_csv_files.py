from __future__ import annotations

from datetime import date, datetime, timezone
from itertools import product
from pathlib import Path
from unittest import mock

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from pricetide.plans.exports.batches import dedup_and_split, hash_and_split
from pricetide.schemas import RAW_SCHEMA, RAW_TIMESTAMP
from pricetide.session import create_small_df
from pricetide.sinks.csv_files import export_csv_by_batch, export_csv
from pricetide.sources import csv_files
from pricetide.storage import files
from pricetide.storage.export import Export
from tests.support import HEADER, assert_rows, rows, utc, write_drop, write_file

MONDAY = "2025-03-03 3:03:30"
TUESDAY = "2025-03-04 3:03:30"
TEXT_STRATEGY = st.none() | st.text(st.sampled_from('a ,;"\\\r\n\t#\0ก🔥'), max_size=6)


@settings(max_examples=12, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(TEXT_STRATEGY, st.none() | st.floats(), TEXT_STRATEGY, TEXT_STRATEGY),
        max_size=60,
    ),
    st.sampled_from(",;"),
)
@example(
    [("", None, None, ""), (None, None, None, None), ("NULL", 1e300, "\\N", " a\r\n")],
    ",",
)
def test_export_round_trips(spark, tmp_path_factory, records, sep):
    export = export_csv(
        create_small_df(spark, records, RAW_SCHEMA),
        str(tmp_path_factory.mktemp("export")),
        sep,
    )
    assert_rows(Export(spark, export.path).read(), records)


def test_special_character_combinations_round_trip(spark, tmp_path):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product('a",\\\r\n\0 ', repeat=length)
    ]
    records = [(text, 1.0, text, text) for text in texts]
    assert_rows(
        export_csv(create_small_df(spark, records, RAW_SCHEMA), str(tmp_path)).read(),
        records,
    )


def test_single_file_export_overwrites_previous_export(spark, tmp_path):
    export_csv(spark.range(9), str(tmp_path))
    (folder,) = export_csv(spark.range(2), str(tmp_path), single_file=True).folders()
    (part_file,) = Path(folder).glob("*.csv")
    assert sorted(part_file.read_text().split()) == ["0", "1", "id"]


def test_typed_read_maps_columns_by_position_and_fails_on_malformed_record(
    spark, tmp_path
):
    valid_path = write_file(
        tmp_path / "good.csv", "shop,when,cost,title", "Soap,5,now,here", end="\r\n"
    )
    assert_rows(
        csv_files.read_csv_typed(spark, valid_path), [("Soap", 5.0, "now", "here")]
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        csv_files.read_csv_typed(
            spark, write_file(tmp_path / "bad.csv", HEADER, "Soap,abc,now,here")
        ).collect()


def test_schema_inference_keeps_timestamps_and_text_columns_as_strings(spark, tmp_path):
    path = write_file(
        tmp_path / "a.csv", "code,units,price,seen", f"007,3,1.5,{MONDAY}"
    )
    df = csv_files.read_csv_inferred(spark, path, text_columns=["code"])
    assert df.dtypes == [
        ("code", "string"),
        ("units", "bigint"),
        ("price", "double"),
        ("seen", "string"),
    ]
    assert_rows(df, [("007", 3, 1.5, MONDAY)])


def test_schema_inference_rejects_mismatched_headers(spark, tmp_path):
    write_file(tmp_path / "a.csv", "x,y", "1,2")
    write_file(tmp_path / "b.csv", "y,x", "1,2")
    with pytest.raises(Exception, match="header does not conform"):
        csv_files.read_csv_inferred(spark, str(tmp_path)).collect()


def test_daily_read_loads_only_csv_files_in_todays_partition(spark, tmp_path):
    today = datetime.now(timezone.utc).date().isoformat()
    for day, name in (
        (today, "a.csv"),
        (today, "b.csv"),
        (today, "notes.txt"),
        ("2020-01-01", "c.csv"),
    ):
        write_drop(tmp_path, day, f"{name},1,,", name=name)
    assert [
        row[0] for row in rows(csv_files.read_daily_partition(spark, str(tmp_path)))
    ] == ["a.csv", "b.csv"]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        csv_files.read_daily_partition(
            spark, str(tmp_path), ingest_date=date(2020, 1, 2)
        )


def test_recreating_external_table_updates_location_and_keeps_files(spark, tmp_path):
    first_path = write_file(tmp_path / "first" / "a.csv", HEADER, "old,1,,")
    write_file(tmp_path / "second" / "a.csv", HEADER, "new,2,,")
    write_file(tmp_path / "second" / "a.csv.tmp", HEADER, "partial,3,,")
    csv_files.create_external_table(spark, "a_drop", str(tmp_path / "first"))
    csv_files.create_external_table(
        spark,
        "a_drop",
        str(tmp_path / "second"),
        run_started_at=utc("2025-03-04 05:00"),
    )
    assert_rows(spark.sql("SELECT * FROM a_drop"), [("new", 2.0, None, None)])
    assert "2025-03-04T05:00:00+00:00" in spark.catalog.getTable("a_drop").description
    assert Path(first_path).exists()


def test_external_table_does_not_replace_managed_table(spark, tmp_path):
    spark.range(1).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="not an external table"):
        csv_files.create_external_table(spark, "precious", str(tmp_path))
    assert spark.table("precious").count() == 1


def test_reexport_overwrites_only_selected_batches(spark, tmp_path):
    def export_and_read(timestamps, *records):
        df = create_small_df(spark, records, f"name string, {RAW_TIMESTAMP} string")
        return (
            export_csv_by_batch(df, str(tmp_path), RAW_TIMESTAMP, timestamps)
            .read()
            .drop(RAW_TIMESTAMP)
        )

    initial_df = export_and_read(
        None,
        ("a", MONDAY),
        ("b", "2025-03-03 03:03:30"),
        ("c", TUESDAY),
        ("d", None),
        ("e", "junk"),
    )
    assert_rows(
        initial_df,
        [("20250303T030330", "a"), ("20250303T030330", "b"), ("20250304T030330", "c")],
    )
    reexported_df = export_and_read(
        [MONDAY], ("x", MONDAY), ("y", "2025-03-03 03:03:30"), ("z", TUESDAY)
    )
    assert_rows(reexported_df, [("20250303T030330", "x"), ("20250304T030330", "c")])
    assert_rows(export_and_read([TUESDAY]), [("20250303T030330", "x")])


def test_hash_and_split_writes_hash_as_first_column(spark, tmp_path):
    source = write_file(tmp_path / "in.csv", HEADER, f"abc,1.5,{MONDAY},s")
    (folder,) = hash_and_split(spark, source, str(tmp_path / "out")).folders()
    (part_file,) = Path(folder).glob("*.csv")
    digest = "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad"
    assert (
        part_file.read_text()
        == f"product_name_sha256,{HEADER}\n{digest},abc,1.5,{MONDAY},s\n"
    )


def test_in_place_deduplication_is_idempotent(spark, tmp_path):
    first_path = write_file(
        tmp_path / "a.csv",
        HEADER,
        f"Soap,2.5,{MONDAY},s",
        f'"",1,{MONDAY},s',
        f",1,{MONDAY},s",
    )
    second_path = write_file(
        tmp_path / "b.csv",
        HEADER,
        f"Soap,3,{MONDAY},s",
        f"soap,4,{TUESDAY},s",
        f",1,{MONDAY},s",
    )
    output_path = str(tmp_path / "out")
    first_run_rows = rows(
        dedup_and_split(spark, [first_path, second_path], output_path).read()
    )
    assert len(first_run_rows) == 4
    assert_rows(dedup_and_split(spark, output_path, output_path).read(), first_run_rows)


def test_rerun_leaves_no_duplicates_for_direct_csv_readers(spark, tmp_path):
    source = write_file(
        tmp_path / "in.csv",
        HEADER,
        f"a,1,{MONDAY},s",
        f"b,2,{MONDAY},s",
        f"c,3,{TUESDAY},s",
    )
    for _ in range(2):
        hash_and_split(spark, source, str(tmp_path / "batches"))
        export_csv(spark.range(3), str(tmp_path / "whole"))
    for folder, expected_count in (
        ("batches", 3),
        ("batches/batch=20250303T030330", 2),
        ("whole", 3),
    ):
        assert (
            spark.read.csv(str(tmp_path / folder), header=True).count()
            == expected_count
        )
        assert (
            sum(
                part_file.read_text().count("\n") - 1
                for part_file in (tmp_path / folder).rglob("*.csv")
            )
            == expected_count
        )


def test_failure_during_write_or_swap_preserves_previous_export(spark, tmp_path):
    export = export_csv(spark.range(2), str(tmp_path / "out"))
    original_move = files.move

    def move_or_fail(session, source, target):
        if source.endswith("/new"):
            raise OSError("simulated crash")
        original_move(session, source, target)

    with pytest.raises(Exception, match="simulated crash"):
        export_csv(
            spark.range(8).selectExpr("if(id < 7, id, raise_error('simulated crash'))"),
            export.path,
        )
    with mock.patch.object(files, "move", move_or_fail), pytest.raises(
        OSError, match="simulated crash"
    ):
        export_csv(spark.range(8), export.path)
    assert_rows(export.read(), [(0,), (1,)])


def test_export_rejects_directory_with_unrelated_files(spark, tmp_path):
    write_file(tmp_path / "notes.txt", "mine")
    with pytest.raises(FileExistsError):
        export_csv(spark.range(1), str(tmp_path))
