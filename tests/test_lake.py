from __future__ import annotations

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from pricetide.plans.lake import archive, queries
from pricetide.plans.lake.history import (
    delta_to_csv,
    compute_row_changes,
    snapshot_as_of,
)
from pricetide.sources.dataset import read_feed
from pricetide.sources.lake import Lake, UnreadableLakeError, delta_scan
from pricetide.sources.replay import write_lake
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_definition,
    assert_rows,
    utc,
    write_dataset,
    write_file,
)


def add(path, **partition_values):
    return {
        "add": {
            "path": path,
            "partitionValues": partition_values,
            "size": 1,
            "dataChange": True,
        }
    }


def remove(path):
    return {"remove": {"path": path}}


def protocol(reader_version):
    return {"protocol": {"minReaderVersion": reader_version, "minWriterVersion": 2}}


def make_metadata_action(ddl, *partition_columns):
    return {
        "metaData": {
            "schemaString": StructType.fromDDL(ddl).json(),
            "partitionColumns": list(partition_columns),
        }
    }


def commit(lake_dir, version, *actions):
    write_file(
        lake_dir / "_delta_log" / f"{version:020}.json", *map(json.dumps, actions)
    )


def checkpoint(lake_dir, file_name, *actions):
    schema = pa.schema(
        {
            "add": pa.struct({"path": pa.string()}),
            "protocol": pa.struct({"minReaderVersion": pa.int32()}),
            "metaData": pa.struct({"schemaString": pa.string()}),
        }
    )
    pq.write_table(
        pa.Table.from_pylist(actions, schema), lake_dir / "_delta_log" / file_name
    )


@pytest.fixture
def lake(spark, tmp_path):
    lake_dir = tmp_path / "my lake"
    (lake_dir / "_delta_log").mkdir(parents=True)
    for name in ("a", "b", "c [1]", "uncommitted"):
        pq.write_table(pa.table({"name": [name[0]]}), lake_dir / f"{name}.parquet")
    return lake_dir


def test_scan_reads_only_active_files_with_schema_from_log(spark, lake):
    commit(
        lake,
        0,
        protocol(1),
        make_metadata_action("name string"),
        add("a.parquet"),
        add("b.parquet"),
    )
    commit(
        lake,
        1,
        remove("a.parquet"),
        add("c%20%5B1%5D.parquet"),
        make_metadata_action("name string, added_later int"),
    )
    assert_rows(delta_scan(spark, str(lake)), [("b", None), ("c", None)])
    assert_rows(delta_scan(spark, str(lake), 0), [("a",), ("b",)])


@pytest.mark.parametrize("prefix", ["", "file://"])
def test_reads_files_added_by_absolute_path(spark, lake, tmp_path, prefix):
    pq.write_table(pa.table({"name": ["x"]}), tmp_path / "elsewhere.parquet")
    add_actions = [
        add("a.parquet", day="1"),
        add(f"{prefix}{tmp_path}/elsewhere.parquet", day="2"),
    ]
    commit(lake, 0, make_metadata_action("day int, name string", "day"), *add_actions)
    assert_rows(delta_scan(spark, str(lake)), [(1, "a"), (2, "x")])
    assert_rows(Lake.from_folder(spark, str(lake)).snapshot(), [(1, "a"), (2, "x")])


@pytest.mark.parametrize("lost", ["lost.parquet", "lost%5B2%5D.parquet"])
def test_missing_active_file_raises(spark, lake, lost):
    commit(lake, 0, make_metadata_action("name string"), add("a.parquet"), add(lost))
    with pytest.raises(UnreadableLakeError, match="lost"):
        delta_scan(spark, str(lake))


def test_time_travel_and_row_changes_from_folder(spark, lake):
    def make_commit_info(day):
        return {
            "commitInfo": {
                "timestamp": int(utc(day).timestamp() * 1000),
                "operation": "WRITE",
            }
        }

    commit(
        lake,
        0,
        make_commit_info("2025-03-01"),
        make_metadata_action("name string"),
        add("a.parquet"),
        add("c%20%5B1%5D.parquet"),
    )
    commit(
        lake,
        1,
        make_commit_info("2025-03-03"),
        remove("c%20%5B1%5D.parquet"),
        add("b.parquet"),
    )
    delta_table = Lake.from_folder(spark, str(lake))
    assert_rows(snapshot_as_of(delta_table, utc("2025-03-02")), [(0, "a"), (0, "c")])
    expected_changes = [
        (0, "insert", 1, "a"),
        (0, "insert", 1, "c"),
        (1, "insert", 1, "b"),
        (1, "delete", 1, "c"),
    ]
    assert_rows(compute_row_changes(delta_table), expected_changes)


def test_partition_values_come_from_the_log(spark, lake):
    commit(
        lake,
        0,
        make_metadata_action("day int, name string", "day"),
        add("a.parquet", day="7"),
        add("b.parquet", day=None),
    )
    assert_rows(delta_scan(spark, str(lake)), [(7, "a"), (None, "b")])


def test_scan_uses_complete_checkpoint_when_commits_have_expired(spark, lake):
    checkpoint(
        lake,
        f"{10:020}.checkpoint.{1:010}.{2:010}.parquet",
        protocol(1),
        make_metadata_action("name string"),
    )
    checkpoint(
        lake,
        f"{10:020}.checkpoint.{2:010}.{2:010}.parquet",
        add("a.parquet"),
        add("b.parquet"),
    )
    checkpoint(
        lake, f"{11:020}.checkpoint.{1:010}.{2:010}.parquet", add("uncommitted.parquet")
    )
    commit(lake, 11, remove("a.parquet"))
    assert_rows(delta_scan(spark, str(lake)), [("b",)])


@pytest.mark.parametrize(
    ("version", "action"), [(2, add("b.parquet")), (1, protocol(3))]
)
def test_version_gap_or_unsupported_protocol_raises_and_keeps_previous_export(
    spark, lake, tmp_path, version, action
):
    commit(lake, 0, protocol(1), make_metadata_action("name string"), add("a.parquet"))
    export = delta_to_csv(spark, str(lake), str(tmp_path / "export"))
    commit(lake, version, action)
    with pytest.raises(UnreadableLakeError):
        delta_to_csv(spark, str(lake), export.path)
    assert_rows(export.read(), [("a",)])


@pytest.mark.parametrize(("version", "reader_version"), [(11, None), (10, 2)])
def test_unreadable_archived_lake_exports_no_rows(
    spark, tmp_path, caplog, version, reader_version
):
    tables = generate_edge_case_tables(seed=1)
    tables["lake_commits"].append(
        (version, utc("2025-06-20"), "WRITE", reader_version, None)
    )
    assert_matches_definition(
        spark, queries.lake_to_csv, write_dataset(tmp_path, **tables)
    )
    assert "not exported" in caplog.text


def test_archive_backfill_is_idempotent(spark, awkward_data):
    feed_df = read_feed(spark, awkward_data)
    backfilled_df = archive.backfill_archive(
        Lake.from_dataset(spark, awkward_data).snapshot(), feed_df
    )
    assert not backfilled_df.filter("from_feed").isEmpty()
    assert (
        archive.backfill_archive(backfilled_df, feed_df).filter("from_feed").isEmpty()
    )


def test_small_files_with_same_commit_history_are_compacted(spark, tmp_path):
    names = [f"file{i}" for i in range(200)]
    log = [
        (0, add, names[:150]),
        (1, remove, names[:100]),
        (2, add, names[50:120]),
        (2, remove, names[110:130]),
    ]
    data_dir = write_dataset(
        tmp_path / "data",
        lake_commits=[
            (version, utc("2025-06-01"), "WRITE", None, None) for version in range(3)
        ],
        lake_actions=[
            (version, json.dumps(action(name)))
            for version, action, files in log
            for name in files
        ],
        lake_rows=[(name, name, 1.0, None, None) for name in names * 2],
    )
    lake_dir = tmp_path / "lake"
    write_lake(Lake.from_dataset(spark, data_dir), str(lake_dir))
    for version, active_files in enumerate(
        [names[:150], names[100:150], names[50:120] + names[130:150]]
    ):
        assert_rows(
            delta_scan(spark, str(lake_dir), version).select("product_name"),
            zip(active_files * 2),
        )
    row_counts = [
        pq.read_metadata(file).num_rows for file in lake_dir.rglob("part-*.parquet")
    ]
    assert sum(row_counts) == 400 and len(row_counts) < 10
