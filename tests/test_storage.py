from __future__ import annotations

from unittest import mock

import pytest
from pyspark.sql.functions import col, raise_error, when

from pricetide.session import create_small_df
from pricetide.storage import files, workspace
from pricetide.storage.table import Table
from tests.support import assert_rows


@pytest.fixture
def table(spark, tmp_path) -> Table:
    table = Table(spark, str(tmp_path / "numbers"))
    table.replace(spark.range(2))
    return table


def test_table_can_be_overwritten_with_rows_derived_from_itself(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.select(col("id") + 10).toDF("id"))
    assert_rows(table.read(), [(10,), (11,)])
    assert_rows(snapshot_df, [(0,), (1,)])
    assert len(table.superseded_folders()) == 1 and not set(
        table.superseded_folders()
    ) & set(table.folders())


def test_failed_write_leaves_table_unchanged(spark, table):
    with pytest.raises(Exception, match="broken"):
        table.replace(
            spark.range(8).select(
                when(col("id") < 7, 1).otherwise(raise_error("broken")).alias("id")
            )
        )
    assert_rows(table.read(), [(0,), (1,)])


def test_draft_is_isolated_and_fails_to_publish_after_concurrent_commit(spark, table):
    draft = table.draft(spark.range(5))
    assert (table.read().count(), table.read(draft).count()) == (2, 5)
    table.append(spark.range(1))
    with pytest.raises(FileExistsError):
        table.publish(draft)
    assert_rows(table.read(), [(0,), (0,), (1,)])


def test_notes_persist_across_versions(spark, table):
    table.append(spark.range(1), first="a")
    table.replace(spark.range(1), second=2)
    assert table.current().notes == {"first": "a", "second": 2}


def test_only_specified_partitions_are_replaced_or_read(spark, tmp_path):
    table = Table(spark, str(tmp_path), "part")
    schema = "part int, value string"
    table.replace(
        create_small_df(
            spark, [(1, "old"), (2, "old"), (3, "old"), (None, "old")], schema
        )
    )
    table.replace_partitions(create_small_df(spark, [(1, "new")], schema), values=[2])
    assert_rows(table.read(), [(1, "new"), (3, "old"), (None, "old")])
    assert_rows(table.read(partitions=[1, 2, None]), [(1, "new"), (None, "old")])


def test_reading_uninitialized_table_requires_initial_schema(spark, tmp_path):
    assert Table(spark, str(tmp_path), initial_schema="id int").read().collect() == []
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_scratch_folder_is_created_under_shared_folder_and_cleaned_up(spark):
    with workspace.scratch_folder(spark, "test") as folder:
        assert folder.startswith(workspace.get_shared_folder(spark))
        assert workspace.materialize(spark.range(3), folder).count() == 3
    assert not files.exists(spark, folder)


def test_shared_folder_must_be_configured_on_cluster():
    cluster_session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(cluster_session)
