"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import itertools
import math
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricetide.definitions import get_sql_definition, with_shared_ctes
from pricetide.schemas import RAW_SCHEMA
from pricetide.sources.dataset import TABLE_SCHEMAS
from pricetide.storage.table import Table

HEADER = ",".join(RAW_SCHEMA.names)


def get_dataset_path(scale: str) -> str:
    """Return the directory of the shared test dataset for a scale factor such as `sf0.001`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def write_dataset(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write a Parquet dataset with the given rows; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_file(path: Path, *lines: str, end: str = "\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + end for line in lines).encode())
    return str(path)


def write_drop(
    root: Path, ingest_date: str, *lines: str, name: str = "crawl.csv"
) -> None:
    """Write a CSV file with the standard header to an `ingest_date` partition."""
    write_file(root / f"ingest_date={ingest_date}" / name, HEADER, *lines)


@contextmanager
def failing_publish(table_name: str, after: int = 0) -> Iterator[None]:
    """Simulate a crash just before the named table is published, once `after` publishes of it have succeeded."""
    original_publish = Table.publish
    call_counter = itertools.count()

    def publish_or_fail(table: Table, *args, **kwargs) -> None:
        if table.name == table_name and next(call_counter) >= after:
            raise OSError("simulated crash")
        original_publish(table, *args, **kwargs)

    with mock.patch.object(Table, "publish", publish_or_fail), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def select(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query that may reference the shared CTEs and return its rows."""
    return rows(run_sql(data_dir, with_shared_ctes(sql)))


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return _sort_rows(
        zip(
            *(
                column.cast(_normalize_arrow_type(column.type)).to_pylist()
                for column in table.columns
            ),
            strict=True,
        )
    )


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order. NaN equals NaN, and floats are compared with a relative tolerance."""
    actual = rows(result)
    expected = _sort_rows(map(tuple, expected))
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_definition(
    spark: SparkSession, query: Callable, data_dir: str, **kwargs
) -> None:
    """Assert that the query returns the same column names, types and rows as its SQL definition."""
    actual = query(spark, data_dir, **kwargs).toArrow()
    expected = run_sql(data_dir, get_sql_definition(query))
    assert [(c.name, _normalize_arrow_type(c.type)) for c in actual.schema] == [
        (c.name, _normalize_arrow_type(c.type)) for c in expected.schema
    ]
    assert_rows(actual, rows(expected))


def get_physical_plan(df: DataFrame, run: bool = False) -> str:
    """Return the physical plan as text. With `run`, execute the query first to get the final adaptive (AQE) plan."""
    if run:
        df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _normalize_arrow_type(data_type: pa.DataType) -> pa.DataType:
    return pa.timestamp("us", "UTC") if pa.types.is_timestamp(data_type) else data_type


def _sort_rows(records: Iterable[tuple]) -> list[tuple]:
    return sorted(
        records,
        key=lambda row: [
            f"{v + 0.0:.9g}" if isinstance(v, float) else str(v) for v in row
        ],
    )


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
