"""Parse uploaded lines into raw rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, size, when

from pricetide.functions.csv_records import (
    field_value,
    parse_header,
    is_decimal,
    split_record,
)
from pricetide.operators.relational import with_column_no_pushdown
from pricetide.schemas import PRICE, RAW_SCHEMA
from pricetide.sources.landing import FILE, LINE, LINE_NO

FIELDS = "fields"
DEFECT = "defect"


def is_csv() -> Column:
    return col(FILE).endswith(".csv")


def is_data_line() -> Column:
    return (col(LINE_NO) > 1) & (col(LINE) != "")


def parse_headers(lines_df: DataFrame) -> DataFrame:
    """Return the `column_names` of every CSV upload whose first line is a valid CSV record."""
    header_lines_df = lines_df.filter(is_csv() & (col(LINE_NO) == 1))
    return header_lines_df.select(
        FILE, parse_header(col(LINE)).alias("column_names")
    ).dropna()


def with_fields(lines_df: DataFrame) -> DataFrame:
    """Add a `fields` array with quoting preserved, or null if the line is not a valid CSV record."""
    return with_column_no_pushdown(lines_df, FIELDS, split_record(col(LINE)))


def parse_csv_records(lines_df: DataFrame) -> DataFrame:
    """Return the data lines of CSV uploads, split into `fields`."""
    return with_fields(lines_df.filter(is_csv() & is_data_line()))


def bind_raw_columns(
    records_df: DataFrame, positions: Sequence[Column | int] = (0, 1, 2, 3)
) -> DataFrame:
    """Map the fields at `positions` to the four raw columns and add a `defect` column.

    `defect` is 'malformed' if the line does not have exactly four fields, 'bad_price' if the price
    is neither null nor a decimal number, and null otherwise.
    """
    raw_columns = {
        name: field_value(get(FIELDS, position))
        for name, position in zip(RAW_SCHEMA.names, positions, strict=True)
    }
    defect = when(~size(FIELDS).eqNullSafe(len(RAW_SCHEMA)), "malformed").when(
        ~is_decimal(raw_columns[PRICE]), "bad_price"
    )
    return records_df.withColumns(
        {**raw_columns, PRICE: raw_columns[PRICE].try_cast("double"), DEFECT: defect}
    ).drop(FIELDS)
