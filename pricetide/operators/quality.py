"""Declarative data quality checks. List violations per check, or count them for a suite using shared scans."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnan,
    isnull,
    lit,
    struct,
    when,
)

from pricetide.operators.relational import union_batches


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return rows where the column is null. Empty strings and NaN pass."""
    return df.filter(isnull(column))


def check_between(
    df: DataFrame, column: str, min_value: float, max_value: float
) -> DataFrame:
    """Return rows outside the inclusive range. Null passes; NaN fails."""
    return df.filter(is_out_of_range(column, min_value, max_value))


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate combinations of `columns` with their `row_count`. Nulls are treated as equal."""
    return (
        df.groupBy(*columns)
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Return the distinct values that are not in `values`, with their `row_count`. Null passes."""
    return (
        df.filter(~col(column).isin(*values))
        .groupBy(column)
        .agg(count("*").alias("row_count"))
    )


def is_out_of_range(column: str, min_value: float, max_value: float) -> Column:
    """Return true for NaN and values outside the range, and null for null input.

    NaN is checked explicitly because Parquet statistics exclude it, so a pushed-down range filter would skip it.
    """
    return ~col(column).between(min_value, max_value) | isnan(column)


@dataclass(frozen=True)
class Check(ABC):
    """A named check, aggregated in two stages: `tally` per group of rows, then `failures` across groups."""

    name: str

    @property
    def grouping(self) -> frozenset[str]:
        """The grouping columns this check requires."""
        return frozenset()

    def fits(self, grouping: frozenset[str]) -> bool:
        """Return whether the check can share a scan that groups by these columns."""
        return self.grouping <= grouping

    @abstractmethod
    def tally(self) -> Column:
        """Return the per-group aggregate expression."""

    def failures(self, tally: Column) -> Column:
        return coalesce(F.sum(tally), lit(0))


@dataclass(frozen=True)
class NotNull(Check):
    """Counts one failure per row where the column is null."""

    column: str

    def tally(self) -> Column:
        return count_if(isnull(self.column))


@dataclass(frozen=True)
class Between(Check):
    """Counts one failure per row outside the range."""

    column: str
    min_value: float
    max_value: float

    def tally(self) -> Column:
        return count_if(is_out_of_range(self.column, self.min_value, self.max_value))


@dataclass(frozen=True)
class UniqueCombination(Check):
    """Counts one failure per duplicated combination."""

    columns: tuple[str, ...]

    @property
    def grouping(self) -> frozenset[str]:
        return frozenset(self.columns)

    def fits(self, grouping: frozenset[str]) -> bool:
        return self.grouping == grouping

    def tally(self) -> Column:
        return (count("*") > 1).cast("long")


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Counts one failure per distinct value that is not accepted."""

    column: str
    values: tuple

    @property
    def grouping(self) -> frozenset[str]:
        return frozenset([self.column])

    def tally(self) -> Column:
        return when(~col(self.column).isin(*self.values), col(self.column))

    def failures(self, tally: Column) -> Column:
        return count_distinct(tally)


def run_checks(
    df: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Run all checks, overall or grouped by `by`, and return `check_name`, `failures`, `row_count` and `passed`.

    Checks with compatible groupings share a scan.
    """
    checks_by_grouping: dict[frozenset[str], list[Check]] = {}
    for check in sorted(checks, key=lambda check: -len(check.grouping)):
        grouping = next(filter(check.fits, checks_by_grouping), check.grouping)
        checks_by_grouping.setdefault(grouping, []).append(check)
    report = union_batches(
        _count_failures(df, scan_checks, by, grouping)
        for grouping, scan_checks in checks_by_grouping.items()
    )
    return report.select(
        *by,
        "check_name",
        "failures",
        "row_count",
        (col("failures") == 0).alias("passed"),
    )


def _count_failures(
    df: DataFrame, checks: Sequence[Check], by: Sequence[str], grouping: frozenset[str]
) -> DataFrame:
    partial_aggs = [check.tally().alias(f"_tally{i}") for i, check in enumerate(checks)]
    grouped = df.groupBy(*by, *sorted(grouping - set(by))).agg(
        count("*").alias("_rows"), *partial_aggs
    )
    results = [
        struct(
            lit(check.name).alias("check_name"),
            check.failures(col(f"_tally{i}")).alias("failures"),
        )
        for i, check in enumerate(checks)
    ]
    row_count = coalesce(F.sum("_rows"), lit(0))
    totals = grouped.groupBy(*by).agg(
        row_count.alias("row_count"), array(*results).alias("_results")
    )
    return totals.select(*by, "row_count", inline("_results"))
