"""The price table's eight data quality checks, and the repair that removes violating rows."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    greatest,
    isnull,
    monotonically_increasing_id,
    when,
)

from pricetide.operators.quality import (
    AcceptedValues,
    Between,
    NotNull,
    UniqueCombination,
    run_checks,
    is_out_of_range,
)
from pricetide.operators.relational import latest_per_key
from pricetide.schemas import (
    CLEAN_SCHEMA,
    LISTING_KEY,
    MAX_PRICE,
    MIN_PRICE,
    NAME,
    PRICE,
    SHOP,
    SHOPS,
    EVENT_TIME,
)
from pricetide.sinks.catalog import build_catalog_metadata
from pricetide.storage.table import Table
from pricetide.storage.workspace import materialize, scratch_folder

log = logging.getLogger(__name__)

PRICE_TABLE_CHECKS = (
    *(NotNull(f"not_null_{column}", column) for column in CLEAN_SCHEMA.names),
    UniqueCombination("unique_key_shop", LISTING_KEY),
    Between("price_between", PRICE, MIN_PRICE, MAX_PRICE),
    AcceptedValues("accepted_shops", SHOP, SHOPS),
)


class QualityCheckError(ValueError):
    """Raised when data fails a quality check before it is published."""


@dataclass(frozen=True)
class CheckReport:
    """Failure counts keyed by check name."""

    failures: dict[str, int]

    @classmethod
    def of(cls, prices: DataFrame) -> CheckReport:
        return cls(
            dict(
                run_checks(prices, PRICE_TABLE_CHECKS)
                .select("check_name", "failures")
                .collect()
            )
        )

    @property
    def failed(self) -> dict[str, int]:
        return {name: count for name, count in self.failures.items() if count}

    @property
    def passed(self) -> bool:
        return not self.failed


def has_invalid_price() -> Column:
    return is_out_of_range(PRICE, MIN_PRICE, MAX_PRICE)


def has_unknown_shop() -> Column:
    return ~col(SHOP).isin(*SHOPS)


def validate(prices: DataFrame) -> CheckReport:
    """Run all checks on a price table in one scan, and log an error if any fails. Does not modify the data."""
    report = CheckReport.of(prices)
    if not report.passed:
        log.error("The price table fails its checks: %s", report.failed)
    return report


def find_null_violations(prices: DataFrame) -> DataFrame:
    """Return one row per null value, with `null_column` followed by the source row. Uses a single scan."""
    null_columns = array_compact(
        array(*[when(isnull(name), name) for name in CLEAN_SCHEMA.names])
    )
    return prices.filter(_has_null()).select(
        explode(null_columns).alias("null_column"), *CLEAN_SCHEMA.names
    )


def repair(table: Table, quarantine_table: Table) -> None:
    """Rewrite the table with the latest valid row per listing, and append all other rows to `quarantine_table`.

    Uses write-audit-publish: the result is validated after it is written, and published only if it passes.
    """
    rejection_reason = (
        when(_has_null(), "null_value")
        .when(has_invalid_price(), "price_range")
        .when(has_unknown_shop(), "unknown_shop")
    )
    version = table.current()
    with scratch_folder(table.spark, "repair") as scratch_dir:
        # Row IDs distinguish exact duplicates. They are materialized so that task retries cannot change them.
        rows_with_ids = table.read(version).withColumn(
            "_id", monotonically_increasing_id()
        )
        flagged_rows = materialize(
            rows_with_ids.withColumn("reason", rejection_reason), scratch_dir
        )
        valid_rows = flagged_rows.filter(isnull("reason")).drop("reason")
        deduplicated = materialize(
            latest_per_key(valid_rows, LISTING_KEY, EVENT_TIME, [PRICE, NAME, "_id"]),
            scratch_dir,
        )

        staged_version = table.draft(
            deduplicated.drop("_id"), **build_catalog_metadata(table)
        )
        report = CheckReport.of(table.read(staged_version))
        if not report.passed:
            raise QualityCheckError(
                f"The repaired {table.name} fails its checks: {report.failed}"
            )
        idempotency_key = f"{table.path}@{version.number}"
        if quarantine_table.current().notes.get("repaired") != idempotency_key:
            rejected_rows = flagged_rows.join(deduplicated, "_id", "left_anti").drop(
                "_id"
            )
            quarantine_table.append(
                rejected_rows.fillna("duplicate", ["reason"]), repaired=idempotency_key
            )
        table.publish(staged_version)


def _has_null() -> Column:
    return greatest(*[isnull(name) for name in CLEAN_SCHEMA.names])
