"""Split raw ERP tables into clean, decoded tables and quarantine tables for analysts and data stewards."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from pricebook.operators.validation import (
    BASE_PRICE_CHECKS,
    QUOTE_LINE_CHECKS,
    TableChecks,
    validate,
)
from pricebook.runtime import run_in_parallel
from pricebook.sources.erp import Erp
from pricebook.sources.tables import write_table


class IngestResult(NamedTuple):
    """The two output tables. Quarantined rows have additional ``problem`` and ``raw`` columns."""

    clean: DataFrame
    quarantine: DataFrame

    def all_rows(self) -> DataFrame:
        """Return all decoded rows with a ``problem`` column, which is null for clean rows."""
        return self.quarantine.drop("raw").unionByName(
            self.clean, allowMissingColumns=True
        )


def ingest_quote_lines(erp: Erp, output_dir: str) -> IngestResult:
    """Write the quote lines to ``clean`` and ``quarantine`` in a new directory."""
    return _ingest(erp, QUOTE_LINE_CHECKS, output_dir)


def ingest_base_prices(erp: Erp, output_dir: str) -> IngestResult:
    """Write the prices of all price groups to ``clean`` and ``quarantine`` in a new directory."""
    return _ingest(erp, BASE_PRICE_CHECKS, output_dir)


def _ingest(erp: Erp, checks: TableChecks, output_dir: str) -> IngestResult:
    validated = validate(erp.raw(checks.table), checks)
    clean, quarantine = run_in_parallel(
        validated.sparkSession,
        lambda: write_table(
            validated.filter("problem IS NULL").drop("problem", "raw"),
            f"{output_dir}/clean",
        ),
        lambda: write_table(
            validated.filter("problem IS NOT NULL"), f"{output_dir}/quarantine"
        ),
    )
    return IngestResult(clean, quarantine)
