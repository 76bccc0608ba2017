"""Read the six ERP tables from Parquet extracts or directly from the ERP database."""

from collections.abc import Callable, Mapping
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession

from pricebook.functions.sql import contains_any
from pricebook.operators.normalize import normalize_erp_codes
from pricebook.rules import Rules
from pricebook.runtime import configure_shuffle_partitions
from pricebook.sources.database import Database
from pricebook.sources.files import AtomicFolder
from pricebook.sources.schemas import ERP_COLUMNS, ERP_TABLES
from pricebook.sources.tables import read_table, get_table_path

# Range partition columns for JDBC reads. The second column limits skew from a single very large quote or SKU.
_SPLIT_COLUMNS = {
    "item_branch": ["iblitm", "ibmcu"],
    "base_price": ["bplitm", "bpeftj"],
    "quote_header": ["q456qtno"],
    "quote_customer": ["kc56qtno", "kcshan"],
    "quote_line": ["q5upmt", "q556qtno"],
    "address_book": ["aban8"],
}

# Marker files that an extract writes before and after its tables, respectively.
EXTRACT_STARTED = "_EXTRACT_STARTED"
EXTRACT_FINISHED = "_EXTRACT_FINISHED"


class IncompleteExtractError(RuntimeError):
    """Raised when reading from an extract that is still running or was interrupted."""


class Erp:
    """Lazily loaded ERP tables with trimmed codes and readable column names.

    ``raw`` returns a table by name, exactly as stored in the ERP.
    """

    def __init__(self, raw: Callable[[str], DataFrame]):
        self.raw = cache(raw)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Erp":
        """Create a source from ``<table>.parquet`` extracts. Loading one sizes the session's shuffle partitions for it."""

        @cache
        def is_incomplete() -> bool:
            extract_folder = AtomicFolder(spark, folder)
            return extract_folder.has(EXTRACT_STARTED) and not extract_folder.has(
                EXTRACT_FINISHED
            )

        def read_extract(name: str) -> DataFrame:
            if is_incomplete():
                raise IncompleteExtractError(folder)
            configure_shuffle_partitions(
                spark, AtomicFolder(spark, get_table_path(folder, name)).size()
            )
            return read_table(spark, folder, name)

        return cls(read_extract)

    @classmethod
    def from_database(
        cls, database: Database, table_names: Mapping[str, str] | None = None
    ) -> "Erp":
        """Create a source from the live database. ``table_names`` maps logical to physical names where they differ."""
        names = table_names or {}
        return cls(
            lambda name: database.read(
                names.get(name, name), ERP_TABLES[name], *_SPLIT_COLUMNS[name]
            )
        )

    def with_table(self, name: str, raw: DataFrame) -> "Erp":
        """Return a copy of this source with one table replaced, for example by a streaming DataFrame."""
        return Erp(
            lambda table_name: raw if table_name == name else self.raw(table_name)
        )

    def narrowed(self, rules: Rules) -> "Erp":
        """Return a copy of this source, pre-filtered to drop most quote rows for other countries and quote types.

        Predicates on trimmed strings cannot be pushed down to the scan, but a substring match on the padded
        value can. Applying it first leaves only a few false positives for the exact filter to remove.
        """
        codes = {"country": [rules.country], "quote_type": rules.quote_types}

        def read_prefiltered(name: str) -> DataFrame:
            filters = [
                contains_any(column, codes[alias])
                for column, _, alias in ERP_COLUMNS[name]
                if alias in codes
            ]
            return (
                self.raw(name).filter(" AND ".join(filters))
                if filters
                else self.raw(name)
            )

        return Erp(read_prefiltered)

    def table(self, name: str) -> DataFrame:
        """Return the named table with normalised codes."""
        return normalize_erp_codes(self.raw(name), name)

    @cached_property
    def branches(self) -> DataFrame:
        """SKUs by branch, with product line and stocking type."""
        return self.table("item_branch")

    @cached_property
    def prices(self) -> DataFrame:
        """SKU prices by effective period and price group."""
        return self.table("base_price")

    @cached_property
    def headers(self) -> DataFrame:
        """Headers of negotiated quotes, with status and country."""
        return self.table("quote_header")

    @cached_property
    def assignments(self) -> DataFrame:
        """Quote-to-account assignments."""
        return self.table("quote_customer")

    @cached_property
    def lines(self) -> DataFrame:
        """Quote lines, each a version of a quote's terms for a SKU or an entire product line."""
        return self.table("quote_line")

    @cached_property
    def addresses(self) -> DataFrame:
        """Accounts, with parent account and status."""
        return self.table("address_book")
