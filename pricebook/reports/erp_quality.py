"""Data quality checks for the ERP extracts: column profiles, orphan keys, key conflicts and amount outliers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pricebook.functions.sketches import approx_distinct_count
from pricebook.functions.sql import all_not_null, concat_key, comma_separated, literal
from pricebook.operators.groups import count_row_occurrences
from pricebook.operators.joins import skew_aware_join, union_all
from pricebook.operators.sequences import magnitude_block, with_running_totals
from pricebook.sources.erp import Erp
from pricebook.sources.schemas import ERP_TABLES, QUOTE_HEADER_KEY

EXPECTED_KEYS = {
    "quote_header": ("quote_type", "quote_number"),
    "quote_customer": ("quote_type", "quote_number", "account"),
    "address_book": ("st",),
    "item_branch": ("sku", "branch"),
    "base_price": ("sku", "price_group", "raw_effective", "raw_expiry"),
}


def profile_tables(erp: Erp) -> DataFrame:
    """Compute row, null, blank-or-zero and approximate distinct counts for every ERP column."""
    return union_all(_profile_table(name, erp.raw(name)) for name in ERP_TABLES)


def find_orphan_keys(erp: Erp) -> DataFrame:
    """Find keys referenced in one table but missing from another, with the number of rows a sync silently drops."""

    def select_quote_keys(df: DataFrame) -> DataFrame:
        return df.filter("quote_type != ''").selectExpr(*QUOTE_HEADER_KEY)

    def select_key(df: DataFrame, column: str) -> DataFrame:
        return df.selectExpr(f"{column} AS key")

    quote_orphans = _find_missing_keys(
        {
            "lines": select_quote_keys(erp.lines),
            "headers": select_quote_keys(erp.headers),
            "assignments": select_quote_keys(erp.assignments),
        },
        {
            "line_without_header": ("lines", "headers"),
            "header_without_line": ("headers", "lines"),
            "header_without_account": ("headers", "assignments"),
        },
        key_text="concat(quote_type, ':', string(quote_number))",
    )
    account_orphans = _find_missing_keys(
        {
            "assigned": select_key(erp.assignments, "account"),
            "parents": select_key(erp.addresses, "parent"),
            "known": select_key(erp.addresses, "st"),
        },
        {
            "unknown_account": ("assigned", "known"),
            "unknown_parent": ("parents", "known"),
        },
    )
    sku_orphans = _find_missing_keys(
        {
            "quoted": select_key(erp.lines, "sku"),
            "priced": select_key(erp.prices, "sku"),
            "known": select_key(erp.branches, "sku"),
        },
        {
            "unknown_quoted_sku": ("quoted", "known"),
            "unknown_priced_sku": ("priced", "known"),
        },
    )
    product_line_orphans = _find_missing_keys(
        {
            "quoted": select_key(erp.lines, "ppl"),
            "known": select_key(erp.branches, "ppl"),
        },
        {"unknown_line": ("quoted", "known")},
    )
    return union_all(
        [quote_orphans, account_orphans, sku_orphans, product_line_orphans]
    )


def find_key_conflicts(erp: Erp) -> DataFrame:
    """Find duplicate keys. A ``version_count`` of 1 means exact duplicates; a higher count means conflicting rows."""
    return union_all(
        _find_duplicate_keys(name, erp.table(name)) for name in EXPECTED_KEYS
    )


def find_amount_outliers(
    lines: DataFrame, factor: int = 5, min_samples: int = 5
) -> DataFrame:
    """Find discounts and fixed prices more than ``factor`` times above or below the exact median for their SKU."""
    amounts = lines.selectExpr(
        "quote_type",
        "quote_number",
        "sku",
        "stack(2, 'discount', raw_discount, 'fixed_price', raw_fixed_price) AS (measure, raw_value)",
    ).filter("sku IS NOT NULL AND raw_value > 0")
    key_columns = ["sku", "measure"]
    histogram = count_row_occurrences(
        amounts.selectExpr(*key_columns, "raw_value"), "seen"
    )
    median_rank = "(seen_overall + 1) DIV 2"
    medians = (
        with_running_totals(
            histogram, key_columns, "raw_value", magnitude_block("raw_value"), ["seen"]
        )
        .filter(
            f"seen_overall >= {min_samples} AND seen_so_far - seen < {median_rank} AND {median_rank} <= seen_so_far"
        )
        .selectExpr(*key_columns, "raw_value AS raw_median")
    )
    return skew_aware_join(amounts, medians, key_columns).filter(
        f"raw_value > try_multiply(raw_median, {factor}) OR try_multiply(raw_value, {factor}) < raw_median"
    )


def _profile_table(table_name: str, raw_df: DataFrame) -> DataFrame:
    profile_exprs = []
    for field in raw_df.schema:
        value, empty = (
            (f"trim({field.name})", "''")
            if isinstance(field.dataType, StringType)
            else (field.name, "0")
        )
        profile_exprs.append(f"""named_struct(
                'table_name', {literal(table_name)},
                'column_name', {literal(field.name)},
                'row_count', count(*),
                'null_count', count_if({field.name} IS NULL),
                'empty_count', count_if({value} = {empty}),
                'approx_distinct', {approx_distinct_count(value)}
            )""")
    return raw_df.selectExpr(
        f"array({comma_separated(profile_exprs)}) AS profile"
    ).selectExpr("inline(profile)")


def _find_missing_keys(
    sources: Mapping[str, DataFrame],
    checks: Mapping[str, tuple[str, str]],
    key_text: str = "string(key)",
) -> DataFrame:
    """Find keys in each check's first source that are missing from its second, using one shuffle for all sources."""
    key_columns = next(iter(sources.values())).columns
    tagged_keys = union_all(
        df.selectExpr("*", f"{index} AS source")
        for index, df in enumerate(sources.values())
    )
    counts = (
        tagged_keys.filter(all_not_null(key_columns))
        .groupBy(*key_columns)
        .agg(
            *[
                F.expr(f"count_if(source = {index}) AS {name}")
                for index, name in enumerate(sources)
            ]
        )
    )
    check_exprs = comma_separated(
        f"{literal(check)}, IF({referenced} = 0, {referencing}, 0)"
        for check, (referencing, referenced) in checks.items()
    )
    return (
        counts.selectExpr(
            f"stack({len(checks)}, {check_exprs}) AS (check_name, row_count)",
            f"{key_text} AS key_text",
        )
        .filter("row_count > 0")
        .selectExpr("check_name", "key_text", "row_count")
    )


def _find_duplicate_keys(table_name: str, df: DataFrame) -> DataFrame:
    key_columns = EXPECTED_KEYS[table_name]
    return (
        count_row_occurrences(df.filter(all_not_null(key_columns)))
        .groupBy(*key_columns)
        .agg(F.expr("sum(copies) AS row_count"), F.expr("count(*) AS version_count"))
        .filter("row_count > 1")
        .selectExpr(
            f"{literal(table_name)} AS table_name",
            f"{concat_key(key_columns)} AS key_text",
            "row_count",
            "version_count",
        )
    )
