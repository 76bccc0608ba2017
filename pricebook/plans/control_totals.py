"""Control totals for job outputs, always computed by reading back the written files."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.functions.sql import comma_separated, literal
from pricebook.operators.joins import union_all
from pricebook.plans.cleanup import CLEANED_TABLES
from pricebook.plans.export import DAILY_FEEDS
from pricebook.sources.erp import Erp
from pricebook.sources.schemas import ERP_COLUMNS, STRING
from pricebook.sources.store import StoreView

SYNCED_TABLES = (
    "product",
    "product_discontinued",
    "ship_to",
    "list_price",
    "quote_price",
    "dummy_quote_price",
)


def compute_control_totals(
    outputs: Mapping[str, DataFrame], run_time: datetime | None = None
) -> DataFrame:
    """Return the row count, count updated at ``run_time``, and price and discount sums of each output, even if empty."""
    dfs = []
    for name, df in outputs.items():
        columns = set(df.columns)
        price_expr = next(iter(columns & {"list_price", "fixed_price"}), "NULL")
        stamped_expr = (
            f"updated_date = {literal(run_time)}"
            if run_time and "updated_date" in columns
            else "false"
        )
        discount_expr = "discount" if "discount" in columns else "NULL"
        dfs.append(
            _select_control_columns(
                df, literal(name), "true", stamped_expr, price_expr, discount_expr
            )
        )
    single_row_df = dfs[0].sparkSession.range(1, numPartitions=1)
    dfs.append(
        _select_control_columns(
            single_row_df,
            f"explode(array({comma_separated(map(literal, outputs))}))",
            "false",
            "false",
            "0",
            "0",
        )
    )
    return (
        union_all(dfs)
        .groupBy("name")
        .agg(
            F.expr("count_if(counted) AS row_count"),
            F.expr("count_if(stamped) AS stamped_count"),
            F.expr("CAST(sum(price) AS DECIMAL(38, 4)) AS price_sum"),
            F.expr("CAST(sum(discount) AS DECIMAL(38, 5)) AS discount_sum"),
        )
    )


def compute_sync_totals(store: StoreView, run_time: datetime) -> DataFrame:
    """Return totals for the six synced tables. The archive's audit columns are not meaningful and are ignored."""
    tables = {name: store.table(name) for name in SYNCED_TABLES}
    tables["product_discontinued"] = tables["product_discontinued"].drop("updated_date")
    return compute_control_totals(tables, run_time).withColumnRenamed(
        "name", "table_name"
    )


def compute_export_totals(store: StoreView, since: datetime) -> DataFrame:
    """Return totals for the current daily feeds, which contain the changes since the given time."""
    totals = compute_control_totals({name: store.feed(name) for name in DAILY_FEEDS})
    return totals.selectExpr(
        "name AS feed", f"{literal(since)} AS since", "row_count", "price_sum"
    )


def compute_cleanup_totals(before: StoreView, after: StoreView) -> DataFrame:
    """Return before and after row counts and the remaining price sum for each of the seven cleaned tables."""
    before_totals, after_totals = (
        compute_control_totals({name: view.table(name) for name in CLEANED_TABLES})
        for view in (before, after)
    )
    return after_totals.join(
        before_totals.selectExpr("name", "row_count AS rows_before"), "name"
    ).selectExpr(
        "name AS table_name", "rows_before", "row_count AS rows_after", "price_sum"
    )


def compute_cycle_totals(store: StoreView) -> DataFrame:
    """Return totals for the daily feeds and tables after a full cycle."""
    outputs = {f"feed/{name}": store.feed(name) for name in DAILY_FEEDS}
    outputs |= {
        f"table/{name}": store.table(name) for name in ("ship_to", *CLEANED_TABLES)
    }
    return compute_control_totals(outputs).selectExpr(
        "split_part(name, '/', 1) AS kind",
        "split_part(name, '/', 2) AS name",
        "row_count",
        "price_sum",
    )


def compute_extract_totals(erp: Erp) -> DataFrame:
    """Return the row count, sum of all integer columns and total string length for each ERP table."""
    totals = []
    for name, columns in ERP_COLUMNS.items():
        numeric_sums = [
            f"coalesce(sum(CAST({column} AS DECIMAL(19, 0))), 0)"
            for column, data_type, _ in columns
            if data_type != STRING
        ]
        length_sums = [
            f"coalesce(sum(length({column})), 0)"
            for column, data_type, _ in columns
            if data_type == STRING
        ]
        totals.append(
            erp.raw(name).selectExpr(
                f"{literal(name)} AS table_name",
                "count(*) AS row_count",
                f"CAST({' + '.join(numeric_sums) or 0} AS DECIMAL(38, 0)) AS number_sum",
                f"{' + '.join(length_sums)} AS text_length",
            )
        )
    return union_all(totals)


def _select_control_columns(
    df: DataFrame,
    name: str,
    counted_expr: str,
    stamped_expr: str,
    price_expr: str,
    discount_expr: str,
) -> DataFrame:
    return df.selectExpr(
        f"{name} AS name",
        f"{counted_expr} AS counted",
        f"{stamped_expr} AS stamped",
        f"CAST({price_expr} AS DECIMAL(19, 4)) AS price",
        f"CAST({discount_expr} AS DECIMAL(19, 5)) AS discount",
    )
