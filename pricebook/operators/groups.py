"""Select rows within groups. Rows are reduced map-side first, so a skewed group never lands whole in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.functions.ranking import SortCriterion, order_by, sort_key
from pricebook.functions.sql import comma_separated
from pricebook.operators.joins import restrict_to_keys


def count_row_occurrences(rows: DataFrame, name: str = "copies") -> DataFrame:
    """Return each distinct row with its occurrence count, treating nulls as equal."""
    return rows.groupBy(*map(F.expr, rows.columns)).agg(F.expr(f"count(*) AS {name}"))


def drop_repeated_rows(rows: DataFrame) -> DataFrame:
    """Drop all rows that occur more than once. Unlike ``distinct``, this keeps no copy of a duplicate."""
    return count_row_occurrences(rows, "_copies").filter("_copies = 1").drop("_copies")


def filter_to_group_extreme(
    rows: DataFrame, key: Sequence[str], criterion: SortCriterion
) -> DataFrame:
    """Return the rows with their group's maximum or minimum value, including ties. Nulls never match."""
    column, descending = criterion
    extremes = rows.groupBy(*key).agg(
        F.expr(f"{'max' if descending else 'min'}({column}) AS {column}")
    )
    return restrict_to_keys(rows, extremes, [*key, column], unique=True)


def top_rows_with_ties(
    rows: DataFrame, key: Sequence[str], criteria: Sequence[SortCriterion]
) -> DataFrame:
    """Return the top-ranked rows in each group, including ties."""
    rank_expr = (
        f"rank() OVER (PARTITION BY {comma_separated(key)} {order_by(criteria)})"
    )
    return (
        rows.selectExpr("*", f"{rank_expr} AS _rank").filter("_rank = 1").drop("_rank")
    )


def top_row_per_group(
    rows: DataFrame, key: Sequence[str], criteria: Sequence[SortCriterion]
) -> DataFrame:
    """Return one top-ranked row per group. Uses an aggregation, so it also works on streaming DataFrames."""
    value_columns = [column for column in rows.columns if column not in key]
    top_row_expr = f"min_by(struct({comma_separated(value_columns)}), {sort_key(criteria)}) AS _best"
    return rows.groupBy(*key).agg(F.expr(top_row_expr)).selectExpr(*key, "_best.*")
