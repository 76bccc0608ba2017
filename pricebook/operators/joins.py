"""Joins that keep partitions balanced when join keys are skewed.

None of them forces a broadcast. Spark broadcasts a side only after checking its size, and above the
broadcast threshold adaptive query execution (AQE) splits skewed partitions.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.functions.sql import comma_separated

FAN_OUT_BLOCK_SIZE = 64
MAX_HOT_KEYS = 50_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def skew_aware_join(
    rows: DataFrame, other: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in a way that lets AQE split hot keys.

    Spark does not split a join that shares its partitioning with an upstream or downstream aggregation, so
    "aggregate by SKU, then join back" leaves a hot SKU in one task. Adding the key's hash as an extra join
    key gives the join its own partitioning. The ``other`` side can only be split in an inner join.
    The columns of ``rows`` come first, in their original order.
    """
    key_aliases = {column: f"_other_{column}" for column in key}
    predicates = [
        f"hash({comma_separated(key_aliases)}) = hash({comma_separated(key_aliases.values())})"
    ]
    predicates += [f"{column} = {alias}" for column, alias in key_aliases.items()]
    other_columns = [
        f"CAST({column} AS {rows.schema[column].dataType.simpleString()}) AS {alias}"
        for column, alias in key_aliases.items()
    ]
    condition = F.expr(" AND ".join(predicates))
    if how in ("left_semi", "left_anti"):
        return rows.join(other.selectExpr(*other_columns), condition, how)
    other_columns += [column for column in other.columns if column not in key_aliases]
    return rows.join(other.selectExpr(*other_columns), condition, how).drop(
        *key_aliases.values()
    )


def never_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to avoid broadcasting a DataFrame with one row per SKU, quote or account.

    Spark estimates from the compressed size, so millions of keys can fall under the broadcast threshold. The
    driver and every task would then hold all of them in memory, at roughly twenty times that size.
    """
    return df.hint("merge")


def restrict_to_keys(
    rows: DataFrame, keys: DataFrame, key: Sequence[str], *, unique: bool = False
) -> DataFrame:
    """Return the rows whose key is in ``keys`` (semi join). Duplicate keys do not duplicate rows."""
    return skew_aware_join(rows, prepare_join_keys(keys, key, unique), key, "left_semi")


def prepare_join_keys(keys: DataFrame, key: Sequence[str], unique: bool) -> DataFrame:
    """Deduplicate the right side of a semi or anti join unless already ``unique``, because Spark cannot split it."""
    return keys if unique else keys.selectExpr(*key).distinct()


def flag_matching_keys(
    rows: DataFrame, keys: DataFrame, key: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key is in ``keys``, which must be unique on ``key``."""
    joined = skew_aware_join(rows, keys.selectExpr(*key, "true AS _found"), key, "left")
    return joined.selectExpr(
        "* EXCEPT (_found)", f"_found IS NOT NULL AS {flag_column}"
    )


def fan_out_join(
    rows: DataFrame,
    other: DataFrame,
    key: Sequence[str],
    block_size: int = FAN_OUT_BLOCK_SIZE,
) -> DataFrame:
    """Perform a salted inner join for keys that may have very many rows on both sides.

    AQE sizes tasks by their input, so it misses keys with modest input and huge output. For each hot key,
    the rows of ``other`` are therefore salted into blocks of about ``block_size``, and the matching ``rows``
    are replicated to every block. The blocks run in different tasks, which keeps each task's output
    proportional to its input. All remaining keys use a single block and are not replicated.

    Hot keys are limited to the ``MAX_HOT_KEYS`` most frequent in ``other``. The limit lets Spark plan a
    broadcast up front, so ``rows`` is shuffled only once. ``other`` is read twice and should be cheap to read.
    """
    hot_keys = (
        other.groupBy(*key)
        .agg(F.expr(f"int(ceil(count(*) / {block_size})) AS _blocks"))
        .filter("_blocks > 1")
        .orderBy(F.desc("_blocks"), *key)
        .limit(MAX_HOT_KEYS)
    )
    num_blocks = "coalesce(_blocks, 1)"
    replicated = rows.join(hot_keys, list(key), "left").selectExpr(
        *rows.columns, f"explode(sequence(0L, {num_blocks} - 1)) AS _block"
    )
    # Shuffle the full salt hash so that shuffle size tracks the row count, however well the other columns compress.
    salted = other.join(hot_keys, list(key), "left").selectExpr(
        "*", f"xxhash64({comma_separated(other.columns)}) AS _draw"
    )
    key_aliases = {column: f"_other_{column}" for column in key}
    predicates = [
        *[f"{column} = {alias}" for column, alias in key_aliases.items()],
        f"_block = pmod(_draw, {num_blocks})",
    ]
    # Force a sort-merge join, because a broadcast would put all blocks back in the same task.
    joined = replicated.join(
        salted.withColumnsRenamed(key_aliases).hint("merge"),
        F.expr(" AND ".join(predicates)),
    )
    return joined.drop("_block", "_blocks", "_draw", *key_aliases.values())


def repartition_after_fan_out(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition fan-out output by the next ranking or grouping key. Each key should have few rows.

    Otherwise Spark sorts or aggregates the rows in the task that produced them, which then holds dozens of times
    its input. This shuffle replaces the grouping's own, and downstream tasks are sized by the actual output.
    """
    return df.repartition(*key)
