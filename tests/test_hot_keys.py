"""Tests that skew-aware operators return exact results and distribute hot keys across tasks."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import accumulate

import pytest

from pricebook.operators.joins import skew_aware_join, fan_out_join
from pricebook.operators.sequences import (
    magnitude_block,
    cumulative_period_counts,
    filter_running_minima,
    with_running_totals,
    with_lag_and_lead,
)
from pricebook.reports.price_history import build_price_timeline
from pricebook.runtime import session_settings
from pricebook.sources.tables import write_table
from tests.made_up import MAX_LONG, NOW
from tests.support import to_multiset, make_df, get_physical_plan

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def largest_task_share(df):
    partition_sizes = [
        row["count"]
        for row in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, how):
    skewed_df = spark.range(200_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS k", "xxhash64(id) AS v"
    )
    counts_df = skewed_df.filter("k % 2 = 0").groupBy("k").count()
    skew_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10kb",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100kb",
    }
    with session_settings(spark, NO_BROADCAST | skew_conf):
        joined_df = skew_aware_join(skewed_df, counts_df, ["k"], how).selectExpr(
            "k", "hash(*) AS digest"
        )
        result_df = joined_df.groupBy("k").max("digest").selectExpr("max(hash(*))")
        result_df.collect()
    assert "skew=true" in get_physical_plan(result_df)


def test_fan_out_join_matches_standard_join(spark):
    rng = random.Random(1)
    keys = [0, 0, 0, 1, 2, None]
    left_df = make_df(
        spark,
        "k int, a int",
        [(rng.choice([*keys, 3]), rng.randrange(9)) for _ in range(40)],
    )
    right_df = make_df(
        spark,
        "k int, b int",
        [(rng.choice([*keys, 4]), rng.randrange(30)) for _ in range(60)],
    )
    assert to_multiset(
        fan_out_join(left_df, right_df, ["k"], block_size=4)
    ) == to_multiset(left_df.join(right_df, "k"))


@pytest.mark.parametrize("limits", [{}, NO_BROADCAST], ids=["broadcast", "blocks"])
def test_fan_out_join_distributes_hot_key_across_tasks(spark, tmp_path, limits):
    left_df, right_df = (
        write_table(
            spark.range(size, numPartitions=1).selectExpr("0 AS k", f"id AS {name}"),
            str(tmp_path / name),
        )
        for name, size in (("a", 200), ("b", 20_000))
    )
    with session_settings(spark, limits):
        assert largest_task_share(fan_out_join(left_df, right_df, ["k"])) <= 0.51


def test_running_totals_carry_across_blocks(spark):
    rng = random.Random(2)
    values = sorted(
        {
            1,
            2,
            3,
            MAX_LONG - 1,
            MAX_LONG,
            *(rng.randrange(1, 2 ** rng.randrange(1, 63)) for _ in range(200)),
        }
    )
    amounts = [rng.randrange(5) for _ in values]
    df = make_df(
        spark,
        "k int, v long, n long",
        [(k, *pair) for k in (1, 2) for pair in zip(values, amounts)],
    )
    expected = [
        (k, *row, sum(amounts))
        for k in (1, 2)
        for row in zip(values, amounts, accumulate(amounts))
    ]
    assert to_multiset(
        with_running_totals(df, ["k"], "v", magnitude_block("v"), ["n"])
    ) == to_multiset(expected)


def test_lag_and_lead_cross_block_boundaries(spark):
    groups = {
        1: [-MAX_LONG, -65536, -65535, 0, 65535, 65536, 65537, 10**9, MAX_LONG],
        2: [1, 5],
        3: [70000],
    }
    df = make_df(
        spark, "k int, v long", [(k, v) for k, values in groups.items() for v in values]
    )
    expected = [
        (k, position, *window)
        for k, values in groups.items()
        for position, window in enumerate(
            zip([None, *values], values, [*values[1:], None]), 1
        )
    ]
    assert to_multiset(
        with_lag_and_lead(df, ["k"], "v", ["v"]),
        "k",
        "position",
        "before.v",
        "v",
        "after.v",
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("first", "last"),
    [("2 * id", "2 * id"), ("id", "99998 - id")],
    ids=["separate", "nested"],
)
def test_price_timeline_handles_50k_periods_for_one_sku(spark, first, last):
    def julian_date_expr(day_offset):
        date_expr = f"date_add(DATE '1950-01-01', int({day_offset}))"
        return f"(year({date_expr}) - 1900) * 1000 + dayofyear({date_expr})"

    prices_df = spark.range(50_000).selectExpr(
        "'A' AS sku",
        "20316 AS price_group",
        "id * 10000 AS raw_price",
        f"{julian_date_expr(first)} AS raw_effective",
        f"{julian_date_expr(last)} AS raw_expiry",
        "121001 AS raw_update_day",
    )
    actual = to_multiset(
        build_price_timeline(prices_df),
        "datediff(valid_from, DATE '1950-01-01')",
        "valid_to = valid_from",
        "list_price",
    )
    daily_prices = [
        (None if day % 2 else day // 2) if first == last else min(day, 99_998 - day)
        for day in range(99_999)
    ]
    assert actual == to_multiset(
        (day, True, price) for day, price in enumerate(daily_prices)
    )


def test_running_minima_carry_across_blocks(spark):
    rng = random.Random(4)
    rows = [
        (k, order, rng.randrange(10**6) - order)
        for k in (1, 2)
        for order in range(-(10**6), 10**6, 20_000)
    ]
    expected = [
        row
        for row in rows
        if row[2] == min(v for k, order, v in rows if k == row[0] and order <= row[1])
    ]
    assert to_multiset(
        filter_running_minima(
            make_df(spark, "k int, at long, v long", rows), ["k"], "at", "v"
        )
    ) == to_multiset(expected)


def test_cumulative_period_counts_match_brute_force(spark):
    rng = random.Random(3)
    periods = defaultdict(list)
    for _ in range(120):
        start = NOW + timedelta(hours=7 * rng.randrange(30))
        periods[rng.choice([1, 1, 2])].append(
            (start, start + timedelta(hours=7 * rng.randrange(5)))
        )
    rows = [(k, *period) for k, group in periods.items() for period in group]
    expected = {
        (
            k,
            boundary,
            sum(start <= boundary for start, _ in group),
            sum(end < boundary for _, end in group),
            len(group),
        )
        for k, group in periods.items()
        for period in group
        for boundary in period
    }
    schema = "k int, effective_date timestamp_ntz, expiration_date timestamp_ntz"
    assert to_multiset(
        cumulative_period_counts(make_df(spark, schema, rows), ["k"])
    ) == to_multiset(expected)
