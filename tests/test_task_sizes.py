"""Tests for partition sizing in a SparkSession created outside the library."""

import random
import re

import pytest

from pricebook.plans import cycle
from pricebook.queries import audits, quotes, syncs, tables
from pricebook.queries.delivery import QueryContext
from pricebook.runtime import session_settings
from pricebook.sources.store import Draft
from tests.made_up import make_single_quote_tables, write_input_tables
from tests.support import get_physical_plan

INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture(scope="module")
def large_dir(tmp_path_factory):
    """Write one quote padded with 20 MB of quote lines, enough for three shuffle partitions."""
    # Pad the SKU column with random strings so the data does not compress.
    padding_rows = [
        {"sku": random.Random(seed).randbytes(10_000).hex()} for seed in range(1000)
    ]
    return write_input_tables(
        tmp_path_factory.mktemp("large"),
        **make_single_quote_tables() | {"quote_line": [{}, *padding_rows]},
    )


@pytest.fixture
def narrow_session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


def get_shuffle_partition_counts(df):
    return set(
        map(
            int,
            re.findall(
                r"Exchange (?:hash|range)partitioning\(.*, (\d+)\), [A-Z]",
                get_physical_plan(df),
            ),
        )
    )


def test_large_table_is_split_by_size_regardless_of_core_count(spark, tmp_path):
    # Synthetic, incompressible codes, about 40 MB in total.
    lines_df = spark.range(300_000, numPartitions=4).selectExpr(
        "sha2(string(id), 512) AS q5litm"
    )
    lines_df.write.parquet(str(tmp_path / "quote_line.parquet"), compression="none")
    session = spark.newSession()
    with session_settings(session, {"spark.sql.files.minPartitionNum": "1"}):
        loaded_df = QueryContext(session, str(tmp_path)).file("quote_line")
        partition_sizes = (
            loaded_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
    assert sorted(row["count"] for row in partition_sizes) == [75_000] * 4


def test_preserves_user_configured_partition_sizes(spark, hostile_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    tables.drop_non_unique_rows(session, hostile_dir)
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "1g"
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16m"


@pytest.mark.parametrize(
    "query",
    [
        quotes.pick_winning_quotes,
        audits.quote_precedence_overrides,
        audits.quotes_lost_to_repeats,
        audits.reconcile_stored_quotes,
        quotes.resolve_quotes,
    ],
)
def test_ranking_partition_count_scales_with_table_size(
    narrow_session, hostile_dir, large_dir, query
):
    assert get_shuffle_partition_counts(query(narrow_session, hostile_dir)) == {2}
    assert get_shuffle_partition_counts(query(narrow_session, large_dir)) == {3}


def test_preserves_user_configured_initial_partition_count(narrow_session, large_dir):
    narrow_session.conf.set(INITIAL_PARTITIONS, "2")
    assert get_shuffle_partition_counts(
        quotes.pick_winning_quotes(narrow_session, large_dir)
    ) == {2}


def test_partition_count_is_not_reduced_for_small_table_or_below_session_setting(
    narrow_session, hostile_dir, large_dir
):
    QueryContext(narrow_session, large_dir).file("quote_line")
    assert get_shuffle_partition_counts(
        quotes.pick_winning_quotes(narrow_session, hostile_dir)
    ) == {3}
    narrow_session.conf.set("spark.sql.shuffle.partitions", "7")
    assert get_shuffle_partition_counts(
        quotes.pick_winning_quotes(narrow_session, hostile_dir)
    ) == {7}


@pytest.fixture
def widths_of_quote_writes(monkeypatch):
    partition_counts = set()
    original_write_files = Draft._write_files

    def write_files_spy(draft, name, df):
        if name == "quote_price":
            partition_counts.update(get_shuffle_partition_counts(df))
        return original_write_files(draft, name, df)

    monkeypatch.setattr(Draft, "_write_files", write_files_spy)
    return partition_counts


def test_backfill_derives_partition_count_from_quote_line_size(
    narrow_session, large_dir, widths_of_quote_writes
):
    syncs.backfill_new_scope(narrow_session, large_dir)
    assert widths_of_quote_writes == {3}


def test_initial_load_derives_partition_count_from_quote_line_size(
    narrow_session, large_dir, widths_of_quote_writes, tmp_path
):
    keys = {"sku": "A", "ship_to": "10"}
    for key_type, key in keys.items():
        (tmp_path / key_type).write_text(key)
    cycle.run_initial_load(
        QueryContext(narrow_session, large_dir).first_run(),
        {key_type: str(tmp_path / key_type) for key_type in keys},
    )
    assert widths_of_quote_writes == {3}
