"""Tests that jobs with multiple writes clean up the shuffle files of completed writes."""

from pathlib import Path
from time import sleep

import pytest

from pricebook.plans import ledgers, sync
from pricebook.queries.delivery import QueryContext


def list_shuffle_files(spark):
    """Return the shuffle data files over 1,000 bytes, ignoring those with only a few rows."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    shuffle_files = set()
    for file in (
        file
        for local_dir in local_dirs
        for file in Path(local_dir).rglob("shuffle_*.data")
    ):
        try:
            if file.stat().st_size > 1000:
                shuffle_files.add(file)
        except FileNotFoundError:
            continue
    return shuffle_files


def find_leftover_shuffle_files(job, run):
    files_before = list_shuffle_files(run.store.spark)
    job(run)
    # Poll because Spark deletes shuffle files asynchronously.
    for _ in range(50):
        if not (leftover_files := list_shuffle_files(run.store.spark) - files_before):
            break
        sleep(0.1)
    return leftover_files


def test_journal_cleans_up_shuffle_files(spark, hostile_dir):
    assert not find_leftover_shuffle_files(
        ledgers.journal_price_changes, QueryContext(spark, hostile_dir).first_run()
    )


@pytest.fixture
def without_status_steps(monkeypatch):
    for step in ("sync_product_status", "sync_ship_to_status"):
        monkeypatch.setattr(sync, step, lambda run: None)


def test_sync_price_steps_clean_up_shuffle_files(
    spark, hostile_dir, without_status_steps
):
    assert not find_leftover_shuffle_files(
        sync.run_sync, QueryContext(spark, hostile_dir).first_run()
    )
