"""Job orchestration for the daily cycle and the initial load."""

import logging
from collections.abc import Mapping
from dataclasses import replace

from pricebook.plans.cleanup import run_cleanup
from pricebook.plans.export import run_export
from pricebook.plans.run import SYNC, Run
from pricebook.plans.seed import create_tables, seed_master_data
from pricebook.plans.sync import run_sync

log = logging.getLogger(__name__)


def run_daily_cycle(run: Run) -> None:
    """Run sync, export and cleanup in order, each on the previous job's results. A failure stops the later jobs.

    When restarted with the same run time, the cycle skips completed jobs, because a second export
    would overwrite feeds that consumers may not have read yet.
    """
    for step in (run_sync, run_export, run_cleanup):
        checkpoint_key = f"cycle.{step.__name__}"
        if run.store.mark(checkpoint_key) == run.time:
            log.info("%s is already done for %s", step.__name__, run.time)
            continue
        with run.store.update() as transaction:
            step(replace(run, store=transaction))
            transaction.set_mark(checkpoint_key, run.time)


def run_initial_load(run: Run, key_list_paths: Mapping[str, str]) -> None:
    """Bootstrap a new store. ``key_list_paths`` maps each key list type to its text file.

    With no watermarks set, the cycle syncs all open quotes and runs a full export. A restart after the sync
    does not reload the lists, since that would restore SKUs archived in the meantime.
    """
    if run.store.mark(SYNC) is None:
        create_tables(run)
        for list_type, path in key_list_paths.items():
            seed_master_data(run, list_type, path)
    run_daily_cycle(run)
