"""What every job needs: its source, its store, its start time and the business rules."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial, wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from pricebook.operators.mutations import stamp
from pricebook.rules import DEFAULT_RULES, Rules
from pricebook.runtime import run_in_parallel
from pricebook.sources.erp import Erp
from pricebook.sources.store import Draft, Store

log = logging.getLogger(__name__)

# The marks. The default price list has its own, so that syncing quotes alone skips none of its changes.
SYNC = "sync"
DUMMY_SYNC = "dummy_sync"
EXPORT = "export"


@dataclass(frozen=True)
class Run:
    """One run of a job. ``time`` is its start on the ERP's wall clock; no job reads a clock itself."""

    erp: Erp
    store: Store | Draft
    time: datetime
    rules: Rules = DEFAULT_RULES

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        input_dir: str,
        output_dir: str,
        run_time: datetime,
        rules: Rules = DEFAULT_RULES,
    ) -> "Run":
        """A run on the store in ``output_dir``.

        ``input_dir`` holds the ERP extracts, and a snapshot of the store tables that no job has written yet.
        """
        return cls(
            Erp.from_folder(spark, input_dir),
            Store(spark, output_dir, snapshot=input_dir),
            run_time,
            rules,
        )

    @property
    def today(self) -> date:
        """The day on which the run started."""
        return self.time.date()

    def stamp(self, rows: DataFrame) -> DataFrame:
        """Mark rows as written by this run."""
        return stamp(rows, self.time, self.rules)

    def together(self, *actions: Callable[[], Any]) -> list[Any]:
        """Do independent pieces of work at the same time."""
        return run_in_parallel(self.store.spark, *actions)

    def steps(self, *jobs: Callable[["Run"], Any]) -> list[Any]:
        """Run jobs that write different outputs at the same time, as steps of this run."""
        return self.together(*[partial(step, self) for step in jobs])


def job(work: Callable) -> Callable:
    """Make a function of a ``Run`` one update of the store, and log how long it took.

    Its tables, feeds and marks are saved together once it returns. If it fails or is stopped, nothing is
    saved and it can simply be started again. Called from another job, it becomes part of that one.
    """

    @wraps(work)
    def as_one_update(run: Run, *args, **kwargs):
        started = time.monotonic()
        with run.store.update() as draft:
            result = work(replace(run, store=draft), *args, **kwargs)
        label = " ".join(
            [
                work.__name__,
                *[
                    value
                    for value in (*args, *kwargs.values())
                    if isinstance(value, str)
                ],
            ]
        )
        log.info("%s took %.1f s", label, time.monotonic() - started)
        return result

    return as_one_update


@job
def set_marks(run: Run, sync: datetime | None, export: datetime | None) -> None:
    """Take over a store whose last sync and export are known, or rewind to pick up late rows.

    Without a mark, the next sync is a full one and the next export carries everything.
    """
    for name, moment in ((SYNC, sync), (DUMMY_SYNC, sync), (EXPORT, export)):
        run.store.set_mark(name, moment)
