"""Context for the predefined queries: ERP tables, store tables, business rules, run time and watermark."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from pricebook.operators.quote_selection import QuoteSelection, select_quotes
from pricebook.plans.run import Run, set_marks
from pricebook.rules import DEFAULT_RULES
from pricebook.runtime import new_scratch_path, configure_task_sizes
from pricebook.sources.erp import Erp
from pricebook.sources.schemas import ERP_TABLES, PAIRED_FILES
from pricebook.sources.store import Store, StoreView

log = logging.getLogger(__name__)

# When the input data was extracted, and when its store snapshot was last synced and exported.
TIME_SETTING = "spark.pricebook.runTime"
DEFAULT_TIME = "2021-06-15 20:00:00"
MARK_SETTING = "spark.pricebook.mark"
DEFAULT_MARK = "2021-06-09 12:00:00"

_queried_run: ContextVar[tuple[Run, datetime] | None] = ContextVar(
    "queried_run", default=None
)


@contextmanager
def querying(run: Run, mark: datetime) -> Iterator[None]:
    """Make queries in this block use the run's ERP, store, rules and time. The store is never modified."""
    token = _queried_run.set((run, mark))
    try:
        yield
    finally:
        _queried_run.reset(token)


class QueryContext:
    """Tables, run time and watermark, taken from a directory and the Spark config or from a ``querying`` block."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        configure_task_sizes(spark)
        if override := _queried_run.get():
            run, self.mark = override
            self.erp = run.erp
            self.store = run.store.frozen()
            self.rules = run.rules
            self.time = run.time
        else:
            self.erp = Erp.from_folder(spark, data_dir)
            self.rules = DEFAULT_RULES
            self.store = StoreView(
                spark, data_dir, snapshot=data_dir, outputs={}, marks={}
            )
            self.time = _get_datetime_setting(spark, TIME_SETTING, DEFAULT_TIME)
            self.mark = _get_datetime_setting(spark, MARK_SETTING, DEFAULT_MARK)
        self.today = self.time.date()

    def table(self, name: str) -> DataFrame:
        """Read a store table."""
        return self.store.table(name)

    def file(self, name: str) -> DataFrame:
        """Read an input file, which holds a raw ERP table, a store table or a pair of store tables."""
        if name in ERP_TABLES:
            return self.erp.raw(name)
        return (
            self.store.paired_table(name) if name in PAIRED_FILES else self.table(name)
        )

    def open_quotes(self) -> QuoteSelection:
        """Select the quotes that a full sync resolves."""
        return select_quotes(
            self.erp,
            self.table("product"),
            self.table("ship_to"),
            self.today,
            None,
            self.rules,
        )

    def changed_quotes(self) -> QuoteSelection:
        """Select the quotes that an incremental sync from the watermark resolves."""
        return select_quotes(
            self.erp,
            self.table("product"),
            self.table("ship_to"),
            self.today,
            self.mark,
            self.rules,
        )

    def run_on(self, root: str, moment: datetime) -> Run:
        """Create a run against the store under ``root``, using the input tables as its initial snapshot."""
        return Run(
            self.erp, Store(self.spark, root, snapshot=self.store), moment, self.rules
        )

    def first_run(self) -> Run:
        """Create a run against a new store with no watermarks."""
        return self.run_on(new_scratch_path(self.spark), self.time)

    def next_run(self) -> Run:
        """Create a run against a new store with the sync and export watermarks already committed."""
        setup_run = self.first_run()
        set_marks(setup_run, sync=self.mark, export=self.mark)
        return self.run_on(setup_run.store.root, self.time)


def _get_datetime_setting(spark: SparkSession, setting: str, default: str) -> datetime:
    return datetime.fromisoformat(
        spark.conf.get(setting, None) or _log_default_once(setting, default)
    )


@cache
def _log_default_once(setting: str, default: str) -> str:
    log.warning("%s is not set; taking %s", setting, default)
    return default
