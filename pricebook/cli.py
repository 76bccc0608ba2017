"""The command line: the batch jobs, the streams and the ready-made queries."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from pricebook.plans import (
    cleanup,
    control_totals,
    cycle,
    exchange,
    export,
    ingest,
    ledgers,
    quote_sync,
    seed,
    sync,
)
from pricebook.plans.consumer import QUOTE_FEEDS, QuoteCopy
from pricebook.plans.run import SYNC, Run, set_marks
from pricebook.queries import delivery
from pricebook.queries.registry import discover_queries
from pricebook.rules import DEFAULT_RULES, Rules
from pricebook.runtime import build_session, new_scratch_path
from pricebook.sources.database import Database
from pricebook.sources.erp import Erp
from pricebook.sources.tables import write_table
from pricebook.streaming.launch import STREAMS, start_stream

# Jobs that need nothing but the run.
_PLAIN_JOBS = (
    sync.sync_product_status,
    sync.sync_ship_to_status,
    sync.sync_list_prices,
    quote_sync.sync_quotes_full,
    quote_sync.sync_quotes_incremental,
    quote_sync.sync_dummy_quotes,
    quote_sync.catch_up_daily_syncs,
    quote_sync.resync_changed_quotes,
    quote_sync.backfill_new_scope,
    quote_sync.refresh_quote_status,
    quote_sync.sync_quote_assignments,
    ledgers.journal_price_changes,
    ledgers.track_rejected_lines,
    export.announce_discontinued,
    export.export_price_deletions,
    cleanup.archive_discontinued,
    cleanup.purge_expired_prices,
    cleanup.archive_old_actions,
)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pricebook").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    run = Run.open(
        spark,
        options.input,
        options.output,
        options.run_time,
        _load_rules(options.rules),
    )
    if options.erp_database:
        run = replace(
            run,
            erp=Erp.from_database(
                Database.from_settings(spark, "erp"), dict(options.table_name)
            ),
        )
    options.handler(run, options)


def _sync(run: Run, options: argparse.Namespace) -> None:
    """Bring the store in step with the ERP."""
    sync.run_sync(_with_staged_erp(run, options))
    _show_totals(control_totals.compute_sync_totals(run.store, run.time))


def _export(run: Run, options: argparse.Namespace) -> None:
    """Write the five CSV feeds of what changed since the last export."""
    since = export.get_export_watermark(run)
    export.run_export(run)
    _show_totals(control_totals.compute_export_totals(run.store, since))


def _cleanup(run: Run, options: argparse.Namespace) -> None:
    """Archive discontinued SKUs and old actions, and delete dead prices."""
    before = run.store.frozen()
    cleanup.run_cleanup(run)
    _show_totals(control_totals.compute_cleanup_totals(before, run.store))


def _daily(run: Run, options: argparse.Namespace) -> None:
    """Sync, export and clean up. To finish a stopped cycle, give its run time again."""
    cycle.run_daily_cycle(_with_staged_erp(run, options))
    _show_totals(control_totals.compute_cycle_totals(run.store))


def _first_load(run: Run, options: argparse.Namespace) -> None:
    """Build a store from nothing but three key lists and the ERP."""
    cycle.run_initial_load(
        run, {"sku": options.skus, "line": options.lines, "ship_to": options.ship_tos}
    )
    _show_totals(control_totals.compute_cycle_totals(run.store))


def _seed(run: Run, options: argparse.Namespace) -> None:
    """Add the SKUs, product lines or ship-tos of a text file."""
    seed.seed_master_data(run, options.kind, options.file)


def _record_actions(run: Run, options: argparse.Namespace) -> None:
    """Append the product actions in a Parquet file."""
    seed.record_actions(run, run.store.spark.read.parquet(options.file))


def _replace_research_groups(run: Run, options: argparse.Namespace) -> None:
    """Take over the research groups and their ship-tos from a Parquet file."""
    seed.replace_research_groups(run, run.store.spark.read.parquet(options.file))


def _publish_quotes(run: Run, options: argparse.Namespace) -> None:
    """Upsert resolved quotes into a table of the database set as spark.pricebook.store.url."""
    exchange.publish_quotes(
        run,
        Database.from_settings(run.store.spark, "store"),
        options.table,
        options.since,
    )


def _import_store(run: Run, options: argparse.Namespace) -> None:
    """Copy a store out of the database set as spark.pricebook.store.url."""
    exchange.import_store(
        run, Database.from_settings(run.store.spark, "store"), dict(options.table_name)
    )


def _extract(run: Run, options: argparse.Namespace) -> None:
    """Copy the ERP's tables to a new folder, to be the input of later jobs."""
    exchange.extract_erp(run.erp, options.folder)


def _stage(run: Run, options: argparse.Namespace) -> None:
    """Copy just the ERP rows that the next sync needs to a new folder, to be its input."""
    _show_totals(
        control_totals.compute_extract_totals(
            exchange.stage_erp_extract(run, options.folder)
        )
    )


def _consume(run: Run, options: argparse.Namespace) -> None:
    """Bring a consumer's copy of the quotes in a folder up to date from the feeds' addresses."""
    for feed in QUOTE_FEEDS:
        QuoteCopy(run.store.spark, options.folder, feed).catch_up(
            run.store.feed_addresses()
        )


def _extract_changes(run: Run, options: argparse.Namespace) -> None:
    """Write the raw quote lines changed since a moment to a new folder."""
    exchange.extract_changed_quote_lines(
        run.erp, options.since, run.today, options.folder, run.rules
    )


def _ingest(run: Run, options: argparse.Namespace) -> None:
    """Write the decoded quote lines and prices to a new folder, each with a quarantine."""
    ingest.ingest_quote_lines(run.erp, f"{options.folder}/quote_line")
    ingest.ingest_base_prices(run.erp, f"{options.folder}/base_price")


def _stream(run: Run, options: argparse.Namespace) -> None:
    """Run a streaming job on arriving files, until it has caught up or, with --every, until it is stopped."""
    start_stream(run, options.name, options.arrivals, options.every).finish()


def _query(run: Run, options: argparse.Namespace) -> None:
    """Run a ready-made query on the ERP and the store, which it leaves as it is, and write the result to a folder."""
    with delivery.querying(
        run, options.mark or run.store.mark(SYNC) or run.time - timedelta(days=1)
    ):
        result = discover_queries()[options.name](run.store.spark, options.input)
    write_table(result, options.folder).show(truncate=False)


def _set_marks(run: Run, options: argparse.Namespace) -> None:
    """Set the times of the last sync and export. A mark that is not given is cleared."""
    set_marks(run, options.sync, options.export)


def _status(run: Run, options: argparse.Namespace) -> None:
    """Print the marks, and where the current tables and feeds are, as JSON."""
    paths = {output: run.store.paths(output) for output in run.store.outputs}
    print(
        json.dumps(
            {"version": run.store.version, "marks": run.store.marks, "outputs": paths},
            indent=2,
        )
    )


def _parser() -> argparse.ArgumentParser:
    moment = {"type": datetime.fromisoformat, "metavar": "TIME"}
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--input",
        required=True,
        help="folder of ERP extracts and, optionally, a store snapshot",
    )
    common.add_argument("--output", required=True, help="folder of the store")
    common.add_argument(
        "--run-time",
        **moment,
        default=datetime.now(),
        help="on the ERP's clock; default: now",
    )
    common.add_argument(
        "--rules", metavar="FILE", help="JSON file with the business rules that differ"
    )
    common.add_argument("--master", help="Spark master, unless spark-submit sets it")
    common.add_argument(
        "--erp-database",
        action="store_true",
        help="read the ERP from spark.pricebook.erp.url",
    )
    common.add_argument(
        "--table-name",
        action="append",
        default=[],
        type=lambda text: text.split("=", 1),
        metavar="OURS=THEIRS",
        help="what a table is called in its database",
    )

    parser = argparse.ArgumentParser(
        prog="pricebook", description="Keep a price store in step with an ERP system."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        described: Callable, handler: Callable | None = None
    ) -> argparse.ArgumentParser:
        name = described.__name__.strip("_").replace("_", "-")
        summary = described.__doc__.splitlines()[0]
        added = commands.add_parser(
            name, parents=[common], help=summary, description=described.__doc__
        )
        added.set_defaults(handler=handler or described)
        return added

    for whole_job in (_daily, _sync, _export, _cleanup, _status, _import_store):
        command(whole_job)
    first_load = command(_first_load)
    for key_list in ("--skus", "--lines", "--ship-tos"):
        first_load.add_argument(key_list, required=True, metavar="FILE")
    seeding = command(_seed)
    seeding.add_argument("kind", choices=seed.KEY_LISTS)
    seeding.add_argument("file")
    command(_record_actions).add_argument("file")
    command(_replace_research_groups).add_argument("file")
    publishing = command(_publish_quotes)
    publishing.add_argument("table")
    publishing.add_argument(
        "--since", **moment, help="publish only the lines changed since then"
    )
    for writing_job in (_extract, _stage, _ingest, _consume):
        command(writing_job).add_argument("folder")
    extracting = command(_extract_changes)
    extracting.add_argument("folder")
    extracting.add_argument("--since", **moment, required=True)
    streaming = command(_stream)
    streaming.add_argument("name", choices=STREAMS)
    streaming.add_argument(
        "arrivals",
        help="folder with a subfolder of arriving Parquet files for each table",
    )
    streaming.add_argument(
        "--every", metavar="INTERVAL", help='time between batches, such as "1 minute"'
    )
    querying = command(_query)
    querying.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    querying.add_argument("folder")
    querying.add_argument(
        "--mark",
        **moment,
        help="previous sync and export; default: the store's, or a day ago",
    )
    marks = command(_set_marks)
    marks.add_argument("--sync", **moment)
    marks.add_argument("--export", **moment)
    for job in _PLAIN_JOBS:
        command(job, lambda run, options, job=job: job(run))
    return parser


def _with_staged_erp(run: Run, options: argparse.Namespace) -> Run:
    """The run with a copy in place of a live ERP, so that each of its tables is read once."""
    if not options.erp_database:
        return run
    return replace(
        run, erp=exchange.stage_erp_extract(run, new_scratch_path(run.store.spark))
    )


def _load_rules(path: str | None) -> Rules:
    if path is None:
        return DEFAULT_RULES
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    converters = {tuple: tuple, time: time.fromisoformat}
    kinds = {name: type(getattr(DEFAULT_RULES, name)) for name in settings}
    return Rules(
        **{
            name: converters.get(kinds[name], kinds[name])(value)
            for name, value in settings.items()
        }
    )


def _show_totals(totals: DataFrame) -> None:
    totals.orderBy(*totals.columns[:2]).show(truncate=False)
