"""Launch a streaming job by name."""

from pyspark.sql import DataFrame

from pricebook.plans.run import Run
from pricebook.streaming import actions, list_prices, quote_activity, quotes
from pricebook.streaming.arrivals import read_arrivals
from pricebook.streaming.running import Stream

STREAMS = (
    "quote-sync",
    "list-price-sync",
    "lines-with-headers",
    "action-feed",
    "latest-action",
    "quote-change-counts",
    "quote-edit-sessions",
)


def start_stream(
    run: Run, name: str, landing_dir: str, trigger_interval: str | None = None
) -> Stream:
    """Start one of ``STREAMS``, reading incoming files from ``<landing_dir>/<table>``.

    Static tables come from the run. Output and checkpoints are written to ``streams/<name>`` in its store.
    """

    def read_stream(table: str) -> DataFrame:
        return read_arrivals(run.store.spark, f"{landing_dir}/{table}", table)

    read_table = run.store.table
    stream_dir = f"{run.store.root}/streams/{name}"
    job_args = (run.today, stream_dir, trigger_interval, run.rules)
    match name:
        case "quote-sync":
            static_inputs = (run.erp, read_table("product"), read_table("ship_to"))
            return quotes.stream_quote_sync(
                read_stream("quote_line"), *static_inputs, *job_args
            )
        case "list-price-sync":
            return list_prices.stream_list_price_sync(
                read_stream("base_price"), read_table("product"), *job_args
            )
        case "lines-with-headers":
            return quotes.stream_lines_with_headers(
                read_stream("quote_line"), read_stream("quote_header"), *job_args
            )
        case "action-feed":
            return actions.stream_action_feed(
                read_stream("product_action"), stream_dir, trigger_interval
            )
        case "latest-action":
            return actions.stream_latest_action(
                read_stream("product_action"), stream_dir, trigger_interval
            )
        case "quote-change-counts":
            return quote_activity.stream_quote_change_counts(
                read_stream("quote_line"), stream_dir, trigger_interval
            )
        case "quote-edit-sessions":
            return quote_activity.stream_quote_edit_sessions(
                read_stream("quote_line"), stream_dir, trigger_interval
            )
    raise ValueError(f"unknown stream {name!r}; expected one of {STREAMS}")
