"""Command-line interface with one subcommand per job, plus ``query`` for named queries."""

import argparse
import datetime as dt
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs import (
    archive,
    corrections,
    loading,
    reporting,
    scoring,
    upkeep,
    warehousing,
)
from tillwatch.plans.catalog import get_queries
from tillwatch.session import build_session
from tillwatch.sources.tables import MissingColumnsError, MissingTableError
from tillwatch.streaming import (
    auth_state,
    change_totals,
    gateway_match,
    hourly_success,
    sessions,
    traffic_lights,
    unrecovered_failures,
)
from tillwatch.streaming.runner import TriggerConfig

_PREVIEW_ROWS = 20
# Errors caused by invalid input, reported without a traceback.
_INPUT_ERRORS = (
    MissingTableError,
    MissingColumnsError,
    reporting.IncompleteReportError,
    warehousing.InconsistentWarehouseError,
)


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    save_to: str | None = None,
    **dates: dt.date,
) -> DataFrame:
    """Run a named query and optionally save its result as Parquet in a new directory."""
    result = get_queries()[name](spark, data_dir, **dates)
    if save_to is None:
        return result
    result.write.parquet(save_to)
    return spark.read.parquet(save_to)


COMMANDS: dict[str, Callable[..., DataFrame]] = {
    "morning": reporting.run_morning,
    "daily-report": reporting.run_daily_report,
    "deep-dive": reporting.run_deep_dive,
    "grade": reporting.grade_saved_report,
    "grade-file": reporting.grade_report_file,
    "backfill": reporting.backfill_history,
    "warehouse": warehousing.run_warehouse,
    "rebuild-warehouse": warehousing.rebuild_warehouse,
    "audit-warehouse": warehousing.audit_warehouse,
    "publish": warehousing.publish_reports,
    "validate-archive": archive.validate_archive,
    "grade-archive": archive.grade_archive,
    "consolidate-archive": archive.consolidate_archive,
    "load-log": loading.load_transaction_log,
    "load-export": loading.load_gateway_export,
    "sketch-orders": loading.store_order_sketches,
    "upsert-responses": upkeep.upsert_gateway_report,
    "merge-changes": upkeep.merge_transaction_changes,
    "store-versions": upkeep.store_version_history,
    "refresh-outcomes": upkeep.refresh_order_outcomes,
    "correct": corrections.run_corrections,
    "score-attempts": scoring.score_attempts,
    "score-dunning": scoring.score_dunning,
    "score-declines": scoring.score_declines,
    "explain-red-days": scoring.explain_red_days,
    "stream-hourly-success": hourly_success.run,
    "stream-traffic-lights": traffic_lights.run,
    "stream-gateway-match": gateway_match.run,
    "stream-auth-state": auth_state.run,
    "stream-sessions": sessions.run,
    "stream-unrecovered-failures": unrecovered_failures.run,
    "stream-change-totals": change_totals.run,
    "query": run_query,
}

_DATE = {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"}
_AS_OF = {"--as-of": {"help": "the day taken as today", **_DATE}}

# Maps each command function parameter to its command-line arguments.
_ARGUMENTS = {
    "name": {
        "name": {"choices": get_queries(), "metavar": "name", "help": "one from `list`"}
    },
    "data_dir": {
        "data_dir": {"help": "folder of the input tables, or catalog:DATABASE"}
    },
    "transactions": {"transactions": {"help": "table or view of the payment log"}},
    "gateway": {"gateway": {"help": "table or view of the gateway's responses"}},
    "orders": {"orders": {"help": "table or view of the orders"}},
    "recurring": {"recurring": {"help": "table or view of the billing counters"}},
    "spans": {
        "--spans": {
            "help": "the warehouse's index of that log; spares reading old days"
        }
    },
    "database": {"--database": {"help": "name of the warehouse in the catalog"}},
    "warehouse_dir": {"warehouse_dir": {"help": "folder of the warehouse to read"}},
    "changes_dir": {
        "--changes-dir": {"help": "input folder whose change feed is applied"}
    },
    "buckets": {
        "--buckets": {"type": int, "help": "buckets of a new warehouse's responses"}
    },
    "report_file": {
        "report_file": {"help": "one report as a JSON array of period rows"}
    },
    "output_dir": {
        "output_dir": {"help": "folder under which the job keeps its tables"}
    },
    "split": {
        "split": {"help": "first day that the model does not learn from", **_DATE}
    },
    "save_to": {"--save-to": {"help": "new folder for the result"}},
    "as_of": _AS_OF,
    "dates": _AS_OF | {"--split": {"help": "first day that a model predicts", **_DATE}},
    "first_date": {"--first-date": {"help": "first report date to replay", **_DATE}},
    "last_date": {"--last-date": {"help": "last report date to replay", **_DATE}},
    "only_missing": {
        "--only-missing": {"action": "store_true", "help": "keep stored dates"}
    },
    "batches": {"--batches": {"type": int, "help": "separately committed steps"}},
    "cutoff": {
        "--cutoff": {
            "type": dt.datetime.fromisoformat,
            "help": "UTC time of first state",
        }
    },
    "deliveries": {
        "--deliveries": {"type": int, "help": "parts in which the log is stored"}
    },
    "pace": {
        "--files-per-batch": {
            "type": int,
            "help": "largest batch; by default all new files",
        },
        "--every": {
            "help": "keep running and look for files this often, like '1 minute'"
        },
    },
}


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, deriving a subcommand from each function signature in ``COMMANDS``."""
    parser = argparse.ArgumentParser(
        prog="tillwatch", description="Payment success monitoring."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(function), description=function.__doc__
        )
        for parameter in list(inspect.signature(function).parameters)[1:]:
            for flag, options in _ARGUMENTS[parameter].items():
                subparser.add_argument(flag, **options)
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print a preview of its result and return the exit code."""
    parser = build_parser()
    kwargs = {
        key: value
        for key, value in vars(parser.parse_args(argv)).items()
        if value is not None
    }
    command = kwargs.pop("command")
    if command == "list":
        for name, query in get_queries().items():
            print(f"{name:30}{_get_docstring_summary(query)}")
        return 0
    if command == "query":
        query_params = inspect.signature(get_queries()[kwargs["name"]]).parameters
        for date_param in kwargs.keys() & {"as_of", "split"} - query_params.keys():
            parser.error(f"{kwargs['name']} takes no --{date_param.replace('_', '-')}")
    if command.startswith("stream-"):
        kwargs["pace"] = TriggerConfig(
            kwargs.pop("files_per_batch", None), kwargs.pop("every", None)
        )

    try:
        result = COMMANDS[command](build_session(f"tillwatch {command}"), **kwargs)
    except _INPUT_ERRORS as error:
        print(f"tillwatch: {error}", file=sys.stderr)
        return 1
    result.show(_PREVIEW_ROWS, truncate=80)
    return 0
