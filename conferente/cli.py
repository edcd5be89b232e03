"""The command line: `python -m conferente <command>`, or the same through `spark-submit`."""

import argparse
import inspect
import os
import sys
import time
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from conferente.jobs import JOBS
from conferente.models.quality import run_quality_checks
from conferente.plans.build import (
    build_models,
    read_built_models,
    compute_control_totals,
)
from conferente.plans.compaction import compact_warehouse
from conferente.plans.export import export_gold
from conferente.plans.load import load_inbox
from conferente.plans.merge import merge_attempts, merge_deliveries
from conferente.plans.scheduled import RunFailed, RunOptions, run_pipeline
from conferente.plans.views import query_warehouse
from conferente.runtime.session import build_session
from conferente.schemas import ATTEMPTS, DELIVERIES, FILES, HEADERS, ITEMS
from conferente.sources.inbox import FolderInbox, Inbox, TableInbox, read_folder_files
from conferente.sources.invoice_xml import OFFICIAL_NAMESPACE
from conferente.sources.store import RETENTION, TableStore
from conferente.sources.tables import read_table_if_present, stream_table
from conferente.sources.targets import ExportTarget, FolderTarget, JdbcTarget
from conferente.sources.warehouse import clone_warehouse
from conferente.streaming import (
    enrichment,
    failing_files,
    ingest,
    monitors,
    sessions,
    supplier_totals,
)

# Each stream job, and the feeds that it reads.
STREAMS = {
    "invoices": (ingest.start_delivery_load, [DELIVERIES]),
    "alerts": (monitors.start_alerts, [DELIVERIES]),
    "intake": (monitors.start_intake, [DELIVERIES]),
    "spikes": (monitors.start_spike_watch, [DELIVERIES]),
    "supplier-totals": (supplier_totals.start_supplier_totals, [DELIVERIES]),
    "sessions": (sessions.start_sessions, [DELIVERIES]),
    "failing-files": (failing_files.start_failure_watch, [ATTEMPTS]),
    "enrichment": (enrichment.start_enrichment, [ITEMS, HEADERS]),
}
# PostgreSQL's own environment variables, so that no password has to stand on a command line.
_CREDENTIAL_ENV_VARS = {"user": "PGUSER", "password": "PGPASSWORD"}
_MAX_DISPLAY_ROWS = 40


def run(store: TableStore, args: argparse.Namespace) -> int:
    """Load new files, rebuild the models, check them, export them and report."""
    options = RunOptions(
        namespace=args.namespace,
        keep_test_invoices=args.keep_test_invoices,
        incremental=args.incremental,
        stop_when_idle=not args.even_if_idle,
        stop_on_rejected_files=not args.allow_rejected_files,
        stop_on_failed_checks=not args.allow_failed_checks,
    )
    try:
        result = run_pipeline(
            _create_inbox(store.spark, args),
            store,
            _create_export_target(store.spark, args),
            options,
        )
    except RunFailed as failure:
        failure.result.report().show(truncate=False)
        print(failure, file=sys.stderr)
        return 1
    result.report().show(truncate=False)
    return 0


def load(store: TableStore, args: argparse.Namespace) -> None:
    """Load the new files of an inbox, creating the warehouse if need be."""
    print(load_inbox(_create_inbox(store.spark, args), store, args.namespace).counts)


def watch(store: TableStore, args: argparse.Namespace) -> None:
    """Load the files of an inbox as a stream."""
    if args.packed_in:
        files = read_folder_files(
            stream_table(store.spark, args.packed_in, FILES), args.inbox
        )
        running = ingest.start_file_load(files, store, args.every, args.namespace)
    else:
        inbox = FolderInbox(store.spark, args.inbox, args.listed_in)
        running = ingest.start_folder_load(inbox, store, args.every, args.namespace)
    running.awaitTermination()


def adopt(store: TableStore, args: argparse.Namespace) -> None:
    """Start a warehouse from the tables of a data folder, without copying them."""
    clone_warehouse(store.spark, args.data, store)


def merge(store: TableStore, args: argparse.Namespace) -> None:
    """Merge the feeds of deliveries and of load attempts that a data folder holds."""
    merge_deliveries(store, read_table_if_present(store.spark, args.data, DELIVERIES))
    merge_attempts(store, read_table_if_present(store.spark, args.data, ATTEMPTS))


def build(store: TableStore, args: argparse.Namespace) -> None:
    """Rebuild the silver and gold tables."""
    built = build_models(store, args.keep_test_invoices, args.incremental)
    compute_control_totals(store.spark, built).show(truncate=False)


def check(store: TableStore, args: argparse.Namespace) -> int:
    """Run the data tests on the last build."""
    quality = run_quality_checks(store.spark, read_built_models(store))
    quality.results.show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0 if quality.passed else 1


def export(store: TableStore, args: argparse.Namespace) -> None:
    """Export the gold tables of the last build."""
    print(
        export_gold(read_built_models(store), _create_export_target(store.spark, args))
    )


def compact(store: TableStore, args: argparse.Namespace) -> None:
    """Rewrite the invoice tables by issue month."""
    compact_warehouse(store)


def expired(store: TableStore, args: argparse.Namespace) -> None:
    """List what earlier runs left that no version within the retention needs."""
    for path in store.expired():
        print(path)


def stream(store: TableStore, args: argparse.Namespace) -> None:
    """Run a stream job on the feeds of a data folder."""
    start, feeds = STREAMS[args.name]
    inputs = (stream_table(store.spark, args.data, feed) for feed in feeds)
    start(*inputs, store, args.every).awaitTermination()


def report(store: TableStore, args: argparse.Namespace) -> None:
    """Run an audit or report on a warehouse or data folder, which stays unchanged."""
    job = JOBS[args.name]
    reads_xml = "namespace" in inspect.signature(job).parameters
    rows = job(
        store.spark, store.root, **({"namespace": args.namespace} if reads_xml else {})
    )
    _write_or_show(rows, args)


def sql(store: TableStore, args: argparse.Namespace) -> None:
    """Answer a SQL query over the warehouse's tables and the models of its last build."""
    _write_or_show(query_warehouse(store.spark, store.root, args.query), args)


def _write_or_show(rows: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(_MAX_DISPLAY_ROWS, truncate=False)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    store = TableStore(spark or build_session(), args.warehouse, args.retention)
    while (pause := getattr(args, "repeat", None)) is not None:
        args.command(store, args)
        time.sleep(pause.total_seconds())
    return args.command(store, args) or 0


def _hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _create_inbox(spark: SparkSession, args: argparse.Namespace) -> Inbox:
    if args.packed_in:
        return TableInbox.read(spark, args.packed_in, args.inbox)
    return FolderInbox(spark, args.inbox, args.listed_in)


def _create_export_target(
    spark: SparkSession, args: argparse.Namespace
) -> ExportTarget:
    if not args.target.startswith("jdbc:"):
        return FolderTarget(TableStore(spark, args.target, args.retention))
    login = {
        name: value
        for name, key in _CREDENTIAL_ENV_VARS.items()
        if (value := os.environ.get(key))
    }
    named_class = {"driver": args.jdbc_class} if args.jdbc_class else {}
    return JdbcTarget(spark, args.target, login | named_class)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "conferente", description=sys.modules[__package__].__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    parsers = {}
    stages = (run, load, build, check, export)
    for command in (
        *stages,
        report,
        sql,
        watch,
        stream,
        merge,
        adopt,
        compact,
        expired,
    ):
        parsers[command] = subparsers.add_parser(command.__name__, help=command.__doc__)
        parsers[command].set_defaults(command=command)
        parsers[command].add_argument(
            "warehouse", help="the folder that holds the tables"
        )

    def option(commands: Sequence, name: str, text: str, **settings) -> None:
        for command in commands:
            parsers[command].add_argument(name, help=text, **settings)

    def switch(commands: Sequence, name: str, text: str) -> None:
        option(commands, name, text, action="store_true")

    loaders = [run, load, watch]
    option(loaders, "--inbox", "the folder of XML files", required=True)
    option(
        loaders,
        "--packed-in",
        "data folder whose table of files holds the inbox folder",
    )
    option(
        loaders,
        "--listed-in",
        "Parquet table of paths to read instead of listing the folder",
    )
    option(
        [*loaders, report],
        "--namespace",
        "of the invoice XML",
        default=OFFICIAL_NAMESPACE,
    )
    option([run, export], "--target", "a JDBC URL or a folder", required=True)
    option(
        [adopt, merge, stream], "--data", "the folder of input tables", required=True
    )
    option(
        [watch, stream], "--every", "keep running at this interval, such as '1 minute'"
    )
    option([stream], "name", "which job", choices=STREAMS)
    option([report], "name", f"one of: {', '.join(JOBS)}", choices=JOBS, metavar="name")
    option([sql], "query", "the text of the query")
    option(
        parsers,
        "--retention",
        "hours to keep old versions",
        type=_hours,
        default=RETENTION,
    )
    option([run], "--repeat", "stay up and run again after so many hours", type=_hours)
    option(
        [run, export],
        "--jdbc-class",
        "the JDBC class, if its jar was given with --jars",
    )
    option([report, sql], "--output", "write all rows to this new Parquet folder")
    switch(
        [run, build],
        "--keep-test-invoices",
        "count them in the supplier and monthly tables",
    )
    switch(
        [run, build], "--incremental", "recompute silver only for newly stored invoices"
    )
    switch([run], "--even-if-idle", "go on although no file is pending")
    switch([run], "--allow-rejected-files", "go on although files were rejected")
    switch([run], "--allow-failed-checks", "export although checks failed")
    return parser
