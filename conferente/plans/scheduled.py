"""The scheduled pipeline: detect new files, load, build, check, export and report.

Every stage either commits or changes nothing, and interrupted runs are recorded in the warehouse.
A scheduler can therefore retry safely: the retry proceeds even if all files are already loaded.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array_position, lit

from conferente.models.catalog import GOLD_ALERTS, GOLD_SUPPLIER_TAXES, SILVER_ITEMS
from conferente.models.quality import CHECKS, run_quality_checks
from conferente.models.report import build_summary_report
from conferente.operators.checks import Check
from conferente.plans.build import build_models
from conferente.plans.export import export_gold
from conferente.plans.load import Backlog, find_backlog, load_inbox
from conferente.runtime.frames import literal_frame
from conferente.runtime.scratch import scratch_scope
from conferente.sources.inbox import Inbox, TableInbox
from conferente.sources.invoice_xml import (
    EXAMPLE_NAMESPACE,
    OFFICIAL_NAMESPACE,
    Constraints,
)
from conferente.sources.store import TableStore
from conferente.sources.targets import ExportTarget, FolderTarget
from conferente.sources.warehouse import clone_warehouse

STAGES = ("gate", "load", "build", "checks", "export", "report")
OK = "ok"
STOPPED = "stopped"
FAILED = "failed"
SKIPPED = "skipped"

_UNFINISHED_RUN_KEY = "unfinished_run"
_REPORT_SECTIONS = ["load", "checks", "export", "alerts", "suppliers"]
_REPORT_SCHEMA = (
    "section string, position int, label string, qtd bigint, "
    "total_mercadorias double, carga_tributaria_total double"
)


@dataclass(frozen=True)
class RunOptions:
    """Run options. Disable `stop_when_idle` to publish merged feed data even with no new files."""

    namespace: str = OFFICIAL_NAMESPACE
    keep_test_invoices: bool = False
    incremental: bool = False
    stop_when_idle: bool = True
    stop_on_rejected_files: bool = True
    stop_on_failed_checks: bool = True
    checks: Sequence[Check] = CHECKS
    constraints: Constraints | None = None


class StageOutcome(NamedTuple):
    """A stage's final status and its metric (`figure`).

    The metrics, in stage order: files pending, files rejected, items built, checks failed, rows
    exported and rows reported.
    """

    status: str = SKIPPED
    figure: int | None = None


@dataclass
class RunResult:
    """The stage outcomes, counters and summary rows collected so far in a run."""

    spark: SparkSession
    stages: dict[str, StageOutcome] = field(
        default_factory=lambda: dict.fromkeys(STAGES, StageOutcome())
    )
    counters: dict[str, dict[str, int]] = field(default_factory=dict)
    closing: list[Row] = field(default_factory=list)

    def report(self) -> DataFrame:
        """Return the load, check and export counters, followed by the alerts and top suppliers."""
        counter_rows = (
            (section, position, label, count, None, None)
            for section, counts in self.counters.items()
            for position, (label, count) in enumerate(counts.items(), start=1)
        )
        report = literal_frame(
            self.spark, [*counter_rows, *self.closing], _REPORT_SCHEMA
        )
        return report.orderBy(
            array_position(lit(_REPORT_SECTIONS), report.section), "position"
        )

    def finish(self, stage: str, metric: int, must_be_zero: bool = False) -> None:
        """Record a stage's metric; raise `RunFailed` if it is positive and `must_be_zero` is set."""
        failed = must_be_zero and metric > 0
        self.stages[stage] = StageOutcome(FAILED if failed else OK, metric)
        if failed:
            raise RunFailed(stage, self)


class RunFailed(RuntimeError):
    """Raised when a stage finds problems that stop the run. Earlier commits are not rolled back."""

    def __init__(self, stage: str, result: RunResult):
        super().__init__(
            f"stage '{stage}' found {result.stages[stage].figure} problem(s)"
        )
        self.result = result


def run_pipeline(
    inbox: Inbox,
    warehouse: TableStore,
    target: ExportTarget,
    options: RunOptions = RunOptions(),
) -> RunResult:
    """Run all stages. Raise `RunFailed` if a rejected file or a failed check stops the run."""
    with scratch_scope(warehouse.spark):
        return _run_stages(inbox, warehouse, target, options)


def _run_stages(
    inbox: Inbox, warehouse: TableStore, target: ExportTarget, options: RunOptions
) -> RunResult:
    run = RunResult(warehouse.spark)
    snapshot = warehouse.snapshot()
    backlog = find_backlog(inbox, snapshot)
    if (
        options.stop_when_idle
        and not backlog.pending
        and not snapshot.progress.get(_UNFINISHED_RUN_KEY)
    ):
        run.stages["gate"] = StageOutcome(STOPPED, 0)
        return run
    run.finish("gate", backlog.pending)

    _mark_unfinished(warehouse, True)
    try:
        _load_and_publish(run, inbox, backlog, warehouse, target, options)
    except RunFailed:
        # Data quality failures are not transient: a retry would fail the same way, so clear the flag.
        _mark_unfinished(warehouse, False)
        raise
    _mark_unfinished(warehouse, False)
    return run


def _mark_unfinished(warehouse: TableStore, unfinished: bool) -> None:
    with warehouse.transaction() as txn:
        txn.progress[_UNFINISHED_RUN_KEY] = unfinished


def _load_and_publish(
    run: RunResult,
    inbox: Inbox,
    backlog: Backlog,
    warehouse: TableStore,
    target: ExportTarget,
    options: RunOptions,
) -> None:
    load_result = load_inbox(
        inbox, warehouse, options.namespace, backlog, options.constraints
    )
    run.counters["load"] = load_result.counts
    run.finish(
        "load", load_result.rejected, must_be_zero=options.stop_on_rejected_files
    )

    models = build_models(warehouse, options.keep_test_invoices, options.incremental)
    run.finish("build", models[SILVER_ITEMS.name].count())

    check_results = run_quality_checks(run.spark, models, options.checks)
    run.counters["checks"] = {FAILED: check_results.failed}
    run.finish(
        "checks", check_results.failed, must_be_zero=options.stop_on_failed_checks
    )

    run.counters["export"] = export_gold(models, target)
    run.finish("export", sum(run.counters["export"].values()))

    summary_report = build_summary_report(
        models[GOLD_ALERTS.name], models[GOLD_SUPPLIER_TAXES.name]
    )
    run.closing = summary_report.collect()
    run.finish("report", len(run.closing))


def scheduled_run(
    spark: SparkSession, data_dir: str, namespace: str = EXAMPLE_NAMESPACE
) -> DataFrame:
    """Run the full pipeline on a clone of the warehouse, reporting data problems without failing."""
    options = RunOptions(
        namespace, stop_on_rejected_files=False, stop_on_failed_checks=False
    )
    inbox = TableInbox.read(spark, data_dir)
    warehouse = clone_warehouse(spark, data_dir)
    return run_pipeline(
        inbox, warehouse, FolderTarget(TableStore.temporary(spark)), options
    ).report()
