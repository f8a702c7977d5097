"""The command line: `python -m stagetrail COMMAND ...`.

A command exits with status 1 if a check of severity "error" has failed. Warnings leave it at 0.
An option that could have no effect is refused, with status 2.
"""

from __future__ import annotations

import inspect
import sys
from argparse import SUPPRESS, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from stagetrail import catalog
from stagetrail.analyses.reporting import publish_reports, get_standard_reports
from stagetrail.lifecycle import LOAN_FUNNEL, LOAN_FUNNEL_WITH_OFFER
from stagetrail.plans.adhoc import run_sql
from stagetrail.plans.arrivals import refresh_by_arrival
from stagetrail.plans.build import build
from stagetrail.plans.csv_load import build_from_exports, load_exports
from stagetrail.plans.gates import build_with_gates, refresh_with_gates
from stagetrail.plans.models import Models
from stagetrail.plans.refresh import Refresh, update_stale_flags
from stagetrail.quality.checks import ERROR, CheckedRun
from stagetrail.quality.suite import build_suite, run_suite
from stagetrail.session import get_session, transient_scratch
from stagetrail.settings import EXAMPLE_APPLICATION, RunSettings, now
from stagetrail.sources.exports import EXPORT_SCHEMAS, read_export_lines
from stagetrail.sources.raw import (
    APPLICATIONS,
    CORRECTIONS,
    MESSAGES,
    STATUS_EVENTS,
    RawTables,
)
from stagetrail.sources.tables import Table
from stagetrail.sources.warehouse import MODEL_LAYERS, Warehouse
from stagetrail.streaming import intake, monitors, upserts
from stagetrail.streaming.continuation import ContinuedLog
from stagetrail.streaming.runner import StreamJob

FUNNELS = {"standard": LOAN_FUNNEL, "with-offer": LOAN_FUNNEL_WITH_OFFER}
PREVIEW_ROWS = 60
RETAINED_VERSIONS = 3

# The options that set the field of `RunSettings` that has their name.
_SETTINGS = {
    "run_at": {"type": datetime.fromisoformat, "help": "time to judge staleness at"},
    "stale_days": {"type": float, "help": "quiet days that make an application stale"},
    "lookback_days": {
        "type": float,
        "help": "how late events may come; may be fractional",
    },
    "funnel": {"choices": FUNNELS, "help": "the stages to use"},
}
_FACT_SETTINGS = ("run_at", "stale_days", "funnel")


class _UselessOption(ValueError):
    """An option was given that the chosen query or job has no use for."""


class Commands:
    """One method per command. A method's docstring is its help."""

    def __init__(self, args: Namespace) -> None:
        self.args = args
        self.spark = get_session()
        self.warehouse = Warehouse.at(self.spark, args.output)

    @property
    def settings(self) -> RunSettings:
        return RunSettings(**{"run_at": now(), **self._given(*_SETTINGS)})

    def build(self) -> CheckedRun | None:
        """Build the funnel table and the marts from scratch."""
        models = self._models()
        self.warehouse.remember_input(self.args.input)
        if self.args.gated:
            return build_with_gates(models, self.warehouse)
        build(models, self.warehouse)
        return None

    def load_csv(self) -> CheckedRun:
        """Load three CSV exports by their headers, build the marts from them and run the checks."""
        paths = {target: getattr(self.args, target) for target in EXPORT_SCHEMAS}
        loaded = load_exports(
            read_export_lines(self.spark, paths), self.warehouse, by_header=True
        )
        models = build_from_exports(
            loaded, self.warehouse, self.settings
        ).ready_for_checks()
        checked = run_suite(build_suite(self.settings.funnel), models, self.warehouse)
        if loaded.refused_files.isEmpty():
            return checked
        _preview(loaded.refused_files)
        return replace(
            checked, result=ERROR, errors=["files were refused", *checked.errors]
        )

    def refresh(self) -> CheckedRun | None:
        """Merge recently active applications into the stored tables; build them if missing."""
        models = self._models()
        self.warehouse.remember_input(self.args.input)
        if self.args.gated:
            return refresh_with_gates(models, self.warehouse, self.args.full_refresh)
        Refresh(self.warehouse, models.settings, self.args.full_refresh).everything(
            models.raw
        )
        return None

    def catch_up(self) -> None:
        """Merge all that has arrived, corrections included, into fct_corrected_applications."""
        corrections = CORRECTIONS.read(self.spark, self.args.input)
        refresh_by_arrival(self._models(), corrections, self.warehouse)

    def sweep(self) -> None:
        """Bring the stale flags of the stored fact up to date."""
        fact = self.warehouse.model("fct_applications")
        update_stale_flags(fact, self.settings.run_at, self.settings.stale_days)

    def compact(self) -> None:
        """Fold the tables' merges into plain Parquet, and list the folders no longer needed."""
        for table in self.warehouse.tables().values():
            if isinstance(table, Table):
                for folder in table.compact().unused_folders(
                    keep_versions=RETAINED_VERSIONS
                ):
                    print(folder)

    def check(self) -> CheckedRun:
        """Check the stored tables and their inputs."""
        suite = build_suite(self.settings.funnel, self.args.layer)
        models = self._models().adopt_stored(self.warehouse)
        if not self.args.layer:
            models.ready_for_checks()
        return run_suite(suite, models, self.warehouse, self.args.store_offenders)

    def report(self) -> None:
        """Publish standing reports from the stored marts."""
        _preview(
            publish_reports(self.warehouse, self.args.names, self.args.application_id)
        )

    def query(self) -> None:
        """Run a ready-made query on the inputs and publish its result among the reports."""
        query = catalog.QUERIES[self.args.name]
        options = self._given(*inspect.signature(query).parameters)
        result = query(self.spark, self.args.input, **options)
        _preview(self.warehouse.table("reports", self.args.name).replace(result).read())

    def sql(self) -> None:
        """Answer a Spark SQL query over the stored tables and live views of their inputs."""
        data_dir = self.args.input or self.warehouse.input_folder()
        models = data_dir and Models(
            RawTables.read(self.spark, data_dir), self.settings
        )
        answer = run_sql(self.args.statement, self.warehouse, models)
        if self.args.save_as:
            answer = (
                self.warehouse.table("reports", self.args.save_as)
                .replace(answer)
                .read()
            )
        _preview(answer)

    def stream(self) -> None:
        """Run a streaming job until its input is drained, or on a timer."""
        self._stream_job().start(self.args.every).awaitTermination()

    def _stream_job(self) -> StreamJob:
        source = (self.spark, self.args.input)
        warehouse = self.warehouse
        options = self._given(*_JOB_SETTINGS.get(self.args.job, ()))
        if self.args.job == "append":
            return intake.append_messages(MESSAGES.watch(*source), warehouse)
        if self.args.job == "ingest":
            log = ContinuedLog(warehouse).begin_with(STATUS_EVENTS.read(*source))
            return log.follow(MESSAGES.watch(*source))
        events = STATUS_EVENTS.watch(*source)
        if self.args.job == "fact":
            return upserts.stream_fact_upserts(events, warehouse, self._models)
        if self.args.job == "match":
            return upserts.reconcile_submissions(
                APPLICATIONS.watch(*source), events, warehouse
            )
        if self.args.job == "counts":
            return monitors.count_applications_by_status(
                events, APPLICATIONS.read(*source), warehouse, **options
            )
        return _EVENT_JOBS[self.args.job](events, warehouse)

    def _given(self, *usable: str) -> dict[str, object]:
        """The settings that were given as options. Each must be among the `usable` ones."""
        given = {
            name: getattr(self.args, name) for name in _SETTINGS if name in self.args
        }
        if useless := [_format_flag(name) for name in given if name not in usable]:
            raise _UselessOption(
                f"this {self.args.command} has no use for {', '.join(useless)}"
            )
        return {
            name: FUNNELS[value] if name == "funnel" else value
            for name, value in given.items()
        }

    def _raw(self) -> RawTables:
        return RawTables.read(self.spark, self.args.input)

    def _models(self) -> Models:
        return Models(self._raw(), self.settings)


_EVENT_JOBS = {
    "dedupe": intake.deduplicate,
    "route": intake.route_by_lateness,
    "queue": upserts.follow_queue,
    "volume": monitors.count_daily,
    "bursts": monitors.track_bursts,
}
_JOB_SETTINGS = {"fact": _FACT_SETTINGS, "counts": ("funnel",)}
STREAM_JOBS = ("append", "ingest", "fact", "match", "counts", *_EVENT_JOBS)


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:32}{catalog.get_query_description(name)}"
                for name in catalog.QUERIES
            )
        )
        return 0
    try:
        with transient_scratch():
            checked = args.run(Commands(args))
    except _UselessOption as refusal:
        print(refusal, file=sys.stderr)
        return 2
    if checked is None:
        return 0
    _preview(checked.report)
    print(f"result: {checked.result}")
    for error in checked.errors:
        print(f"error: {error}", file=sys.stderr)
    return int(checked.failed)


def _preview(rows: DataFrame) -> None:
    rows.show(PREVIEW_ROWS, truncate=False)


def _format_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="stagetrail", description="Funnel analytics on Spark.")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")

    def command(
        run: Callable[[Commands], object], *settings: str, reads_input: bool = True
    ) -> Callable:
        sub = commands.add_parser(run.__name__.replace("_", "-"), help=run.__doc__)
        sub.set_defaults(run=run)
        option = sub.add_argument
        if reads_input:
            option("--input", required=True, help="folder of input tables")
        option("--output", required=True, help="folder of the warehouse")
        for name in settings:
            option(_format_flag(name), default=SUPPRESS, **_SETTINGS[name])
        return option

    option = command(Commands.build, *_FACT_SETTINGS)
    option(
        "--gated",
        action="store_true",
        help="skip all that depends on a model with errors",
    )
    option = command(Commands.load_csv, *_FACT_SETTINGS, reads_input=False)
    for target in EXPORT_SCHEMAS:
        option(_format_flag(target), required=True, help="CSV file, folder or glob")
    option = command(Commands.refresh, *_SETTINGS)
    option(
        "--full-refresh", action="store_true", help="ignore what is stored and rebuild"
    )
    option(
        "--gated",
        action="store_true",
        help="run all checks and publish only what passes",
    )
    command(Commands.catch_up, *_FACT_SETTINGS)
    command(Commands.compact, reads_input=False)
    command(Commands.sweep, "run_at", "stale_days", reads_input=False)
    option = command(Commands.check, "funnel")
    option(
        "--layer",
        choices=sorted(set(MODEL_LAYERS.values())),
        help="check only this layer",
    )
    option(
        "--store-offenders",
        action="store_true",
        help="keep the rows that fail each check",
    )
    option = command(Commands.report, reads_input=False)
    option(
        "names",
        nargs="*",
        help=f"any of {', '.join(get_standard_reports())}; all if none",
    )
    option(
        "--application-id",
        default=EXAMPLE_APPLICATION,
        help="whose timeline to look up",
    )
    option = command(Commands.query, *_SETTINGS)
    option("name", choices=catalog.QUERIES, metavar="name", help="see the command list")
    option = command(Commands.sql, reads_input=False)
    option("statement")
    option("--input", help="folder of input tables; that of the last build or refresh")
    option(
        "--save-as", help="publish the whole answer among the reports, under this name"
    )
    option = command(Commands.stream, *_FACT_SETTINGS)
    option("job", choices=STREAM_JOBS)
    option(
        "--every", help='keep running, with a batch at an interval such as "5 minutes"'
    )
    return parser
