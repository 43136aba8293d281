"""Command-line interface for running the reporting pipeline, a batch job, a streaming job or a query."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import SparkSession

from careledger.operators.changes import DETAILS
from careledger.operators.cleaning import clean_patients, deduplicate_appointments
from careledger.operators.summaries import compute_stage_counts
from careledger.plans import appointment_merge, crm_upkeep
from careledger.plans.database import load_tables, run_sql_reporting
from careledger.plans.handover import build_completion_message
from careledger.plans.ingest import count_outcomes_by_file, run_ingest
from careledger.plans.patient_merge import merge_patients
from careledger.plans.reporting_run import (
    DELIVERY_STEP,
    STEPS,
    StepFailedError,
    count_output_rows,
    run_reporting,
)
from careledger.plans.workspace import Workspace
from careledger.queries import all_queries
from careledger.schemas import DATABASE_TABLES
from careledger.session import build_session, preferring
from careledger.sources.catalog import DEFAULT_DATABASE
from careledger.sources.delivered import read_delivery
from careledger.sources.extracts import (
    MULTI_LINE_CONF_KEY,
    read_extracts,
    read_table,
    stream_table,
)
from careledger.sources.store import StoredTable
from careledger.streaming import appointments, crm_feed, reconciliation

log = logging.getLogger("careledger")

# Maps each streaming job's name to its function and the source tables it reads as streams.
STREAMING_JOBS = {
    "appointment_state": (appointments.keep_appointment_state, ["appointment_updates"]),
    "weekly_kpis": (appointments.keep_weekly_kpis, ["operational_logs"]),
    "no_show_alerts": (appointments.keep_no_show_alerts, ["operational_logs"]),
    "followup_queue": (appointments.keep_followup_queue, ["operational_logs"]),
    "scheduling_conflicts": (
        appointments.keep_scheduling_conflicts,
        ["operational_logs"],
    ),
    "crm_feed_health": (crm_feed.keep_feed_health, ["crm_exports"]),
    "reconciliation": (
        reconciliation.keep_reconciling,
        ["operational_logs", "crm_exports"],
    ),
    "crm_csv_ingest": (crm_feed.keep_ingesting, []),
}


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    workspace = Workspace(
        spark, args.output, args.database, args.clean_format, args.by_month
    )
    outputs = run_reporting(
        args.input, workspace, args.as_of, delivered=args.delivered, steps=args.steps
    )
    if outputs:
        count_output_rows(outputs).show(truncate=False)
    if DELIVERY_STEP in args.steps:
        print(build_completion_message(workspace))


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    lines = read_delivery(spark, args.input)
    ingested = run_ingest(
        lines, Workspace(spark, args.output), strict_dates=args.strict_dates
    )
    count_outcomes_by_file(lines, ingested).drop("file_id").groupBy("feed").sum().show(
        truncate=False
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    extracts = read_extracts(spark, args.input, DATABASE_TABLES)
    load_tables(extracts, Workspace(spark, args.output, args.database)).show(
        truncate=False
    )


def _reports(spark: SparkSession, args: argparse.Namespace) -> None:
    for name, report in run_sql_reporting(
        args.input, Workspace(spark, args.output, args.database), args.as_of
    ).items():
        table = StoredTable(spark, f"{args.output}/standing_reports/{name}", fmt="csv")
        table.replace(report.orderBy("position").drop("position"))
        print(table.location())
        report.orderBy("position").show(truncate=False)


def _merge_patients(spark: SparkSession, args: argparse.Namespace) -> None:
    patients, logs = (
        read_table(spark, args.input, table)
        for table in ("patient_records", "appointment_logs")
    )
    compute_stage_counts(
        merge_patients(patients, logs, Workspace(spark, args.output))
    ).drop("control_total").show()


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    workspace = Workspace(spark, args.output)
    logs, updates = (
        read_table(spark, args.input, table)
        for table in ("appointment_logs", "appointment_updates")
    )
    if not appointment_merge.get_weekly_summary_table(workspace).exists():
        appointment_merge.initialize_weekly_summary(
            deduplicate_appointments(logs, *DETAILS), workspace
        )
    appointment_merge.rebuild_status_history(
        deduplicate_appointments(logs, "status"), updates, workspace
    )
    appointment_merge.refresh_weekly_summary(updates, workspace).groupBy(
        "restated"
    ).count().show()


def _track(spark: SparkSession, args: argparse.Namespace) -> None:
    ops, crm = (
        read_table(spark, args.input, table)
        for table in ("operational_logs", "crm_exports")
    )
    cutoff = datetime.combine(args.before, time.min, UTC)
    crm_upkeep.track_issues(ops, crm, cutoff, Workspace(spark, args.output)).groupBy(
        "issue_state"
    ).count().show()


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    workspace = Workspace(spark, args.output)
    if args.reload or not crm_upkeep.get_crm_table(workspace).exists():
        crm_upkeep.initialize_crm_table(
            read_table(spark, args.input, "crm_exports"), workspace
        )
    crm_upkeep.repair_crm(
        read_table(spark, args.input, "operational_logs"), workspace
    ).groupBy("action").count().show()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job, tables = STREAMING_JOBS[args.name]
    inputs = [
        stream_table(spark, args.input, table, args.files_per_batch) for table in tables
    ]
    if job is appointments.keep_followup_queue:
        inputs.append(clean_patients(read_table(spark, args.input, "patient_records")))
    if job is crm_feed.keep_ingesting:
        inputs = [
            crm_feed.read_landing_stream(
                spark, args.input, "crm_exports", args.files_per_batch
            ),
            "crm_exports",
        ]
    job(*inputs, f"{args.output}/{args.name}", args.every).query.awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = all_queries()[args.name](spark, args.input)
    if args.output:
        table = StoredTable(spark, f"{args.output}/{args.name}", fmt=args.format)
        table.replace(result)
        print(table.location())
    else:
        result.show(truncate=False)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="careledger", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the queries")

    def add_command(
        name: str, action: Callable, summary: str, choices: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(name, help=summary, description=summary)
        command.set_defaults(action=action)
        if choices:
            command.add_argument("name", choices=choices, metavar="NAME")
        command.add_argument("--input", required=True, help="folder to read from")
        command.add_argument(
            "--output",
            required=action is not _query,
            help="folder to store the results in",
        )
        command.add_argument(
            "--multi-line",
            action="store_true",
            help="allow line breaks in fields of CSV extracts",
        )
        return command

    run = add_command(
        "run",
        _run,
        "clean, reconcile, build the weekly report, publish it and deliver the files",
    )
    run.add_argument(
        "--delivered",
        action="store_true",
        help="start from a branch's unparsed CSV files",
    )
    run.add_argument(
        "--clean-format",
        choices=("csv", "parquet"),
        default="csv",
        help="format of the clean layer",
    )
    run.add_argument(
        "--by-month",
        action="store_true",
        help="store the cleaned appointments in monthly folders",
    )
    steps = (*STEPS, DELIVERY_STEP)
    run.add_argument(
        "--steps",
        nargs="+",
        choices=steps,
        default=steps,
        help="steps to run (default: all)",
    )
    load = add_command(
        "load", _load, "load the reporting database under its constraints"
    )
    reports = add_command(
        "reports",
        _reports,
        "load the reporting database and answer the seven standing reports from it",
    )
    for command in (run, reports):
        command.add_argument(
            "--as-of",
            type=date.fromisoformat,
            default=date.today(),
            help="reporting date",
        )
    for command in (run, load, reports):
        command.add_argument(
            "--database", default=DEFAULT_DATABASE, help="database for the named tables"
        )
    ingest = add_command(
        "ingest",
        _ingest,
        "turn a branch's CSV files into typed tables and a quarantine",
    )
    ingest.add_argument(
        "--strict-dates", action="store_true", help="fail on a malformed date"
    )
    add_command(
        "merge",
        _merge,
        "apply the change feed to the stored appointments, weekly summary and status history",
    )
    add_command(
        "merge-patients",
        _merge_patients,
        "merge each person's registrations and appointments under one id",
    )
    track = add_command(
        "track",
        _track,
        "mark the CRM issues as new, open or resolved since the last such run",
    )
    track.add_argument(
        "--before",
        type=date.fromisoformat,
        required=True,
        help="count records before this UTC day",
    )
    repair = add_command(
        "repair", _repair, "repair a stored copy of the CRM from the operations log"
    )
    repair.add_argument(
        "--reload",
        action="store_true",
        help="first replace the stored copy with the CRM export",
    )
    stream = add_command(
        "stream",
        _stream,
        f"keep a live table: {', '.join(STREAMING_JOBS)}",
        list(STREAMING_JOBS),
    )
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute' (default: catch up and end)",
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="most input files to take at a time"
    )
    query = add_command(
        "query",
        _query,
        "show the first rows of a query, or store all of them",
        list(all_queries()),
    )
    query.add_argument(
        "--format",
        choices=("csv", "parquet"),
        default="csv",
        help="format of the stored result",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the process exit code."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(all_queries().items()):
            print(f"{name:32}{inspect.getdoc(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session()
    try:
        with preferring(
            spark, {MULTI_LINE_CONF_KEY: "true"} if args.multi_line else {}
        ):
            args.action(spark, args)
    except (StepFailedError, FileNotFoundError) as exc:
        log.error("%s", exc)
        return 1
    return 0
