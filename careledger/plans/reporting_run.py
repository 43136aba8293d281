"""The end-to-end reporting pipeline: clean, reconcile, build the report and publish.

Every output is replaced atomically and depends only on the inputs, so a failed run can safely be rerun.
"""

import logging
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import DataFrame

from careledger.functions.numbers import total
from careledger.operators import sheets
from careledger.operators.cleaning import (
    clean_appointments,
    clean_patients,
    clean_staff,
)
from careledger.operators.followups import followup_actions
from careledger.operators.reconciliation import (
    issue_breakdown,
    count_issues_by_type,
    issue_log,
)
from careledger.operators.summaries import (
    aggregate_specialty_totals,
    staff_summary,
    weekly_summary,
)
from careledger.operators.unions import union_tables
from careledger.plans.clean_layer import CleanLayer, run_clean_transform
from careledger.plans.handover import deliver_files
from careledger.plans.ingest import run_ingest
from careledger.plans.publish import run_publication
from careledger.plans.reconcile import run_reconciliation
from careledger.plans.workbook import run_workbook
from careledger.plans.workspace import Workspace
from careledger.sources.delivered import read_delivery
from careledger.sources.extracts import read_extracts

log = logging.getLogger(__name__)

STEPS = ("clean", "reconcile", "workbook", "publish")
DELIVERY_STEP = "deliver"

Outputs = dict[int, dict[str, DataFrame]]


class StepFailedError(RuntimeError):
    """Raised when a step of a reporting run fails. Later steps are not started."""

    def __init__(self, step: str, cause: Exception):
        super().__init__(f"step '{step}' failed: {cause}")
        self.step = step


@contextmanager
def _wrap_step_errors(step: str) -> Iterator[None]:
    log.info("starting step '%s'", step)
    try:
        yield
    except Exception as error:
        raise StepFailedError(step, error) from error


def run_reporting(
    input_dir: str,
    workspace: Workspace,
    as_of: date,
    generated_at: datetime | None = None,
    delivered: bool = False,
    steps: Collection[str] = STEPS,
) -> Outputs:
    """Run the steps in pipeline order and return the ``row_count`` of each stored output by step number and name.

    ``input_dir`` holds the five extracts or, if ``delivered``, a branch's unparsed files (see ``read_delivery``).
    Omit completed steps from ``steps`` to resume from the stored clean layer. Add ``DELIVERY_STEP`` to finish by
    copying the outputs to the fixed paths defined in ``careledger.plans.handover``.
    """
    if unknown_steps := set(steps) - {*STEPS, DELIVERY_STEP}:
        raise ValueError(
            f"unknown steps {sorted(unknown_steps)}; the steps are {', '.join(STEPS)} and {DELIVERY_STEP}"
        )
    spark, extracts = workspace.spark, {}
    if "clean" in steps or "reconcile" in steps:
        with _wrap_step_errors("load"):
            if delivered:
                extracts = run_ingest(
                    read_delivery(spark, input_dir), workspace
                ).extracts()
            else:
                extracts = read_extracts(spark, input_dir)

    layer = CleanLayer(workspace)

    def run_clean_step() -> dict[str, DataFrame]:
        nonlocal layer
        layer = run_clean_transform(extracts, workspace)
        return _count_rows_by_table(
            layer.tables()
            | {"appointments_clean": layer.bookings, "patients_clean": layer.contacts}
        )

    def run_reconcile_step() -> dict[str, DataFrame]:
        ops = extracts["operational_logs"]
        crm = extracts["crm_exports"]
        breakdown = run_reconciliation(
            ops, crm, layer, generated_at or datetime.now()
        ).breakdown
        return {
            "reconciliation_report": breakdown.select(
                total("issue_count").alias("row_count")
            )
        }

    step_runners = {
        "clean": run_clean_step,
        "reconcile": run_reconcile_step,
        "workbook": lambda: _count_rows_by_table(run_workbook(layer, as_of).sheets),
        "publish": lambda: _count_rows_by_table(run_publication(workspace)),
    }
    outputs = {}
    for step_no, name in enumerate(STEPS, 1):
        if name in steps:
            with _wrap_step_errors(name):
                outputs[step_no] = step_runners[name]()
    if DELIVERY_STEP in steps:
        with _wrap_step_errors(DELIVERY_STEP):
            deliver_files(workspace)
    return outputs


def _count_rows_by_table(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: df.selectExpr("count(*) AS row_count") for name, df in tables.items()}


def count_output_rows(outputs: Outputs) -> DataFrame:
    """Return the row count of each stored output of a run."""
    return union_tables(
        count_df.selectExpr(
            f"{step_no} AS step_no", f"'{name}' AS output_name", "row_count"
        )
        for step_no, row_counts in outputs.items()
        for name, count_df in row_counts.items()
    )


def build_reports(
    extracts: Mapping[str, DataFrame], as_of: date
) -> dict[str, DataFrame]:
    """Build the report sheets and the reconciliation directly from the five extracts, without an output directory."""
    appointments = clean_appointments(extracts["appointment_logs"])
    sources = extracts["operational_logs"], extracts["crm_exports"]
    return {
        "weekly_kpis": sheets.build_weekly_kpi_sheet(weekly_summary(appointments)),
        "specialty_summary": sheets.build_specialty_sheet(
            aggregate_specialty_totals(appointments)
        ),
        "staff_summary": sheets.staff_sheet(
            staff_summary(clean_staff(extracts["staff_performance"]))
        ),
        "followup_actions": followup_actions(
            appointments, clean_patients(extracts["patient_records"]), as_of
        ),
        "reconciliation_report": issue_log(*sources, appointments),
        "issue_breakdown": issue_breakdown(
            count_issues_by_type(*sources, appointments)
        ),
    }
