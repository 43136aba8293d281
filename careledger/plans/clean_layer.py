"""Step 1 of a reporting run: clean three extracts, summarise them and write the six clean layer tables."""

import logging
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame

from careledger.operators.cleaning import (
    clean_appointments,
    clean_patients,
    clean_staff,
)
from careledger.operators.summaries import (
    quality_snapshot,
    specialty_summary,
    staff_summary,
    compute_stage_counts,
    weekly_summary,
)
from careledger.operators.unions import union_with_label
from careledger.plans.workspace import Workspace
from careledger.schemas import CLEAN_LAYER_SCHEMAS
from careledger.session import run_concurrently
from careledger.sources.extracts import with_file_position
from careledger.sources.scratch import staged
from careledger.sources.store import StoredTable, overwrite_tables

log = logging.getLogger(__name__)

# The column summed as each table's control total, to verify values as well as row counts.
CONTROL_COLUMNS = {
    "patients_clean": "age",
    "appointments_clean": "is_completed",
    "staff_clean": "appointments_handled",
    "weekly_summary": "revenue_aed",
    "specialty_summary": "total_revenue",
    "staff_summary": "total_escalations",
}
# The only columns that the summaries and downstream steps need from the two large tables.
BOOKING_COLUMNS = (
    *("appointment_id", "patient_id", "specialty", "appointment_date", "lead_days"),
    *("status", "consultation_fee", "follow_up_needed", "reminder_sent"),
)
CONTACT_COLUMNS = ("patient_id", "first_name", "last_name", "preferred_channel")


def build_summaries(appointments: DataFrame, staff: DataFrame) -> dict[str, DataFrame]:
    """Build the three clean layer summaries, keyed by name and each sorted in report order."""
    return {
        "weekly_summary": weekly_summary(appointments),
        "specialty_summary": specialty_summary(appointments),
        "staff_summary": staff_summary(staff),
    }


def write_clean_layer(
    tables: Mapping[str, DataFrame], workspace: Workspace
) -> dict[str, DataFrame]:
    """Overwrite the given clean layer tables and return the stored tables."""
    partition_columns = (
        {"appointments_clean": ("year", "month")} if workspace.by_month else {}
    )
    return overwrite_tables(
        tables, workspace.folder("clean"), workspace.clean_format, partition_columns
    )


def read_stage(workspace: Workspace, name: str) -> DataFrame:
    """Read a clean layer table with its declared schema."""
    path = workspace.folder(f"clean/{name}")
    return StoredTable(
        workspace.spark,
        path,
        fmt=workspace.clean_format,
        schema=CLEAN_LAYER_SCHEMAS[name],
    ).read()


def read_ranked_stage(workspace: Workspace, name: str) -> DataFrame:
    """Read a summary and add a ``position`` column with the stored row order.

    The order cannot be derived from the stored values, because specialties are ranked before revenue is rounded.
    """
    return with_file_position(read_stage(workspace, name))


class CleanLayer:
    """Access to the stored clean layer, shared by the steps of one run.

    CSV is fully parsed on every read, so each large table is parsed once and its required columns are materialised.
    """

    def __init__(self, workspace: Workspace):
        self.workspace = workspace

    @cached_property
    def bookings(self) -> DataFrame:
        """The ``BOOKING_COLUMNS`` of every stored appointment."""
        return self._parsed("appointments_clean", BOOKING_COLUMNS)

    @cached_property
    def contacts(self) -> DataFrame:
        """The ``CONTACT_COLUMNS`` of every stored patient."""
        return self._parsed("patients_clean", CONTACT_COLUMNS)

    def tables(self) -> dict[str, DataFrame]:
        """Return the six stored tables, keyed by name."""
        return {name: read_stage(self.workspace, name) for name in CONTROL_COLUMNS}

    def _parsed(self, name: str, columns: tuple[str, ...]) -> DataFrame:
        df = read_stage(self.workspace, name).select(*columns)
        return staged(df) if self.workspace.clean_format == "csv" else df


def run_clean_transform(
    extracts: Mapping[str, DataFrame], workspace: Workspace
) -> CleanLayer:
    """Write the clean layer and its quality snapshot, and log the snapshot."""
    layer = CleanLayer(workspace)

    def write_patients() -> None:
        write_clean_layer(
            {"patients_clean": clean_patients(extracts["patient_records"])}, workspace
        )

    def write_staff() -> None:
        staff = clean_staff(extracts["staff_performance"])
        write_clean_layer(
            {"staff_clean": staff, "staff_summary": staff_summary(staff)}, workspace
        )

    def write_appointments() -> None:
        write_clean_layer(
            {"appointments_clean": clean_appointments(extracts["appointment_logs"])},
            workspace,
        )
        summaries = {
            "weekly_summary": weekly_summary(layer.bookings),
            "specialty_summary": specialty_summary(layer.bookings),
            "quality_snapshot": quality_snapshot(layer.bookings),
        }
        log.info(
            "quality snapshot: %s",
            write_clean_layer(summaries, workspace)["quality_snapshot"]
            .first()
            .asDict(),
        )

    tasks = {
        "appointments": write_appointments,
        "patients": write_patients,
        "staff": write_staff,
    }
    run_concurrently(workspace.spark, lambda name: tasks[name](), tasks)
    return layer


def build_size_report(
    extracts: Mapping[str, DataFrame], clean_layer: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the size of every input and output table, with control totals for the outputs."""
    return union_with_label(
        {
            "raw": compute_stage_counts(extracts),
            "clean": compute_stage_counts(clean_layer, CONTROL_COLUMNS),
        },
        "stage",
    )
