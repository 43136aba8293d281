"""Step 3 of a reporting run: publish the four sheets of the weekly report as catalog tables."""

from collections.abc import Mapping
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from careledger.operators.followups import followup_actions
from careledger.operators.sheets import (
    revenue_bar,
    render_sheet_cells,
    staff_sheet,
    build_weekly_kpi_sheet,
    weekly_volume_series,
)
from careledger.operators.unions import union_with_label
from careledger.plans.clean_layer import CleanLayer, read_ranked_stage, read_stage
from careledger.session import run_concurrently
from careledger.sources.catalog import create_database, publish_table


class SheetSpec(NamedTuple):
    """A sheet's title and an ordered mapping of its columns to their display formats."""

    title: str
    layout: Mapping[str, str]


SHEETS = {
    "weekly_kpis": SheetSpec(
        "Weekly KPIs",
        {
            "week": "plain",
            "total_appts": "plain",
            "completed": "plain",
            "no_shows": "plain",
            "no_show_rate": "percent",
            "completion_rate": "percent",
            "revenue_aed": "money",
            "avg_lead_days": "decimal",
        },
    ),
    "specialty_summary": SheetSpec(
        "Specialty Summary",
        {
            "specialty": "plain",
            "total_appts": "plain",
            "completed": "plain",
            "no_shows": "plain",
            "no_show_rate": "percent",
            "total_revenue": "money",
            "avg_fee": "money",
        },
    ),
    "staff_summary": SheetSpec(
        "Staff Performance",
        {
            "staff_id": "plain",
            "staff_name": "plain",
            "role": "plain",
            "total_appts_handled": "plain",
            "avg_sla_pct": "percent",
            "total_escalations": "plain",
            "avg_followup_pct": "percent",
            "avg_handle_min": "decimal",
        },
    ),
    "followup_actions": SheetSpec(
        "Follow-Up Actions",
        {
            "appointment_id": "plain",
            "patient_id": "plain",
            "patient_name": "plain",
            "specialty": "plain",
            "appointment_date": "plain",
            "days_since": "plain",
            "preferred_channel": "plain",
            "action": "plain",
        },
    ),
}


class Workbook(NamedTuple):
    """The stored report: typed sheets keyed by name, the volume chart series and the formatted cells."""

    sheets: dict[str, DataFrame]
    volume_chart: DataFrame
    cells: DataFrame


def run_workbook(layer: CleanLayer, as_of: date) -> Workbook:
    """Build the report from the clean layer, and create or replace its ``sheet_`` tables."""
    workspace = layer.workspace
    read_clean_table = partial(read_stage, workspace)
    builders = {
        "weekly_kpis": lambda: build_weekly_kpi_sheet(
            read_clean_table("weekly_summary")
        ),
        "specialty_summary": lambda: revenue_bar(
            read_ranked_stage(workspace, "specialty_summary")
        ),
        "staff_summary": lambda: staff_sheet(read_clean_table("staff_summary")),
        "followup_actions": lambda: followup_actions(
            layer.bookings, layer.contacts, as_of
        ),
        "volume_chart": lambda: weekly_volume_series(
            read_clean_table("weekly_summary")
        ),
    }

    def publish_sheet(name: str, df: DataFrame) -> DataFrame:
        return publish_table(
            df, workspace.database, f"sheet_{name}", workspace.folder("workbook")
        )

    create_database(workspace.spark, workspace.database, workspace.root)
    sheets = run_concurrently(
        workspace.spark, lambda name: publish_sheet(name, builders[name]()), builders
    )
    volume_chart = sheets.pop("volume_chart")
    cells = {
        spec.title: render_sheet_cells(sheets[name], spec.layout)
        for name, spec in SHEETS.items()
    }
    return Workbook(
        sheets, volume_chart, publish_sheet("cells", union_with_label(cells, "sheet"))
    )
