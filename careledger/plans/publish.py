"""Step 4 of a reporting run: publish the three summaries as CSV exports and catalog tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from careledger.operators.sheets import (
    rank_staff,
    rank_recent_weeks,
    to_csv_lines_with_header,
)
from careledger.operators.unions import union_with_label
from careledger.plans.clean_layer import read_ranked_stage, read_stage
from careledger.plans.workspace import Workspace
from careledger.session import run_concurrently
from careledger.sources.catalog import create_database, publish_table
from careledger.sources.store import overwrite_table

TAB_TITLES = {
    "weekly_kpis": "Weekly KPIs",
    "specialty_summary": "Specialty Summary",
    "staff_summary": "Staff Performance",
}


def publish_reports(
    reports: Mapping[str, DataFrame], workspace: Workspace
) -> dict[str, DataFrame]:
    """Export each report as CSV sorted by ``position``, then overwrite and return its ``tab_`` table.

    The export is written first, so it exists even if the catalog is unreachable.
    """

    def publish_report(name: str) -> DataFrame:
        df = reports[name]
        overwrite_table(
            df.orderBy("position").drop("position"),
            workspace.folder(f"exports/{name}"),
            "csv",
        )
        create_database(workspace.spark, workspace.database, workspace.root)
        return publish_table(
            df, workspace.database, f"tab_{name}", workspace.folder("tabs")
        )

    return run_concurrently(workspace.spark, publish_report, reports)


def run_publication(workspace: Workspace) -> dict[str, DataFrame]:
    """Publish the last twelve weeks of KPIs, the specialty summary and the staff summary from the clean layer."""
    builders = {
        "weekly_kpis": lambda: rank_recent_weeks(
            read_stage(workspace, "weekly_summary")
        ),
        "specialty_summary": lambda: read_ranked_stage(workspace, "specialty_summary"),
        "staff_summary": lambda: rank_staff(read_stage(workspace, "staff_summary")),
    }
    return publish_reports(
        run_concurrently(workspace.spark, lambda name: builders[name](), builders),
        workspace,
    )


def tabs_to_csv_lines(tabs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the published tabs as one CSV line per record, labelled with the tab title."""
    return union_with_label(
        {TAB_TITLES[name]: to_csv_lines_with_header(tab) for name, tab in tabs.items()},
        "tab",
    )
