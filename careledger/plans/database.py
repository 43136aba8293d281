"""The reporting database: raw patient, appointment and weekly staff tables that analysts can query in SQL.

Parquet tables do not enforce keys, so rows are validated on load and constraint violations are quarantined.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.operators import analytics
from careledger.operators.followups import oldest_followup_gaps
from careledger.operators.ordering import with_position
from careledger.operators.quality import OUTCOME_LOADED, add_constraint_outcome
from careledger.operators.sheets import to_csv_lines
from careledger.operators.unions import union_with_label
from careledger.plans.workspace import Workspace
from careledger.schemas import (
    BUSINESS_KEYS,
    DATABASE_TABLES,
    FEED_SCHEMAS,
    FOREIGN_KEYS,
    VARCHAR_LENGTHS,
)
from careledger.session import run_concurrently
from careledger.sources.catalog import (
    create_database,
    create_table,
    read_catalog_table,
    publish_table,
)
from careledger.sources.extracts import read_extracts
from careledger.sources.scratch import cached
from careledger.sources.store import overwrite_table


def create_tables(workspace: Workspace) -> None:
    """Create the workspace's database and its three typed tables if they do not exist."""
    create_database(workspace.spark, workspace.database, workspace.root)
    for name in DATABASE_TABLES:
        initial_location = workspace.folder(f"database/{name}/unloaded")
        create_table(
            workspace.spark,
            workspace.database,
            name,
            FEED_SCHEMAS[name],
            initial_location,
            VARCHAR_LENGTHS,
        )


def _load(name: str, checked_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Overwrite a table and its quarantine table, and return the outcome of each stored row."""
    with cached(checked_df) as df:
        valid_df = df.filter(f"outcome = '{OUTCOME_LOADED}'").select(
            FEED_SCHEMAS[name].names
        )
        table = publish_table(
            valid_df, workspace.database, name, workspace.folder("database")
        )
        quarantine = overwrite_table(
            df.filter(f"outcome != '{OUTCOME_LOADED}'"),
            workspace.folder(f"database/quarantine/{name}"),
        )
    return table.select(F.lit(OUTCOME_LOADED).alias("outcome")).union(
        quarantine.select("outcome")
    )


def load_tables(extracts: Mapping[str, DataFrame], workspace: Workspace) -> DataFrame:
    """Overwrite the three tables and their quarantine tables, and return row counts by table and outcome."""
    create_tables(workspace)
    outcomes = {}
    for name in DATABASE_TABLES:
        foreign_key, parent_name = FOREIGN_KEYS.get(name, (None, None))
        parent_df = (
            read_catalog_table(workspace.spark, workspace.database, parent_name)
            if parent_name
            else None
        )
        checked_df = add_constraint_outcome(
            extracts[name], BUSINESS_KEYS.get(name), foreign_key, parent_df
        )
        outcomes[name] = _load(name, checked_df, workspace)
    return (
        union_with_label(outcomes, "table_name")
        .groupBy("table_name", "outcome")
        .agg(F.count("*").alias("row_count"))
    )


def standing_reports(workspace: Workspace, as_of: date) -> dict[str, DataFrame]:
    """Build the seven standard reports from the loaded tables, each with a leading ``position`` column.

    Ties are broken by the report's columns from left to right, and nulls sort last.
    """
    patients, appointments, staff = (
        read_catalog_table(workspace.spark, workspace.database, name)
        for name in ("patient_records", "appointment_logs", "staff_performance")
    )
    asc, desc = F.asc_nulls_last, F.desc_nulls_last
    reports = {
        "iso_weekly_kpis": (analytics.iso_weekly_kpis(appointments), desc("year_week")),
        "specialty_performance": (
            analytics.specialty_performance(appointments),
            desc("total_revenue_aed"),
        ),
        "staff_sla_league": (analytics.staff_sla_league(staff), desc("avg_sla_pct")),
        "oldest_followup_gaps": (
            oldest_followup_gaps(appointments, patients, as_of),
            asc("appointment_date"),
        ),
        "no_show_by_lead_bucket": (
            analytics.no_show_by_lead_bucket(appointments),
            desc("no_show_rate_pct"),
        ),
        "monthly_revenue": (analytics.monthly_revenue(appointments), asc("year")),
        "repeat_no_shows": (
            analytics.repeat_no_shows(appointments),
            desc("total_noshows"),
        ),
    }

    def rank_report(name: str) -> DataFrame:
        df, sort_key = reports[name]
        return with_position(df, [sort_key, *map(asc, df.columns)])

    return run_concurrently(workspace.spark, rank_report, reports)


def run_sql_reporting(
    input_dir: str, workspace: Workspace, as_of: date
) -> dict[str, DataFrame]:
    """Load the extracts into the workspace's database and build the standard reports from the stored tables."""
    load_tables(read_extracts(workspace.spark, input_dir, DATABASE_TABLES), workspace)
    return standing_reports(workspace, as_of)


def reports_to_csv_lines(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the reports as one CSV line per record, labelled with the report name."""
    return union_with_label(
        {name: to_csv_lines(df) for name, df in reports.items()}, "report"
    )
