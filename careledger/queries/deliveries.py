"""Queries that ingest and validate the CSV files delivered by a branch clinic."""

from pyspark.sql import DataFrame, SparkSession

from careledger.operators import quality
from careledger.plans.clean_layer import read_stage
from careledger.plans.ingest import count_outcomes_by_file, run_ingest
from careledger.plans.reporting_run import run_reporting
from careledger.plans.workspace import Workspace
from careledger.rules import REPORTING_DATE
from careledger.schemas import DATABASE_TABLES
from careledger.sources.delivered import map_fields_by_header
from careledger.sources.extracts import read_table, stream_table
from careledger.sources.scratch import new_scratch_path
from careledger.streaming.crm_feed import keep_ingesting


def ingest_csv_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all five feeds into typed tables, quarantine invalid lines, and return outcome counts per file."""
    lines_df = read_table(spark, data_dir, "extract_lines")
    return count_outcomes_by_file(
        lines_df, run_ingest(lines_df, Workspace.scratch(spark, "ingest"))
    )


def read_appointment_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the appointment files, quarantine invalid lines, and return typed rows with file ID and line number."""
    lines_df = read_table(spark, data_dir, "extract_lines")
    return run_ingest(
        lines_df, Workspace.scratch(spark, "ingest"), ["appointment_logs"]
    ).tables["appointment_logs"]


def type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every CSV value that violates its column type in the reporting database."""
    lines_df = read_table(spark, data_dir, "extract_lines")
    parsed_df = map_fields_by_header(lines_df, DATABASE_TABLES).filter(
        "layout_fault IS NULL"
    )
    violations_df = quality.find_type_violations(parsed_df, *DATABASE_TABLES)
    return violations_df.select(
        "feed", "file_id", "line_no", "column_name", "raw_value", "violation"
    )


def reporting_run_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full reporting pipeline on the delivered CSV files and return the stored weekly summary."""
    workspace = Workspace.scratch(spark, "branch_run")
    run_reporting(data_dir, workspace, REPORTING_DATE, delivered=True)
    return read_stage(workspace, "weekly_summary")


def stream_crm_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CRM files as a stream and return the typed rows once all available files are processed."""
    lines_stream = stream_table(spark, data_dir, "extract_lines")
    return keep_ingesting(
        lines_stream, "crm_exports", new_scratch_path(spark, "crm_ingest")
    ).final()
