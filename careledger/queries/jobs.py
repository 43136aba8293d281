"""Queries that each run a batch job once and report on its output."""

from pyspark.sql import DataFrame, SparkSession

from careledger.plans import (
    clean_layer,
    database,
    handover,
    publish,
    reporting_run,
    workbook,
)
from careledger.plans.workspace import Workspace
from careledger.queries._inputs import WEEKLY_COLUMNS, appointments, staff
from careledger.rules import REPORTING_DATE
from careledger.schemas import DATABASE_TABLES
from careledger.sources.extracts import read_extracts
from careledger.sources.scratch import cached


def full_reporting_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the clean, reconcile, report and publish steps, and return the row count of each output."""
    outputs = reporting_run.run_reporting(
        data_dir, Workspace.scratch(spark, "run"), REPORTING_DATE
    )
    return reporting_run.count_output_rows(outputs)


def clean_transform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean layer and return the size of each input and output table."""
    extracts = read_extracts(spark, data_dir)
    layer = clean_layer.run_clean_transform(extracts, Workspace.scratch(spark, "clean"))
    return clean_layer.build_size_report(extracts, layer.tables())


def workbook_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean layer, build the four-sheet workbook from it, and return each cell's formatted value."""
    workspace = Workspace.scratch(spark, "workbook", "parquet")
    layer = clean_layer.run_clean_transform(
        read_extracts(spark, data_dir, DATABASE_TABLES), workspace
    )
    return workbook.run_workbook(layer, REPORTING_DATE).cells


def publish_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and publish the three summaries, and return each published record as a CSV line."""
    workspace = Workspace.scratch(spark, "publish")
    with cached(
        appointments(spark, data_dir, "specialty", *WEEKLY_COLUMNS)
    ) as appointments_df:
        clean_layer.write_clean_layer(
            clean_layer.build_summaries(appointments_df, staff(spark, data_dir)),
            workspace,
        )
    return publish.tabs_to_csv_lines(publish.run_publication(workspace))


def load_sql_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reporting database with constraints enforced, and return row counts by table and outcome."""
    return database.load_tables(
        read_extracts(spark, data_dir, DATABASE_TABLES),
        Workspace.scratch(spark, "database"),
    )


def sql_reporting_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reporting database, run the seven standard reports on it, and return the results as CSV lines."""
    return database.reports_to_csv_lines(
        database.run_sql_reporting(
            data_dir, Workspace.scratch(spark, "sql"), REPORTING_DATE
        )
    )


def deliver_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline, export its files to fixed paths, print the paths, and read the files back for inspection."""
    workspace = Workspace.scratch(spark, "handover", "parquet")
    steps = (*reporting_run.STEPS, reporting_run.DELIVERY_STEP)
    reporting_run.run_reporting(data_dir, workspace, REPORTING_DATE, steps=steps)
    print(handover.build_completion_message(workspace))
    return handover.inspect_delivered_files(workspace)
