"""Deliver a reporting run's outputs to fixed paths, for any tool that reads CSV or text.

Stored tables move to a new directory on every run. A delivered CSV output is instead a directory with a stable name
that holds ``part-00000.csv`` and so on, each with a header. Nothing is deleted: a later run overwrites the part files
and truncates any surplus ones to the header. Files are replaced one at a time, so readers should wait for the run to
finish, and a failed run should be rerun.
"""

import re
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.functions.columns import alias_columns
from careledger.operators.unions import union_with_label
from careledger.plans.clean_layer import read_ranked_stage, read_stage
from careledger.plans.reconcile import ISSUE_LOG, SUMMARY
from careledger.plans.workspace import Workspace
from careledger.session import run_concurrently
from careledger.sources import files
from careledger.sources.store import CSV_DIALECT, WRITE_OPTIONS, StoredTable

# Maps each CSV delivery path, relative to the output directory, to its source table.
CSV_DELIVERY_PATHS = {
    "data/cleaned/patients_clean.csv": "clean/patients_clean",
    "data/cleaned/appointments_clean.csv": "clean/appointments_clean",
    "data/cleaned/staff_clean.csv": "clean/staff_clean",
    "data/cleaned/weekly_summary.csv": "clean/weekly_summary",
    "data/cleaned/specialty_summary.csv": "clean/specialty_summary",
    "data/cleaned/staff_summary.csv": "clean/staff_summary",
    "reports/weekly_kpis.csv": "tabs/tab_weekly_kpis",
    "reports/specialty_summary.csv": "tabs/tab_specialty_summary",
    "reports/staff_summary.csv": "tabs/tab_staff_summary",
    "reports/reconciliation_report.csv": ISSUE_LOG,
}
SUMMARY_DELIVERY_PATH = "reports/reconciliation_summary.txt"
_PART_FILE_PATTERN = re.compile(r"part-(\d{5,})\.csv")


def deliver_files(workspace: Workspace) -> None:
    """Copy a completed run's outputs to their delivery paths, preserving the row order of summaries."""
    spark = workspace.spark
    staging_dir = workspace.folder(f"_delivery/{uuid4().hex}")

    def deliver_output(path: str) -> None:
        _deliver_csv(
            _read_stored_rows(workspace, CSV_DELIVERY_PATHS[path]),
            f"{staging_dir}/{path}",
            workspace.folder(path),
        )

    run_concurrently(spark, deliver_output, CSV_DELIVERY_PATHS)
    summary = _read_whole_text(
        spark, StoredTable(spark, workspace.folder(SUMMARY)).location()
    )
    files.write_text(
        spark, workspace.folder(SUMMARY_DELIVERY_PATH), summary.first().value
    )


def build_completion_message(workspace: Workspace) -> str:
    """Build the end-of-run message: the reconciliation summary and the full path of every delivered output."""
    summary = (
        _read_whole_text(workspace.spark, workspace.folder(SUMMARY_DELIVERY_PATH))
        .first()
        .value
    )
    paths = (
        files.qualify_path(workspace.spark, workspace.folder(path))
        for path in (*CSV_DELIVERY_PATHS, SUMMARY_DELIVERY_PATH)
    )
    return "\n".join([summary, "Outputs:", *(f"  {path}" for path in paths)])


def inspect_delivered_files(workspace: Workspace) -> DataFrame:
    """Read the delivered files by path and return each CSV's header and row count, and the summary's issue breakdown."""
    spark = workspace.spark

    def inspect_csv(path: str) -> DataFrame:
        df = spark.read.csv(
            workspace.folder(path), multiLine=True, lineSep="\n", **CSV_DIALECT
        )
        return df.select(
            alias_columns(header=F.lit(",".join(df.columns)), row_count=F.count("*"))
        )

    breakdown_text = F.regexp_extract(
        "value", r"(?s)BREAKDOWN BY ISSUE TYPE:\n(.*?)\n*RECOMMENDATIONS:", 1
    )
    summary = _read_whole_text(spark, workspace.folder(SUMMARY_DELIVERY_PATH)).select(
        breakdown_text.alias("breakdown")
    )
    return union_with_label(
        {
            **run_concurrently(spark, inspect_csv, CSV_DELIVERY_PATHS),
            SUMMARY_DELIVERY_PATH: summary,
        },
        "location",
    )


def _read_whole_text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, wholetext=True).filter("value != ''")


def _read_stored_rows(workspace: Workspace, table_path: str) -> DataFrame:
    subdir, name = table_path.split("/")
    if subdir == "clean":
        df = (read_ranked_stage if name.endswith("_summary") else read_stage)(
            workspace, name
        )
    else:
        df = StoredTable(
            workspace.spark,
            workspace.folder(table_path),
            fmt="parquet" if subdir == "tabs" else "csv",
        ).read()
    return df.orderBy("position").drop("position") if "position" in df.columns else df


def _deliver_csv(df: DataFrame, staging_dir: str, target_dir: str) -> None:
    spark = df.sparkSession
    df.write.options(**WRITE_OPTIONS["csv"]).csv(staging_dir)
    part_files = sorted(
        name
        for name in files.list_names(spark, staging_dir)
        if name.startswith("part-")
    )
    for index, name in enumerate(part_files):
        files.move_file(
            spark, f"{staging_dir}/{name}", f"{target_dir}/part-{index:05d}.csv"
        )
    for name in files.list_names(spark, target_dir):
        if (part_match := _PART_FILE_PATTERN.fullmatch(name)) and int(
            part_match[1]
        ) >= len(part_files):
            files.write_text(spark, f"{target_dir}/{name}", ",".join(df.columns) + "\n")
