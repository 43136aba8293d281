"""Test batch job outputs, idempotency and recovery from partial failures."""

import csv
import io
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from careledger import rules
from careledger.operators import analytics
from careledger.operators.changes import DETAILS
from careledger.operators.cleaning import clean_appointments, deduplicate_appointments
from careledger.operators.followups import oldest_followup_gaps
from careledger.plans import (
    appointment_merge,
    clean_layer,
    crm_upkeep,
    database,
    handover,
    reconcile,
    reporting_run,
)
from careledger.plans.source_extracts import write_source_extracts
from careledger.queries import (
    changes_sql,
    cleaning_sql,
    crm_sql,
    followups_sql,
    jobs_sql,
    reports_sql,
)
from careledger.queries.crm import MONTH_END_CUTOFFS
from careledger.rules import REPORTING_DATE
from careledger.sources.extracts import read_extracts, read_table
from careledger.sources.store import StoredTable
from tests.compare import assert_matches_sql, get_physical_plan
from tests.tables import make_df, raw, values, write_tables

GENERATED_AT = datetime(2025, 1, 2, 8, 30)


def read_stored_text(workspace, table: str) -> str:
    table_dir = Path(StoredTable(workspace.spark, workspace.folder(table)).location())
    return "".join(part.read_text() for part in sorted(table_dir.glob("part-*")))


def stop(*_):
    raise RuntimeError("stopped")


def inject_upsert_failure(monkeypatch, suffix: str) -> None:
    upsert = StoredTable.upsert
    monkeypatch.setattr(
        StoredTable,
        "upsert",
        lambda t, df: (stop if t.path.endswith(suffix) else upsert)(t, df),
    )


def test_failed_run_reports_step_and_can_be_rerun(
    spark, workspace, awkward_dir, monkeypatch
):
    monkeypatch.setattr(reconcile, "write_recon_summary", stop)
    with pytest.raises(
        reporting_run.StepFailedError, match="step 'reconcile' failed: stopped"
    ):
        reporting_run.run_reporting(awkward_dir, workspace, REPORTING_DATE)
    assert not Path(workspace.folder("workbook")).exists()

    monkeypatch.undo()
    outputs = reporting_run.run_reporting(
        awkward_dir, workspace, REPORTING_DATE, GENERATED_AT
    )
    assert_matches_sql(
        reporting_run.count_output_rows(outputs),
        jobs_sql.FULL_REPORTING_RUN,
        awkward_dir,
    )
    for name, sql in {
        "patients_clean": cleaning_sql.CLEAN_PATIENTS,
        "appointments_clean": cleaning_sql.CLEAN_APPOINTMENTS,
        "staff_clean": cleaning_sql.CLEAN_STAFF,
    }.items():
        assert_matches_sql(clean_layer.read_stage(workspace, name), sql, awkward_dir)
    for name, sql in {
        "sheet_weekly_kpis": reports_sql.WEEKLY_KPI_SHEET,
        "sheet_specialty_summary": reports_sql.SPECIALTY_SHEET,
        "sheet_staff_summary": reports_sql.STAFF_SHEET,
        "sheet_followup_actions": followups_sql.FOLLOWUP_ACTIONS,
        "sheet_volume_chart": reports_sql.WEEKLY_VOLUME_SERIES,
    }.items():
        assert_matches_sql(
            spark.table(f"{workspace.database}.{name}"), sql, awkward_dir
        )

    exported = list(
        csv.DictReader(read_stored_text(workspace, "exports/weekly_kpis").splitlines())
    )
    tab_df = spark.table(f"{workspace.database}.tab_weekly_kpis").orderBy("position")
    assert [row["week"] for row in exported] == values(tab_df, "week")
    assert ["position", *exported[0]] == tab_df.columns
    assert "Generated: 2025-01-02 08:30" in read_stored_text(
        workspace, reconcile.SUMMARY
    )


def test_redelivery_overwrites_stale_part_files(spark, workspace, tmp_path):
    def read_csv_rows(path: str) -> list[dict]:
        parts = [
            file
            for file in sorted(Path(workspace.folder(path)).iterdir())
            if file.name[0] not in "._"
        ]
        return [
            row
            for part in parts
            for row in csv.DictReader(
                io.StringIO(part.read_bytes().decode(), newline="")
            )
        ]

    steps = (*reporting_run.STEPS, reporting_run.DELIVERY_STEP)
    stale_dir = Path(workspace.folder("data/cleaned/patients_clean.csv"))
    stale_dir.mkdir(parents=True)
    for part_index in (0, 1):
        (stale_dir / f"part-0000{part_index}.csv").write_text(
            "patient_id\nfrom an earlier run\n"
        )
    data_dir = write_tables(
        tmp_path / "in",
        {"patient_records": [{"patient_id": "p1", "last_name": 'a,"b"\nc'}]},
    )
    reporting_run.run_reporting(
        data_dir, workspace, REPORTING_DATE, GENERATED_AT, steps=steps
    )
    reporting_run.run_reporting(data_dir, workspace, REPORTING_DATE, steps=steps[-1:])
    rows = [row for path in handover.CSV_DELIVERY_PATHS for row in read_csv_rows(path)]
    assert [(row["patient_id"], row["last_name"]) for row in rows] == [
        ("P1", 'A,"B"\nC')
    ]
    assert (
        sum(
            count or 0
            for count in values(
                handover.inspect_delivered_files(workspace), "row_count"
            )
        )
        == 1
    )
    summary = Path(workspace.folder(handover.SUMMARY_DELIVERY_PATH)).read_text()
    message = handover.build_completion_message(workspace)
    assert summary == read_stored_text(workspace, reconcile.SUMMARY)
    assert summary in message
    assert all(
        workspace.folder(path) in message for path in handover.CSV_DELIVERY_PATHS
    )


def test_reports_can_be_built_without_output_directory(spark, small_dir):
    reports = reporting_run.build_reports(
        read_extracts(spark, small_dir), REPORTING_DATE
    )
    assert_matches_sql(reports["weekly_kpis"], reports_sql.WEEKLY_KPI_SHEET, small_dir)
    assert (
        sum(values(reports["issue_breakdown"], "issue_count"))
        == reports["reconciliation_report"].count()
    )


def test_stored_specialties_are_ranked_by_unrounded_revenue(spark, workspace):
    fees = {"A": 99.6, "B": 100.4, "C": 100}
    rows = (
        {"specialty": name, "status": "Completed", "consultation_fee": fee}
        for name, fee in fees.items()
    )
    summaries = clean_layer.build_summaries(
        raw(spark, "appointment_logs", *rows), raw(spark, "staff_performance")
    )
    clean_layer.write_clean_layer(summaries, workspace)
    ranked = clean_layer.read_ranked_stage(workspace, "specialty_summary")
    assert values(ranked, "position", "specialty", "total_revenue") == [
        (1, "B", 100),
        (2, "C", 100),
        (3, "A", 100),
    ]


@pytest.mark.parametrize("clean_format", ["csv", "parquet"])
def test_month_partitioned_appointments_round_trip_and_support_pruning(
    spark, workspace, awkward_dir, clean_format
):
    workspace = replace(workspace, clean_format=clean_format, by_month=True)
    cleaned = clean_appointments(read_table(spark, awkward_dir, "appointment_logs"))
    clean_layer.write_clean_layer({"appointments_clean": cleaned}, workspace)
    stored = clean_layer.read_stage(workspace, "appointments_clean")
    assert_matches_sql(stored, cleaning_sql.CLEAN_APPOINTMENTS, awkward_dir)
    assert "PartitionFilters: [isnotnull(year" in get_physical_plan(
        stored.filter("year = 2025")
    )


def test_each_source_extract_has_its_own_header(spark, workspace):
    write_source_extracts(
        raw(spark, "appointment_logs", {"follow_up_needed": "Yes"}), workspace
    )
    common_header = (
        "appointment_id,patient_id,specialty,appointment_date,status,revenue"
    )
    assert (
        read_stored_text(workspace, "extracts/crm_exports")
        == f"{common_header},source\n,,,,,,CRM\n"
    )
    assert (
        read_stored_text(workspace, "extracts/operational_logs")
        == f"{common_header},follow_up_needed,source\n,,,,,,Yes,OPS\n"
    )


def test_reconciliation_summary_format(spark, workspace):
    counts = [
        (rules.STATUS_MISMATCH, 7),
        (rules.FOLLOWUP_GAP, 12345),
        (rules.REVENUE_DISCREPANCY, 7),
    ]
    issues = make_df(spark, "issue_type string, issue_count long", counts)
    reconcile.summarise_issues(spark.range(4000), issues, workspace, GENERATED_AT)
    lines = read_stored_text(workspace, reconcile.SUMMARY).splitlines()
    assert lines[1:3] == [
        "RECONCILIATION SUMMARY REPORT",
        "Generated: 2025-01-02 08:30",
    ]
    assert [line.split(": ")[1] for line in lines[5:7]] == ["4,000", "12,359"]
    assert lines[9:14] == [
        "  Follow-up gap                      : 12345 (99.9%)",
        "  Revenue discrepancy                :    7 (0.1%)",
        "  Status mismatch                    :    7 (0.1%)",
        "",
        "RECOMMENDATIONS:",
    ]
    assert [line[:4] for line in lines[14:18]] == ["  1.", "  2.", "  3.", "  4."]


def test_issue_log_and_summary_are_written_when_there_are_no_issues(spark, workspace):
    no_issues = make_df(
        spark, "appointment_id string, issue_type string, detail string", []
    )
    reconcile.summarise_issues(
        spark.range(2),
        reconcile.write_issue_log(no_issues, workspace),
        workspace,
        GENERATED_AT,
    )
    assert (
        read_stored_text(workspace, reconcile.ISSUE_LOG)
        == "appointment_id,issue_type,detail\n"
    )
    assert "Total issues detected    : 0\n" in read_stored_text(
        workspace, reconcile.SUMMARY
    )


def test_database_load_is_idempotent_and_supports_report_queries(
    spark, workspace, small_dir
):
    database.create_tables(workspace)
    assert spark.table(f"{workspace.database}.patient_records").count() == 0
    assert ("gender", "varchar(10)", None) in values(
        spark.sql(f"DESC {workspace.database}.patient_records")
    )
    for _ in range(2):
        load_results = database.load_tables(read_extracts(spark, small_dir), workspace)
    assert_matches_sql(load_results, jobs_sql.LOAD_SQL_TABLES, small_dir)

    patients, appointments = (
        spark.table(f"{workspace.database}.{t}")
        for t in ("patient_records", "appointment_logs")
    )
    assert (
        sum(values(analytics.monthly_revenue(appointments), "total_appts"))
        == appointments.distinct().count()
    )
    assert oldest_followup_gaps(appointments, patients, F.current_date()).count() == 50
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        spark.sql(
            f"INSERT INTO {workspace.database}.patient_records (active) VALUES ('Perhaps')"
        )


def test_merge_updates_is_order_independent_and_idempotent(
    spark, workspace, awkward_dir
):
    updates = read_table(spark, awkward_dir, "appointment_updates")
    snapshot = deduplicate_appointments(
        read_table(spark, awkward_dir, "appointment_logs"), *DETAILS
    )
    appointment_merge.initialize_appointment_table(snapshot, workspace)
    is_newer = F.col("updated_at") > F.lit(datetime(2024, 12, 2, tzinfo=UTC))
    for batch in (updates.filter(is_newer), updates.filter(~is_newer)):
        merged = appointment_merge.merge_updates(batch, workspace)
    assert_matches_sql(merged, changes_sql.MERGE_APPOINTMENT_UPDATES, awkward_dir)
    replayed = appointment_merge.merge_updates(updates, workspace)
    assert_matches_sql(replayed, changes_sql.MERGE_APPOINTMENT_UPDATES, awkward_dir)


def test_weekly_refresh_recovers_from_failure_and_is_idempotent(
    spark, workspace, small_dir, monkeypatch
):
    updates = read_table(spark, small_dir, "appointment_updates")
    snapshot = deduplicate_appointments(
        read_table(spark, small_dir, "appointment_logs"), *DETAILS
    )
    appointment_merge.initialize_weekly_summary(snapshot, workspace)
    inject_upsert_failure(monkeypatch, "appointments")
    with pytest.raises(RuntimeError, match="stopped"):
        appointment_merge.refresh_weekly_summary(updates, workspace)
    monkeypatch.undo()
    for _ in range(2):
        summary = appointment_merge.refresh_weekly_summary(updates, workspace)
        assert_matches_sql(summary, changes_sql.REFRESH_WEEKLY_SUMMARY, small_dir)


@pytest.mark.parametrize("merged_first", [False, True])
def test_weekly_refresh_drops_weeks_with_no_remaining_appointments(
    spark, workspace, merged_first
):
    dates = {"A1": "2024-06-03", "A2": "2024-06-10"}
    snapshot = raw(
        spark,
        "appointment_logs",
        *({"appointment_id": a, "appointment_date": d} for a, d in dates.items()),
    )
    reschedule = {
        "update_id": 1,
        "updated_at": "2025-01-06",
        "change_type": "update",
        "appointment_date": "2024-06-17",
    }
    appointment_merge.initialize_weekly_summary(snapshot.drop("row_no"), workspace)
    updates = raw(spark, "appointment_updates", {**reschedule, "appointment_id": "A2"})
    if merged_first:
        appointment_merge.merge_updates(updates, workspace)
    assert sorted(
        values(
            appointment_merge.refresh_weekly_summary(updates, workspace),
            "week",
            "restated",
        )
    ) == [
        ("2024-06-03/2024-06-09", False),
        ("2024-06-17/2024-06-23", True),
    ]


def test_track_issues_is_idempotent(spark, workspace, awkward_dir):
    sources = [
        read_table(spark, awkward_dir, table)
        for table in ("operational_logs", "crm_exports")
    ]
    earlier, later = MONTH_END_CUTOFFS
    for cutoff in (earlier, earlier, later, later):
        issues = crm_upkeep.track_issues(*sources, cutoff, workspace)
    assert_matches_sql(issues, crm_sql.ISSUE_LIFECYCLE, awkward_dir)
    assert set(values(issues, "issue_state")) == {"new", "open", "resolved"}
    with pytest.raises(Exception, match="later cut-off"):
        crm_upkeep.track_issues(*sources, earlier, workspace)


def test_crm_repair_logs_each_change_once_across_failures_and_reruns(
    spark, workspace, awkward_dir, monkeypatch
):
    ops = read_table(spark, awkward_dir, "operational_logs")
    crm_upkeep.initialize_crm_table(
        read_table(spark, awkward_dir, "crm_exports"), workspace
    )
    inject_upsert_failure(monkeypatch, "records")
    with pytest.raises(RuntimeError, match="stopped"):
        crm_upkeep.repair_crm(ops, workspace)
    monkeypatch.undo()
    crm_upkeep.repair_crm(ops, workspace)
    assert set(values(crm_upkeep.repair_crm(ops, workspace), "action")) == {
        "unchanged",
        "crm_only",
    }

    repaired_sql = (
        f"SELECT appointment_id, status, revenue FROM ({crm_sql.CRM_REPAIR_MERGE})"
    )
    repair_log_sql = (
        f"FROM ({crm_sql.CRM_REPAIR_MERGE}) WHERE action IN ('inserted', 'updated')"
    )
    assert_matches_sql(
        crm_upkeep.get_crm_table(workspace).read(), repaired_sql, awkward_dir
    )
    assert_matches_sql(
        crm_upkeep.get_repair_log_table(workspace).read(), repair_log_sql, awkward_dir
    )
