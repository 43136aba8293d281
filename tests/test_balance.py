"""Check for hot-key task skew and redundant reads using metrics from the Spark event log."""

import json
import multiprocessing
import os
from collections import Counter
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from careledger.queries import all_queries
from careledger.session import build_session
from careledger.sources.extracts import read_table, stream_table
from careledger.streaming import appointments, reconciliation

PARTITIONS = 16
HOT_ROWS = 9_000
# Column overrides for each table's skewed rows. ``id`` is the row index; other columns are copied from the first row.
HOT_DAY_VALUES = {
    "appointment_date": "DATE '2024-06-03'",
    "status": "'Completed'",
    "follow_up_needed": "'Yes'",
}
HOT_VALUES = {
    "appointment_logs": {
        **HOT_DAY_VALUES,
        "row_no": "-id",
        "appointment_id": "concat('B', id)",
        "patient_id": "'Unregistered'",
        "booking_date": "DATE '2024-06-01'",
        "reminder_sent": "'No'",
    },
    "patient_records": {
        "row_no": "-id",
        "patient_id": "concat('Q', id)",
        "dob": "DATE '1900-01-01'",
    },
    "operational_logs": {**HOT_DAY_VALUES, "appointment_id": "'Repeated'"},
    "crm_exports": {"appointment_id": "string(NULL)"},
    "staff_performance": {"staff_id": "concat('T', id)"},
    "appointment_updates": {
        "update_id": "-id",
        "change_type": "'update'",
        "status": "string(id % 3)",
    },
    "rebookings": {
        "appointment_id": "concat('B', id)",
        "new_appointment_id": "'Shared'",
    },
    "extract_lines": {"line_no": "1000000 + id"},
}
QUERIES = (
    "no_show_risk_flags",
    "followup_gap_contacts",
    "followup_return_times",
    "no_show_history_at_booking",
    "scheduling_conflicts",
    "patient_profile",
    "orphan_appointments",
    "billing_audit_sample",
    "align_sources",
    "weekly_issue_trend",
    "stream_reconciliation",
    "stream_scheduling_conflicts",
    "staff_sheet",
    "staff_monthly_ranks",
    "appointment_status_history",
    "rebooking_chains",
    "patient_identity_clusters",
    "ingest_csv_extracts",
)
PLAIN_JOIN_CASE = "an ordinary join"
MANY_TIMESTAMPS_CASE = "one appointment at thousands of times on both feeds"
COUNTED = ("followup_actions", "refresh_weekly_summary", "align_sources")

BATCHES = 20
FEED_TIMESTAMP_COLUMNS = {"operational_logs": "logged_at", "crm_exports": "synced_at"}
STREAMS = {
    appointments.keep_weekly_kpis: ["operational_logs"],
    appointments.keep_no_show_alerts: ["operational_logs"],
    appointments.keep_scheduling_conflicts: ["operational_logs"],
    reconciliation.keep_reconciling: list(FEED_TIMESTAMP_COLUMNS),
}


def run_streams_in_batches(spark, data_dir: str, work_dir: Path) -> None:
    """Run the streaming jobs on feeds sorted by event time and split into files with equal row counts."""
    for table, timestamp_column in FEED_TIMESTAMP_COLUMNS.items():
        rows = pq.read_table(f"{data_dir}/{table}.parquet").sort_by(timestamp_column)
        (work_dir / f"{table}.parquet").mkdir(parents=True)
        for batch_id in range(BATCHES):
            path = work_dir / f"{table}.parquet" / f"{batch_id}.parquet"
            pq.write_table(
                rows.slice(batch_id * (len(rows) // BATCHES), len(rows) // BATCHES),
                path,
            )
            os.utime(path, (batch_id + 1, batch_id + 1))
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    active_streams = []
    for job, tables in STREAMS.items():
        spark.sparkContext.setLocalProperty("query", job.__name__)
        feeds = [
            stream_table(spark, str(work_dir), table, files_per_batch=1)
            for table in tables
        ]
        active_streams.append(job(*feeds, str(work_dir / job.__name__)))
    for stream in active_streams:
        stream.query.awaitTermination()


def run_on_skewed_tables(data_dir: str, work_dir: Path) -> None:
    """Run the queries on skewed tables. Needs its own process, as event logging can only be enabled at Spark startup."""
    spark = build_session(
        {
            "spark.master": "local[*]",
            "spark.log.level": "ERROR",
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(work_dir),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
            "spark.sql.shuffle.partitions": str(PARTITIONS),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    for table, overrides in HOT_VALUES.items():
        source_df = read_table(spark, data_dir, table)
        hot_df = source_df.limit(1).withColumn(
            "id", F.expr(f"explode(sequence(1L, {HOT_ROWS}))")
        )
        hot_df = hot_df.withColumns(
            {column: F.expr(expression) for column, expression in overrides.items()}
        ).drop("id")
        source_df.union(hot_df).write.parquet(f"{work_dir}/{table}.parquet")

    def build_plain_join(*source_args):
        patients_df = read_table(*source_args, "patient_records")
        return read_table(*source_args, "appointment_logs").join(
            patients_df, "patient_id", "left"
        )

    def reconcile_many_timestamps(*_):
        timestamp_expr = (
            "timestamp_seconds(1717372800 + id * 86400 DIV 9000) AS recorded_at"
        )
        column_exprs = [
            "'A1' AS appointment_id",
            "'Completed' AS status",
            "decimal(id % 7) AS revenue",
        ]
        return reconciliation.reconcile_records(
            spark.range(HOT_ROWS).selectExpr(
                "id % 2 = 0 AS is_ops", timestamp_expr, *column_exprs
            )
        )

    queries = {
        **all_queries(),
        PLAIN_JOIN_CASE: build_plain_join,
        MANY_TIMESTAMPS_CASE: reconcile_many_timestamps,
    }
    for name in dict.fromkeys(
        (*QUERIES, *COUNTED, PLAIN_JOIN_CASE, MANY_TIMESTAMPS_CASE)
    ):
        spark.sparkContext.setLocalProperty("query", name)
        queries[name](spark, str(work_dir)).write.format("noop").mode("append").save()
    run_streams_in_batches(spark, data_dir, work_dir / "streams")
    spark.stop()


@pytest.fixture(scope="module")
def folder(medium_dir, tmp_path_factory) -> Path:
    work_dir = tmp_path_factory.mktemp("skewed")
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        pool.submit(run_on_skewed_tables, medium_dir, work_dir).result()
    return work_dir


@pytest.fixture(scope="module")
def records(folder) -> dict[str, Counter]:
    """Return each query's shuffle records read (task maximum and total) and input records read per batch."""
    stage_properties = {}
    metrics = {"largest_task": Counter(), "shuffled": Counter(), "read": Counter()}
    with next(folder.glob("local-*")).open() as event_log:
        for event in map(json.loads, event_log):
            if event["Event"] == "SparkListenerStageSubmitted":
                stage_properties[event["Stage Info"]["Stage ID"]] = event["Properties"]
            elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                query, batch_id = map(
                    stage_properties[event["Stage ID"]].get,
                    ("query", "streaming.sql.batchId"),
                )
                shuffle_records = event["Task Metrics"]["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                metrics["largest_task"][query] = max(
                    metrics["largest_task"][query], shuffle_records
                )
                metrics["shuffled"][query] += shuffle_records
                metrics["read"][query, int(batch_id or 0)] += event["Task Metrics"][
                    "Input Metrics"
                ]["Records Read"]
    return metrics


def count_table_rows(data_dir: Path, *tables: str) -> int:
    return sum(
        pq.read_table(data_dir / f"{table}.parquet").num_rows for table in tables
    )


def test_plain_join_sends_hot_key_to_single_task(records):
    assert records["largest_task"][PLAIN_JOIN_CASE] >= HOT_ROWS


@pytest.mark.parametrize("name", [*QUERIES, MANY_TIMESTAMPS_CASE])
def test_no_task_reads_all_hot_key_rows(records, name):
    assert 0 < records["largest_task"][name] < 0.7 * HOT_ROWS


@pytest.mark.parametrize("job", [job.__name__ for job in STREAMS])
def test_records_read_per_micro_batch_stay_bounded(records, job):
    assert 0 < records["read"][job, BATCHES - 1] <= 2 * records["read"][job, 1]


def test_large_join_scans_inputs_once_for_rows_and_once_for_hot_keys(records, folder):
    assert records["read"]["align_sources", 0] <= 2 * count_table_rows(
        folder, "operational_logs", "crm_exports"
    )


def test_followup_actions_shuffles_only_matching_patients(records, folder):
    assert records["shuffled"]["followup_actions"] < count_table_rows(
        folder, "appointment_logs"
    ) + 100 * (PARTITIONS + 2)


def test_refresh_scans_stored_appointments_once(records, folder):
    """The bound allows two more scans: one to store the appointments and one to build the initial summary."""
    log_count = count_table_rows(folder, "appointment_logs")
    update_count = count_table_rows(folder, "appointment_updates")
    assert (
        records["read"]["refresh_weekly_summary", 0]
        < 3.6 * log_count + 2 * update_count
    )
