"""Test the streaming tables with out-of-order data, restarts and micro-batch replay."""

import os
import random
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from careledger.operators.cleaning import clean_patients
from careledger.queries import streams_sql
from careledger.sources.extracts import read_table, stream_table
from careledger.sources.store import StoredTable
from careledger.streaming import appointments, crm_feed, reconciliation, runner
from tests.compare import assert_matches_sql
from tests.tables import make_arrow_table, values

OPS, CRM = "operational_logs", "crm_exports"
JOBS = {
    "state": (
        appointments.keep_appointment_state,
        ["appointment_updates"],
        streams_sql.STREAM_APPOINTMENT_STATE,
    ),
    "kpis": (appointments.keep_weekly_kpis, [OPS], streams_sql.STREAM_WEEKLY_KPIS),
    "alerts": (
        appointments.keep_no_show_alerts,
        [OPS],
        streams_sql.STREAM_REPEAT_NO_SHOW_ALERTS,
    ),
    "queue": (
        appointments.keep_followup_queue,
        [OPS],
        streams_sql.STREAM_FOLLOWUP_QUEUE,
    ),
    "conflicts": (
        appointments.keep_scheduling_conflicts,
        [OPS],
        streams_sql.STREAM_SCHEDULING_CONFLICTS,
    ),
    "health": (crm_feed.keep_feed_health, [CRM], streams_sql.STREAM_CRM_FEED_HEALTH),
    "reconciliation": (
        reconciliation.keep_reconciling,
        [OPS, CRM],
        streams_sql.STREAM_RECONCILIATION,
    ),
}


def write_landing_file(
    landing_dir: Path, table_name: str, part: int, arrow_table
) -> None:
    (landing_dir / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table, landing_dir / f"{table_name}.parquet" / f"part-{part}.parquet"
    )


@pytest.fixture
def stop_once_after_second_batch(monkeypatch):
    """Fail once after the second micro-batch is written but before Spark commits it, forcing a replay on restart."""
    pending_failures = [True]

    def start_with_failure(stream, folder, on_batch, every):
        def write_then_fail(batch_df, batch_id):
            on_batch(batch_df, batch_id)
            if batch_id == 1 and pending_failures and pending_failures.pop():
                raise RuntimeError("stopped")

        return runner.start(stream, folder, write_then_fail, every)

    for module in (appointments, crm_feed, reconciliation):
        monkeypatch.setattr(module, "start", start_with_failure)


@pytest.mark.usefixtures("stop_once_after_second_batch")
@pytest.mark.parametrize("name", JOBS)
def test_final_table_is_independent_of_arrival_order_and_restarts(
    spark, tmp_path, awkward_dir, name
):
    job, tables, sql = JOBS[name]
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    static_dfs = (
        [clean_patients(read_table(session, awkward_dir, "patient_records"))]
        if name == "queue"
        else []
    )

    def write_shuffled_part(part: int) -> None:
        for table in tables:
            rows = pq.read_table(f"{awkward_dir}/{table}.parquet")
            write_landing_file(
                tmp_path,
                table,
                part,
                rows.take(
                    random.Random(0).sample(range(len(rows)), len(rows))[part::3]
                ),
            )

    def run_job():
        streams = [
            stream_table(session, str(tmp_path), table, files_per_batch=1)
            for table in tables
        ]
        return job(*streams, *static_dfs, str(tmp_path / "live")).final()

    write_shuffled_part(0)
    write_shuffled_part(1)
    with pytest.raises(StreamingQueryException, match="stopped"):
        run_job()
    write_shuffled_part(2)
    assert_matches_sql(run_job(), sql, awkward_dir)
    assert all(session.conf.get(key, None) is None for key in runner.STATE_STORE_CONF)


def test_late_records_update_alert_timestamps_without_counting_duplicates(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    # Each entry pairs a batch, {appointment ID: day logged in June}, with the expected (count, alert day, last day).
    batches = [
        ({"A1": 5, "A2": 10}, (2, 10, 10)),
        ({"A3": 20}, (3, 10, 20)),
        ({"A3": 2}, (3, 5, 10)),
        ({"A4": 8, "A2": 25}, (4, 5, 10)),
    ]
    for part, (days, expected) in enumerate(batches):
        no_shows = [
            {"appointment_id": key, "logged_at": f"2024-06-{day:02d} 12:00"}
            for key, day in days.items()
        ]
        arrow_table = make_arrow_table(
            OPS, [{**row, "patient_id": "P1", "status": "No-Show"} for row in no_shows]
        )
        write_landing_file(tmp_path, OPS, part, arrow_table)
        live_table = appointments.keep_no_show_alerts(
            stream_table(session, str(tmp_path), OPS), str(tmp_path / "live")
        )
        alerts_df = live_table.final().selectExpr(
            "total_noshows", "day(alerted_at) AS alerted", "day(last_noshow_at) AS last"
        )
        assert values(alerts_df) == [expected]


def test_late_crm_record_retracts_issue_while_job_is_running(spark, tmp_path):
    record = {
        "appointment_id": "A1",
        "status": "Completed",
        "logged_at": "2024-06-01",
        "synced_at": "2024-06-02",
    }
    write_landing_file(tmp_path, OPS, 0, make_arrow_table(OPS, [record]))
    (tmp_path / f"{CRM}.parquet").mkdir()
    streams = [stream_table(spark, str(tmp_path), table) for table in (OPS, CRM)]
    live_table = reconciliation.keep_reconciling(
        *streams, str(tmp_path / "live"), every="200 milliseconds"
    )
    try:
        live_table.query.processAllAvailable()
        assert values(live_table.read(), "issue_type") == ["Missing status in CRM"]
        pq.write_table(make_arrow_table(CRM, [record]), tmp_path / "late.parquet")
        (tmp_path / "late.parquet").rename(tmp_path / f"{CRM}.parquet" / "late.parquet")
        # Wait twice: the first call may return after a directory listing that started before the file arrived.
        live_table.query.processAllAvailable()
        live_table.query.processAllAvailable()
        assert live_table.read().isEmpty()
    finally:
        live_table.query.stop()


@pytest.mark.usefixtures("stop_once_after_second_batch")
def test_csv_files_are_ingested_exactly_once_regardless_of_age(spark, tmp_path):
    # The files are synthetic and deliberately include invalid rows.
    files = [
        "appointment_id,revenue\nA1,1.5\nA2,oops\n",
        "revenue,appointment_id\n3,A3\n4\n",
        "appointment_id\nA1\n",
    ]
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "live")
    landing_dir.mkdir()

    def write_and_ingest(file_index: int):
        (landing_dir / f"{file_index}.csv").write_text(files[file_index])
        backdated_mtime = time.time() - file_index * 30 * 86_400
        os.utime(landing_dir / f"{file_index}.csv", (backdated_mtime, backdated_mtime))
        return crm_feed.keep_ingesting(
            crm_feed.read_landing_stream(spark, str(landing_dir), CRM), CRM, output_dir
        ).final()

    write_and_ingest(0)
    with pytest.raises(StreamingQueryException, match="stopped"):
        write_and_ingest(1)
    loaded_df = write_and_ingest(2).orderBy("file_id")
    assert values(loaded_df, "appointment_id", "revenue") == [
        ("A1", 1.5),
        ("A3", 3),
        ("A1", None),
    ]
    assert sorted(
        values(
            StoredTable(spark, f"{output_dir}/quarantine").read(), "line_no", "outcome"
        )
    ) == [
        (3, "bad_value"),
        (3, "malformed"),
    ]
