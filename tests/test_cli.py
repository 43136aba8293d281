"""Test the command-line interface. The CSV contents are synthetic."""

from pathlib import Path

import pytest

from careledger.cli import main
from careledger.schemas import FEED_SCHEMAS
from careledger.sources.store import StoredTable
from tests.tables import values

pytestmark = pytest.mark.usefixtures("spark")


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    assert all(len(line.split()) > 2 for line in capsys.readouterr().out.splitlines())


def test_run_executes_selected_steps_on_csv_extracts(spark, tmp_path, capsys):
    records = {
        "patient_records": "P1,ana,bo,1990-01-01,34,Female,Yes,SMS,2023-01-01,Yes",
        "appointment_logs": "A1,P1,Eyes,2024-06-03,2024-06-01,2,Completed,150,150,Yes,SMS,No",
        "staff_performance": "S1,Vel,Desk,2024-06-03,50,0.91,1,10,9,0.9,12.5",
        "crm_exports": "A1,P1,Eyes,2024-06-03,,155.0,CRM",
        "operational_logs": "A1,P1,Eyes,2024-06-03,Completed,150,Yes,OPS",
    }
    for table, record in records.items():
        (tmp_path / f"{table}.csv").write_text(
            f"{','.join(FEED_SCHEMAS[table].names)}\n{record}\n"
        )
    path_args = ["--input", str(tmp_path), "--output", str(tmp_path / "out")]
    run_args = [
        "run",
        *path_args,
        "--as-of",
        "2024-06-13",
        "--database",
        "from_csv",
        "--clean-format",
        "parquet",
    ]
    assert main([*run_args, "--steps", "clean", "reconcile"]) == 0
    assert "|reconciliation_report|3 " in capsys.readouterr().out
    assert not spark.catalog.databaseExists("from_csv")
    assert main([*run_args, "--steps", "workbook", "publish"]) == 0
    assert values(
        spark.table("from_csv.sheet_followup_actions"), "patient_name", "days_since"
    ) == [("Ana Bo", 10)]


def test_reports_command_prints_output_paths(small_dir, tmp_path, capsys):
    assert (
        main(
            [
                "reports",
                "--input",
                small_dir,
                "--output",
                str(tmp_path),
                "--database",
                "standing",
            ]
        )
        == 0
    )
    assert (
        sum(
            line.startswith(str(tmp_path))
            for line in capsys.readouterr().out.splitlines()
        )
        == 7
    )


def test_failed_step_is_logged_and_exits_nonzero(tmp_path, caplog):
    assert (
        main(["run", "--input", str(tmp_path), "--output", str(tmp_path / "out")]) == 1
    )
    assert "step 'load' failed" in caplog.text


def test_query_command_writes_csv(small_dir, tmp_path, capsys):
    assert (
        main(
            [
                "query",
                "quality_snapshot",
                "--input",
                small_dir,
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    (part_file,) = Path(capsys.readouterr().out.strip()).glob("*.csv")
    assert part_file.read_text().startswith("total_appts,no_show_rate_pct,")


@pytest.mark.parametrize(
    ("command", "table"),
    [
        (["load"], "database/staff_performance"),
        (["merge-patients"], "people/appointments"),
        (["merge"], "merged/status_history"),
        (["track", "--before", "2024-12-01"], "crm/issues"),
        (["repair"], "crm/repairs"),
        (["stream", "followup_queue"], "followup_queue/queue"),
    ],
)
def test_each_job_writes_its_table(spark, small_dir, tmp_path, command, table):
    assert main([*command, "--input", small_dir, "--output", str(tmp_path)]) == 0
    assert not StoredTable(spark, str(tmp_path / table)).read().isEmpty()


def test_landing_files_are_ingested_in_batch_and_streaming_modes(spark, tmp_path):
    landing = tmp_path / "in" / "crm_exports"
    output = tmp_path / "out"
    landing.mkdir(parents=True)
    (landing / "monday.csv").write_text("appointment_id,revenue\nA1,1\nA2,x\n")
    assert (
        main(["ingest", "--input", str(landing.parent), "--output", str(output)]) == 0
    )
    assert (
        main(
            [
                "stream",
                "crm_csv_ingest",
                "--input",
                str(landing),
                "--output",
                str(output),
            ]
        )
        == 0
    )
    for table in ("ingest/crm_exports", "crm_csv_ingest/crm_exports"):
        assert values(
            StoredTable(spark, str(output / table)).read(), "appointment_id"
        ) == ["A1"]
