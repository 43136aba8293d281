"""Test reading extracts and delivered files. All file contents, including malformed records, are synthetic."""

from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from careledger.operators.cleaning import clean_patients
from careledger.operators.quality import find_type_violations
from careledger.plans.ingest import count_outcomes_by_file, run_ingest
from careledger.schemas import FEED_SCHEMAS
from careledger.sources.delivered import map_fields_by_header, read_delivery
from careledger.sources.extracts import MULTI_LINE_CONF_KEY, read_table, stream_table
from careledger.sources.store import StoredTable
from tests.tables import make_arrow_table, raw, values

PATIENT_HEADER = ",".join(FEED_SCHEMAS["patient_records"].names)
APPOINTMENT_CSV_LINES = [
    "lead_days,note,appointment_id,appointment_date,revenue",
    '3.0,"said ""hi"", left",A1,2024-06-03,12.50',
    "",
    'NA,x," A2 ",,"null"',
    "2.5,x,A1234567890,2024-06-31,1",
    "1,x,A4",
    '1,"x,A5,2024-06-03,1',
]


def delivered(spark, *files: list[str]):
    rows = [
        {
            "feed": "appointment_logs",
            "file_id": file_id,
            "line_no": line_no,
            "line_text": line,
        }
        for file_id, lines in enumerate(files, 1)
        for line_no, line in enumerate(lines, 1)
    ]
    return raw(spark, "extract_lines", *rows)


@pytest.mark.parametrize("read", [read_table, stream_table])
def test_missing_table_or_column_fails_fast(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError, match="fee_schedule"):
        read(spark, str(tmp_path), "fee_schedule")
    pq.write_table(
        make_arrow_table("fee_schedule", []).drop_columns("standard_fee"),
        tmp_path / "fee_schedule.parquet",
    )
    with pytest.raises(ValueError, match="lacks the columns standard_fee"):
        read(spark, str(tmp_path), "fee_schedule")


@pytest.mark.parametrize(
    ("multi_line", "name"), [("true", "An\na"), ("false", 'An, "a" \\')]
)
def test_csv_columns_are_mapped_by_header(spark, tmp_path, multi_line, name):
    session = spark.newSession()
    session.conf.set(MULTI_LINE_CONF_KEY, multi_line)
    header = '"age",extra,' + PATIENT_HEADER.replace("age,", "")
    escaped_name = name.replace('"', '""')
    csv_text = f'{header}\n3.0,5" tall,P1,"{escaped_name}",NA,2021-05-06,,,,,\n'
    (tmp_path / "patient_records.csv").write_text(csv_text, "utf-8-sig")
    df = read_table(session, str(tmp_path), "patient_records")
    assert values(df, "age", "first_name", "last_name", "dob") == [
        (3, name, None, date(2021, 5, 6))
    ]


def test_unexpected_line_break_error_suggests_multi_line_option(spark, tmp_path):
    # Each line of this two-line record has the expected number of fields.
    (tmp_path / "crm_exports.csv").write_text(
        f'{",".join(FEED_SCHEMAS["crm_exports"].names)}\nA1,,,,,,"one\nA2,,,,,,two"\n'
    )
    for action in (
        lambda df: df.count(),
        lambda df: df.filter("appointment_id = 'A2'").collect(),
    ):
        with pytest.raises(Exception, match="--multi-line"):
            action(read_table(spark, str(tmp_path), "crm_exports"))


def test_invalid_value_in_csv_extract_raises(spark, tmp_path):
    (tmp_path / "patient_records.csv").write_text(
        f"{PATIENT_HEADER}\nP1,,,06/05/2021,,,,,,\n"
    )
    with pytest.raises(Exception, match="not a valid date"):
        read_table(spark, str(tmp_path), "patient_records").collect()


def test_deduplication_keeps_first_row_across_csv_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    lines = [f"P{n % 100},,,,{n // 100},,,,," for n in range(1000)]
    (tmp_path / "patient_records.csv").write_text("\n".join([PATIENT_HEADER, *lines]))
    df = read_table(session, str(tmp_path), "patient_records")
    assert len(set(values(df, F.spark_partition_id()))) > 5
    assert values(df, "row_no", "patient_id", "age") == [
        (n + 1, f"P{n % 100}", n // 100) for n in range(1000)
    ]
    assert values(clean_patients(df), "age") == [0] * 100


def test_every_delivered_line_is_loaded_or_quarantined(spark, workspace):
    lines_df = delivered(
        spark, APPOINTMENT_CSV_LINES, APPOINTMENT_CSV_LINES[:1], ["", "A9"]
    )
    for _ in range(2):
        ingest_result = run_ingest(lines_df, workspace, ["appointment_logs"])
    loaded_df = (
        StoredTable(spark, workspace.folder("ingest/appointment_logs"))
        .read()
        .orderBy("line_no")
    )
    assert values(
        loaded_df, "line_no", "appointment_id", "lead_days", "revenue", "status"
    ) == [
        (2, "A1", 3, Decimal("12.50"), None),
        (4, " A2 ", None, None, None),
    ]
    assert sorted(
        values(ingest_result.quarantine, "file_id", "line_no", "reason", "line_text")
    ) == [
        (
            1,
            5,
            "bad appointment_date: 2024-06-31; bad lead_days: 2.5",
            APPOINTMENT_CSV_LINES[4],
        ),
        (1, 6, "3 fields where the header has 5", APPOINTMENT_CSV_LINES[5]),
        (1, 7, "broken quoting", APPOINTMENT_CSV_LINES[6]),
        (3, 2, "the file has no readable header", "A9"),
    ]
    outcomes_df = count_outcomes_by_file(lines_df, ingest_result).drop("feed")
    assert sorted(values(outcomes_df)) == [
        (1, 5, 2, 2, 1),
        (2, 0, 0, 0, 0),
        (3, 1, 0, 1, 0),
    ]


def test_strict_mode_raises_only_on_invalid_date(spark, workspace):
    feeds = ["appointment_logs"]
    non_fatal_lines = [
        APPOINTMENT_CSV_LINES[0],
        "2.5,x,A3,2024-06-03,1",
        "1,x,A4,2024-0",
    ]
    assert (
        run_ingest(
            delivered(spark, non_fatal_lines), workspace, feeds, strict_dates=True
        ).quarantine.count()
        == 2
    )
    with pytest.raises(Exception, match="not a valid date: 2024-06-31"):
        run_ingest(
            delivered(spark, APPOINTMENT_CSV_LINES), workspace, feeds, strict_dates=True
        )


def test_type_violations_report_each_invalid_value(spark):
    fields_df = map_fields_by_header(
        delivered(spark, APPOINTMENT_CSV_LINES), ["appointment_logs"]
    ).filter("layout_fault IS NULL")
    assert sorted(
        values(
            find_type_violations(fields_df, "appointment_logs"),
            "column_name",
            "raw_value",
            "violation",
        )
    ) == [
        ("appointment_date", "2024-06-31", "type"),
        ("appointment_id", "A1234567890", "width"),
        ("lead_days", "2.5", "range"),
    ]


def test_delivered_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    contents = {
        "long.csv": ["revenue", "", *map(str, range(1000))],
        "short.csv": ["status", "Completed"],
    }
    (tmp_path / "crm_exports").mkdir()
    for name, lines in contents.items():
        (tmp_path / "crm_exports" / name).write_bytes(
            "\r\n".join(lines).encode("utf-8-sig")
        )
    actual = values(
        read_delivery(session, str(tmp_path)), "file_id", "line_no", "line_text"
    )
    assert sorted(
        (path.rpartition("/")[2], line_no, text) for path, line_no, text in actual
    ) == [
        (name, line_no, text)
        for name, lines in contents.items()
        for line_no, text in enumerate(lines, 1)
    ]
