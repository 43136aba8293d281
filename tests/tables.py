"""Helpers for building small input tables. All names, IDs and malformed lines are synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from careledger.schemas import DATE, FEED_SCHEMAS, TIMESTAMP, TABLE_SCHEMAS, TEXT

Rows = Sequence[Mapping[str, object]]


def _coerce_value(value: object, data_type) -> object:
    if value is None:
        return None
    if isinstance(data_type, DecimalType):
        return Decimal(str(value))
    if isinstance(value, str) and data_type == DATE:
        return date.fromisoformat(value)
    if isinstance(value, str) and data_type == TIMESTAMP:
        return datetime.fromisoformat(value).replace(tzinfo=UTC)
    return value


def _rows_to_arrow(schema: StructType, rows: Rows) -> pa.Table:
    typed_rows = [
        {
            field.name: _coerce_value(row.get(field.name), field.dataType)
            for field in schema
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema))


def make_arrow_table(table: str, rows: Rows) -> pa.Table:
    """A raw table with the given values, null in all other columns, and ``row_no`` in the order of the rows."""
    return _rows_to_arrow(
        TABLE_SCHEMAS[table],
        [{"row_no": row_no, **row} for row_no, row in enumerate(rows, 1)],
    )


def raw(spark: SparkSession, table: str, *rows: Mapping[str, object]) -> DataFrame:
    """Build a raw table as a DataFrame. Dates, timestamps and decimals may be passed as strings."""
    return spark.createDataFrame(make_arrow_table(table, rows), TABLE_SCHEMAS[table])


def make_df(
    spark: SparkSession, ddl: str, rows: Sequence[Sequence[object]]
) -> DataFrame:
    """Build a small DataFrame from a DDL schema string and positional rows."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        _rows_to_arrow(schema, [dict(zip(schema.names, row)) for row in rows]), schema
    )


def values(df: DataFrame, *columns) -> list:
    """Collect rows in DataFrame order, as scalars for one column or tuples for multiple columns."""
    rows = df.select(*columns or df.columns).collect()
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]


def write_tables(data_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


_SAMPLE_DATES = [
    date(2024, 12, 26) + timedelta(days=n)
    for n in (*range(10), -3, -30, -55, -56, -90, -364, -371)
]
_FLAGS = ["Yes", "Yes", "Yes", "No", "No", "No", "yes", " NO\t", "Y", "", "Not asked"]
_NAMES = [
    "Ana",
    " ana ",
    "ANNA",
    "An",
    "Éna",
    "d'orvik",
    "KA-LUN",
    "Лёна",
    "𠮷田",
    "𠮷",
    "",
    " ",
    "nan",
    "x" * 51,
]
_CHANNELS = ["SMS", "sms ", "ChatApp", "Phone", "", "a letter handed over at the desk"]
_AMOUNTS = [
    "100",
    "100",
    "101",
    "101.01",
    "102.50",
    "0.50",
    "-2.50",
    "0",
    "999999.99",
    "-999999.99",
]
_RATES = [
    "0.8",
    "0.7999",
    "0.8125",
    "0.8135",
    "0.8995",
    "0.9",
    "0.5",
    "0.61",
    "0",
    "9.9999",
    "-0.0005",
]
_COUNTS = [0, 1, 2, 3, 7, 32, 80, -4, 2**31 - 1, -(2**31)]
_VALUE_POOLS = {
    "patient_id": ["P1"] * 12
    + [f"P{n}" for n in range(2, 20)]
    + [" p2 ", "p3", "\tP4", "", "P12345678901"],
    "staff_id": ["S1"] * 6 + [f"S{n}" for n in range(2, 12)] + ["s1", ""],
    "first_name": _NAMES,
    "last_name": [
        "Bo",
        "bo",
        "Boo",
        'says "call, then\r\nwrite"\n',
        "back\\slash\\",
        "#1",
        "\r",
        "",
    ],
    "staff_name": ["Vel"] * 8 + ["", 'Vel, "the second"', " two\nlines ", "NA"],
    "role": ["Nurse"] * 6 + ["Desk", "Desk", "nurse ", ""],
    "gender": ["Female", "F", "male ", "prefers not to say"],
    "specialty": ["Eyes"] * 4
    + ["Ear, Nose", "Skin", "eyes", "Eyes ", "", "null", "s" * 51],
    "status": ["Completed"] * 6
    + ["No-Show"] * 3
    + ["Cancelled", "completed", "Completed ", "", "nan"],
    "dob": ["1900-01-01"] * 3 + ["1980-02-29", "2025-01-01"],
    "age": [-5, 0, 44, 110, 111, 125],
    "lead_days": [-1, 0, 1, 3, 4, 7, 8, 14, 15, 18, 19, 30, 31, 999, 1000, 2**31 - 1],
    "avg_handle_time_min": ["8.1", "8.2", "14.0", "0", "9999.9"],
    **dict.fromkeys(
        ["appointment_date", "booking_date", "registration_date"], _SAMPLE_DATES
    ),
    "week_start": [
        date(2024, 11, 4) + timedelta(days=n)
        for n in (0, 2, 7, 14, 28, 35, 56, 62, 63, -520)
    ],
    **dict.fromkeys(
        ["insurance", "active", "follow_up_needed", "reminder_sent"], _FLAGS
    ),
    **dict.fromkeys(["preferred_channel", "channel_used"], _CHANNELS),
    **dict.fromkeys(["consultation_fee", "revenue"], _AMOUNTS),
    **dict.fromkeys(["sla_met_rate", "followup_rate"], _RATES),
    **dict.fromkeys(
        ["appointments_handled", "escalations", "followups_due", "followups_completed"],
        _COUNTS,
    ),
}
_BAD_FIELDS = [
    *(
        "NA",
        "N/A",
        "None",
        '"NULL"',
        '""',
        "3.0",
        "2.5",
        "-0",
        "007",
        "3000000000",
        "1e3",
        " 3",
        "+3",
        "3.",
        ".5",
        "٣",
    ),
    *(
        "1.230",
        "1.23456",
        "1000000",
        "2024-02-30",
        "2024-2-3",
        "0000-01-01",
        "2024-01-01 ",
        'a"b',
        '"a"b',
        '"',
        "a,b",
    ),
]


def _generate_delivery_lines(rng: random.Random, generate_row) -> list[dict]:
    def format_field(value: object, quote_all: bool) -> str:
        if rng.random() < 0.06:
            return rng.choice(_BAD_FIELDS)
        text = "" if value is None else str(value).replace("\r", "").replace("\n", "")
        return (
            '"' + text.replace('"', '""') + '"'
            if quote_all or "," in text or '"' in text
            else text
        )

    files = []
    for feed, schema in FEED_SCHEMAS.items():
        columns = schema.names
        extra_column = "revenue" if "age" in columns else "age"
        for header in (
            columns,
            rng.sample(columns, len(columns)),
            columns[:-1],
            ["note", *columns, columns[0], extra_column],
        ):
            quote_all = rng.random() < 0.3
            records = [
                {**generate_row(feed), "note": "seen", extra_column: "not a number"}
                for _ in range(25)
            ]
            lines = [
                ",".join(format_field(record[name], quote_all) for name in header)
                for record in records
            ]
            files.append((feed, [",".join(header), *lines, "", lines[0], lines[1][:9]]))
        lines = files[-1][1]
        files += [
            (feed, lines),
            (feed, lines[:1]),
            (feed, [""]),
            (feed, [None, lines[1]]),
            (feed, ['"a', lines[1]]),
        ]
    files.append(("unknown_feed", ["a,b", "1,2"]))
    return [
        {"feed": feed, "file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, (feed, lines) in enumerate(files)
        for line_no, text in enumerate(lines, 1)
        if text is not None
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate tables with nulls, duplicates, ties, variants, extreme values and a hot key on a third of the rows."""
    rng = random.Random(seed)

    def generate_appointment_id() -> str:
        return rng.choices(
            ["A1", f"A{rng.randrange(160)}", rng.choice(["", "a1", "A" + "9" * 19])],
            [10, 19, 1],
        )[0]

    def generate_timestamp() -> datetime:
        offset = timedelta(
            days=rng.choice([-2, -1, 0, 1, 2, 30, 31]),
            hours=rng.choice([0, 0, 0, 6, 23]),
        )
        return (
            datetime(2024, 12, 1, tzinfo=UTC)
            + offset
            + timedelta(microseconds=rng.choice([0, 0, 1, -1]))
        )

    def generate_row(table: str) -> dict:
        record = {
            "source": "feed",
            "change_type": rng.choice(["insert", "update", "delete", "Delete"]),
        }
        for field in TABLE_SCHEMAS[table]:
            if field.dataType == TIMESTAMP:
                record[field.name] = generate_timestamp()
            elif field.name in _VALUE_POOLS or (
                field.dataType == TEXT and field.name.endswith("appointment_id")
            ):
                value = (
                    rng.choice(_VALUE_POOLS[field.name])
                    if field.name in _VALUE_POOLS
                    else generate_appointment_id()
                )
                record[field.name] = None if rng.random() < 0.07 else value
        return record

    row_counts = {"patient_records": 120, "appointment_updates": 200, "rebookings": 120}
    tables = {
        table: [generate_row(table) for _ in range(row_counts.get(table, 400))]
        for table in (*FEED_SCHEMAS, *row_counts)
    }
    for index, patient in enumerate(tables["patient_records"][:70]):
        patient["patient_id"] = f"P{20 + index // 2}"
    for change, update_id in zip(
        tables["appointment_updates"], rng.sample(range(1000), 200)
    ):
        change["update_id"] = update_id
    for event in (*tables["appointment_updates"], *tables["rebookings"]):
        event["appointment_id"] = generate_appointment_id()
    for table, rows in tables.items():
        rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 10)
        row_numbers = rng.sample(
            range(10 * len(rows_with_duplicates)), len(rows_with_duplicates)
        )
        tables[table] = [
            {**record, "row_no": row_no}
            for record, row_no in zip(rows_with_duplicates, row_numbers)
        ]
    fees = [
        {"specialty": name, "standard_fee": fee}
        for name, fee in (("Eyes", 100), ("", -0.5), ("Unused", 7))
    ]
    return {
        **tables,
        "extract_lines": _generate_delivery_lines(rng, generate_row),
        "fee_schedule": fees,
    }
