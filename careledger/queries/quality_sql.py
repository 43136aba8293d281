"""DuckDB SQL equivalents of the data quality checks on the extracts."""

from careledger.queries.shared_sql import (
    AS_OF,
    count_where,
    divide_half_even,
    strip_whitespace,
)
from careledger.schemas import BUSINESS_KEYS, FEED_SCHEMAS, TABLE_SCHEMAS, TEXT

STAGE_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count, {len(TABLE_SCHEMAS[table])} AS column_count FROM {table}"
    for table in FEED_SCHEMAS
)


def _column_profile_sql(table: str, column: str, is_text: bool) -> str:
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
               (SELECT coalesce(max(n), 0) FROM (SELECT count({column}) AS n FROM {table} GROUP BY {column}))
                   AS top_count,
               ({f"max(length({column}))" if is_text else "NULL"})::INT AS max_length,
               ({count_where(f"{strip_whitespace(column)} != {column}") if is_text else "NULL"})::BIGINT AS padded_count
        FROM {table}"""


COLUMN_PROFILE = " UNION ALL ".join(
    _column_profile_sql(table, field.name, field.dataType == TEXT)
    for table in FEED_SCHEMAS
    for field in TABLE_SCHEMAS[table]
)

KEY_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {key} AS key_value, if({key} IS NULL, 'null_key', 'duplicate_key') AS violation,
               count(*) AS row_count
        FROM {table} GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1"""
    for table, key in BUSINESS_KEYS.items()
)

ORPHAN_APPOINTMENTS = f"""
SELECT row_no, appointment_id, patient_id, appointment_date,
       EXISTS (FROM patient_records p WHERE upper({strip_whitespace("p.patient_id")}) = upper({strip_whitespace("a.patient_id")}))
           AS fixable
FROM appointment_logs a
WHERE patient_id IS NOT NULL AND NOT EXISTS (FROM patient_records p WHERE p.patient_id = a.patient_id)"""

_FOLLOWUP_RATE = divide_half_even(
    "followups_completed::BIGINT * sign(followups_due)", "abs(followups_due::BIGINT)", 4
)

DERIVED_VALUE_AUDIT = f"""
WITH audited (table_name, column_name, record_id, record_date, stored_value, expected_value) AS (
    SELECT 'patient_records', 'age', patient_id, dob, age::DECIMAL(14, 4), floor(({AS_OF} - dob) / 365)::DECIMAL(14, 4)
    FROM patient_records
    UNION ALL SELECT 'appointment_logs', 'lead_days', appointment_id, appointment_date, lead_days::DECIMAL(14, 4),
                     (appointment_date - booking_date)::DECIMAL(14, 4)
    FROM appointment_logs
    UNION ALL SELECT 'staff_performance', 'followup_rate', staff_id, week_start, followup_rate::DECIMAL(14, 4),
                     {_FOLLOWUP_RATE}::DECIMAL(14, 4)
    FROM staff_performance)
SELECT * FROM audited WHERE expected_value IS NOT NULL AND stored_value IS DISTINCT FROM expected_value"""
