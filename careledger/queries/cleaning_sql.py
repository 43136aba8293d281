"""DuckDB SQL for the cleaning queries."""

from careledger.queries.shared_sql import (
    COMPLETED,
    DEDUPLICATED_APPOINTMENTS,
    NO_SHOW,
    CLEANED_PATIENTS,
    NORMALIZED_PATIENTS,
    WEEK_LABEL,
    divide_half_even,
)

_REVENUE = f"(CASE WHEN {COMPLETED} THEN consultation_fee ELSE 0 END)::DECIMAL(8, 2) AS revenue"
_STATUS_FLAG_COLUMNS = f"(({NO_SHOW}) IS TRUE)::INT AS is_no_show, (({COMPLETED}) IS TRUE)::INT AS is_completed"

CLEAN_PATIENTS = f"SELECT * FROM {CLEANED_PATIENTS}"

CLEAN_APPOINTMENTS = f"""
SELECT * REPLACE (CASE WHEN lead_days < 0 THEN 0 ELSE lead_days END AS lead_days, {_REVENUE}),
       month(appointment_date)::INT AS month, strftime(appointment_date, '%b') AS month_name,
       year(appointment_date)::INT AS year, {WEEK_LABEL} AS week, quarter(appointment_date)::INT AS quarter,
       dayname(appointment_date) AS day_of_week, {_STATUS_FLAG_COLUMNS},
       CASE WHEN lead_days BETWEEN 1 AND 3 THEN 'Same-week' WHEN lead_days BETWEEN 4 AND 7 THEN '1 week'
            WHEN lead_days BETWEEN 8 AND 14 THEN '2 weeks' WHEN lead_days BETWEEN 15 AND 30 THEN '1 month'
            WHEN lead_days BETWEEN 31 AND 999 THEN '30+ days' END AS lead_bucket
FROM {DEDUPLICATED_APPOINTMENTS}"""

CLEAN_STAFF = f"""
SELECT *, month(week_start)::INT AS month, strftime(week_start, '%b') AS month_name, year(week_start)::INT AS year,
       {divide_half_even("100 * sla_met_rate", digits=1)} AS sla_met_pct,
       {divide_half_even("100 * followup_rate", digits=1)} AS followup_pct
FROM staff_performance"""

DEDUP_FIRST = """
SELECT * FROM appointment_logs WHERE row_no IN (SELECT min(row_no) FROM appointment_logs GROUP BY appointment_id)"""

NORMALIZE_STRINGS = f"SELECT * FROM {NORMALIZED_PATIENTS}"

RECOGNIZE_REVENUE = f"SELECT * REPLACE ({_REVENUE}) FROM appointment_logs"

STATUS_FLAGS = f"SELECT *, {_STATUS_FLAG_COLUMNS} FROM appointment_logs"
