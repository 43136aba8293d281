"""DuckDB SQL equivalents of the batch job outputs."""

from careledger.queries import (
    analytics_sql,
    cleaning_sql,
    followups_sql,
    quality_sql,
    reconciliation_sql,
    reports_sql,
)
from careledger.schemas import CLEAN_LAYER_SCHEMAS, FEED_SCHEMAS, VARCHAR_LENGTHS

# Clean layer table name -> (query, column count, control total column).
_CLEAN_LAYER = {
    "patients_clean": (cleaning_sql.CLEAN_PATIENTS, 10, "age"),
    "appointments_clean": (cleaning_sql.CLEAN_APPOINTMENTS, 21, "is_completed"),
    "staff_clean": (cleaning_sql.CLEAN_STAFF, 16, "appointments_handled"),
    "weekly_summary": (reports_sql.WEEKLY_SUMMARY, 9, "revenue_aed"),
    "specialty_summary": (reports_sql.SPECIALTY_SUMMARY, 7, "total_revenue"),
    "staff_summary": (reports_sql.STAFF_SUMMARY, 8, "total_escalations"),
}
_TABS = {
    "weekly_kpis": reports_sql.RECENT_WEEKS,
    "specialty_summary": reports_sql.SPECIALTY_SUMMARY,
    "staff_summary": reports_sql.STAFF_SUMMARY,
}
_OUTPUTS_BY_STEP = {
    1: {name: query for name, (query, _, _) in _CLEAN_LAYER.items()},
    2: {"reconciliation_report": reconciliation_sql.ISSUE_LOG},
    3: {**_TABS, "followup_actions": followups_sql.FOLLOWUP_ACTIONS},
    4: _TABS,
}

_RAW_SIZES = f"SELECT 'raw' AS stage, *, NULL::BIGINT AS control_total FROM ({quality_sql.STAGE_COUNTS})"

CLEAN_TRANSFORM_JOB = _RAW_SIZES + "".join(
    f" UNION ALL SELECT 'clean', '{name}', count(*), {column_count}, coalesce(sum({control_column}), 0)::BIGINT FROM ({query})"
    for name, (query, column_count, control_column) in _CLEAN_LAYER.items()
)

FULL_REPORTING_RUN = " UNION ALL ".join(
    f"SELECT {step_no} AS step_no, '{name}' AS output_name, count(*) AS row_count FROM ({query})"
    for step_no, outputs in _OUTPUTS_BY_STEP.items()
    for name, query in outputs.items()
)


def _display_value_sql(column: str) -> str:
    if "revenue" in column or "fee" in column:
        return f"format('{{:,}}', {column})"
    if column.endswith(("_rate", "_pct")):
        return f"printf('%.1f%%', {column})"
    return (
        f"printf('%.1f', {column})"
        if column.startswith("avg_")
        else f"{column}::VARCHAR"
    )


def _sheet_cells_sql(sheet: str, query: str, columns: str) -> str:
    cells = (
        f"{{column_no: {column_no}, column_name: '{column}', display: {_display_value_sql(column)}}}"
        for column_no, column in enumerate(columns.split(), 1)
    )
    return f"SELECT '{sheet}' AS sheet, position, unnest([{', '.join(cells)}], recursive := true) FROM ({query})"


_STAFF_COLUMNS = "staff_id staff_name role total_appts_handled avg_sla_pct total_escalations avg_followup_pct avg_handle_min"

WORKBOOK_REPORT_JOB = " UNION ALL ".join(
    [
        _sheet_cells_sql(
            "Weekly KPIs",
            reports_sql.WEEKLY_KPI_SHEET,
            "week total_appts completed no_shows no_show_rate completion_rate revenue_aed avg_lead_days",
        ),
        _sheet_cells_sql(
            "Specialty Summary",
            reports_sql.SPECIALTY_SHEET,
            "specialty total_appts completed no_shows no_show_rate total_revenue avg_fee",
        ),
        _sheet_cells_sql("Staff Performance", reports_sql.STAFF_SHEET, _STAFF_COLUMNS),
        _sheet_cells_sql(
            "Follow-Up Actions",
            followups_sql.FOLLOWUP_ACTIONS,
            "appointment_id patient_id patient_name specialty appointment_date days_since preferred_channel action",
        ),
    ]
)


_CSV_QUOTE_LAMBDA = r"""lambda text: if(regexp_matches(text, '[,"\r\n]'), '"' || replace(text, '"', '""') || '"', text)"""


def _csv_lines_sql(tab: str, query: str, columns: str) -> str:
    field_exprs = ", ".join(
        f"coalesce({column}::VARCHAR, '')" for column in columns.split()
    )
    return f"""
        SELECT '{tab}' AS tab, 0 AS position, '{",".join(columns.split())}' AS csv_line
        UNION ALL SELECT '{tab}', position, array_to_string(list_transform([{field_exprs}], {_CSV_QUOTE_LAMBDA}), ',') FROM ({query})"""


PUBLISH_REPORTS_JOB = " UNION ALL ".join(
    [
        _csv_lines_sql(
            "Weekly KPIs",
            reports_sql.WEEKLY_KPI_SHEET,
            "year week total_appts completed no_shows revenue_aed avg_lead_days no_show_rate completion_rate",
        ),
        _csv_lines_sql(
            "Specialty Summary",
            reports_sql.SPECIALTY_SHEET,
            "specialty total_appts completed no_shows total_revenue avg_fee no_show_rate",
        ),
        _csv_lines_sql("Staff Performance", reports_sql.STAFF_SHEET, _STAFF_COLUMNS),
    ]
)


def _exceeds_width_sql(table: str) -> str:
    return " OR ".join(
        f"length({name}) > {VARCHAR_LENGTHS[name]}"
        for name in FEED_SCHEMAS[table].names
        if name in VARCHAR_LENGTHS
    )


def _load_outcome_sql(key: str) -> str:
    return f"coalesce(fault, if(row_no = min(row_no) OVER (PARTITION BY {key}, fault), 'loaded', 'duplicate_key'))"


_CONSTRAINT_CHECK_CTES = f"""
WITH patients AS (
    SELECT *, {_load_outcome_sql("patient_id")} AS outcome FROM (
        SELECT *, CASE WHEN {_exceeds_width_sql("patient_records")} THEN 'too_long' WHEN patient_id IS NULL THEN 'null_key'
                  END AS fault
        FROM patient_records)),
appointments AS (
    SELECT *, {_load_outcome_sql("appointment_id")} AS outcome FROM (
        SELECT *, CASE WHEN {_exceeds_width_sql("appointment_logs")} THEN 'too_long' WHEN appointment_id IS NULL THEN 'null_key'
                       WHEN patient_id IS NOT NULL
                        AND patient_id NOT IN (SELECT patient_id FROM patients WHERE outcome = 'loaded') THEN 'orphan'
                  END AS fault
        FROM appointment_logs))"""

LOAD_SQL_TABLES = f"""{_CONSTRAINT_CHECK_CTES}
SELECT table_name, outcome, count(*) AS row_count FROM (
    SELECT 'patient_records' AS table_name, outcome FROM patients
    UNION ALL SELECT 'appointment_logs', outcome FROM appointments
    UNION ALL SELECT 'staff_performance', if({_exceeds_width_sql("staff_performance")}, 'too_long', 'loaded')
    FROM staff_performance)
GROUP BY 1, 2"""

# Report name -> (query, ORDER BY clause). DuckDB sorts nulls last.
_STANDING_REPORTS = {
    "iso_weekly_kpis": (analytics_sql.ISO_WEEKLY_KPIS, "year_week DESC"),
    "specialty_performance": (
        analytics_sql.SPECIALTY_PERFORMANCE,
        "total_revenue_aed DESC, specialty",
    ),
    "staff_sla_league": (
        analytics_sql.STAFF_SLA_LEAGUE,
        "avg_sla_pct DESC, staff_id, staff_name, role",
    ),
    "oldest_followup_gaps": (
        followups_sql.OLDEST_FOLLOWUP_GAPS,
        "appointment_date, appointment_id",
    ),
    "no_show_by_lead_bucket": (
        analytics_sql.NO_SHOW_BY_LEAD_BUCKET,
        "no_show_rate_pct DESC, lead_bucket",
    ),
    "monthly_revenue": (analytics_sql.MONTHLY_REVENUE, "year, month"),
    "repeat_no_shows": (
        analytics_sql.REPEAT_NO_SHOWS,
        "total_noshows DESC, patient_id",
    ),
}
_REPORT_LINES = " UNION ALL ".join(
    f"""SELECT '{name}' AS report, (row_number() OVER (ORDER BY {order_by}))::INT AS position, array_to_string(
            list_transform([unpack(coalesce(COLUMNS(*)::VARCHAR, ''))], {_CSV_QUOTE_LAMBDA}), ',') AS csv_line FROM ({query})"""
    for name, (query, order_by) in _STANDING_REPORTS.items()
)
SQL_REPORTING_RUN = f"""{_CONSTRAINT_CHECK_CTES},
weeks AS (FROM staff_performance WHERE ({_exceeds_width_sql("staff_performance")}) IS NOT TRUE)
FROM (
    WITH patient_records AS (FROM patients WHERE outcome = 'loaded'),
         appointment_logs AS (FROM appointments WHERE outcome = 'loaded'),
         staff_performance AS (FROM weeks)
    {_REPORT_LINES})"""

_DELIVERED_FILES = {
    **{
        f"data/cleaned/{name}": (query, CLEAN_LAYER_SCHEMAS[name].names)
        for name, query in _OUTPUTS_BY_STEP[1].items()
    },
    **{
        f"reports/{name}": (
            query,
            CLEAN_LAYER_SCHEMAS[name.replace("kpis", "summary")].names,
        )
        for name, query in _TABS.items()
    },
    "reports/reconciliation_report": (
        reconciliation_sql.ISSUE_LOG,
        ["appointment_id", "issue_type", "detail"],
    ),
}
DELIVER_REPORT_FILES = f"""
SELECT 'reports/reconciliation_summary.txt' AS location, NULL::VARCHAR AS header, NULL::BIGINT AS row_count,
       coalesce(string_agg(summary_line, chr(10) ORDER BY position), '') AS breakdown
FROM ({reconciliation_sql.RECONCILIATION_SUMMARY})""" + "".join(
    f" UNION ALL SELECT '{path}.csv', '{','.join(header)}', count(*), NULL FROM ({query})"
    for path, (query, header) in _DELIVERED_FILES.items()
)
