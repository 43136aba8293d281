"""DuckDB SQL equivalents of the summary and report sheet queries."""

from careledger.queries.cleaning_sql import CLEAN_STAFF
from careledger.queries.shared_sql import (
    COMPLETED,
    DEDUPLICATED_APPOINTMENTS,
    NO_SHOW,
    count_where,
    divide_half_even,
    money,
    build_weekly_summary_sql,
)

WEEKLY_SUMMARY = build_weekly_summary_sql(DEDUPLICATED_APPOINTMENTS)

RECENT_WEEKS = f"""
SELECT * FROM (SELECT * FROM ({WEEKLY_SUMMARY}) ORDER BY year DESC, week DESC LIMIT 12) ORDER BY year, week"""

WEEKLY_KPI_SHEET = f"""
WITH weeks AS (SELECT *, round(no_show_rate * 10) AS rate FROM ({RECENT_WEEKS})),
     scale AS (SELECT *, min(rate) OVER () AS low, median(rate) OVER () AS mid, max(rate) OVER () AS high FROM weeks)
SELECT (row_number() OVER (ORDER BY year, week))::INT AS position, * EXCLUDE (rate, low, mid, high),
       CASE WHEN rate = mid THEN 0.5 WHEN rate < mid THEN (rate - low) / (mid - low) / 2
            ELSE 1 - (high - rate) / (high - mid) / 2 END AS no_show_heat
FROM scale"""

WEEKLY_VOLUME_SERIES = (
    f"SELECT position, week, total_appts FROM ({WEEKLY_KPI_SHEET}) ORDER BY position"
)

_SPECIALTY_TOTALS = f"""(
    SELECT specialty, count(appointment_id) AS total_appts, {count_where(COMPLETED)} AS completed,
           {count_where(NO_SHOW)} AS no_shows, {money("consultation_fee", COMPLETED)} AS earned,
           {divide_half_even("earned")} AS total_revenue,
           {divide_half_even("sum(consultation_fee)", "count(consultation_fee)")} AS avg_fee,
           {divide_half_even("100 * no_shows", "total_appts", 1)} AS no_show_rate
    FROM {DEDUPLICATED_APPOINTMENTS} WHERE specialty IS NOT NULL GROUP BY specialty)"""

SPECIALTY_SUMMARY = f"SELECT * EXCLUDE (earned) FROM {_SPECIALTY_TOTALS} ORDER BY earned DESC, specialty"

SPECIALTY_SHEET = f"""
SELECT (row_number() OVER (ORDER BY earned DESC, specialty))::INT AS position, * EXCLUDE (earned, low, high),
       CASE WHEN low = high THEN 1 ELSE (total_revenue - low) / (high - low) END AS revenue_bar
FROM (SELECT *, min(total_revenue) OVER () AS low, max(total_revenue) OVER () AS high FROM {_SPECIALTY_TOTALS})"""

STAFF_SUMMARY = f"""
SELECT staff_id, staff_name, role, coalesce(sum(appointments_handled), 0)::BIGINT AS total_appts_handled,
       {divide_half_even("sum(sla_met_pct::DECIMAL(6, 1))", "count(sla_met_pct)", 1)} AS avg_sla_pct,
       coalesce(sum(escalations), 0)::BIGINT AS total_escalations,
       {divide_half_even("sum(followup_pct::DECIMAL(6, 1))", "count(followup_pct)", 1)} AS avg_followup_pct,
       {divide_half_even("sum(avg_handle_time_min)", "count(avg_handle_time_min)", 1)} AS avg_handle_min
FROM ({CLEAN_STAFF}) WHERE staff_id IS NOT NULL AND staff_name IS NOT NULL AND role IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY avg_sla_pct DESC NULLS LAST, 1, 2, 3"""

STAFF_SHEET = f"""
SELECT (row_number() OVER (ORDER BY avg_sla_pct DESC NULLS LAST, staff_id, staff_name, role))::INT AS position, *,
       CASE WHEN avg_sla_pct < 80 THEN 'red' WHEN avg_sla_pct < 90 THEN 'amber' WHEN avg_sla_pct >= 90 THEN 'green'
       END AS sla_band
FROM ({STAFF_SUMMARY})"""

QUALITY_SNAPSHOT = f"""
SELECT count(*) AS total_appts, {divide_half_even(f"100 * {count_where(NO_SHOW)}", "count(*)", 1)} AS no_show_rate_pct,
       {divide_half_even(money("consultation_fee", COMPLETED))} AS total_revenue,
       min(appointment_date) AS first_date, max(appointment_date) AS last_date
FROM {DEDUPLICATED_APPOINTMENTS}"""
