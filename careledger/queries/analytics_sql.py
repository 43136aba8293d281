"""DuckDB SQL for the standard analytics reports."""

from careledger.queries.shared_sql import COMPLETED, NO_SHOW, divide_half_up

_COMPLETED_COUNT = f"sum(({COMPLETED})::INT)::BIGINT AS completed"
_NO_SHOW_METRICS = f"""
    sum(({NO_SHOW})::INT)::BIGINT AS no_shows, {divide_half_up("100 * no_shows", "count(status)", 1)} AS no_show_rate_pct"""
_TOTAL_REVENUE = divide_half_up("sum(revenue)")

ISO_WEEKLY_KPIS = f"""
SELECT (isoyear(appointment_date) * 100 + week(appointment_date))::INT AS year_week,
       min(appointment_date) AS week_start, count(*) AS total_appts, {_COMPLETED_COUNT}, {_NO_SHOW_METRICS},
       {_TOTAL_REVENUE} AS revenue_aed
FROM appointment_logs GROUP BY 1 ORDER BY 1 DESC NULLS LAST LIMIT 12"""

SPECIALTY_PERFORMANCE = f"""
SELECT specialty, count(*) AS total_appts, {_COMPLETED_COUNT}, {_NO_SHOW_METRICS}, {_TOTAL_REVENUE} AS total_revenue_aed,
       {divide_half_up("sum(consultation_fee)", "count(consultation_fee)")} AS avg_fee_aed
FROM appointment_logs GROUP BY 1 ORDER BY total_revenue_aed DESC NULLS LAST, 1"""

STAFF_SLA_LEAGUE = f"""
SELECT staff_id, staff_name, role, sum(appointments_handled)::BIGINT AS total_handled,
       {divide_half_up("100 * sum(sla_met_rate)", "count(sla_met_rate)", 1)} AS avg_sla_pct,
       sum(escalations)::BIGINT AS total_escalations,
       {divide_half_up("100 * sum(followup_rate)", "count(followup_rate)", 1)} AS avg_followup_pct
FROM staff_performance GROUP BY 1, 2, 3 ORDER BY avg_sla_pct DESC NULLS LAST, 1, 2, 3 LIMIT 10"""

NO_SHOW_BY_LEAD_BUCKET = f"""
SELECT CASE WHEN lead_days < 4 THEN 'Same-week' WHEN lead_days BETWEEN 4 AND 7 THEN '1 week'
            WHEN lead_days BETWEEN 8 AND 14 THEN '2 weeks' WHEN lead_days BETWEEN 15 AND 30 THEN '1 month'
            ELSE '30+ days' END AS lead_bucket,
       count(*) AS total_appts, {_NO_SHOW_METRICS}
FROM appointment_logs GROUP BY 1 ORDER BY no_show_rate_pct DESC NULLS LAST, 1"""

MONTHLY_REVENUE = f"""
SELECT year(appointment_date)::INT AS year, month(appointment_date)::INT AS month,
       strftime(appointment_date, '%b %Y') AS period, count(*) AS total_appts, {_TOTAL_REVENUE} AS revenue_aed
FROM appointment_logs GROUP BY 1, 2, 3 ORDER BY 1 NULLS FIRST, 2"""

REPEAT_NO_SHOWS = f"""
SELECT patient_id, count(*) AS total_noshows, max(appointment_date) AS last_noshow_date
FROM appointment_logs WHERE {NO_SHOW} GROUP BY 1 HAVING count(*) > 1 ORDER BY 2 DESC, 1"""
