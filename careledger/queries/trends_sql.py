"""DuckDB SQL equivalents of the volume trend queries."""

from careledger.queries.shared_sql import (
    COMPLETED,
    DEDUPLICATED_APPOINTMENTS,
    NO_SHOW,
    count_where,
    monday,
    money,
    month,
)

KPI_CUBE = f"""
SELECT grouping(month_start) = 1 AS all_months, grouping(specialty) = 1 AS all_specialties,
       grouping(channel_used) = 1 AS all_channels, month_start, specialty, channel_used, count(*) AS total_appts,
       {count_where(COMPLETED)} AS completed, {count_where(NO_SHOW)} AS no_shows,
       {money("consultation_fee", COMPLETED)} AS revenue_aed, {money("consultation_fee", NO_SHOW)} AS lost_fees_aed,
       100 * no_shows / total_appts AS no_show_pct
FROM (SELECT *, {month("appointment_date")} AS month_start FROM {DEDUPLICATED_APPOINTMENTS})
GROUP BY CUBE (month_start, specialty, channel_used) HAVING count(*) > 0"""

SPECIALTY_WEEKLY_TREND = f"""
WITH dated AS (
    SELECT specialty, {monday("appointment_date")} AS week_start, status, 1 AS present FROM {DEDUPLICATED_APPOINTMENTS}
    WHERE specialty IS NOT NULL AND appointment_date IS NOT NULL),
calendar AS (SELECT generate_series(min(week_start), max(week_start), INTERVAL 7 DAY) FROM dated),
spine AS (SELECT specialty, unnest((FROM calendar))::DATE AS week_start FROM (SELECT DISTINCT specialty FROM dated)),
series AS (
    SELECT specialty, week_start, count(present) AS total_appts, {count_where(NO_SHOW)} AS no_shows
    FROM spine LEFT JOIN dated USING (specialty, week_start) GROUP BY 1, 2)
SELECT *, total_appts - lag(total_appts) OVER weeks AS change_on_week,
       lag(total_appts, 52) OVER weeks AS year_ago_appts,
       100 * sum(no_shows) OVER recent / nullif(sum(total_appts) OVER recent, 0) AS no_show_pct_12w
FROM series
WINDOW weeks AS (PARTITION BY specialty ORDER BY week_start), recent AS (weeks ROWS 11 PRECEDING)"""

BOOKING_BACKLOG = f"""
SELECT specialty, backlog_date, count(*) AS waiting, {money("consultation_fee")} AS waiting_fees_aed
FROM (SELECT specialty, consultation_fee,
             unnest(range(booking_date, appointment_date, INTERVAL 1 DAY))::DATE AS backlog_date
      FROM {DEDUPLICATED_APPOINTMENTS} WHERE specialty IS NOT NULL AND booking_date < appointment_date)
GROUP BY 1, 2"""
