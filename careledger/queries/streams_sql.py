"""DuckDB SQL equivalents of the streaming output tables after all input has been processed."""

from careledger.queries.shared_sql import (
    COMPLETED,
    FOLLOWUP_DUE,
    NO_SHOW,
    DISCREPANCY_FLAGS,
    PATIENT_NAME,
    CLEANED_PATIENTS,
    UNNEST_ISSUE_TYPES,
    count_where,
    latest,
    monday,
    money,
)

STREAM_APPOINTMENT_STATE = f"""
SELECT appointment_id, update_id AS last_update_id, updated_at AS last_updated_at, change_type = 'delete' AS is_deleted,
       if(is_deleted, NULL, patient_id) AS patient_id, if(is_deleted, NULL, appointment_date) AS appointment_date,
       if(is_deleted, NULL, status) AS status,
       if(is_deleted, NULL, if({COMPLETED}, consultation_fee, 0))::DECIMAL(8, 2) AS revenue
FROM {latest("appointment_updates", "updated_at, update_id")}"""

STREAM_WEEKLY_KPIS = f"""
SELECT {monday("appointment_date")} AS week_start, count(*) AS total_appts, {count_where(COMPLETED)} AS completed,
       {count_where(NO_SHOW)} AS no_shows, {money("revenue")} AS revenue_aed,
       100 * no_shows / total_appts AS no_show_pct
FROM {latest("operational_logs", "logged_at, status, revenue, appointment_date")}
WHERE appointment_date IS NOT NULL GROUP BY 1"""

STREAM_REPEAT_NO_SHOW_ALERTS = f"""
SELECT patient_id, count(*) AS total_noshows, list(missed_at ORDER BY missed_at)[2] AS alerted_at,
       max(missed_at) AS last_noshow_at
FROM (SELECT patient_id, min(logged_at) AS missed_at FROM operational_logs
      WHERE {NO_SHOW} AND patient_id IS NOT NULL AND appointment_id IS NOT NULL GROUP BY patient_id, appointment_id)
GROUP BY 1 HAVING count(*) > 1"""

STREAM_FOLLOWUP_QUEUE = f"""
SELECT v.*, {PATIENT_NAME} AS patient_name, preferred_channel
FROM (SELECT appointment_id, patient_id, min(logged_at) AS queued_at FROM operational_logs
      WHERE {FOLLOWUP_DUE} AND appointment_id IS NOT NULL GROUP BY 1, 2) v
LEFT JOIN {CLEANED_PATIENTS} USING (patient_id)"""

STREAM_SCHEDULING_CONFLICTS = f"""
SELECT patient_id, appointment_date, count(DISTINCT appointment_id) AS same_day_visits,
       min(appointment_id) AS first_appointment_id, max(appointment_id) AS last_appointment_id
FROM operational_logs WHERE {COMPLETED} AND patient_id IS NOT NULL AND appointment_date IS NOT NULL
GROUP BY 1, 2 HAVING same_day_visits > 1"""

STREAM_CRM_FEED_HEALTH = f"""
WITH placed AS (
    SELECT *, (floor(epoch_us(synced_at) / 21600e6)::BIGINT - unnest([0, 1, 2, 3])) * 21600 AS opens FROM crm_exports)
SELECT to_timestamp(opens) AS window_start, to_timestamp(opens + 86400) AS window_end, count(*) AS row_count,
       {count_where("status IS NULL")} AS missing_status, {count_where("revenue IS NULL")} AS missing_revenue,
       100 * missing_status / row_count AS missing_status_pct,
       max(make_timestamp(epoch_us(synced_at))::DATE - appointment_date)::INT AS max_delay_days
FROM placed GROUP BY opens"""

STREAM_RECONCILIATION = f"""
SELECT DISTINCT appointment_id, logged_at, {UNNEST_ISSUE_TYPES} AS issue_type FROM (
    SELECT o.appointment_id, logged_at, {DISCREPANCY_FLAGS}
    FROM operational_logs o LEFT JOIN crm_exports c
        ON c.appointment_id = o.appointment_id AND abs(epoch_us(synced_at) - epoch_us(logged_at)) <= 86400000000
    WHERE o.appointment_id IS NOT NULL)"""
