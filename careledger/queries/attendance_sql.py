"""DuckDB SQL for the attendance queries."""

from careledger.queries.shared_sql import (
    COMPLETED,
    DEDUPLICATED_APPOINTMENTS,
    FOLLOWUP_GAP,
    NO_SHOW,
    CLEANED_PATIENTS,
    count_where,
    money,
    month,
    tidied,
)

PATIENT_PROFILE = f"""
WITH favourites AS (
    SELECT patient_id, specialty AS main_specialty FROM {DEDUPLICATED_APPOINTMENTS} WHERE {COMPLETED} AND specialty IS NOT NULL
    GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY count(*) DESC, specialty) = 1)
SELECT p.patient_id, age, insurance, count(a.patient_id) AS total_appts, {count_where(COMPLETED)} AS completed,
       {count_where(NO_SHOW)} AS no_shows, {money("consultation_fee", COMPLETED)} AS revenue_aed,
       {count_where(FOLLOWUP_GAP)} AS followup_gaps, max(appointment_date) FILTER ({COMPLETED}) AS last_visit,
       main_specialty, no_shows >= 2 AS retention_risk
FROM {CLEANED_PATIENTS} p
LEFT JOIN {DEDUPLICATED_APPOINTMENTS} a ON a.patient_id = p.patient_id LEFT JOIN favourites f ON f.patient_id = p.patient_id
WHERE p.patient_id IS NOT NULL GROUP BY 1, 2, 3, main_specialty"""

COHORT_RETENTION = f"""
WITH visits AS (
    SELECT *, min({month("appointment_date")}) OVER (PARTITION BY patient_id) AS cohort_month FROM {DEDUPLICATED_APPOINTMENTS}
    WHERE {COMPLETED} AND patient_id IS NOT NULL AND appointment_date IS NOT NULL),
cohorts AS (SELECT cohort_month, count(DISTINCT patient_id) AS cohort_size FROM visits GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, appointment_date)::INT AS months_since, cohort_size,
       count(DISTINCT patient_id) AS active_patients, active_patients / cohort_size AS retention,
       {money("consultation_fee")} AS revenue_aed
FROM visits JOIN cohorts USING (cohort_month) GROUP BY 1, 2, 3"""

REMINDER_EFFECT = f"""
SELECT channel, channel = preferred_channel AS is_preferred,
       {count_where("reminder_sent = 'Yes'")} AS reminded, {count_where("reminder_sent = 'No'")} AS not_reminded,
       avg(100 * ({NO_SHOW})::INT) FILTER (reminder_sent = 'Yes') AS reminded_no_show_pct,
       avg(100 * ({NO_SHOW})::INT) FILTER (reminder_sent = 'No') AS not_reminded_no_show_pct
FROM (SELECT *, {tidied("channel_used")} AS channel FROM {DEDUPLICATED_APPOINTMENTS}) LEFT JOIN {CLEANED_PATIENTS} USING (patient_id)
WHERE ({COMPLETED} OR {NO_SHOW}) AND reminder_sent IN ('Yes', 'No') GROUP BY 1, 2"""

NO_SHOW_HISTORY_AT_BOOKING = f"""
SELECT b.appointment_id, b.patient_id, b.booking_date,
       {count_where(f"h.{COMPLETED}")} AS prior_completed, {count_where(f"h.{NO_SHOW}")} AS prior_no_shows,
       prior_no_shows / nullif(prior_completed + prior_no_shows, 0) AS prior_no_show_share,
       prior_no_shows >= 2 AS repeat_no_show
FROM {DEDUPLICATED_APPOINTMENTS} b LEFT JOIN {DEDUPLICATED_APPOINTMENTS} h
    ON h.patient_id = b.patient_id AND h.appointment_date < b.booking_date
   AND h.appointment_id IS DISTINCT FROM b.appointment_id
WHERE b.patient_id IS NOT NULL AND b.booking_date IS NOT NULL GROUP BY 1, 2, 3"""
