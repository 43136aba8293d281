"""DuckDB SQL for the enrichment queries."""

from careledger.queries.shared_sql import (
    COMPLETED,
    DEDUPLICATED_APPOINTMENTS,
    CLEANED_PATIENTS,
)

_EXTRACT_COLUMNS = (
    "appointment_id, patient_id, specialty, appointment_date, status, revenue"
)

SOURCE_EXTRACTS = f"""
SELECT 'OPS' AS source, {_EXTRACT_COLUMNS}, follow_up_needed FROM appointment_logs
UNION ALL SELECT 'CRM', {_EXTRACT_COLUMNS}, NULL FROM appointment_logs"""

NO_SHOW_RISK_FLAGS = f"""
SELECT appointment_id, patient_id, lead_days, insurance, (lead_days > 18 AND insurance = 'No') IS TRUE AS at_risk
FROM {DEDUPLICATED_APPOINTMENTS} LEFT JOIN {CLEANED_PATIENTS} USING (patient_id)"""

APPLY_FEE_SCHEDULE = f"""
SELECT appointment_id, specialty, status, consultation_fee, standard_fee,
       if({COMPLETED}, standard_fee, 0)::DECIMAL(8, 2) AS expected_revenue,
       (consultation_fee - standard_fee)::DECIMAL(9, 2) AS fee_difference
FROM {DEDUPLICATED_APPOINTMENTS} LEFT JOIN fee_schedule USING (specialty)"""

ASSIGN_APPOINTMENT_IDS = """
WITH highest AS (
    SELECT coalesce(max(try_cast(appointment_id[2:] AS BIGINT)), 0) FROM appointment_logs
    WHERE regexp_full_match(appointment_id, 'A[0-9]{1,18}'))
SELECT row_no, printf('A%09d', (FROM highest) + row_number() OVER (ORDER BY row_no)) AS new_appointment_id,
       patient_id, appointment_date
FROM appointment_logs WHERE appointment_id IS NULL"""
