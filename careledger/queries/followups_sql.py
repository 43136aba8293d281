"""DuckDB SQL for the follow-up queries."""

from careledger.queries.shared_sql import (
    AS_OF,
    COMPLETED,
    DEDUPLICATED_APPOINTMENTS,
    FOLLOWUP_DUE,
    FOLLOWUP_GAP,
    PATIENT_NAME,
    CLEANED_PATIENTS,
)

_VISIT_COLUMNS = "a.appointment_id, a.patient_id, a.specialty, a.appointment_date"
_CONTACT_COLUMNS = f"{PATIENT_NAME} AS patient_name, preferred_channel"
_DAYS_SINCE = f"({AS_OF} - appointment_date)::INT AS days_since"

FOLLOWUPS_DUE = f"SELECT {_VISIT_COLUMNS}, reminder_sent FROM {DEDUPLICATED_APPOINTMENTS} a WHERE {FOLLOWUP_DUE}"

ATTACH_CONTACTS = f"""
SELECT a.*, found IS TRUE AS known_patient, {_CONTACT_COLUMNS}
FROM ({FOLLOWUPS_DUE}) a
LEFT JOIN (SELECT *, true AS found FROM {CLEANED_PATIENTS}) p ON a.patient_id IS NOT DISTINCT FROM p.patient_id"""

FOLLOWUP_GAPS = f"""
SELECT {_VISIT_COLUMNS}, 'Follow-up gap' AS issue_type, 'Follow-up required but no reminder sent' AS detail
FROM {DEDUPLICATED_APPOINTMENTS} a WHERE {FOLLOWUP_GAP}"""

FOLLOWUP_GAP_CONTACTS = f"""
SELECT {_VISIT_COLUMNS}, p.patient_id IS NOT NULL AS known_patient, {_CONTACT_COLUMNS}, {_DAYS_SINCE}
FROM {DEDUPLICATED_APPOINTMENTS} a LEFT JOIN {CLEANED_PATIENTS} p ON a.patient_id = p.patient_id WHERE {FOLLOWUP_GAP}"""

FOLLOWUP_ACTIONS = f"""
SELECT (row_number() OVER (ORDER BY appointment_date NULLS LAST, appointment_id NULLS LAST))::INT AS position,
       appointment_id, a.patient_id, {PATIENT_NAME} AS patient_name, specialty, appointment_date, {_DAYS_SINCE},
       preferred_channel, 'Call / Message' AS action, days_since > 60 AS is_urgent
FROM {DEDUPLICATED_APPOINTMENTS} a LEFT JOIN {CLEANED_PATIENTS} p ON a.patient_id IS NOT DISTINCT FROM p.patient_id
WHERE {FOLLOWUP_DUE} QUALIFY position <= 100"""

CONTACTABLE_GAPS = f"""
SELECT {_VISIT_COLUMNS}, {_CONTACT_COLUMNS} FROM appointment_logs a JOIN patient_records USING (patient_id) WHERE {FOLLOWUP_GAP}"""

OLDEST_FOLLOWUP_GAPS = f"""
SELECT appointment_id, patient_id, {_CONTACT_COLUMNS}, specialty, appointment_date, {_DAYS_SINCE}
FROM appointment_logs a JOIN patient_records p USING (patient_id) WHERE {FOLLOWUP_GAP}
ORDER BY appointment_date NULLS LAST, appointment_id NULLS LAST, a.row_no, p.row_no LIMIT 50"""

FOLLOWUP_RETURN_TIMES = f"""
WITH visits AS (
    SELECT * FROM {DEDUPLICATED_APPOINTMENTS}
    WHERE {COMPLETED} AND patient_id IS NOT NULL AND specialty IS NOT NULL AND appointment_date <= {AS_OF}),
returns AS (
    SELECT {_VISIT_COLUMNS}, (
        SELECT min(b.appointment_date) FROM visits b
        WHERE b.patient_id = a.patient_id AND b.specialty = a.specialty AND b.appointment_date > a.appointment_date
    ) AS return_date
    FROM visits a WHERE {FOLLOWUP_DUE})
SELECT *, (return_date - appointment_date)::INT AS days_to_return,
       CASE WHEN return_date IS NOT NULL THEN 'returned' WHEN {AS_OF} - appointment_date > 60 THEN 'overdue'
            ELSE 'waiting' END AS followup_state
FROM returns"""
