"""DuckDB SQL for the appointment change queries."""

from careledger.queries.shared_sql import (
    DEDUPLICATED_APPOINTMENTS,
    WEEK_LABEL,
    latest,
    build_weekly_summary_sql,
)

MERGE_APPOINTMENT_UPDATES = f"""
SELECT *, NULL::BIGINT AS last_update_id FROM {DEDUPLICATED_APPOINTMENTS} ANTI JOIN appointment_updates USING (appointment_id)
UNION ALL
SELECT * EXCLUDE (update_id, change_type, updated_at), update_id
FROM {latest("appointment_updates", "updated_at, update_id")} WHERE change_type != 'delete'"""

REFRESH_WEEKLY_SUMMARY = f"""
WITH merged AS ({MERGE_APPOINTMENT_UPDATES}),
touched AS (
    SELECT year(appointment_date) AS year, {WEEK_LABEL} AS week
    FROM (FROM {DEDUPLICATED_APPOINTMENTS} UNION ALL BY NAME FROM merged) SEMI JOIN appointment_updates USING (appointment_id))
SELECT *, EXISTS (FROM touched t WHERE t.year = s.year AND t.week = s.week) AS restated
FROM ({build_weekly_summary_sql("merged")}) s"""

APPOINTMENT_STATUS_HISTORY = f"""
WITH events AS (
    SELECT appointment_id, updated_at, update_id, change_type = 'delete' AS deletes, status FROM appointment_updates
    UNION SELECT appointment_id, NULL, NULL, false, status FROM {DEDUPLICATED_APPOINTMENTS} WHERE appointment_id IS NOT NULL),
marked AS (
    SELECT *,
           NOT deletes AND (lag(deletes, 1, true) OVER turn OR status IS DISTINCT FROM lag(status) OVER turn) AS starts
    FROM events WINDOW turn AS (PARTITION BY appointment_id ORDER BY updated_at NULLS FIRST, update_id))
SELECT appointment_id, (sum(starts::INT) OVER turn)::INT AS version_no, status, updated_at AS valid_from,
       lead(updated_at) OVER turn AS valid_to, valid_to IS NULL AS is_current
FROM marked WHERE starts OR deletes
WINDOW turn AS (PARTITION BY appointment_id ORDER BY updated_at NULLS FIRST, update_id)
QUALIFY starts"""

# Traverse each chain backwards from its final appointment, so the recursion never enters a cycle.
REBOOKING_CHAINS = f"""
WITH RECURSIVE links AS {latest("rebookings", "moved_at, new_appointment_id", "new_appointment_id IS NOT NULL")},
chains (appointment_id, final_appointment_id, hops) AS (
    SELECT appointment_id, new_appointment_id, 1 FROM links
    WHERE new_appointment_id NOT IN (SELECT appointment_id FROM links)
    UNION ALL
    SELECT l.appointment_id, final_appointment_id, hops + 1
    FROM chains c JOIN links l ON l.new_appointment_id = c.appointment_id)
SELECT l.appointment_id, final_appointment_id, hops, hops IS NULL AS is_loop, f.status AS final_status,
       (f.appointment_date - a.appointment_date)::INT AS days_postponed
FROM links l LEFT JOIN chains c ON c.appointment_id = l.appointment_id
LEFT JOIN {DEDUPLICATED_APPOINTMENTS} a ON a.appointment_id = l.appointment_id
LEFT JOIN {DEDUPLICATED_APPOINTMENTS} f ON f.appointment_id = final_appointment_id"""
