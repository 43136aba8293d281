"""DuckDB SQL for the CRM reconciliation and repair queries."""

from careledger.queries.shared_sql import (
    COMPLETED,
    DEDUPLICATED_APPOINTMENTS,
    DISCREPANCY_FLAGS,
    OPS_CRM_PAIRS,
    UNNEST_ISSUE_TYPES,
    count_where,
    latest,
    monday,
    money,
    month,
)

_COMPARED_COLUMNS = "status, revenue, patient_id, specialty, appointment_date"

TWO_WAY_RECONCILIATION = f"""
WITH compared AS (
    SELECT appointment_id, o.source AS ours, c.source AS theirs, concat_ws(',',
        CASE WHEN o.patient_id IS DISTINCT FROM c.patient_id THEN 'patient_id' END,
        CASE WHEN o.specialty IS DISTINCT FROM c.specialty THEN 'specialty' END,
        CASE WHEN o.appointment_date IS DISTINCT FROM c.appointment_date THEN 'appointment_date' END,
        CASE WHEN o.status IS DISTINCT FROM c.status THEN 'status' END,
        CASE WHEN (o.revenue IS NULL) != (c.revenue IS NULL) OR abs(o.revenue - c.revenue) > 1 THEN 'revenue' END
    ) AS names
    FROM {latest("operational_logs", f"logged_at, {_COMPARED_COLUMNS}")} o
    FULL JOIN {latest("crm_exports", f"synced_at, {_COMPARED_COLUMNS}")} c USING (appointment_id))
SELECT appointment_id,
       CASE WHEN theirs IS NULL THEN 'ops_only' WHEN ours IS NULL THEN 'crm_only' WHEN names = '' THEN 'equal'
            ELSE 'different' END AS verdict,
       CASE WHEN verdict = 'different' THEN names END AS differing_fields
FROM compared"""

STATUS_AGREEMENT_MATRIX = f"""
SELECT status AS ops_status, crm_status, count(*) AS pair_count,
       count(*) / sum(count(*)) OVER (PARTITION BY status) AS share, {money("revenue")} AS ops_revenue
FROM {OPS_CRM_PAIRS} GROUP BY status, crm_status"""

WEEKLY_ISSUE_TREND = f"""
SELECT {monday("appointment_date")} AS week_start, specialty, count(*) AS pair_count,
       {count_where("status_missing")} AS missing_statuses, {count_where("status_mismatch")} AS status_mismatches,
       {count_where("revenue_discrepancy")} AS revenue_discrepancies,
       {money("abs(revenue_diff)", "revenue_discrepancy")} AS disputed_aed,
       avg((status_missing OR status_mismatch OR revenue_discrepancy)::INT) AS issue_share
FROM {OPS_CRM_PAIRS} GROUP BY 1, 2"""

MONTHLY_CONTROL_TOTALS = f"""
WITH records AS (
    SELECT 'a' AS origin, appointment_date, CASE WHEN {COMPLETED} THEN consultation_fee END AS amount
    FROM {DEDUPLICATED_APPOINTMENTS}
    UNION ALL SELECT 'o', appointment_date, revenue FROM operational_logs
    UNION ALL SELECT 'c', appointment_date, revenue FROM crm_exports)
SELECT {month("appointment_date")} AS month_start, {count_where("origin = 'a'")} AS appt_rows,
       {count_where("origin = 'o'")} AS ops_rows, {count_where("origin = 'c'")} AS crm_rows,
       {money("amount", "origin = 'a'")} AS appt_revenue, {money("amount", "origin = 'o'")} AS ops_revenue,
       {money("amount", "origin = 'c'")} AS crm_revenue,
       (ops_revenue - appt_revenue)::DECIMAL(18, 2) AS ops_minus_appt,
       (crm_revenue - ops_revenue)::DECIMAL(18, 2) AS crm_minus_ops
FROM records GROUP BY 1"""

CRM_SYNC_LAG = f"""
WITH logged AS (
    SELECT appointment_id, min(logged_at) AS logged_at FROM operational_logs WHERE appointment_id IS NOT NULL
    GROUP BY 1),
synced AS (SELECT appointment_id, min(synced_at) AS synced_at FROM crm_exports WHERE status IS NOT NULL GROUP BY 1),
lags AS (
    SELECT make_timestamp(epoch_us(logged_at))::DATE AS log_date,
           CASE WHEN synced_at < logged_at THEN 0 ELSE epoch_us(synced_at) - epoch_us(logged_at) END / 1e6 AS lag_s
    FROM logged LEFT JOIN synced USING (appointment_id))
SELECT log_date, count(*) AS appointments, {count_where("lag_s IS NULL")} AS never_synced,
       {count_where("lag_s > 86400")} AS over_one_day, avg(lag_s) AS mean_lag_s,
       quantile_cont(lag_s, 0.5) AS median_lag_s, quantile_cont(lag_s, 0.95) AS p95_lag_s
FROM lags GROUP BY 1"""


def _issues_before_sql(cutoff: str) -> str:
    before_cutoff = f"< TIMESTAMPTZ '{cutoff} 00:00:00+00'"
    return f"""(
        SELECT appointment_id, {UNNEST_ISSUE_TYPES} AS issue_type, true AS seen FROM (
            SELECT appointment_id, {DISCREPANCY_FLAGS}
            FROM {latest("operational_logs", "logged_at, status, revenue", f"logged_at {before_cutoff}")} o
            LEFT JOIN {latest("crm_exports", "synced_at, status, revenue", f"synced_at {before_cutoff}")} c
            USING (appointment_id)))"""


ISSUE_LIFECYCLE = f"""
SELECT appointment_id, issue_type,
       CASE WHEN earlier.seen AND later.seen THEN 'open' WHEN later.seen THEN 'new' ELSE 'resolved' END AS issue_state
FROM {_issues_before_sql("2024-12-01")} earlier
FULL JOIN {_issues_before_sql("2025-01-01")} later USING (appointment_id, issue_type)"""

CRM_REPAIR_MERGE = f"""
WITH compared AS (
    SELECT appointment_id, o, c, o.status IS NOT NULL AND o.status IS DISTINCT FROM c.status AS fix_status,
           o.revenue IS NOT NULL AND (c.revenue IS NULL OR abs(o.revenue - c.revenue) > 1) AS fix_revenue
    FROM {latest("operational_logs", "logged_at, status, revenue")} o
    FULL JOIN {latest("crm_exports", "synced_at, status, revenue")} c USING (appointment_id))
SELECT appointment_id, if(fix_status, o.status, c.status) AS status, if(fix_revenue, o.revenue, c.revenue) AS revenue,
       c.status AS old_status, c.revenue AS old_revenue,
       CASE WHEN c.source IS NULL THEN 'inserted' WHEN o.source IS NULL THEN 'crm_only'
            WHEN fix_status OR fix_revenue THEN 'updated' ELSE 'unchanged' END AS action
FROM compared"""
