"""DuckDB SQL equivalents of the reconciliation queries."""

from careledger.queries.followups_sql import FOLLOWUP_GAPS
from careledger.queries.shared_sql import (
    COMPLETED,
    DEDUPLICATED_APPOINTMENTS,
    OPS_CRM_PAIRS,
    divide_half_even,
)

_PAIR_COLUMNS = "appointment_id, status, revenue, crm_status, crm_revenue"

ALIGN_SOURCES = f"""
SELECT {_PAIR_COLUMNS}, revenue_diff, status_missing, status_mismatch, revenue_discrepancy FROM {OPS_CRM_PAIRS}"""

MISSING_STATUS = f"""
SELECT {_PAIR_COLUMNS}, 'Missing status in CRM' AS issue_type, 'CRM has no status — possible sync lag' AS detail
FROM {OPS_CRM_PAIRS} WHERE status_missing"""

STATUS_MISMATCHES = f"""
SELECT {_PAIR_COLUMNS}, 'Status mismatch' AS issue_type,
       printf('OPS: %s | CRM: %s', coalesce(status, 'nan'), crm_status) AS detail
FROM {OPS_CRM_PAIRS} WHERE status_mismatch"""

REVENUE_DISCREPANCIES = f"""
SELECT appointment_id, revenue, crm_revenue, 'Revenue discrepancy' AS issue_type,
       printf('OPS: AED %d | CRM: AED %d (diff: AED %d)',
              {divide_half_even("revenue")}, {divide_half_even("crm_revenue")}, {divide_half_even("abs(revenue_diff)")}) AS detail
FROM {OPS_CRM_PAIRS} WHERE revenue_discrepancy"""

SCHEDULING_CONFLICTS = f"""
SELECT appointment_id, patient_id, appointment_date, specialty,
       count(*) OVER (PARTITION BY patient_id, appointment_date) AS same_day_visits
FROM {DEDUPLICATED_APPOINTMENTS} WHERE {COMPLETED} AND patient_id IS NOT NULL AND appointment_date IS NOT NULL
QUALIFY same_day_visits > 1"""

ISSUE_LOG = f"""
SELECT appointment_id, issue_type, detail FROM ({MISSING_STATUS})
UNION ALL SELECT appointment_id, issue_type, detail FROM ({STATUS_MISMATCHES})
UNION ALL SELECT appointment_id, issue_type, detail FROM ({REVENUE_DISCREPANCIES})
UNION ALL SELECT appointment_id, 'Scheduling conflict', 'Patient has 2+ completed appointments on same day'
          FROM ({SCHEDULING_CONFLICTS})
UNION ALL SELECT appointment_id, issue_type, detail FROM ({FOLLOWUP_GAPS})"""

RECONCILE_JOB = ISSUE_LOG

ISSUE_BREAKDOWN = f"""
WITH counts AS (
    SELECT issue_type, count(*) AS issue_count, (sum(count(*)) OVER ())::BIGINT AS total_issues
    FROM ({ISSUE_LOG}) GROUP BY 1)
SELECT (row_number() OVER (ORDER BY issue_count DESC, issue_type))::INT AS position, issue_type, issue_count,
       {divide_half_even("100 * issue_count", "total_issues", 1)} AS share_pct, total_issues
FROM counts"""

RECON_TOTALS = f"""
SELECT (SELECT count(*) FROM operational_logs) AS records_compared, count(*) AS total_issues FROM ({ISSUE_LOG})"""

RECONCILIATION_SUMMARY = f"""
SELECT *, (SELECT count(*) FROM operational_logs) AS records_compared,
       printf('  %-35s: %4d (%.1f%%)', issue_type, issue_count, share_pct) AS summary_line
FROM ({ISSUE_BREAKDOWN})"""
