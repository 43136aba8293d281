"""Clinic domain constants and default reporting thresholds."""

from datetime import date

# Default reporting period.
REPORTING_START = date(2023, 6, 1)
REPORTING_DATE = date(2024, 12, 31)

# Status and flag values from the source systems. Comparisons always use an exact match.
COMPLETED = "Completed"
NO_SHOW = "No-Show"
CANCELLED = "Cancelled"
YES = "Yes"
NO = "No"
DELETE = "delete"

# Issue types in the reconciliation log.
MISSING_STATUS = "Missing status in CRM"
STATUS_MISMATCH = "Status mismatch"
REVENUE_DISCREPANCY = "Revenue discrepancy"
SCHEDULING_CONFLICT = "Scheduling conflict"
FOLLOWUP_GAP = "Follow-up gap"

# Thresholds. Amounts are in AED.
REVENUE_TOLERANCE = 1
LONG_LEAD_DAYS = 18
URGENT_AFTER_DAYS = 60
REPEAT_NO_SHOW_THRESHOLD = 2
RECENT_WEEKS = 12
SLA_GREEN_PCT = 90
SLA_AMBER_PCT = 80
