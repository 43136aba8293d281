"""Appointment status predicates and the buckets used in reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from careledger import rules
from careledger.functions.columns import ColumnOrName, as_column

# Maps each lead-time bucket to its inclusive upper bound in days.
LEAD_BUCKETS = {
    "Same-week": 3,
    "1 week": 7,
    "2 weeks": 14,
    "1 month": 30,
    "30+ days": 999,
}


def is_completed() -> Column:
    """Return whether ``status`` is completed, or null if it is null."""
    return F.expr(f"status = '{rules.COMPLETED}'")


def is_no_show() -> Column:
    """Return whether ``status`` is no-show, or null if it is null."""
    return F.expr(f"status = '{rules.NO_SHOW}'")


def has_attendance() -> Column:
    """Return whether the appointment has an attendance outcome: completed or no-show."""
    return F.expr(f"status IN ('{rules.COMPLETED}', '{rules.NO_SHOW}')")


def requires_followup() -> Column:
    """Return whether the visit is completed and flagged as needing a follow-up."""
    return is_completed() & (F.col("follow_up_needed") == rules.YES)


def is_followup_gap() -> Column:
    """Return whether the visit requires a follow-up and its reminder is explicitly marked as not sent."""
    return requires_followup() & (F.col("reminder_sent") == rules.NO)


def earned(fee: ColumnOrName = "consultation_fee") -> Column:
    """Return recognised revenue: the fee (even if null) for a completed visit, otherwise 0."""
    return F.when(is_completed(), as_column(fee)).otherwise(F.expr("0.00"))


def lead_bucket_unbounded(lead_days: ColumnOrName) -> Column:
    """Return the lead-time bucket, mapping values <= 0 to the first and nulls or values over 999 to the last."""
    days = as_column(lead_days)
    *bounded_buckets, (last_label, _) = LEAD_BUCKETS.items()
    return F.coalesce(
        *(F.when(days <= max_days, label) for label, max_days in bounded_buckets),
        F.lit(last_label),
    )


def lead_bucket_bounded(lead_days: ColumnOrName) -> Column:
    """Return the lead-time bucket for 1 to 999 days, or null for any other value."""
    days = as_column(lead_days)
    return F.when(
        days.between(1, max(LEAD_BUCKETS.values())), lead_bucket_unbounded(days)
    )


def sla_band(pct: ColumnOrName) -> Column:
    """Classify an SLA percentage as green, amber or red. Nulls are preserved."""
    pct = as_column(pct)
    return (
        F.when(pct >= rules.SLA_GREEN_PCT, "green")
        .when(pct >= rules.SLA_AMBER_PCT, "amber")
        .when(pct.isNotNull(), "red")
    )


def is_urgent(days: ColumnOrName, threshold: int = rules.URGENT_AFTER_DAYS) -> Column:
    """Return whether a follow-up has been pending for strictly more than ``threshold`` days."""
    return as_column(days) > threshold
