"""Formatting of values for display in reports."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from careledger import rules
from careledger.functions.columns import ColumnOrName, as_column
from careledger.functions.numbers import round_half_even

# Issue log message templates, and the placeholder for a status that is null in the operations log.
ISSUE_DETAILS = {
    rules.MISSING_STATUS: "CRM has no status — possible sync lag",
    rules.STATUS_MISMATCH: "OPS: %s | CRM: %s",
    rules.REVENUE_DISCREPANCY: "OPS: AED %d | CRM: AED %d (diff: AED %d)",
    rules.SCHEDULING_CONFLICT: "Patient has 2+ completed appointments on same day",
    rules.FOLLOWUP_GAP: "Follow-up required but no reminder sent",
}
NULL_STATUS_TEXT = "nan"


def format_issue_detail(
    issue_type: str,
    ops_value: ColumnOrName | None = None,
    crm_value: ColumnOrName | None = None,
) -> Column:
    """Format the log message for an issue type. A mismatch takes both statuses and a discrepancy both amounts."""
    template = ISSUE_DETAILS[issue_type]
    if issue_type == rules.STATUS_MISMATCH:
        return F.format_string(
            template, F.coalesce(ops_value, F.lit(NULL_STATUS_TEXT)), crm_value
        )
    if issue_type == rules.REVENUE_DISCREPANCY:
        ops = as_column(ops_value)
        crm = as_column(crm_value)
        return F.format_string(
            template, *map(round_half_even, (ops, crm, F.abs(ops - crm)))
        )
    return F.lit(template)


def format_display_value(value: ColumnOrName, kind: str = "plain") -> Column:
    """Format a value as ``money`` (12,345), ``percent`` (7.0%), ``decimal`` (7.0) or ``plain``, preserving nulls."""
    match kind:
        case "money":
            return F.format_number(value, 0)
        case "percent":
            return F.concat(format_display_value(value, "decimal"), F.lit("%"))
        case "decimal":
            return F.bround(value, 1).cast("decimal(20,1)").cast("string")
        case "plain":
            return as_column(value).cast("string")
    raise ValueError(f"unknown display kind {kind!r}")


def csv_line(fields: Iterable[Column]) -> Column:
    """Build a CSV record. Nulls become empty fields, and only fields with a comma, quote or line break are quoted."""

    def escape_field(field: Column) -> Column:
        quoted = F.concat(F.lit('"'), F.regexp_replace(field, '"', '""'), F.lit('"'))
        return F.coalesce(F.when(field.rlike('[,"\r\n]'), quoted), field, F.lit(""))

    return F.concat_ws(",", *map(escape_field, fields))
