"""Step 2 of a reporting run: write the reconciliation issue log and its management summary."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.operators.reconciliation import (
    issue_breakdown,
    issue_log,
    compute_reconciliation_totals,
    summary_line,
)
from careledger.plans.clean_layer import CleanLayer
from careledger.plans.workspace import Workspace
from careledger.sources.scratch import checkpoint_dataframe
from careledger.sources.store import overwrite_table

ISSUE_LOG = "reconciliation/reconciliation_report"
SUMMARY = "reconciliation/reconciliation_summary"

# Management summary template. The placeholders are the generation time, the two totals and one line per issue type.
SUMMARY_TEXT = f"""\
{"=" * 60}
RECONCILIATION SUMMARY REPORT
Generated: %s
{"=" * 60}

Total records compared   : %,d
Total issues detected    : %,d

BREAKDOWN BY ISSUE TYPE:
%s
RECOMMENDATIONS:
  1. Investigate CRM sync lag for missing status records
  2. Review revenue rounding rules between CRM and OPS systems
  3. Contact patients with scheduling conflicts to reschedule
  4. Assign follow-up calls for all flagged gap appointments

Full details: {ISSUE_LOG}
{"=" * 60}"""


def write_issue_log(issues: DataFrame, workspace: Workspace) -> DataFrame:
    """Overwrite the issue log CSV and return the stored log. The header is written even if there are no issues."""
    return overwrite_table(issues, workspace.folder(ISSUE_LOG), "csv")


def write_recon_summary(
    totals: DataFrame,
    breakdown: DataFrame,
    workspace: Workspace,
    generated_at: datetime,
) -> DataFrame:
    """Overwrite the management summary text file and return its lines."""
    lines = breakdown.select(
        "position", F.concat(summary_line(), F.lit("\n")).alias("line")
    )
    breakdown_text = lines.selectExpr(
        "coalesce(listagg(line) WITHIN GROUP (ORDER BY position), '')"
    ).scalar()
    timestamp_text = F.lit(f"{generated_at:%Y-%m-%d %H:%M}")
    text = F.format_string(
        SUMMARY_TEXT, timestamp_text, "records_compared", "total_issues", breakdown_text
    )
    return overwrite_table(
        totals.select(text.alias("value")), workspace.folder(SUMMARY), "text"
    )


def summarise_issues(
    ops: DataFrame, issues: DataFrame, workspace: Workspace, generated_at: datetime
) -> DataFrame:
    """Write the summary from an issue log or pre-aggregated issue counts, and return the breakdown by issue type."""
    breakdown = checkpoint_dataframe(issue_breakdown(issues))
    totals = checkpoint_dataframe(compute_reconciliation_totals(ops, breakdown))
    write_recon_summary(totals, breakdown, workspace, generated_at)
    records_compared = totals.select("records_compared").scalar()
    return breakdown.withColumns(
        {"records_compared": records_compared, "summary_line": summary_line()}
    )


class ReconciliationResult(NamedTuple):
    """The stored issue log and its breakdown by issue type."""

    issues: DataFrame
    breakdown: DataFrame


def run_reconciliation(
    ops: DataFrame, crm: DataFrame, layer: CleanLayer, generated_at: datetime
) -> ReconciliationResult:
    """Check the raw sources and the clean layer's appointments, then write the issue log and its summary."""
    issues = write_issue_log(issue_log(ops, crm, layer.bookings), layer.workspace)
    return ReconciliationResult(
        issues, summarise_issues(ops, issues, layer.workspace, generated_at)
    )
