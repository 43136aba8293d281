"""Reconcile the CRM against the operations log (the source of truth) and check appointments against business rules.

The comparison is one-way and runs on the raw rows: operations rows are left-joined to CRM rows on ``appointment_id``
(null-safe), giving one pair per match, or a single null-filled pair if there is none. CRM-only rows are not reported
here; see ``careledger.operators.crm`` for a two-way comparison.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger import rules
from careledger.functions.categories import is_completed, is_followup_gap
from careledger.functions.columns import any_of, all_not_null, alias_columns
from careledger.functions.display import format_display_value, format_issue_detail
from careledger.functions.numbers import exact_percent, round_half_even, total
from careledger.operators.followups import followup_gaps
from careledger.operators.joins import duplicate_salt_column, skew_join
from careledger.operators.unions import union_tables

JOIN_KEY = "appointment_id"
COMPARED_COLUMNS = ("status", "revenue")
ISSUE_COLUMNS = (JOIN_KEY, "issue_type", "detail")

# Maps each issue type to its flag column on an aligned pair.
SOURCE_CHECKS = {
    rules.MISSING_STATUS: "status_missing",
    rules.STATUS_MISMATCH: "status_mismatch",
    rules.REVENUE_DISCREPANCY: "revenue_discrepancy",
}
_CRM_COLUMN_NAMES = {column: f"crm_{column}" for column in COMPARED_COLUMNS}


def add_discrepancy_flags(
    pairs: DataFrame, tolerance: int = rules.REVENUE_TOLERANCE
) -> DataFrame:
    """Add the revenue difference and three non-null discrepancy flags to joined operations and CRM rows."""
    revenue_diff = F.expr("crm_revenue - revenue")
    return pairs.withColumns(
        {
            "revenue_diff": revenue_diff,
            "status_missing": F.isnull("crm_status"),
            "status_mismatch": F.expr(
                "crm_status IS NOT NULL AND crm_status IS DISTINCT FROM status"
            ),
            "revenue_discrepancy": F.coalesce(
                F.abs(revenue_diff) > tolerance, F.lit(False)
            ),
        }
    )


def explode_issue_types() -> Column:
    """Return a generator column that emits one ``issue_type`` row per discrepancy flag set on a pair."""
    issue_arrays_sql = ", ".join(
        f"IF({flag}, array('{issue_type}'), array())"
        for issue_type, flag in SOURCE_CHECKS.items()
    )
    return F.expr(f"explode(concat({issue_arrays_sql})) AS issue_type")


def align_sources(
    ops: DataFrame, crm: DataFrame, tolerance: int = rules.REVENUE_TOLERANCE
) -> DataFrame:
    """Left-join operations rows to CRM rows, returning both statuses, both amounts and the discrepancy flags."""
    salted_ops = ops.select(
        JOIN_KEY, *COMPARED_COLUMNS, duplicate_salt_column(ops).alias("ops_row")
    )
    salted_crm = crm.select(
        JOIN_KEY, *COMPARED_COLUMNS, duplicate_salt_column(crm).alias("crm_row")
    ).withColumnsRenamed(_CRM_COLUMN_NAMES)
    pairs = skew_join(
        salted_ops,
        salted_crm,
        [JOIN_KEY],
        "left",
        spread_by=["ops_row"],
        spread_right_by=["crm_row"],
        nulls_match=True,
    )
    return add_discrepancy_flags(pairs.drop("ops_row", "crm_row"), tolerance)


def count_aligned_pairs(
    ops: DataFrame,
    crm: DataFrame,
    group_by: Sequence[str] = (),
    tolerance: int = rules.REVENUE_TOLERANCE,
) -> DataFrame:
    """Count identical ``align_sources`` rows in ``pairs``, also grouping by the operations columns in ``group_by``.

    Both sides are aggregated before the join, so an id duplicated on both sides fans out to the product of its
    distinct values rather than of its row counts. Use this for reports that only need pair counts.
    """
    ops_counts = ops.groupBy(JOIN_KEY, *COMPARED_COLUMNS, *group_by).agg(
        F.count("*").alias("ops_rows")
    )
    crm_counts = (
        crm.groupBy(JOIN_KEY, *COMPARED_COLUMNS)
        .agg(F.count("*").alias("crm_rows"))
        .withColumnsRenamed(_CRM_COLUMN_NAMES)
    )
    pairs = skew_join(
        ops_counts,
        crm_counts,
        [JOIN_KEY],
        "left",
        spread_by=[*COMPARED_COLUMNS, *group_by],
        spread_right_by=list(_CRM_COLUMN_NAMES.values()),
        nulls_match=True,
    )
    return add_discrepancy_flags(
        pairs.withColumn("pairs", F.expr("ops_rows * coalesce(crm_rows, 1)")), tolerance
    )


def _build_issue_detail(issue_type: str) -> Column:
    compared_col = "revenue" if issue_type == rules.REVENUE_DISCREPANCY else "status"
    return format_issue_detail(
        issue_type, compared_col, _CRM_COLUMN_NAMES[compared_col]
    )


def _to_issue_rows(df: DataFrame, issue_type: str, *columns: str) -> DataFrame:
    return df.select(
        JOIN_KEY,
        *columns,
        *alias_columns(
            issue_type=F.lit(issue_type), detail=_build_issue_detail(issue_type)
        ),
    )


def missing_status(aligned_df: DataFrame) -> DataFrame:
    """Return aligned pairs whose CRM row is missing or has a null status."""
    return _to_issue_rows(
        aligned_df.filter("status_missing"),
        rules.MISSING_STATUS,
        *COMPARED_COLUMNS,
        *_CRM_COLUMN_NAMES.values(),
    )


def status_mismatches(aligned_df: DataFrame) -> DataFrame:
    """Return aligned pairs whose non-null CRM status differs from the operations status."""
    return _to_issue_rows(
        aligned_df.filter("status_mismatch"),
        rules.STATUS_MISMATCH,
        *COMPARED_COLUMNS,
        *_CRM_COLUMN_NAMES.values(),
    )


def revenue_discrepancies(
    aligned_df: DataFrame, tolerance: int = rules.REVENUE_TOLERANCE
) -> DataFrame:
    """Return aligned pairs whose amounts are both non-null and differ by more than ``tolerance``."""
    discrepancies = add_discrepancy_flags(aligned_df, tolerance).filter(
        "revenue_discrepancy"
    )
    return _to_issue_rows(
        discrepancies, rules.REVENUE_DISCREPANCY, "revenue", "crm_revenue"
    )


def scheduling_conflicts(appointments: DataFrame) -> DataFrame:
    """Return completed appointments of patients who have two or more that day, with the ``same_day_visits`` count."""
    patient_day_keys = ["patient_id", "appointment_date"]
    visits = appointments.filter(is_completed() & all_not_null(*patient_day_keys))
    multi_visit_days = (
        visits.groupBy(patient_day_keys)
        .agg(F.count("*").alias("same_day_visits"))
        .filter("same_day_visits > 1")
    )
    conflicts = skew_join(
        visits, multi_visit_days, patient_day_keys, "inner", spread_by=[JOIN_KEY]
    )
    return conflicts.select(*appointments.columns, "same_day_visits")


def issue_log(ops: DataFrame, crm: DataFrame, appointments: DataFrame) -> DataFrame:
    """Return one row per failed check, so an appointment may appear several times. The sources are joined only once."""
    detail = F.coalesce(
        *(
            F.when(F.col("issue_type") == issue_type, _build_issue_detail(issue_type))
            for issue_type in SOURCE_CHECKS
        )
    )
    discrepancies = (
        align_sources(ops, crm)
        .filter(any_of(map(F.col, SOURCE_CHECKS.values())))
        .select("*", explode_issue_types())
        .select(JOIN_KEY, "issue_type", detail.alias("detail"))
    )
    conflicts = _to_issue_rows(
        scheduling_conflicts(appointments), rules.SCHEDULING_CONFLICT
    )
    return union_tables(
        [discrepancies, conflicts, followup_gaps(appointments).select(*ISSUE_COLUMNS)]
    )


def count_issues_by_type(
    ops: DataFrame, crm: DataFrame, appointments: DataFrame
) -> DataFrame:
    """Return partial ``issue_count`` rows per ``issue_type`` that sum to the ``issue_log`` totals, without building it."""
    discrepancy_counts = count_aligned_pairs(ops, crm).select(
        explode_issue_types(), F.expr("pairs AS issue_count")
    )
    patient_days = (
        appointments.filter(is_completed())
        .groupBy("patient_id", "appointment_date")
        .agg(F.count("*").alias("visits"), F.count_if(is_followup_gap()).alias("gaps"))
    )
    conflict_count_sql = "IF(visits > 1 AND patient_id IS NOT NULL AND appointment_date IS NOT NULL, visits, 0)"
    rule_violations_sql = f"stack(2, '{rules.SCHEDULING_CONFLICT}', {conflict_count_sql}, '{rules.FOLLOWUP_GAP}', gaps)"
    return discrepancy_counts.union(patient_days.selectExpr(rule_violations_sql))


def _count_issues(issues: DataFrame) -> Column:
    return total("issue_count") if "issue_count" in issues.columns else F.count("*")


def issue_breakdown(issues: DataFrame) -> DataFrame:
    """Return the count, share and ``position`` of each issue type that occurs, most frequent first.

    Accepts an issue log or the output of ``count_issues_by_type``. The unpartitioned windows only process one row
    per issue type.
    """
    return (
        issues.groupBy("issue_type")
        .agg(_count_issues(issues).alias("issue_count"))
        .filter("issue_count > 0")
        .selectExpr(
            "row_number() OVER (ORDER BY issue_count DESC, issue_type) AS position",
            "*",
            "sum(issue_count) OVER () AS total_issues",
        )
        .withColumn(
            "share_pct",
            round_half_even(exact_percent("issue_count", "total_issues"), 1),
        )
        .select("position", "issue_type", "issue_count", "share_pct", "total_issues")
    )


def compute_reconciliation_totals(ops: DataFrame, issues: DataFrame) -> DataFrame:
    """Return one row with ``records_compared`` (operations rows) and ``total_issues`` (from an issue log or counts)."""
    total_issues = issues.agg(_count_issues(issues)).scalar()
    return ops.selectExpr("count(*) AS records_compared").withColumn(
        "total_issues", total_issues
    )


def summary_line() -> Column:
    """Format an issue breakdown row as a line of the management summary."""
    return F.format_string(
        "  %-35s: %4d (%s)",
        "issue_type",
        "issue_count",
        format_display_value("share_pct", "percent"),
    )
