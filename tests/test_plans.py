"""Test the physical plan properties that determine whether a query scales."""

import re

import pytest

from careledger.queries import all_queries
from tests.compare import get_physical_plan


@pytest.fixture
def plan_of(spark, small_dir):
    def get_executed_plan(query_name: str) -> str:
        result_df = all_queries()[query_name](spark, small_dir)
        result_df.collect()
        return get_physical_plan(result_df)

    return get_executed_plan


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("repeat_no_shows")
    assert "EqualTo(status,No-Show)" in plan
    assert (
        "ReadSchema: struct<patient_id:string,appointment_date:date,status:string>"
        in plan
    )


def test_partial_deduplication_runs_before_shuffle(plan_of):
    assert "partial_min_by" in plan_of("weekly_summary")
    assert re.search(r"WindowGroupLimit.*Partial", plan_of("clean_patients"))
    assert re.search(r"WindowGroupLimit.*Partial", plan_of("billing_audit_sample"))


@pytest.mark.parametrize(
    "name", ["staff_sla_league", "iso_weekly_kpis", "oldest_followup_gaps"]
)
def test_top_n_queries_avoid_global_sort(plan_of, name):
    plan = plan_of(name)
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("issue_log", 3),
        ("scheduling_conflicts", 1),
        ("followup_return_times", 1),
        ("no_show_history_at_booking", 1),
        ("billing_audit_sample", 1),
        ("staff_monthly_ranks", 1),
        ("column_profile", 5),
    ],
)
def test_plan_branches_share_one_scan_per_small_table(plan_of, name, scans):
    assert plan_of(name).count("FileScan") == scans
