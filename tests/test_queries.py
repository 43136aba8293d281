"""Run every query on typical, edge-case and empty tables, comparing it with its equivalent SQL where available."""

import re

import pytest

from careledger.operators import joins
from careledger.queries import all_queries, get_equivalent_sql
from careledger.session import run_concurrently
from tests.compare import assert_matches_sql, get_physical_plan

QUERIES = all_queries()
ORDERED_QUERIES = {
    "weekly_summary",
    "recent_weeks",
    "weekly_volume_series",
    "specialty_summary",
    "staff_summary",
    "iso_weekly_kpis",
    "specialty_performance",
    "staff_sla_league",
    "oldest_followup_gaps",
    "no_show_by_lead_bucket",
    "monthly_revenue",
    "repeat_no_shows",
}


@pytest.mark.parametrize("name", QUERIES)
def test_query(
    name, spark, cluster_like, small_dir, awkward_dir, empty_dir, monkeypatch
):
    # Lower the skew thresholds: the edge-case tables are too small to have hot keys otherwise.
    monkeypatch.setattr(joins, "HOT_ROWS", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 1)
    monkeypatch.setattr(joins, "COUNTED_PARTS", 3)
    query = QUERIES[name]
    sql = get_equivalent_sql(QUERIES[name])
    sessions = {small_dir: spark, awkward_dir: cluster_like, empty_dir: spark}

    def check_query(data_dir: str) -> list[tuple[str, str]]:
        result_df = query(sessions[data_dir], data_dir)
        if sql:
            assert_matches_sql(
                result_df, sql, data_dir, ordered=name in ORDERED_QUERIES
            )
        else:
            result_df.toArrow()
        assert not re.search(
            "EvalPython|InPandas|CartesianProduct|NestedLoopJoin",
            get_physical_plan(result_df),
        )
        return result_df.dtypes

    schemas = run_concurrently(spark, check_query, sessions)
    assert schemas[small_dir] == schemas[awkward_dir] == schemas[empty_dir]
