"""Test sketches, sampling and defect injection against exact counts, on typical and edge-case datasets."""

import math
from collections import Counter

import pytest

from careledger.operators import estimates
from careledger.operators.cleaning import deduplicate_appointments
from careledger.operators.enrichment import inject_defects
from careledger.queries import enrichment
from careledger.queries import estimates as queries
from careledger.queries.shared_sql import (
    COMPLETED,
    DEDUPLICATED_APPOINTMENTS,
    monday,
    month,
)
from careledger.sources.extracts import read_table
from tests.compare import fetch_sql_rows
from tests.tables import values

MONTH = month("appointment_date")


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_counts(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match, allowing the last column to differ by 5% or 2, whichever is larger."""
    assert len(actual) == len(expected)
    assert {row[:-1]: row[-1] for row in actual} == {
        row[:-1]: pytest.approx(row[-1], rel=0.05, abs=2) for row in expected
    }


def test_distinct_patients(spark, data_dir):
    exact_sql = f"""
        SELECT {MONTH} AS month_start, specialty, count(*), count(DISTINCT patient_id) FROM appointment_logs
        WHERE {COMPLETED} AND patient_id IS NOT NULL AND specialty IS NOT NULL AND appointment_date IS NOT NULL
        GROUP BY CUBE (month_start, specialty)"""
    assert_close_counts(
        values(queries.approx_distinct_patients(spark, data_dir)),
        fetch_sql_rows(exact_sql, data_dir),
    )


def test_rolling_reach(spark, data_dir):
    exact_sql = f"""
        WITH visits AS (
            SELECT {monday("appointment_date")} AS week, patient_id FROM operational_logs
            WHERE {COMPLETED} AND patient_id IS NOT NULL AND appointment_date IS NOT NULL),
        weeks AS (SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS last FROM visits)
        SELECT last, count(patient_id), count(DISTINCT patient_id)
        FROM weeks LEFT JOIN visits ON week BETWEEN last - 77 AND last GROUP BY 1"""
    actual = values(queries.approx_rolling_patient_reach(spark, data_dir))
    assert_close_counts(actual, fetch_sql_rows(exact_sql, data_dir))
    assert all(patients == 0 for _, visits, patients in actual if visits == 0)


def test_lead_time_quantiles(spark, data_dir):
    exact_sql = f"""
        SELECT specialty, {MONTH}, list(greatest(lead_days, 0)) FROM {DEDUPLICATED_APPOINTMENTS}
        WHERE specialty IS NOT NULL AND appointment_date IS NOT NULL AND lead_days IS NOT NULL GROUP BY 1, 2"""
    groups = {
        (specialty, start): lead_times
        for specialty, start, lead_times in fetch_sql_rows(exact_sql, data_dir)
    }
    for specialty, start, n, *quantiles in values(
        queries.approx_lead_time_quantiles(spark, data_dir)
    ):
        lead_times = groups.pop((specialty, start))
        assert (n, quantiles) == (len(lead_times), sorted(quantiles))
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert estimate in lead_times
            assert (
                sum(lead_time < estimate for lead_time in lead_times)
                <= (q + 0.005) * n + 1
            )
            assert (
                sum(lead_time <= estimate for lead_time in lead_times)
                >= (q - 0.005) * n - 1
            )
    assert not groups


def test_frequent_patients(spark, data_dir):
    exact_sql = """
        SELECT patient_id, count(*) AS held, (sum(count(*)) OVER ())::BIGINT AS n FROM appointment_logs
        WHERE patient_id IS NOT NULL GROUP BY 1 QUALIFY held * 1000 >= n"""
    assert sorted(values(queries.approx_frequent_patients(spark, data_dir))) == sorted(
        fetch_sql_rows(exact_sql, data_dir)
    )


def test_frequent_patients_at_threshold_are_retained_after_merging_sketches(spark):
    bookings = spark.range(100_000, numPartitions=16).selectExpr(
        "IF(id % 1000 = 7, 'edge', string(id)) AS patient_id"
    )
    assert values(estimates.approx_frequent_patients(bookings)) == [
        ("edge", 100, 100_000)
    ]


def test_audit_sample_covers_all_strata_without_bias(spark, data_dir):
    exact_sql = f"""
        SELECT appointment_id, specialty, {MONTH}, consultation_fee, count(*) OVER stratum,
               row_number() OVER (stratum ORDER BY appointment_id)
        FROM {DEDUPLICATED_APPOINTMENTS}
        WHERE {COMPLETED} AND appointment_id IS NOT NULL AND specialty IS NOT NULL AND appointment_date IS NOT NULL
        WINDOW stratum AS (PARTITION BY specialty, {MONTH})"""
    ranks = {row[:-1]: row[-1] for row in fetch_sql_rows(exact_sql, data_dir)}
    sample = values(queries.billing_audit_sample(spark, data_dir))
    assert len(set(sample)) == len(sample)
    assert Counter(row[1:3] for row in sample) == {
        row[1:3]: min(row[4], 20) for row in ranks
    }
    assert sum(row[5] for row in sample) == pytest.approx(len(ranks))
    mean_rank = sum((ranks[row[:5]] - 0.5) / row[4] for row in sample) / len(sample)
    assert abs(mean_rank - 0.5) <= 1.5 / math.sqrt(len(sample))


def test_sampling_depends_on_seed_not_row_order(spark, small_dir):
    columns = ("specialty", "appointment_date", "status", "consultation_fee", "revenue")
    visits = deduplicate_appointments(
        read_table(spark, small_dir, "appointment_logs"), *columns
    )
    for transform in (
        lambda df, seed: estimates.billing_audit_sample(df, size=2, seed=seed),
        lambda df, seed: inject_defects(df, "appointment_id", seed=seed),
    ):
        baseline = set(values(transform(visits, 0)))
        assert baseline == set(values(transform(visits.repartition(5), 0)))
        assert baseline != set(values(transform(visits, 1)))


def test_reconciliation_detects_exactly_the_injected_defects(spark, data_dir):
    rows = enrichment.inject_defects(spark, data_dir).collect()
    assert Counter(row[:3] for row in rows) == Counter(
        fetch_sql_rows(
            f"SELECT appointment_id, status, revenue FROM {DEDUPLICATED_APPOINTMENTS}",
            data_dir,
        )
    )
    for row in rows:
        assert row.crm_status == (None if row.status_blanked else row.status)
        assert row.crm_revenue == (
            None if row.revenue is None else row.revenue + 5 * row.revenue_shifted
        )
        assert row.found_missing is (row.crm_status is None)
        assert row.found_discrepancy is (
            row.revenue_shifted and row.revenue is not None
        )
    for probability, defect_count in {
        0.03: sum(row.status_blanked for row in rows),
        0.02: sum(row.revenue_shifted for row in rows),
        0.0006: sum(row.status_blanked and row.revenue_shifted for row in rows),
    }.items():
        assert abs(defect_count - probability * len(rows)) <= 1 + 5 * math.sqrt(
            probability * len(rows)
        )
