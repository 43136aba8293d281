"""Test the models against reference solutions, injected cases and held-out data. All personal data is synthetic."""

import itertools
import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from careledger.models import demand, matching, no_show, odds_ratios, staff_weeks
from careledger.operators.cleaning import clean_patients, deduplicate_appointments
from careledger.operators.identity import IDENTITY_COLUMNS
from careledger.queries import models
from careledger.queries.shared_sql import (
    DEDUPLICATED_APPOINTMENTS,
    CLEANED_PATIENTS,
    monday,
)
from careledger.sources.extracts import read_table
from careledger.sources.store import StoredTable
from tests.compare import assert_matches_sql, fetch_sql_rows
from tests.tables import make_df, raw, values


def roc_auc(scores, labels) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.array(labels)
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_no_show_model_beats_lead_time_baseline_without_label_leakage(
    spark, medium_dir, tmp_path
):
    bookings_df = deduplicate_appointments(
        read_table(spark, medium_dir, "appointment_logs"), *no_show.BOOKING_COLUMNS
    )
    patients_df = clean_patients(read_table(spark, medium_dir, "patient_records"))

    def compute_scores(df, model_dir: str) -> dict:
        scored_df = no_show.train_and_score(
            df, patients_df, models.SCORING_START_DATE, str(tmp_path / model_dir)
        )
        return dict(values(scored_df, "appointment_id", "no_show_probability"))

    scores = compute_scores(bookings_df, "model")
    holdout_sql = f"SELECT appointment_id, status, lead_days FROM {DEDUPLICATED_APPOINTMENTS} WHERE appointment_date >= '2024-10-01'"
    rows = fetch_sql_rows(holdout_sql, medium_dir)
    assert scores.keys() == {row[0] for row in rows}
    labelled = [
        (scores[key], lead or 0, s == "No-Show")
        for key, s, lead in rows
        if s in ("No-Show", "Completed")
    ]
    probabilities, lead_days, labels = zip(*labelled)
    auc = roc_auc(probabilities, labels)
    assert auc >= roc_auc(lead_days, labels) + 0.05
    assert abs(np.mean(probabilities) - np.mean(labels)) <= 0.02
    stored_metrics = (
        StoredTable(spark, str(tmp_path / "model" / "ranking")).read().first()
    )
    assert stored_metrics.auc == pytest.approx(auc, abs=1e-3)

    with pytest.raises(FileExistsError):
        no_show.train(
            bookings_df, patients_df, models.SCORING_START_DATE, str(tmp_path / "model")
        )

    altered_status = F.expr("IF(appointment_date >= '2024-10-01', 'No-Show', status)")
    assert compute_scores(
        bookings_df.withColumn("status", altered_status), "altered"
    ) == pytest.approx(scores, abs=1e-9)


def test_odds_ratios_maximise_likelihood(spark, medium_dir):
    terms_sql = f"""
        SELECT true, lead_days > 18 AS long, insurance = 'No' AS uninsured, long AND uninsured,
               (reminder_sent = 'Yes') IS TRUE, status = 'No-Show'
        FROM {DEDUPLICATED_APPOINTMENTS} JOIN {CLEANED_PATIENTS} USING (patient_id)
        WHERE lead_days IS NOT NULL AND status IN ('No-Show', 'Completed') AND insurance IN ('Yes', 'No')"""
    data = np.array(fetch_sql_rows(terms_sql, medium_dir), dtype=float)
    design_matrix, labels = data[:, :-1], data[:, -1]
    term_names, ratios, term_counts = zip(
        *values(models.no_show_odds_ratios(spark, medium_dir))
    )
    assert term_names == (
        "intercept",
        "long_lead",
        "uninsured",
        "long_lead_uninsured",
        "reminded",
    )
    assert list(term_counts) == design_matrix.sum(axis=0).tolist()
    gradient = design_matrix.T @ (
        labels - 1 / (1 + np.exp(-design_matrix @ np.log(ratios)))
    )
    assert gradient == pytest.approx(np.zeros(5), abs=1e-6)


@pytest.mark.parametrize(
    ("occurs", "fits"),
    [
        (lambda *cell: True, True),
        (lambda *cell: cell != (30, "No", "No", "No-Show"), True),
        (
            lambda lead, insurance, reminder, status: (lead, insurance) != (30, "No"),
            False,
        ),
        (
            lambda lead, insurance, reminder, status: (reminder, status)
            != ("Yes", "No-Show"),
            False,
        ),
        (lambda lead, insurance, reminder, status: reminder == insurance, False),
    ],
    ids=[
        "all cells mixed",
        "one pure cell",
        "a term never occurs",
        "separated",
        "dependent terms",
    ],
)
def test_odds_ratios_are_null_without_unique_finite_fit(spark, occurs, fits):
    cells = itertools.product(
        (1, 30), ("Yes", "No"), ("Yes", "No"), ("No-Show", "Completed")
    )
    schema = "lead_days int, patient_id string, reminder_sent string, status string"
    bookings_df = make_df(spark, schema, [cell for cell in cells if occurs(*cell)])
    patients_df = make_df(
        spark, "patient_id string, insurance string", [("Yes", "Yes"), ("No", "No")]
    )
    ratios = values(
        odds_ratios.no_show_odds_ratios(bookings_df, patients_df), "odds_ratio"
    )
    assert [ratio is not None for ratio in ratios] == [fits] * 5


def test_demand_forecast_error_is_within_tolerance_of_recent_mean_baseline(
    spark, medium_dir
):
    weekly_sql = f"SELECT specialty, {monday('appointment_date')}, count(*) FROM {DEDUPLICATED_APPOINTMENTS} GROUP BY 1, 2"
    actual = {
        (specialty, week): n
        for specialty, week, n in fetch_sql_rows(weekly_sql, medium_dir)
    }
    model_error = baseline_error = 0
    for specialty, week, weeks_ahead, forecast in values(
        models.weekly_demand_forecast(spark, medium_dir)
    ):
        assert week == models.FORECAST_START_DATE + timedelta(weeks=weeks_ahead - 1)
        recent_counts = [
            actual.get((specialty, models.FORECAST_START_DATE - timedelta(weeks=n)), 0)
            for n in range(1, 9)
        ]
        model_error += abs(forecast - actual.get((specialty, week), 0))
        baseline_error += abs(np.mean(recent_counts) - actual.get((specialty, week), 0))
    assert 0 < model_error <= 1.1 * baseline_error


def test_forecast_reproduces_constant_demand_and_ignores_future_rows(spark):
    cutoff = date(2024, 12, 2)
    days = [cutoff - timedelta(days=n) for n in range(1, 71)] + [cutoff] * 500 + [None]
    history_df = make_df(
        spark,
        "specialty string, appointment_date date",
        [("Eyes", day) for day in days],
    )
    forecast_df = demand.weekly_demand_forecast(
        history_df, make_df(spark, "specialty string", [["Eyes"], ["Skin"]]), cutoff
    )
    assert values(forecast_df.orderBy("specialty"), "forecast_appts") == pytest.approx(
        [7] * 4 + [0] * 4
    )


def test_segments_are_compact_and_assign_patients_to_nearest_centroid(
    spark, medium_dir
):
    features_sql = f"""
        SELECT patient_id, count(*) AS total_appts, avg(((status = 'No-Show') IS TRUE)::INT) AS no_show_share,
               avg(((status = 'Cancelled') IS TRUE)::INT) AS cancel_share,
               (DATE '2024-12-31' - max(appointment_date))::INT AS days_since_last
        FROM {DEDUPLICATED_APPOINTMENTS} WHERE patient_id IS NOT NULL AND appointment_date IS NOT NULL GROUP BY 1"""
    segments_df = models.patient_segments(spark, medium_dir)
    assert_matches_sql(segments_df.drop("segment"), features_sql, medium_dir)
    data = np.array(
        values(
            segments_df.drop("patient_id").withColumn(
                "total_appts", F.ln("total_appts")
            )
        )
    )
    points = (data[:, :4] - data[:, :4].mean(axis=0)) / data[:, :4].std(axis=0)
    labels = data[:, 4].astype(int)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == n].mean(axis=0) for n in range(5)])
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.97
    assert ((points - centroids[labels]) ** 2).sum() <= 0.45 * (points**2).sum()


def test_sla_regression_matches_least_squares(spark):
    rng = random.Random(0)

    def generate_weeks(count: int) -> np.ndarray:
        return np.array(
            [[rng.randrange(n) for n in (200, 30, 9, 100)] for _ in range(count)],
            dtype=float,
        )

    data_by_role = {
        "fits": generate_weeks(30),
        "large values": generate_weeks(90),
        "too few": generate_weeks(29),
    }
    data_by_role |= {
        "constant": generate_weeks(50),
        "constant sla": generate_weeks(50),
        "dependent": generate_weeks(50),
    }
    data_by_role["large values"][:, 0] += 10**6
    data_by_role["constant"][:, 1] = 14.1
    data_by_role["constant sla"][:, 3] = 81
    data_by_role["dependent"][:, 0] = (
        3 * data_by_role["dependent"][:, 1] - data_by_role["dependent"][:, 2] + 5
    )
    feature_columns = list(staff_weeks.SLA_COEFFICIENTS.values())
    rows = [
        {"role": role, **dict(zip(feature_columns, row)), "sla_met_rate": row[3] / 100}
        for role, data in data_by_role.items()
        for row in data.tolist()
    ]
    fitted_df = staff_weeks.staff_sla_drivers(
        raw(spark, "staff_performance", *rows, {"role": "fits"}).repartition(3)
    )
    fit_by_role = {role: stats for role, *stats in values(fitted_df)}
    for role in ("fits", "large values"):
        data = data_by_role.pop(role)
        centred = data - data.mean(axis=0)
        slopes, (residual,), *_ = np.linalg.lstsq(centred[:, :3], centred[:, 3])
        intercept = (data[:, 3] - data[:, :3] @ slopes).mean()
        r_squared = 1 - residual / (centred[:, 3] ** 2).sum()
        assert fit_by_role.pop(role) == pytest.approx(
            [len(data), intercept, *slopes, r_squared], rel=1e-8
        )
    assert fit_by_role == {
        role: [len(data), *[None] * 5] for role, data in data_by_role.items()
    }


def test_anomaly_detection_uses_per_staff_baseline(spark):
    rng = random.Random(0)

    def make_week(staff_index: int, week_index: int) -> dict:
        return {
            "staff_id": f"S{staff_index}",
            "role": None if staff_index == 19 else "Desk",
            "week_start": date(2024, 1, 1) + timedelta(weeks=week_index),
            "appointments_handled": round(rng.gauss(40 + 5 * staff_index, 3)),
            "sla_met_rate": round(rng.gauss(0.88, 0.02), 4),
            "escalations": rng.choice([0, 1, 2, None]),
            "avg_handle_time_min": round(rng.gauss(10, 1), 1),
        }

    rows = {
        (staff, week): make_week(staff, week)
        for staff in range(20)
        for week in range(40)
    }
    # This workload is normal for the role, but an outlier for this staff member.
    rows[0, 5]["appointments_handled"] = 100
    rows[19, 6]["sla_met_rate"] = 0.5
    # A new staff member has no history, so the role's baseline applies.
    rows[20, 0] = {**make_week(10, 0), "staff_id": "S20", "avg_handle_time_min": 180}
    anomalies = values(
        staff_weeks.staff_week_anomalies(
            raw(spark, "staff_performance", *rows.values(), {})
        )
    )
    assert [(row[0], row[1], row[5]) for row in anomalies[:3]] == [
        (1, "S20", "avg_handle_time_min"),
        (2, "S19", "sla_met_rate"),
        (3, "S0", "appointments_handled"),
    ]
    assert len(anomalies) <= 6


def test_anomaly_detection_covers_every_kpi(spark):
    # (baseline, outlier) for each KPI. The stored followup_rate stays fixed when the follow-up counts change.
    kpis = {
        "appointments_handled": (50, 400),
        "sla_met_rate": (0.9, 0.3),
        "escalations": (1, 30),
        "followups_due": (20, 200),
        "followups_completed": (18, 0),
        "followup_rate": (0.9, 0.1),
        "avg_handle_time_min": (10, 90),
    }
    baseline = {
        "staff_id": "S1",
        "role": "Desk",
        **{kpi: value for kpi, (value, _) in kpis.items()},
    }
    weeks = [{**baseline, kpi: value} for kpi, (_, value) in kpis.items()] + [
        baseline
    ] * 40
    rows = [
        {**week, "week_start": date(2024, 1, 1) + timedelta(weeks=n)}
        for n, week in enumerate(weeks)
    ]
    anomalies_df = staff_weeks.staff_week_anomalies(
        raw(spark, "staff_performance", *rows)
    ).orderBy("week_start")
    assert values(anomalies_df, "main_kpi", "observed") == [
        (kpi, value) for kpi, (_, value) in kpis.items()
    ]


def test_matching_finds_injected_duplicates_missed_by_rules(spark):
    rng = random.Random(0)

    def random_name() -> str:
        return "".join(rng.choices("abcdefghijklmnoprstuvz", k=7))

    first_names = [random_name() for _ in range(300)]
    patients = [
        {
            "patient_id": f"P{n:04}",
            "first_name": rng.choice(first_names),
            "last_name": random_name(),
            "dob": (
                date(1900, 1, 1)
                if n >= 2000
                else date(1940, 1, 1) + timedelta(days=rng.randrange(30_000))
            ),
            "gender": rng.choice(["Female", "Male", "F", None]),
            "preferred_channel": rng.choice(["Sms", "Phone", "Email"]),
        }
        for n in range(3000)
    ]
    perturbations = [
        lambda p: {},
        lambda p: {"last_name": random_name()},
        lambda p: {
            "first_name": p["first_name"][:-1],
            "last_name": p["last_name"] + "e",
        },
        lambda p: {"first_name": p["last_name"], "last_name": p["first_name"]},
        lambda p: {"dob": p["dob"] + timedelta(days=1)},
        lambda p: {"dob": None},
    ]
    duplicates = [
        {**p, **perturbations[n % 6](p), "patient_id": f"Q{n:04}"}
        for n, p in enumerate(patients[:180])
    ]
    pairs_df = matching.find_likely_duplicates(
        raw(spark, "patient_records", *patients, *duplicates, {}, {"patient_id": "X"})
    )
    actual = {
        (a, b): missed
        for a, b, missed in values(
            pairs_df, "patient_id_a", "patient_id_b", "missed_by_rules"
        )
    }
    expected = {(f"P{n:04}", f"Q{n:04}"): n % 6 != 0 for n in range(180)}
    true_positives = len(actual.items() & expected.items())
    assert true_positives >= 0.95 * len(expected)
    assert true_positives >= 0.95 * len(actual)


def test_candidate_pairs_include_all_matches_from_exhaustive_block_scoring(spark):
    rng = random.Random(0)

    def random_name() -> str:
        return "".join(rng.choices("abcdefgh", k=5))

    def random_dob() -> date:
        return date(1940, 1, 1) + timedelta(days=rng.randrange(30_000))

    patients = [(random_name(), random_name(), random_dob()) for _ in range(1500)]
    patients += (
        [(first, random_name(), dob) for first, _, dob in patients[:60]]
        + patients[60:120]
        + [patients[200]] * 2
    )
    for block_size in (5, 21, 200):
        first, last, dob = random_name(), random_name(), random_dob()
        patients += [
            (first, last + "x" * n if n < 3 else random_name(), dob)
            for n in range(block_size)
        ]
    details = [
        {"gender": rng.choice(["F", "M", None]), "preferred_channel": rng.choice("ABC")}
        for _ in patients
    ]
    rows = [
        {
            "patient_id": f"P{n:04}",
            **dict(zip(IDENTITY_COLUMNS, patients[n])),
            **details[n],
        }
        for n in range(len(patients))
    ]

    blocks = defaultdict(list)
    for row, (first, last, dob) in zip(rows, patients):
        for block_key in (
            (0, first, last),
            (1, first, dob),
            (2, last, dob),
            (3, frozenset((first[0], last[0])), dob),
        ):
            blocks[block_key].append(row["patient_id"])
    all_pairs = sorted(
        {pair for ids in blocks.values() for pair in itertools.combinations(ids, 2)}
    )

    comparison_df = matching.prepare_comparison_fields(
        raw(spark, "patient_records", *rows)
    )
    model = matching.fit_match_model(comparison_df)
    scored_df = matching.score_pairs(
        make_df(spark, "id_a string, id_b string", all_pairs), comparison_df, model
    )
    probabilities = {
        (a, b): p
        for a, b, p in values(
            scored_df, "patient_id_a", "patient_id_b", "match_probability"
        )
    }
    for threshold in (0.001, 0.05, 0.5):
        candidates = set(
            values(matching.generate_candidate_pairs(comparison_df, model, threshold))
        )
        assert (
            {pair for pair, p in probabilities.items() if p >= threshold}
            <= candidates
            <= probabilities.keys()
        )
    assert all(
        probabilities[pair] >= 0.5
        for pair in itertools.combinations(["P0200", "P1620", "P1621"], 2)
    )
    # The 200-record block, which alone has 19,900 pairs, is never fully enumerated.
    assert len(candidates) < 5000


def test_placeholder_names_generate_no_candidate_pairs(spark):
    rng = random.Random(0)
    surnames = ["".join(rng.choices("abcdefgh", k=9)) for _ in range(1500)]
    rows = [
        {"patient_id": f"P{n}", "last_name": surname, "dob": "1900-01-01"}
        for n, surname in enumerate(surnames)
    ]
    rows += [{"patient_id": f"Q{n}", "last_name": "unknown"} for n in range(1500)]
    rows = [{**row, "first_name": "unknown"} for row in rows]
    comparison_df = matching.prepare_comparison_fields(
        raw(spark, "patient_records", *rows)
    )
    non_match_rates = dict(zip(matching.LEVELS, (0.2, 0.01, 0.79)))
    rates = (
        dict.fromkeys(matching.CLOSE, level_rates)
        for level_rates in (matching.STARTING_RATES, non_match_rates)
    )
    assert matching.generate_candidate_pairs(
        comparison_df, matching.MatchModel(*rates, 100, len(rows)), 0.5
    ).isEmpty()


def test_matching_does_not_materialise_rejected_pairs(spark, monkeypatch):
    rng = random.Random(0)
    # Synthetic non-matching patients, in blocks of 40 that share a birth date and initials.
    rows = [
        {
            "patient_id": f"P{n}",
            "first_name": "a" + "".join(rng.choices("abcdefgh", k=9)),
            "last_name": "b" + "".join(rng.choices("abcdefgh", k=9)),
            "dob": date(1940, 1, 1) + timedelta(days=400 * (n % 50)),
        }
        for n in range(2000)
    ]
    rows += [{**row, "patient_id": f"Q{n}"} for n, row in enumerate(rows[:100])]
    original_staged, staged_dfs = matching.staged, []
    monkeypatch.setattr(
        matching,
        "staged",
        lambda df: staged_dfs.append(original_staged(df)) or staged_dfs[-1],
    )
    pairs_df = matching.find_likely_duplicates(raw(spark, "patient_records", *rows))
    assert sorted(values(pairs_df, "patient_id_a", "patient_id_b")) == sorted(
        (f"P{n}", f"Q{n}") for n in range(100)
    )
    assert max(df.count() for df in staged_dfs) <= len(rows)


def test_large_overlapping_blocks_generate_each_pair_once(cluster_like):
    # All patients share a birth date and initials, and many also share a first name, a surname or both.
    rows = [
        {
            "patient_id": f"P{n}",
            "first_name": f"a{n % 300}",
            "last_name": f"b{n % 200}",
            "dob": "1950-01-01",
        }
        for n in range(1600)
    ]
    comparison_df = matching.prepare_comparison_fields(
        raw(cluster_like, "patient_records", *rows)
    )
    non_match_rates = dict(zip(matching.LEVELS, (0.2, 0.00001, 0.79999)))
    rates = (
        dict.fromkeys(matching.CLOSE, level_rates)
        for level_rates in (matching.STARTING_RATES, non_match_rates)
    )
    pairs_df = matching.generate_candidate_pairs(
        comparison_df, matching.MatchModel(*rates, 100, len(rows)), 0.5
    )
    expected_count = len(rows) * (len(rows) - 1) // 2
    assert values(pairs_df.selectExpr("count(*)", "count(DISTINCT id_a, id_b)")) == [
        (expected_count, expected_count)
    ]
