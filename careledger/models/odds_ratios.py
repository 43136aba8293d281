"""Estimate no-show odds ratios for a long lead time, lack of insurance, their interaction and a reminder.

All terms are binary, so the likelihood depends on the appointments only through an eight-cell contingency table.
Spark computes the table in one pass, and the regression is fitted on those eight rows.
"""

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger import rules
from careledger.functions.categories import has_attendance, is_no_show
from careledger.functions.columns import all_not_null, alias_columns
from careledger.functions.numbers import total
from careledger.sources.scratch import checkpoint_dataframe

TERMS = {
    "intercept": "true",
    "long_lead": "long_lead",
    "uninsured": "uninsured",
    "long_lead_uninsured": "long_lead AND uninsured",
    "reminded": "reminded",
}


def _build_contingency_table(appointments: DataFrame, patients: DataFrame) -> DataFrame:
    flags = alias_columns(
        long_lead=F.col("lead_days") > rules.LONG_LEAD_DAYS,
        reminded=F.col("reminder_sent").eqNullSafe(rules.YES),
    )
    per_patient = (
        appointments.filter(has_attendance() & all_not_null("lead_days"))
        .groupBy("patient_id", *flags)
        .agg(*alias_columns(bookings=F.count("*"), missed=F.count_if(is_no_show())))
    )
    uninsured = f"CASE insurance WHEN '{rules.NO}' THEN true WHEN '{rules.YES}' THEN false END AS uninsured"
    return (
        per_patient.join(patients.selectExpr("patient_id", uninsured), "patient_id")
        .groupBy("long_lead", "uninsured", "reminded")
        .agg(*alias_columns(bookings=F.sum("bookings"), missed=F.sum("missed")))
        .filter(all_not_null("uninsured"))
    )


def _has_unique_fit(
    design: np.ndarray, bookings: np.ndarray, no_shows: np.ndarray
) -> bool:
    """Return whether the maximum likelihood estimate is finite and unique.

    It is not if some direction in coefficient space never lowers the likelihood, i.e. it raises the log-odds only in
    cells with all no-shows and lowers them only in cells with none. This covers both separation and collinearity.
    The model has one level per lead time and insurance group plus a shared reminder effect, so it is enough to
    check the directions that move each of those five parameters by -1, 0 or 1.
    """
    group_index = (design[:, 1] + 2 * design[:, 2]).astype(int)
    for *group_shifts, reminder_shift in product((-1, 0, 1), repeat=5):
        logit_shift = (
            np.array(group_shifts)[group_index] + reminder_shift * design[:, 4]
        )
        is_non_decreasing = ((logit_shift <= 0) | (no_shows == bookings)) & (
            (logit_shift >= 0) | (no_shows == 0)
        )
        if (any(group_shifts) or reminder_shift) and is_non_decreasing.all():
            return False
    return True


def _fit_logistic_regression(
    design: np.ndarray, bookings: np.ndarray, no_shows: np.ndarray
) -> np.ndarray:
    """Fit the coefficients with Newton's method, damping large steps to avoid overshooting on imbalanced cells."""
    coefficients = np.zeros(design.shape[1])
    for _ in range(500):
        probabilities = 1 / (1 + np.exp(-design @ coefficients))
        hessian = (design.T * (bookings * probabilities * (1 - probabilities))) @ design
        step = np.linalg.solve(
            hessian, design.T @ (no_shows - bookings * probabilities)
        )
        max_logit_change = np.abs(design @ step).max()
        coefficients += step / max(max_logit_change, 1)
        if max_logit_change < 1e-8:
            return coefficients
    raise ArithmeticError("the logistic regression did not converge")


def no_show_odds_ratios(appointments: DataFrame, patients: DataFrame) -> DataFrame:
    """Return each term's odds ratio (null without a unique finite fit) and the number of appointments it applies to."""
    cells = checkpoint_dataframe(_build_contingency_table(appointments, patients))
    rows = sorted(cells.selectExpr(*TERMS.values(), "bookings", "missed").collect())
    table = np.array(rows, dtype=np.int64).reshape(-1, len(TERMS) + 2)
    design = table[:, :-2]
    bookings = table[:, -2]
    no_shows = table[:, -1]
    odds_ratios = [None] * len(TERMS)
    if _has_unique_fit(design, bookings, no_shows):
        odds_ratios = np.exp(
            _fit_logistic_regression(design, bookings, no_shows)
        ).tolist()

    def build_term_struct(term: str, odds_ratio: float | None) -> Column:
        booking_count = total(F.expr(f"IF({TERMS[term]}, bookings, 0)"))
        return F.struct(
            alias_columns(
                term=F.lit(term),
                odds_ratio=F.lit(odds_ratio).cast("double"),
                term_rows=booking_count,
            )
        )

    return cells.agg(
        F.array(*map(build_term_struct, TERMS, odds_ratios)).alias("terms")
    ).select(F.inline("terms"))
