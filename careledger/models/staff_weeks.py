"""SLA regression and anomaly detection on weekly staff metrics."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.functions.columns import all_not_null
from careledger.operators.joins import duplicate_salt_column, skew_join
from careledger.operators.ordering import with_position
from careledger.sources.scratch import staged

# Maps each SLA regression coefficient to its predictor column.
SLA_COEFFICIENTS = {
    "per_appointment": "appointments_handled",
    "per_minute": "avg_handle_time_min",
    "per_escalation": "escalations",
}
MIN_WEEKS_TO_FIT = 30
# Predictors whose correlation matrix has a smaller determinant are collinear up to floating-point error.
_COLLINEARITY_TOLERANCE = 1e-12

# Maps each weekly KPI to a minimum standard deviation, so that tiny changes in a stable history are not flagged.
WEEKLY_KPIS = {
    "appointments_handled": 1.0,
    "sla_met_rate": 0.01,
    "escalations": 1.0,
    "followups_due": 1.0,
    "followups_completed": 1.0,
    "followup_rate": 0.01,
    "avg_handle_time_min": 0.1,
}
# Weight of the role-level prior, in weeks of a staff member's own history.
ROLE_WEIGHT_WEEKS = 4
# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


def _covariance_column_name(a: str, b: str) -> str:
    return "cov_" + "_".join(sorted((a, b)))


def _determinant_sql(rows: Sequence[str], columns: Sequence[str]) -> str:
    """Build the SQL for the determinant of the covariance matrix between two lists of variables."""
    if not rows:
        return "1"
    terms = (
        f"{'-' if i % 2 else '+'} {_covariance_column_name(rows[0], column)}"
        f" * {_determinant_sql(rows[1:], [*columns[:i], *columns[i + 1 :]])}"
        for i, column in enumerate(columns)
    )
    return f"({' '.join(terms)})"


def staff_sla_drivers(staff: DataFrame) -> DataFrame:
    """Fit a least-squares regression per role of the weekly SLA percentage on workload, handling time and escalations.

    A single aggregation computes every role's means and covariances, and Cramer's rule solves the normal equations.
    The fit is null for a role with too few weeks, a constant variable or collinear predictors.
    """
    predictors = list(SLA_COEFFICIENTS.values())
    variables = [*predictors, "sla"]
    weeks = staff.filter(all_not_null("role", "sla_met_rate", *predictors)).selectExpr(
        "role",
        *(f"double({name}) AS {name}" for name in predictors),
        "double(100 * sla_met_rate) AS sla",
    )
    moments = [
        "count(*) AS week_rows",
        " AND ".join(f"min({name}) < max({name})" for name in variables)
        + " AS all_vary",
        *(f"avg({name}) AS mean_{name}" for name in variables),
        *(
            f"covar_pop({a}, {b}) AS {_covariance_column_name(a, b)}"
            for a, b in combinations_with_replacement(variables, 2)
        ),
    ]
    determinant = _determinant_sql(predictors, predictors)
    variance_product = " * ".join(
        _covariance_column_name(name, name) for name in predictors
    )
    can_fit = f"week_rows >= {MIN_WEEKS_TO_FIT} AND all_vary AND {determinant} > {_COLLINEARITY_TOLERANCE} * {variance_product}"

    def build_slope_sql(predictor: str) -> str:
        numerator_columns = [
            "sla" if name == predictor else name for name in predictors
        ]
        return f"IF({can_fit}, {_determinant_sql(predictors, numerator_columns)} / {determinant}, NULL)"

    mean_contribution = " + ".join(
        f"{name} * mean_{predictor}" for name, predictor in SLA_COEFFICIENTS.items()
    )
    explained_variance = " + ".join(
        f"{name} * {_covariance_column_name(predictor, 'sla')}"
        for name, predictor in SLA_COEFFICIENTS.items()
    )
    return (
        weeks.groupBy("role")
        .agg(*map(F.expr, moments))
        .selectExpr(
            "*",
            *(
                f"{build_slope_sql(predictor)} AS {name}"
                for name, predictor in SLA_COEFFICIENTS.items()
            ),
        )
        .selectExpr(
            "role",
            "week_rows",
            f"mean_sla - ({mean_contribution}) AS intercept",
            *SLA_COEFFICIENTS,
            f"try_divide({explained_variance}, {_covariance_column_name('sla', 'sla')}) AS r_squared",
        )
    )


def _compute_baselines(weeks: DataFrame) -> DataFrame:
    """Compute each KPI's ``expected_`` value and ``spread_`` per staff member and role.

    Both are estimated from quartiles, which are robust to outliers. The fewer weeks a staff member has, the more their
    baseline shrinks towards the role's, and the more of the variance between colleagues is included in the spread.
    """
    quartiles = weeks.groupBy("staff_id", "role").agg(
        *(F.expr(f"count({kpi}) AS n_{kpi}") for kpi in WEEKLY_KPIS),
        *(
            F.expr(f"percentile_approx({kpi}, array(0.25, 0.5, 0.75), 1000) AS q_{kpi}")
            for kpi in WEEKLY_KPIS
        ),
    )
    staff_stats = staged(quartiles)
    role_aggregates, baseline_exprs = [], []
    for kpi, min_stddev in WEEKLY_KPIS.items():
        median = f"q_{kpi}[1]"
        variance = f"pow((q_{kpi}[2] - q_{kpi}[0]) / {_IQR_PER_STDDEV}, 2)"
        for name, value in (
            ("centre", median),
            ("square", f"pow({median}, 2)"),
            ("within", variance),
        ):
            role_aggregates.append(
                F.expr(
                    f"try_divide(sum(n_{kpi} * {value}), sum(n_{kpi})) AS {name}_{kpi}"
                )
            )
        shrinkage = f"({ROLE_WEIGHT_WEEKS} / (n_{kpi} + {ROLE_WEIGHT_WEEKS}))"
        between_variance = f"(square_{kpi} - pow(centre_{kpi}, 2))"
        blended_variance = f"(1 - {shrinkage}) * {variance} + {shrinkage} * within_{kpi} + pow({shrinkage}, 2) * {between_variance}"
        baseline_exprs.append(
            f"(1 - {shrinkage}) * {median} + {shrinkage} * centre_{kpi} AS expected_{kpi}"
        )
        baseline_exprs.append(
            f"sqrt(greatest({blended_variance}, pow({min_stddev}, 2))) AS spread_{kpi}"
        )
    role_stats = staff_stats.groupBy("role").agg(*role_aggregates)
    joined_stats = skew_join(
        staff_stats,
        role_stats,
        ["role"],
        "inner",
        spread_by=["staff_id"],
        nulls_match=True,
    )
    return joined_stats.selectExpr("staff_id", "role", *baseline_exprs)


def staff_week_anomalies(staff: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Return the weeks that deviate from a staff member's baseline, highest score first, with the most deviant KPI.

    ``anomaly_score`` is the Euclidean norm of the z-scores of all KPIs. About one week in a thousand would exceed
    the default threshold by chance alone.
    """
    staff_keys = ["staff_id", "role"]
    weeks = staff.filter(all_not_null("staff_id")).selectExpr(
        *staff_keys, "week_start", *(f"double({kpi}) AS {kpi}" for kpi in WEEKLY_KPIS)
    )
    z_scores = [
        f"({kpi} - expected_{kpi}) / spread_{kpi} AS z_{kpi}" for kpi in WEEKLY_KPIS
    ]
    sum_of_squares = " + ".join(
        f"coalesce(z_{kpi} * z_{kpi}, 0)" for kpi in WEEKLY_KPIS
    )
    cause_structs = ", ".join(
        f"struct(abs(z_{kpi}) AS size, '{kpi}' AS main_kpi, {kpi} AS observed, round(expected_{kpi}, 4) AS expected)"
        for kpi in WEEKLY_KPIS
    )
    salted_weeks = weeks.withColumn("report", duplicate_salt_column(weeks))
    anomalies = (
        skew_join(
            salted_weeks,
            _compute_baselines(weeks),
            staff_keys,
            "inner",
            spread_by=["report"],
            nulls_match=True,
        )
        .selectExpr("*", *z_scores)
        .selectExpr(
            *staff_keys,
            "week_start",
            f"round(sqrt({sum_of_squares}), 2) AS anomaly_score",
            f"greatest({cause_structs}) AS cause",
        )
        .filter(F.col("anomaly_score") > threshold)
        .select(
            *staff_keys,
            "week_start",
            "anomaly_score",
            "cause.main_kpi",
            "cause.observed",
            "cause.expected",
        )
        .distinct()
    )
    return with_position(
        anomalies,
        [F.desc("anomaly_score"), *staff_keys, "week_start", "main_kpi", "observed"],
    )
