"""Standard analyst reports, computed directly from the raw tables or the reporting database.

Unlike the clean layer's summaries, they follow SQL conventions: rows are not deduplicated, revenue is used as stored,
nulls form their own group, rates ignore null statuses, and ties round away from zero.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger import rules
from careledger.functions.categories import (
    is_completed,
    is_no_show,
    lead_bucket_unbounded,
)
from careledger.functions.columns import alias_columns
from careledger.functions.dates import (
    iso_year_week,
    week_start,
    month_label,
    month_start,
)
from careledger.functions.numbers import (
    exact_mean,
    exact_percent,
    indicator,
    round_half_up,
)
from careledger.operators.ordering import sort_and_limit
from careledger.operators.summaries import STAFF_KEYS


def _outcome_aggregates() -> list[Column]:
    no_shows = F.sum(indicator(is_no_show()))
    return alias_columns(
        total_appts=F.count("*"),
        completed=F.sum(indicator(is_completed())),
        no_shows=no_shows,
        no_show_rate_pct=round_half_up(exact_percent(no_shows, F.count("status")), 1),
    )


def _total_stored_revenue() -> Column:
    return round_half_up(F.sum("revenue"))


def _mean_percent(rate_column: str) -> Column:
    return round_half_up(exact_mean((F.col(rate_column) * 100).cast("decimal(8,2)")), 1)


def iso_weekly_kpis(appointments: DataFrame, n: int = rules.RECENT_WEEKS) -> DataFrame:
    """Return volume, outcomes and revenue for the latest ``n`` ISO weeks. ``week_start`` is the earliest date seen."""
    weeks = (
        appointments.groupBy(week_start("appointment_date").alias("year_week"))
        .agg(
            F.min("appointment_date").alias("week_start"),
            *_outcome_aggregates(),
            _total_stored_revenue().alias("revenue_aed"),
        )
        .withColumn("year_week", iso_year_week("year_week"))
    )
    return sort_and_limit(weeks, [F.desc("year_week")], n=n)


def specialty_performance(appointments: DataFrame) -> DataFrame:
    """Return volume, outcomes, revenue and mean fee per specialty, highest revenue first."""
    specialties = appointments.groupBy("specialty").agg(
        *_outcome_aggregates(),
        _total_stored_revenue().alias("total_revenue_aed"),
        round_half_up(exact_mean("consultation_fee")).alias("avg_fee_aed"),
    )
    return sort_and_limit(specialties, [F.desc("total_revenue_aed")], ["specialty"])


def staff_sla_league(staff: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` staff members by the mean of their unrounded weekly SLA rates."""
    staff_metrics = staff.groupBy(*STAFF_KEYS).agg(
        F.sum("appointments_handled").alias("total_handled"),
        _mean_percent("sla_met_rate").alias("avg_sla_pct"),
        F.sum("escalations").alias("total_escalations"),
        _mean_percent("followup_rate").alias("avg_followup_pct"),
    )
    return sort_and_limit(staff_metrics, [F.desc("avg_sla_pct")], STAFF_KEYS, n)


def no_show_by_lead_bucket(appointments: DataFrame) -> DataFrame:
    """Return the no-show rate per lead-time bucket, highest rate first."""
    buckets = appointments.groupBy(
        lead_bucket_unbounded("lead_days").alias("lead_bucket")
    ).agg(*_outcome_aggregates())
    return sort_and_limit(
        buckets.drop("completed"), [F.desc("no_show_rate_pct")], ["lead_bucket"]
    )


def monthly_revenue(appointments: DataFrame) -> DataFrame:
    """Return volume and revenue per calendar month, oldest first."""
    return (
        appointments.groupBy(month_start("appointment_date").alias("start"))
        .agg(
            F.count("*").alias("total_appts"),
            _total_stored_revenue().alias("revenue_aed"),
        )
        .select(
            *alias_columns(
                year=F.year("start"),
                month=F.month("start"),
                period=month_label("start"),
            ),
            "total_appts",
            "revenue_aed",
        )
        .orderBy("year", "month")
    )


def repeat_no_shows(
    appointments: DataFrame, min_count: int = rules.REPEAT_NO_SHOW_THRESHOLD
) -> DataFrame:
    """Return patients with at least ``min_count`` no-shows, who are at risk of churn, highest count first."""
    patients = (
        appointments.filter(is_no_show())
        .groupBy("patient_id")
        .agg(
            F.count("*").alias("total_noshows"),
            F.max("appointment_date").alias("last_noshow_date"),
        )
        .filter(F.col("total_noshows") >= min_count)
    )
    return sort_and_limit(patients, [F.desc("total_noshows")], ["patient_id"])
