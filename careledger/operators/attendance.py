"""Patient attendance metrics. Each function expects deduplicated appointments and, where used, cleaned patients.

The walk-in account is treated as a regular patient and holds a large share of the appointments. To limit this skew,
rows are pre-aggregated per patient before joins and windows, and a window partition holds at most one row per
calendar day or month.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careledger import rules
from careledger.functions.categories import (
    earned,
    has_attendance,
    is_completed,
    is_followup_gap,
    is_no_show,
)
from careledger.functions.columns import all_not_null, alias_columns
from careledger.functions.dates import month_start
from careledger.functions.numbers import indicator, sum_money, percent, total
from careledger.functions.text import normalize_text
from careledger.operators.joins import skew_join
from careledger.operators.unions import union_tables


def patient_profile(patients: DataFrame, appointments: DataFrame) -> DataFrame:
    """Return attendance, revenue, follow-up gaps, main specialty and retention risk for each registered patient."""
    count_columns = ("total_appts", "completed", "no_shows", "followup_gaps")
    per_specialty = appointments.groupBy("patient_id", "specialty").agg(
        F.count("*").alias("total_appts"),
        F.count_if(is_completed()).alias("completed"),
        F.count_if(is_no_show()).alias("no_shows"),
        F.count_if(is_followup_gap()).alias("followup_gaps"),
        F.sum(earned()).alias("revenue_aed"),
        F.max(F.when(is_completed(), F.col("appointment_date"))).alias("last_visit"),
    )
    most_visited = "min(struct(-completed, specialty)) FILTER (WHERE completed > 0 AND specialty IS NOT NULL)"
    per_patient = per_specialty.groupBy("patient_id").agg(
        *(F.sum(name).alias(name) for name in (*count_columns, "revenue_aed")),
        F.max("last_visit").alias("last_visit"),
        F.expr(most_visited)["specialty"].alias("main_specialty"),
    )
    return (
        patients.filter(all_not_null("patient_id"))
        .join(per_patient, "patient_id", "left")
        .fillna(0, list(count_columns))
        .selectExpr(
            "patient_id",
            "age",
            "insurance",
            "total_appts",
            "completed",
            "no_shows",
            "CAST(coalesce(revenue_aed, 0) AS decimal(18,2)) AS revenue_aed",
            "followup_gaps",
            "last_visit",
            "main_specialty",
            f"no_shows >= {rules.REPEAT_NO_SHOW_THRESHOLD} AS retention_risk",
        )
    )


def cohort_retention(appointments: DataFrame) -> DataFrame:
    """Compute monthly retention for patient cohorts, defined by the month of the first completed visit."""
    patient_months = (
        appointments.filter(
            is_completed() & all_not_null("patient_id", "appointment_date")
        )
        .groupBy("patient_id", month_start("appointment_date").alias("month"))
        .agg(F.sum("consultation_fee").alias("fees"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("patient_id"))
        )
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    # All of a cohort's patients are active in its first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_patients").over(Window.partitionBy("cohort_month"))
    return (
        patient_months.groupBy("cohort_month", months_since)
        .agg(
            *alias_columns(active_patients=F.count("*"), revenue_aed=sum_money("fees"))
        )
        .withColumn("cohort_size", cohort_size)
        .selectExpr(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_patients",
            "active_patients / cohort_size AS retention",
            "revenue_aed",
        )
    )


def reminder_effect(appointments: DataFrame, patients: DataFrame) -> DataFrame:
    """Compare no-show rates with and without a reminder, by channel and by whether the patient prefers that channel."""
    reminder_groups = {"reminded": rules.YES, "not_reminded": rules.NO}
    per_patient = (
        appointments.filter(
            has_attendance() & F.col("reminder_sent").isin(*reminder_groups.values())
        )
        .groupBy("patient_id", "channel_used", "reminder_sent")
        .agg(*alias_columns(bookings=F.count("*"), no_shows=F.count_if(is_no_show())))
    )
    channel_counts = (
        per_patient.join(
            patients.select("patient_id", "preferred_channel"), "patient_id", "left"
        )
        .groupBy("channel_used", "preferred_channel", "reminder_sent")
        .agg(*alias_columns(bookings=F.sum("bookings"), no_shows=F.sum("no_shows")))
        .withColumn("channel", normalize_text("channel_used"))
    )
    bookings, no_shows = (
        {
            name: total(F.expr(f"IF(reminder_sent = '{flag}', {count_column}, 0)"))
            for name, flag in reminder_groups.items()
        }
        for count_column in ("bookings", "no_shows")
    )
    return channel_counts.groupBy(
        "channel", F.expr("channel = preferred_channel").alias("is_preferred")
    ).agg(
        *alias_columns(**bookings),
        *(
            percent(no_shows[name], bookings[name]).alias(f"{name}_no_show_pct")
            for name in reminder_groups
        ),
    )


def no_show_history_at_booking(appointments: DataFrame) -> DataFrame:
    """Return the patient's point-in-time attendance for each booking, using only days strictly before it was made."""
    join_keys = ["patient_id", "booking_date"]
    conditions = {"prior_completed": is_completed(), "prior_no_shows": is_no_show()}
    bookings = appointments.filter(all_not_null(*join_keys))
    outcomes = appointments.filter(
        has_attendance() & all_not_null("patient_id", "appointment_date")
    ).select(
        "patient_id",
        F.expr("appointment_date AS day"),
        *(indicator(condition).alias(name) for name, condition in conditions.items()),
    )
    prior_days_window = (
        Window.partitionBy("patient_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    histories = (
        union_tables(
            [
                outcomes,
                bookings.selectExpr(
                    "patient_id", "booking_date AS day", "true AS booked"
                ),
            ]
        )
        .groupBy("patient_id", "day")
        .agg(
            F.bool_or("booked").alias("booked"),
            *(F.sum(name).alias(name) for name in conditions),
        )
        .withColumns({name: F.sum(name).over(prior_days_window) for name in conditions})
        .filter(F.col("booked") & all_not_null(*conditions))
        .selectExpr("patient_id", "day AS booking_date", *conditions)
    )
    # An appointment booked after its appointment date would otherwise be counted in its own history.
    is_backdated = F.expr("appointment_date < booking_date")
    prior_counts = {
        name: F.coalesce(name, F.lit(0))
        - F.when(is_backdated & condition, 1).otherwise(0)
        for name, condition in conditions.items()
    }
    return (
        skew_join(bookings, histories, join_keys, "left", spread_by=["appointment_id"])
        .select("appointment_id", *join_keys, *alias_columns(**prior_counts))
        .selectExpr(
            "*",
            "try_divide(prior_no_shows, prior_completed + prior_no_shows) AS prior_no_show_share",
            f"prior_no_shows >= {rules.REPEAT_NO_SHOW_THRESHOLD} AS repeat_no_show",
        )
    )
