"""Identify visits that need a follow-up, attach patient contact details, and track return visits."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careledger import rules
from careledger.functions.categories import (
    is_completed,
    is_followup_gap,
    is_urgent,
    requires_followup,
)
from careledger.functions.columns import all_not_null, alias_columns
from careledger.functions.dates import days_since
from careledger.functions.display import format_issue_detail
from careledger.functions.text import full_name
from careledger.operators.joins import duplicate_salt_column, null_safe_join, skew_join
from careledger.operators.ordering import sort_and_limit, top_n_with_position
from careledger.sources.scratch import checkpoint_dataframe

VISIT_COLUMNS = ("appointment_id", "patient_id", "specialty", "appointment_date")
FOLLOWUP_ACTION = "Call / Message"


def followups_due(appointments: DataFrame) -> DataFrame:
    """Return completed visits that need a follow-up, whether or not a reminder was sent."""
    return appointments.filter(requires_followup())


def followup_gaps(appointments: DataFrame) -> DataFrame:
    """Return an issue row for each visit that needs a follow-up and had no reminder."""
    issue_columns = alias_columns(
        issue_type=F.lit(rules.FOLLOWUP_GAP),
        detail=format_issue_detail(rules.FOLLOWUP_GAP),
    )
    return appointments.filter(is_followup_gap()).select(*VISIT_COLUMNS, *issue_columns)


def select_contact_details(patients: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select each patient's id, full name and preferred channel, plus any ``extra_columns``."""
    patient_name = full_name("first_name", "last_name").alias("patient_name")
    return patients.select(
        "patient_id", patient_name, "preferred_channel", *extra_columns
    )


def attach_contacts(
    appointments: DataFrame, patients: DataFrame, nulls_match: bool = True
) -> DataFrame:
    """Left join contact details from the cleaned patients. Unmatched rows have ``known_patient`` set to false.

    As in the weekly report, a null id matches the patient row with a null id, unless ``nulls_match`` is false.
    """
    contacts = select_contact_details(patients, F.lit(True).alias("known_patient"))
    joined = skew_join(
        appointments,
        contacts,
        ["patient_id"],
        "left",
        spread_by=["appointment_id"],
        nulls_match=nulls_match,
    )
    is_known_patient = F.isnotnull("known_patient").alias("known_patient")
    return joined.select(
        *appointments.columns, is_known_patient, "patient_name", "preferred_channel"
    )


def followup_gap_contacts(
    appointments: DataFrame, patients: DataFrame, as_of: date | Column
) -> DataFrame:
    """Return the full call list: every follow-up gap with contact details and days since the visit."""
    gaps = appointments.filter(is_followup_gap()).select(*VISIT_COLUMNS)
    call_list = attach_contacts(gaps, patients, nulls_match=False)
    return call_list.withColumn("days_since", days_since("appointment_date", as_of))


def followup_actions(
    appointments: DataFrame, patients: DataFrame, as_of: date | Column, n: int = 100
) -> DataFrame:
    """Return the ``n`` oldest visits that need a follow-up, with contact details and an urgency flag.

    The visits are collected first so that Spark can push a filter on their patient ids below patient cleaning.
    """
    oldest_first = [
        F.asc_nulls_last("appointment_date"),
        F.asc_nulls_last("appointment_id"),
    ]
    visits = checkpoint_dataframe(
        top_n_with_position(
            followups_due(appointments).select(*VISIT_COLUMNS), oldest_first, n
        )
    )
    patient_ids = [row.patient_id for row in visits.collect()]
    filtered_patients = patients.filter(
        F.col("patient_id").isin(patient_ids) | F.isnull("patient_id")
    )
    days_since_visit = days_since("appointment_date", as_of)
    return null_safe_join(
        visits,
        F.broadcast(select_contact_details(filtered_patients)),
        ["patient_id"],
        "left",
    ).select(
        "position",
        "appointment_id",
        "patient_id",
        "patient_name",
        "specialty",
        "appointment_date",
        days_since_visit.alias("days_since"),
        "preferred_channel",
        F.lit(FOLLOWUP_ACTION).alias("action"),
        is_urgent(days_since_visit).alias("is_urgent"),
    )


def contactable_gaps(appointments: DataFrame, patients: DataFrame) -> DataFrame:
    """Inner join each follow-up gap to every matching patient row. Gaps of unknown patients are dropped."""
    gaps = appointments.filter(is_followup_gap()).select(
        *VISIT_COLUMNS, duplicate_salt_column(appointments).alias("gap")
    )
    contacts = select_contact_details(
        patients, duplicate_salt_column(patients).alias("contact")
    )
    joined = skew_join(
        gaps,
        contacts,
        ["patient_id"],
        "inner",
        spread_by=["gap"],
        spread_right_by=["contact"],
    )
    return joined.select(*VISIT_COLUMNS, "patient_name", "preferred_channel")


def oldest_followup_gaps(
    appointments: DataFrame, patients: DataFrame, as_of: date | Column, n: int = 50
) -> DataFrame:
    """Return the first ``n`` rows of ``contactable_gaps``, ordered by date, appointment id and source row number.

    Each gap of a known patient yields at least one row, so the first ``n`` rows come from the first ``n`` such gaps.
    Only those are joined to contacts, which limits the fan-out from duplicate ids.
    """

    def get_row_number(df: DataFrame) -> Column:
        return F.col("row_no") if "row_no" in df.columns else F.lit(0)

    gaps = appointments.filter(is_followup_gap()).select(
        *VISIT_COLUMNS, get_row_number(appointments).alias("gap_row")
    )
    registered_ids = patients.select("patient_id").distinct()
    matched_gaps = skew_join(
        gaps,
        registered_ids,
        ["patient_id"],
        "inner",
        spread_by=["appointment_id", "gap_row"],
    )
    order_by = ["appointment_date", "appointment_id", "gap_row"]
    contacts = select_contact_details(
        patients, get_row_number(patients).alias("patient_row")
    )
    joined = contacts.join(
        F.broadcast(sort_and_limit(matched_gaps, [], order_by, n)), "patient_id"
    )
    return sort_and_limit(joined, [], [*order_by, "patient_row"], n).select(
        "appointment_id",
        "patient_id",
        "patient_name",
        "preferred_channel",
        "specialty",
        "appointment_date",
        days_since("appointment_date", as_of).alias("days_since"),
    )


def followup_return_times(appointments: DataFrame, as_of: date) -> DataFrame:
    """Return the next same-specialty visit date and the follow-up state for each visit that needed a follow-up.

    The window runs over a patient's distinct visit dates, so its size is bounded by the date range.
    """
    visit_keys = ["patient_id", "specialty", "appointment_date"]
    visits = appointments.filter(
        is_completed()
        & all_not_null(*visit_keys)
        & (F.col("appointment_date") <= F.lit(as_of))
    )
    visit_window = Window.partitionBy("patient_id", "specialty").orderBy(
        "appointment_date"
    )
    return_visits = (
        visits.groupBy(visit_keys)
        .agg(F.bool_or(requires_followup()).alias("any_due"))
        .withColumn("return_date", F.lead("appointment_date").over(visit_window))
        .filter("any_due AND return_date IS NOT NULL")
        .drop("any_due")
    )
    followup_state = (
        F.when(all_not_null("return_date"), "returned")
        .when(is_urgent(days_since("appointment_date", as_of)), "overdue")
        .otherwise("waiting")
    )
    return skew_join(
        followups_due(visits),
        return_visits,
        visit_keys,
        "left",
        spread_by=["appointment_id"],
    ).select(
        *VISIT_COLUMNS,
        "return_date",
        F.datediff("return_date", "appointment_date").alias("days_to_return"),
        followup_state.alias("followup_state"),
    )
