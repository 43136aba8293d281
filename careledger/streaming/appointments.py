"""Streaming tables for the front desk and management, built from the change feed and the operations log.

Each function takes a streaming DataFrame and a dedicated output directory, and starts a query. Calling it again with
the same directory resumes from the checkpoint.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger import rules
from careledger.functions.categories import (
    earned,
    is_completed,
    is_no_show,
    requires_followup,
)
from careledger.functions.columns import all_not_null, alias_columns
from careledger.functions.dates import utc_date
from careledger.operators.changes import KEY, resolve_latest_changes
from careledger.operators.dedup import first_n_per_key, latest_per_key
from careledger.operators.followups import attach_contacts
from careledger.operators.joins import skew_join
from careledger.operators.trends import apply_weekly_kpi_changes, weekly_kpis
from careledger.sources.scratch import cached, staged
from careledger.sources.store import StoredTable
from careledger.streaming.runner import (
    StreamingTable,
    append_batch,
    deduplicate_stream,
    filter_by_date_ranges,
    filter_by_matching_keys,
    start,
)


def keep_appointment_state(
    updates_df: DataFrame, output_dir: str, every: str | None = None
) -> StreamingTable:
    """Maintain the current state of every appointment in the change feed, including deleted appointments."""
    output_cols = ["patient_id", "appointment_date", "status"]
    revenue = F.when(~F.col("is_deleted"), earned()).alias("revenue")
    state_df = resolve_latest_changes(
        updates_df, [*output_cols, "consultation_fee"]
    ).select(
        KEY, "last_update_id", "last_updated_at", "is_deleted", *output_cols, revenue
    )
    table = StoredTable(updates_df.sparkSession, f"{output_dir}/state", [KEY])
    return StreamingTable(
        start(state_df, output_dir, lambda batch_df, _: table.upsert(batch_df), every),
        table.read,
    )


def keep_weekly_kpis(
    ops: DataFrame, output_dir: str, every: str | None = None
) -> StreamingTable:
    """Maintain weekly KPIs based on the latest record for each appointment.

    Streaming state tracks each appointment's latest record and first log date. Each batch adds the latest records to
    the KPIs and retracts the previously counted ones, which are looked up between the first and latest log dates.
    """
    records_table = StoredTable(
        ops.sparkSession, f"{output_dir}/counted_records", ordered_by="logged_on"
    )
    kpis_table = StoredTable(ops.sparkSession, f"{output_dir}/weekly_kpis")

    def update_kpis(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = append_batch(
            records_table,
            batch_df.withColumn("batch_id", F.lit(batch_id).cast("long")),
            batch_id,
        )
        if kpis_table.version() >= batch_id:
            return
        if not kpis_table.exists():
            kpis_table.replace(weekly_kpis(updates_df))
            return
        history_df = filter_by_date_ranges(
            records_table.read(),
            "logged_on",
            updates_df.select("first_logged_on", "logged_on"),
        )
        previous_df = filter_by_matching_keys(
            history_df.filter(F.col("batch_id") < batch_id), updates_df, [KEY]
        )
        kpis_table.replace(
            apply_weekly_kpi_changes(
                kpis_table.read(),
                updates_df,
                latest_per_key(previous_df, [KEY], ["batch_id"]),
            )
        )

    record = F.struct("logged_at", "status", "revenue", "appointment_date")
    state_df = (
        ops.filter(all_not_null(KEY))
        .groupBy(KEY)
        .agg(*alias_columns(latest=F.max(record), first=F.min("logged_at")))
    )
    date_cols = alias_columns(
        logged_on=utc_date("latest.logged_at"), first_logged_on=utc_date("first")
    )
    return StreamingTable(
        start(
            state_df.select(KEY, *date_cols, "latest.*").drop("logged_at"),
            output_dir,
            update_kpis,
            every,
        ),
        kpis_table.read,
    )


def _build_no_show_state(ops: DataFrame) -> DataFrame:
    """Aggregate to one row per no-show, plus a per-patient row with a null appointment ID holding ``total_noshows``.

    ``missed_at`` is the timestamp of an appointment's first record. ``logged_on`` is the latest log date in each group.
    """
    no_shows_df = ops.filter(is_no_show() & all_not_null("patient_id", KEY))
    deduplicated_df = deduplicate_stream(no_shows_df, ["patient_id", KEY]).selectExpr(
        "patient_id", "true AS is_new"
    )
    timestamps_df = no_shows_df.selectExpr(
        "patient_id", "logged_at", f"explode(array({KEY}, NULL)) AS {KEY}"
    )
    agg_exprs = alias_columns(
        total_noshows=F.count("is_new"),
        missed_at=F.min(F.when(all_not_null(KEY), F.col("logged_at"))),
        logged_on=F.max(utc_date("logged_at")),
    )
    return (
        timestamps_df.unionByName(deduplicated_df, allowMissingColumns=True)
        .groupBy("patient_id", KEY)
        .agg(*agg_exprs)
    )


def _recompute_alerts(history_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Recompute alerts for the patients in a batch. ``alerted_at`` is null where the existing alert remains valid.

    History is read only from each patient's earliest no-show in the batch (``since``). The number of earlier no-shows
    is derived from the total.
    """
    agg_exprs = alias_columns(
        total_noshows=F.max("total_noshows"),
        since=F.min("missed_at"),
        logged_on=F.max("logged_on"),
    )
    patients_df = (
        updates_df.groupBy("patient_id")
        .agg(*agg_exprs)
        .filter(F.col("total_noshows") >= rules.REPEAT_NO_SHOW_THRESHOLD)
    )
    recent_df = filter_by_date_ranges(
        history_df.filter(all_not_null(KEY)),
        "logged_on",
        patients_df.select(utc_date("since"), "logged_on"),
    )
    no_shows_df = recent_df.groupBy("patient_id", KEY).agg(
        F.min("missed_at").alias("missed_at")
    )
    in_range_df = staged(
        skew_join(
            no_shows_df, patients_df, ["patient_id"], "inner", spread_by=[KEY]
        ).filter("missed_at >= since")
    )
    totals_df = in_range_df.groupBy("patient_id", "total_noshows").agg(
        *alias_columns(
            earlier=F.col("total_noshows") - F.count("*"),
            last_noshow_at=F.max("missed_at"),
        )
    )
    earliest_df = first_n_per_key(
        in_range_df, ["patient_id"], ["missed_at"], rules.REPEAT_NO_SHOW_THRESHOLD
    )
    timestamps_df = earliest_df.groupBy("patient_id").agg(
        F.sort_array(F.collect_list("missed_at")).alias("times")
    )
    alerted_at = F.get(
        "times", (rules.REPEAT_NO_SHOW_THRESHOLD - 1 - F.col("earlier")).cast("int")
    )
    return (
        totals_df.join(timestamps_df, "patient_id")
        .withColumn("alerted_at", alerted_at)
        .drop("earlier", "times")
    )


def keep_no_show_alerts(
    ops: DataFrame, output_dir: str, every: str | None = None
) -> StreamingTable:
    """Maintain one retention alert per patient with repeated no-shows, joined with running totals on read.

    A no-show uses the timestamp of its first record. Each batch recomputes only the patients it contains, scanning the
    dates from their no-shows in the batch to their latest records. An alert is rewritten only if it may have been due
    earlier.
    """
    history_table = StoredTable(
        ops.sparkSession, f"{output_dir}/logged_no_shows", ordered_by="logged_on"
    )
    totals_table = StoredTable(ops.sparkSession, f"{output_dir}/totals", ["patient_id"])
    alerts_table = StoredTable(ops.sparkSession, f"{output_dir}/alerts", ["patient_id"])

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = append_batch(history_table, batch_df, batch_id)
        with cached(_recompute_alerts(history_table.read(), updates_df)) as alerts_df:
            totals_table.upsert(alerts_df.drop("alerted_at"))
            alerts_table.upsert(
                alerts_df.filter(all_not_null("alerted_at")).select(
                    "patient_id", "alerted_at"
                )
            )

    def read_alerts() -> DataFrame:
        joined_df = alerts_table.read().join(totals_table.read(), "patient_id")
        return joined_df.select(
            "patient_id", "total_noshows", "alerted_at", "last_noshow_at"
        )

    return StreamingTable(
        start(_build_no_show_state(ops), output_dir, update_alerts, every), read_alerts
    )


def keep_followup_queue(
    ops: DataFrame, patients: DataFrame, output_dir: str, every: str | None = None
) -> StreamingTable:
    """Maintain the call queue: one row per visit needing follow-up, with contact details from the cleaned ``patients``."""
    queue_table = StoredTable(
        ops.sparkSession, f"{output_dir}/queue", [KEY, "patient_id"]
    )
    contacts_df = staged(
        patients.select("patient_id", "first_name", "last_name", "preferred_channel")
    )

    def enqueue(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df) as visits_df:
            queue_table.upsert(
                attach_contacts(visits_df, contacts_df, nulls_match=False).drop(
                    "known_patient"
                )
            )

    followups_df = (
        ops.filter(requires_followup() & all_not_null(KEY))
        .groupBy(queue_table.keys)
        .agg(F.min("logged_at").alias("queued_at"))
    )
    return StreamingTable(
        start(followups_df, output_dir, enqueue, every), queue_table.read
    )


def keep_scheduling_conflicts(
    ops: DataFrame, output_dir: str, every: str | None = None
) -> StreamingTable:
    """Track the dates on which a patient has multiple distinct completed appointments, without rereading history."""
    patient_day_keys = ["patient_id", "appointment_date"]
    visit_keys = [*patient_day_keys, KEY]
    conflicts_table = StoredTable(
        ops.sparkSession, f"{output_dir}/conflicts", patient_day_keys
    )

    visits_df = deduplicate_stream(
        ops.filter(is_completed() & all_not_null(*visit_keys)), visit_keys
    )
    agg_exprs = alias_columns(
        same_day_visits=F.count("*"),
        first_appointment_id=F.min(KEY),
        last_appointment_id=F.max(KEY),
    )
    conflicts_df = (
        visits_df.groupBy(patient_day_keys)
        .agg(*agg_exprs)
        .filter("same_day_visits > 1")
    )
    return StreamingTable(
        start(
            conflicts_df,
            output_dir,
            lambda batch_df, _: conflicts_table.upsert(batch_df),
            every,
        ),
        conflicts_table.read,
    )
