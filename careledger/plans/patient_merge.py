"""Merge duplicate registrations into one patient record, so that reports count people instead of ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.functions.categories import is_no_show
from careledger.functions.columns import alias_columns
from careledger.operators.dedup import dedup_first
from careledger.operators.identity import (
    merge_patient_records,
    remap_appointment_patient_ids,
    patient_identity_clusters,
)
from careledger.plans.workspace import Workspace
from careledger.sources.store import overwrite_table, overwrite_tables


def merge_patients(
    raw_patients: DataFrame, appointments: DataFrame, workspace: Workspace
) -> dict[str, DataFrame]:
    """Overwrite three tables from the raw patient records and appointment log, and return the stored tables.

    ``merged_ids`` maps patient ids to their canonical id, ``patients`` has one record per person, and ``appointments``
    has the first occurrence of each appointment, remapped to the canonical patient id.
    """
    root = workspace.folder("people")
    clusters = overwrite_table(
        patient_identity_clusters(raw_patients), f"{root}/merged_ids"
    )
    deduplicated = dedup_first(appointments, ["appointment_id"], ["row_no"])
    tables = {
        "patients": merge_patient_records(raw_patients, clusters),
        "appointments": remap_appointment_patient_ids(deduplicated, clusters),
    }
    return {"merged_ids": clusters, **overwrite_tables(tables, root)}


def build_merge_report(patients: DataFrame, appointments: DataFrame) -> DataFrame:
    """Return each merged patient with counts of total, remapped and no-show appointments."""
    is_remapped = F.col("patient_id") != F.col("booked_as")
    count_exprs = alias_columns(
        total_appts=F.count("*"),
        moved_appts=F.count_if(is_remapped),
        no_shows=F.count_if(is_no_show()),
    )
    totals = (
        appointments.filter("is_registered").groupBy("patient_id").agg(*count_exprs)
    )
    return patients.join(totals, "patient_id", "left").fillna(0, totals.columns[1:])
