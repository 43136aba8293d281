"""Entity resolution for patients registered under more than one patient id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.functions.columns import alias_columns
from careledger.functions.text import full_name, normalize_text
from careledger.operators.cleaning import clean_patients, normalize_strings
from careledger.operators.graph import find_connected_components
from careledger.operators.joins import skew_join
from careledger.operators.similarity import find_pairs_within_one_edit
from careledger.sources.scratch import checkpoint_dataframe

IDENTITY_COLUMNS = ("first_name", "last_name", "dob")
_HAS_COMPLETE_IDENTITY = (
    "patient_id != '' AND first_name != '' AND last_name != '' AND dob IS NOT NULL"
)


def find_near_duplicate_patients(patients: DataFrame) -> DataFrame:
    """Return pairs of cleaned patients with the same birth date and names within an edit distance of one."""
    normalized_name = F.lower(full_name("first_name", "last_name"))
    candidates = patients.filter(_HAS_COMPLETE_IDENTITY).select(
        alias_columns(id="patient_id", block="dob", text=normalized_name)
    )
    return find_pairs_within_one_edit(candidates).toDF(
        "patient_id_a", "patient_id_b", "dob", "edit_distance"
    )


def patient_identity_clusters(raw_patients: DataFrame) -> DataFrame:
    """Cluster patient ids that belong to the same person and return each id's ``master_id`` and ``cluster_size``.

    Ids are linked when any of their rows match on first name, last name and birth date. Later rows for an id are
    included, so a surname change can connect two registrations. Linking each id only to the minimum id with the same
    name and birth date gives the same clusters as linking all pairs.
    """
    normalized = checkpoint_dataframe(
        normalize_strings(raw_patients.select("patient_id", *IDENTITY_COLUMNS))
    )
    complete_records = normalized.filter(_HAS_COMPLETE_IDENTITY)
    id_ranges = complete_records.groupBy(*IDENTITY_COLUMNS).agg(
        *alias_columns(first_id=F.min("patient_id"), last_id=F.max("patient_id"))
    )
    edges = skew_join(
        complete_records,
        id_ranges.filter("first_id < last_id"),
        IDENTITY_COLUMNS,
        "inner",
        spread_by=["patient_id"],
    )
    components = find_connected_components(
        edges.select(alias_columns(a="patient_id", b="first_id"))
    ).toDF("patient_id", "master_id")

    cluster_sizes = components.groupBy("master_id").agg(
        F.expr("count(*) + 1 AS cluster_size")
    )
    members = skew_join(
        components, cluster_sizes, ["master_id"], "inner", spread_by=["patient_id"]
    )
    clusters = members.unionByName(
        cluster_sizes.selectExpr("*", "master_id AS patient_id")
    )
    patient_ids = normalized.filter("patient_id != ''").select("patient_id").distinct()
    return patient_ids.join(clusters, "patient_id", "left").selectExpr(
        "patient_id",
        "coalesce(master_id, patient_id) AS master_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )


def merge_patient_records(raw_patients: DataFrame, clusters: DataFrame) -> DataFrame:
    """Merge each cluster from ``patient_identity_clusters`` into one record, keyed by its master id.

    Each column takes the first non-null, non-empty value among the cluster's cleaned records. ``merged_ids`` is the
    number of ids merged.
    """
    cleaned = clean_patients(raw_patients, "row_no")
    attribute_columns = [
        name for name in cleaned.columns if name not in ("patient_id", "row_no")
    ]
    first_values = (
        F.expr(f"min_by({name}, row_no) FILTER (WHERE string({name}) != '') AS {name}")
        for name in attribute_columns
    )
    grouped = cleaned.join(clusters, "patient_id").groupBy(
        F.col("master_id").alias("patient_id")
    )
    return grouped.agg(*first_values, F.count("*").alias("merged_ids"))


def remap_appointment_patient_ids(
    appointments: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Replace each appointment's patient id with the master id of its normalized value, preserving the row count.

    Unmatched ids are unchanged. ``booked_as`` holds the original id, and ``is_registered`` flags whether it matched.
    """
    master_id_lookup = clusters.selectExpr("patient_id AS tidy_id", "master_id")
    normalized = appointments.withColumn("tidy_id", normalize_text("patient_id"))
    remapped_columns = {
        "patient_id": F.coalesce("master_id", "patient_id"),
        "booked_as": F.col("patient_id"),
        "is_registered": F.isnotnull("master_id"),
    }
    joined = skew_join(
        normalized, master_id_lookup, ["tidy_id"], "left", spread_by=["appointment_id"]
    )
    return joined.withColumns(remapped_columns).drop(*master_id_lookup.columns)
