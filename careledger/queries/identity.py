"""Entity resolution queries that find and merge duplicate patient records."""

from pyspark.sql import DataFrame, SparkSession

from careledger.models.matching import find_likely_duplicates
from careledger.operators import identity
from careledger.plans.patient_merge import merge_patients, build_merge_report
from careledger.plans.workspace import Workspace
from careledger.queries._inputs import (
    patients,
    read_raw_appointments,
    read_raw_patients,
)


def near_duplicate_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of patients with the same date of birth and names within an edit distance of 1."""
    return identity.find_near_duplicate_patients(patients(spark, data_dir))


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each patient ID to a master ID, linking records transitively across registrations and name changes."""
    return identity.patient_identity_clusters(read_raw_patients(spark, data_dir))


def probabilistic_patient_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate patients using learned match weights, flagging those that rule-based matching misses."""
    return find_likely_duplicates(patients(spark, data_dir))


def merge_duplicate_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate patients and their appointments under a master ID, and return the stored patients with counts."""
    workspace = Workspace.scratch(spark, "people")
    merged_tables = merge_patients(
        read_raw_patients(spark, data_dir),
        read_raw_appointments(spark, data_dir),
        workspace,
    )
    return build_merge_report(merged_tables["patients"], merged_tables["appointments"])
