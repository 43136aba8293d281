"""Queries for the cleaned tables and the individual cleaning steps."""

from pyspark.sql import DataFrame, SparkSession

from careledger.operators import cleaning, dedup
from careledger.queries._inputs import read_raw_appointments, read_raw_patients, staff


def clean_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per patient, with normalized strings and an age within the valid range."""
    return cleaning.clean_patients(read_raw_patients(spark, data_dir))


def clean_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first row per appointment and add recognized revenue, calendar columns, flags and lead-time bucket."""
    return cleaning.clean_appointments(read_raw_appointments(spark, data_dir))


def clean_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly staff records with calendar columns and rates as percentages."""
    return cleaning.clean_staff(staff(spark, data_dir))


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw appointments by ID, keeping the first row and its source row number."""
    return dedup.dedup_first(
        read_raw_appointments(spark, data_dir), ["appointment_id"], ["row_no"]
    )


def normalize_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and title-case the strings in every raw patient row, including duplicates."""
    return cleaning.normalize_strings(read_raw_patients(spark, data_dir))


def recognize_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute revenue from status and consultation fee for every raw appointment row."""
    return cleaning.recognize_revenue(read_raw_appointments(spark, data_dir))


def status_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add no-show and completion flags to every raw appointment row."""
    return cleaning.status_flags(read_raw_appointments(spark, data_dir))
