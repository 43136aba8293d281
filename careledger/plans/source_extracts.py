"""Derive the CRM and operations system extracts from the appointment log."""

from pyspark.sql import DataFrame

from careledger.operators.enrichment import SOURCE_FEEDS, build_source_extract
from careledger.plans.workspace import Workspace
from careledger.sources.store import overwrite_tables


def write_source_extracts(
    appointments: DataFrame, workspace: Workspace
) -> dict[str, DataFrame]:
    """Overwrite both CSV extracts, each with its source system's columns, and return the stored tables by feed."""
    extracts = {
        feed: build_source_extract(appointments, source)
        for source, feed in SOURCE_FEEDS.items()
    }
    return overwrite_tables(extracts, workspace.folder("extracts"), "csv")
