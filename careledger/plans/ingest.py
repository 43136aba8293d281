"""Load delivered CSV files into typed tables and quarantine every rejected line."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.operators.unions import union_tables, union_with_label
from careledger.plans.workspace import Workspace
from careledger.schemas import FEED_SCHEMAS
from careledger.session import preferring
from careledger.sources.delivered import (
    BAD_VALUE,
    LOADED,
    MALFORMED,
    get_loaded_rows,
    parse_lines,
    get_rejected_lines,
)
from careledger.sources.scratch import cached
from careledger.sources.store import overwrite_tables

# Whole-stage codegen puts all column parsing in one method, which is too large to JIT-compile and runs 3x slower.
_CODEGEN_METHOD_LIMIT_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}


class IngestResult(NamedTuple):
    """The stored result of an ingest: typed tables keyed by feed, and the quarantined lines."""

    tables: dict[str, DataFrame]
    quarantine: DataFrame

    def extracts(self) -> dict[str, DataFrame]:
        """Return the tables as input to a reporting run. File and line order determines which duplicate is first."""
        return {
            feed: df.withColumn("row_no", F.struct("file_id", "line_no")).select(
                "row_no", *FEED_SCHEMAS[feed].names
            )
            for feed, df in self.tables.items()
        }


def run_ingest(
    lines: DataFrame,
    workspace: Workspace,
    feeds: Sequence[str] = tuple(FEED_SCHEMAS),
    strict_dates: bool = False,
) -> IngestResult:
    """Parse the feeds' lines once, then overwrite their typed tables and the quarantine table."""
    with preferring(workspace.spark, _CODEGEN_METHOD_LIMIT_CONF), cached(
        parse_lines(lines, feeds, strict_dates)
    ) as parsed:
        tables = {feed: get_loaded_rows(parsed, feed) for feed in feeds}
        stored_tables = overwrite_tables(
            {**tables, "quarantine": get_rejected_lines(parsed)},
            workspace.folder("ingest"),
        )
    quarantine = stored_tables.pop("quarantine")
    return IngestResult(stored_tables, quarantine)


def count_outcomes_by_file(lines: DataFrame, ingest_result: IngestResult) -> DataFrame:
    """Count stored lines by outcome for each delivered file, including files with no data lines."""
    file_keys = ["feed", "file_id"]
    delivered = lines.filter(F.col("feed").isin(*ingest_result.tables)).select(
        file_keys
    )
    loaded = union_with_label(
        {feed: df.select("file_id") for feed, df in ingest_result.tables.items()},
        "feed",
    )
    outcomes = [
        delivered,
        loaded.withColumn("outcome", F.lit(LOADED)),
        ingest_result.quarantine.select(*file_keys, "outcome"),
    ]
    count_exprs = (
        F.expr(f"count_if(outcome = '{outcome}') AS {outcome}")
        for outcome in (LOADED, MALFORMED, BAD_VALUE)
    )
    return (
        union_tables(outcomes)
        .groupBy(file_keys)
        .agg(F.count("outcome").alias("data_lines"), *count_exprs)
    )
