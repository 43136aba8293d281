"""Output locations and storage settings for a run."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession

from careledger.sources.catalog import DEFAULT_DATABASE
from careledger.sources.scratch import new_scratch_path


@dataclass(frozen=True)
class Workspace:
    """An output directory, the catalog database for its tables and the storage layout of its clean layer.

    CSV suits a clean layer that external tools read. Parquet is several times faster for downstream steps to read.
    ``by_month`` partitions the cleaned appointments by year and month, so single-month queries can prune partitions.
    """

    spark: SparkSession
    root: str
    database: str = DEFAULT_DATABASE
    clean_format: str = "csv"
    by_month: bool = False

    @classmethod
    def scratch(
        cls, spark: SparkSession, label: str, clean_format: str = "csv"
    ) -> Self:
        """Return an isolated workspace with a unique directory and database name for a one-off run."""
        root = new_scratch_path(spark, label)
        return cls(spark, root, root.rpartition("/")[2], clean_format)

    def folder(self, relative_path: str) -> str:
        """Resolve a path against the workspace root."""
        return f"{self.root.rstrip('/')}/{relative_path}"
