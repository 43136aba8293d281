"""Versioned tables with atomic writes.

Overwriting a directory in place destroys the old table before the new one exists. Instead, each write goes to a new
subdirectory and is committed by creating a marker file::

    weekly_summary/
        00000000-full-5f0c1d2e/part-....csv
        00000001-full-a41b77c0/part-....csv
        _commits/00000000-full-5f0c1d2e
        _commits/00000001-full-a41b77c0

An interrupted job leaves the previous version readable, and readers are isolated from writers. Nothing is deleted:
``superseded`` lists the directories that a retention policy may remove. Concurrent writers are not supported.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from careledger.operators.dedup import latest_per_key
from careledger.operators.joins import null_safe_join
from careledger.operators.unions import union_with_label
from careledger.session import run_concurrently
from careledger.sources import files

_FULL = "full"
_DELTA = "delta"
MAX_DELTAS = 32

# Quotes inside a field are escaped by doubling. The default ``charToEscapeQuoteEscaping`` drops NUL characters on read.
CSV_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}

# Strings round-trip losslessly through stored CSV. Null is written as an empty field and the empty string as "". On
# read, Spark treats an unquoted empty field as ``nullValue``; setting that to a unique sentinel keeps the two distinct.
# Multi-line CSV files are not splittable, so the number of records per file is capped.
_CSV = {**CSV_DIALECT, "lineSep": "\n"}
WRITE_OPTIONS = {
    "csv": {
        **_CSV,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "maxRecordsPerFile": 500_000,
    }
}
_READ_OPTIONS = {
    "csv": {
        **_CSV,
        "multiLine": True,
        "nullValue": f"null-{uuid4()}",
        "mode": "FAILFAST",
    }
}


class _Commit(NamedTuple):
    """The data directory for write ``version``. A compacted commit also covers the ``earlier`` writes just before it."""

    version: int
    earlier: int
    kind: str
    token: str

    @classmethod
    def parse(cls, name: str) -> "_Commit":
        version, kind, token, *earlier = name.split("-")
        return cls(int(version), int(*earlier), kind, token)

    @property
    def name(self) -> str:
        return f"{self.version:08d}-{self.kind}-{self.token}" + (
            f"-{self.earlier}" if self.earlier else ""
        )


class StoredTable:
    """A directory-backed table. With ``keys`` it holds one row per key and supports upserts; otherwise, appends.

    With ``ordered_by``, each file is sorted by that column to enable data skipping when filtering on it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        fmt: str = "parquet",
        schema: StructType | None = None,
        ordered_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.fmt = fmt
        self.schema = schema
        self.ordered_by = ordered_by

    def version(self) -> int:
        """Return the latest committed version (zero-based), or -1 if there are no commits."""
        return max((commit.version for commit in self._commits()), default=-1)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version() >= 0

    def read(self) -> DataFrame:
        """Return a snapshot of the current version, unaffected by later writes."""
        return self._combined(self._current())

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with ``df``, partitioned by ``partition_by``, and return the stored rows."""
        return self._write(df, _FULL, self.version() + 1, partition_by)

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert ``df``, which must have one row per key, and return the stored rows. Only these rows are written."""
        if not self.keys:
            raise ValueError(f"{self.path} has no keys to upsert by")
        return self._add(df, self.version() + 1) if self.exists() else self.replace(df)

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch idempotently, skipping the write if ``batch_id`` is committed, and return its stored rows."""
        if self.keys:
            raise ValueError(f"{self.path} has keys, so rows must be upserted")
        batch_commits = [
            commit
            for commit in self._commits()
            if commit.version == batch_id and not commit.earlier
        ]
        return self._load(*batch_commits) if batch_commits else self._add(df, batch_id)

    def location(self) -> str:
        """Return the single directory containing the current version, for external readers."""
        base, *deltas = self._current()
        if deltas:
            raise ValueError(
                f"{self.path} is spread over several folders; replace it with its own rows first"
            )
        return f"{self.path}/{base.name}"

    def superseded(self) -> list[str]:
        """Return the directories of older versions that the current version no longer references."""
        active_commits = self._current()
        older_commits = (
            commit
            for commit in self._commits()
            if commit.version < active_commits[-1].version
        )
        return [
            f"{self.path}/{commit.name}"
            for commit in older_commits
            if commit not in active_commits
        ]

    def _commits(self) -> list[_Commit]:
        return sorted(
            map(_Commit.parse, files.list_names(self.spark, f"{self.path}/_commits"))
        )

    def _current(self) -> list[_Commit]:
        *older_commits, latest_commit = self._commits() or [None]
        if not latest_commit:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        active_commits = [latest_commit]
        for commit in reversed(older_commits):
            if (
                active_commits[0].kind != _FULL
                and commit.version
                < active_commits[0].version - active_commits[0].earlier
            ):
                active_commits.insert(0, commit)
        return active_commits

    def _combined(self, commits: Sequence[_Commit]) -> DataFrame:
        base, *deltas = commits
        if not (self.keys and deltas):
            return self._load(base, *deltas)
        if len(deltas) == 1:
            changes_df = self._load(*deltas)
        else:
            versioned_df = union_with_label(
                {delta.version: self._load(delta) for delta in deltas}, "_version"
            )
            changes_df = latest_per_key(versioned_df, self.keys, ["_version"]).drop(
                "_version"
            )
        unchanged_df = null_safe_join(
            self._load(base), changes_df.select(self.keys), self.keys, "left_anti"
        )
        return unchanged_df.unionByName(changes_df)

    def _add(self, df: DataFrame, version: int) -> DataFrame:
        """Write a delta, then compact the latest commits while more than ``MAX_DELTAS`` cover equally many writes.

        Both the number of active directories and write amplification grow logarithmically with the number of writes.
        """
        stored_df = self._write(df, _DELTA, version)
        while (
            len(candidates := self._current()[-MAX_DELTAS - 1 :]) > MAX_DELTAS
            and candidates[0].earlier <= candidates[-1].earlier
        ):
            first_version = candidates[0].version - candidates[0].earlier
            self._write(
                self._combined(candidates),
                candidates[0].kind,
                version,
                earlier=version - first_version,
            )
        return stored_df

    def _write(
        self,
        df: DataFrame,
        kind: str,
        version: int,
        partition_by: Sequence[str] = (),
        earlier: int = 0,
    ) -> DataFrame:
        commit = _Commit(version, earlier, kind, uuid4().hex[:8])
        output_df = df.sortWithinPartitions(self.ordered_by) if self.ordered_by else df
        writer = output_df.write.format(self.fmt).options(
            **WRITE_OPTIONS.get(self.fmt, {})
        )
        writer.partitionBy(*partition_by).save(f"{self.path}/{commit.name}")
        files.create_marker(self.spark, f"{self.path}/_commits/{commit.name}")
        self.schema = df.schema
        return self._load(commit)

    def _load(self, *commits: _Commit) -> DataFrame:
        paths = [f"{self.path}/{commit.name}" for commit in commits]
        df = self.spark.read.load(
            paths, self.fmt, self.schema, **_READ_OPTIONS.get(self.fmt, {})
        )
        self.schema = self.schema or df.schema
        return df if df.columns == self.schema.names else df.select(self.schema.names)


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the stored rows."""
    return StoredTable(df.sparkSession, path, fmt=fmt).replace(df)


def overwrite_tables(
    tables: Mapping[str, DataFrame],
    root: str,
    fmt: str = "parquet",
    partition_by: Mapping[str, Sequence[str]] | None = None,
) -> dict[str, DataFrame]:
    """Overwrite multiple tables under ``root`` concurrently and return the stored rows, keyed by table name."""
    spark = next(iter(tables.values())).sparkSession

    def write_table(name: str) -> DataFrame:
        return StoredTable(spark, f"{root}/{name}", fmt=fmt).replace(
            tables[name], (partition_by or {}).get(name, ())
        )

    return run_concurrently(spark, write_table, tables)
