"""Upserts and deletes on plain Parquet."""

from collections.abc import Callable, Sequence
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, regexp_extract, struct

from stubatlas.sources import storage

# Every delta slows down reads, so compact once this many have accumulated.
COMPACT_AFTER = 16
# Compaction rewrites the base only once the deltas reach this fraction of its size.
REWRITE_AT_SHARE = 0.25


class _Commit(NamedTuple):
    """A commit directory: an initial load ("origin"), a delta ("changes"), compacted deltas ("folded") or a "base"."""

    sequence: int
    kind: str
    name: str


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.filter(~col("is_delete")).drop("is_delete")


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a base plus the deltas written since.

    An upsert writes only the changed rows, so its cost is independent of table size. Each commit is named and
    becomes visible only once complete, so an interrupted job can be rerun safely. A key's current row is the one
    with the greatest ``version`` columns, with ties broken by the latest commit. Rows with ``is_delete`` are
    retained as tombstones, so that a late-arriving older version cannot restore a deleted key.

    Only one writer at a time is supported. Compacted directories are not cleaned up. The table directory is listed
    once; after that, only the sequence numbers following the last completed commit are checked.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: list[str],
        version: Sequence[str] = (),
    ):
        self.spark = spark
        self.location = location
        self.keys = keys
        self.version = list(version)
        self._schema, self._next_sequence = None, None
        # Completed commits since the table was last created: the initial load, active commits, and all deltas by name.
        self._origin: _Commit | None = None
        self._live: list[_Commit] = []
        self._changes: dict[str, _Commit] = {}
        # A streaming query may write in one thread while the caller reads in another.
        self._looking = Lock()

    def create(self, build: Callable[[], DataFrame], origin: str = "initial") -> int:
        """Initialize the table, replacing any existing rows. Skip the write if it already has this ``origin``.

        Returns the initial commit's sequence number, which changes whenever the table is recreated.
        """
        self._catch_up()
        if self._origin is None or self._origin.name != origin:
            self._write("origin", origin, build())
        return self._origin.sequence

    def has(self, name: str) -> bool:
        self._catch_up()
        return name in self._changes

    def change_names(self) -> list[str]:
        """Return the names of the deltas committed since the table was created, oldest first."""
        self._catch_up()
        return list(self._changes)

    def upsert(self, name: str, rows: DataFrame) -> None:
        """Upsert ``rows`` (at most one per key), unless a delta with this name is already committed."""
        if not self.has(name):
            self._write("changes", name, rows)
            self._compact_if_due()

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``among``, which holds a subset of the key columns."""
        return _drop_tombstones(self.read_with_deleted(among))

    def read_as_created(self, among: DataFrame | None = None) -> DataFrame:
        self._live_writes()
        return _drop_tombstones(self._scan([self._origin], among).drop("_sequence"))

    def read_changes(self, names: list[str]) -> DataFrame:
        """Return the rows of the named deltas, including tombstones."""
        self._catch_up()
        return self._scan([self._changes[name] for name in names]).drop("_sequence")

    def read_with_deleted(self, among: DataFrame | None = None) -> DataFrame:
        base, deltas = self._live_writes()
        base_df = self._scan([base], among)
        if not deltas:
            return base_df.drop("_sequence")
        # Deduplicate only the changed keys to avoid aggregating the whole base.
        versions = self._scan(deltas, among)
        changed_keys = versions.select(*self.keys)
        if self.version:
            versions = versions.unionByName(
                base_df.join(changed_keys, self.keys, "left_semi")
            )
        return self._winners(versions).unionByName(
            base_df.join(changed_keys, self.keys, "left_anti").drop("_sequence")
        )

    def _winners(self, versions: DataFrame) -> DataFrame:
        value_cols = [name for name in self._schema.names if name not in self.keys]
        latest_row = max_by(
            struct(*value_cols), struct(*self.version, "_sequence")
        ).alias("row")
        return (
            versions.groupBy(*self.keys)
            .agg(latest_row)
            .select(*self.keys, "row.*")
            .select(*self._schema.names)
        )

    def _compact_if_due(self) -> None:
        base, deltas = self._live_writes()
        if len(deltas) < COMPACT_AFTER:
            return
        base_bytes, *delta_bytes = (
            storage.get_size_bytes(self.spark, self._folder(commit))
            for commit in [base, *deltas]
        )
        if sum(delta_bytes) >= REWRITE_AT_SHARE * base_bytes:
            self._write("base", "compacted", self.read_with_deleted())
        else:
            self._write("folded", "compacted", self._winners(self._scan(deltas)))

    def _slot(self, sequence: int) -> str:
        return f"{self.location}/{sequence:09d}"

    def _folder(self, commit: _Commit) -> str:
        return f"{self._slot(commit.sequence)}/{commit.kind}-{commit.name}"

    def _catch_up(self) -> None:
        """Register any commits completed since the last refresh."""
        with self._looking:
            if self._next_sequence is None:
                self._next_sequence = (
                    max(
                        map(int, storage.child_names(self.spark, self.location)),
                        default=0,
                    )
                    + 1
                )
            while storage.exists(self.spark, self._slot(self._next_sequence)):
                self._next_sequence += 1
            for sequence in range(
                self._live[-1].sequence + 1 if self._live else 1, self._next_sequence
            ):
                for folder in storage.child_names(self.spark, self._slot(sequence)):
                    commit = _Commit(sequence, *folder.split("-", 1))
                    if storage.is_complete(self.spark, self._folder(commit)):
                        self._note(commit)

    def _note(self, commit: _Commit) -> None:
        if commit.kind == "origin":
            self._origin, self._changes = commit, {}
        elif commit.kind == "changes":
            self._changes[commit.name] = commit
        active_commits = {"changes": self._live, "folded": self._live[:1]}.get(
            commit.kind, []
        )
        self._live = [*active_commits, commit]

    def _live_writes(self) -> tuple[_Commit, list[_Commit]]:
        self._catch_up()
        if not self._live:
            raise FileNotFoundError(f"no table has been created at {self.location}")
        base, *deltas = self._live
        return base, deltas

    def _write(self, kind: str, name: str, rows: DataFrame) -> None:
        rows = (
            rows
            if "is_delete" in rows.columns
            else rows.withColumn("is_delete", lit(False))
        )
        # The sequence number also skips incomplete commits, so nothing is ever overwritten.
        storage.create_writer_with_success_marker(rows).parquet(
            self._folder(_Commit(self._next_sequence, kind, name))
        )
        self._catch_up()
        if kind in ("origin", "base"):
            self._schema = rows.schema

    def _scan(
        self, commits: list[_Commit], among: DataFrame | None = None
    ) -> DataFrame:
        folders = list(map(self._folder, commits))
        if self._schema is None:
            self._schema = self.spark.read.parquet(folders[0]).schema
        sequence = regexp_extract("_metadata.file_path", r"/(\d+)/[^/]*/[^/]*$", 1)
        rows = (
            self.spark.read.schema(self._schema)
            .parquet(*folders)
            .withColumn("_sequence", sequence)
        )
        return (
            rows
            if among is None
            else rows.join(among, among.columns, "left_semi").select(*rows.columns)
        )
