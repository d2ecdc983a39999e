"""File-based tables with atomic, idempotent writes.

Every write is identified by a *commit* id. Spark writes the rows to a hidden staging directory, which is then
published with a single rename. A write whose commit id is already in the table is a no-op, so a job that
crashes at any point can safely be rerun.
"""

import re
import uuid
from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airgauge.functions.clock import MICROSECOND, to_date, wall_time
from airgauge.sources.folder import Folder
from airgauge.sources.schemas import Schema, conform_to_schema, to_ddl, empty_dataframe
from airgauge.sources.scratch import cached

# Some dates come from device clocks. Partition values are clamped to this range to bound the number of partitions.
FIRST_DAY = date(1970, 1, 1)
LAST_DAY = date(2099, 12, 31)

# Matches the directory name of a local-date partition, including in tables written by other tools.
_DAY_PARTITION_PATTERN = re.compile(r"(?:day|date|reading_date)=(\d{4}-\d\d-\d\d|none)")


class Table(Protocol):
    """The table interface used by ingest and scoring, whether backed by files or a database."""

    def append(self, df: DataFrame, commit_id: str) -> None:
        """Append the rows, unless an append with this commit id has already succeeded."""

    def read(self) -> DataFrame:
        """Read all rows."""

    def read_between(
        self, column: str, after: datetime, before: datetime | None = None
    ) -> DataFrame:
        """Read the rows whose timestamp in ``column`` is strictly between the bounds."""


def new_commit_id() -> str:
    """Generate a random commit id for a write that is already idempotent and so needs no stable id."""
    return uuid.uuid4().hex


def validate_commit_id(commit_id: str) -> str:
    """Validate and return a commit id. Ids become directory names, so allow only letters, digits, ``_`` and ``-``."""
    if not re.fullmatch(r"[\w-]{1,100}", commit_id, re.ASCII):
        raise ValueError(f"unusable commit id {commit_id!r}")
    return commit_id


def day_partition_value(day: date) -> str:
    """Return the ``YYYY-MM-DD`` partition value for a date, clamped to the supported range."""
    return min(max(day, FIRST_DAY), LAST_DAY).isoformat()


class _FileTable:
    """Base class for Parquet tables. ``by_day`` names the timestamp column used to derive ``day=`` partitions.

    ``gathers_days`` rebalances each write to limit the files per partition. Writes of a day or two do not need it.
    """

    def __init__(
        self,
        folder: Folder,
        schema: Schema,
        by_day: str | None = None,
        gathers_days: bool = True,
    ):
        self.spark = folder.spark
        self.folder = folder
        self.schema = schema
        self._by_day = by_day
        self._gathers_days = gathers_days

    def _day(self) -> Column:
        day = F.least(
            F.greatest(to_date(self._by_day), F.lit(FIRST_DAY)), F.lit(LAST_DAY)
        )
        return (
            F.when(F.isnull(self._by_day), "none")
            .otherwise(day.cast("string"))
            .alias("day")
        )

    def _days_of(self, df: DataFrame) -> list[str]:
        return [row.day for row in df.select(self._day()).distinct().collect()]

    def _stage(self, df: DataFrame, **subpartitions: str) -> Folder:
        """Write ``df`` to a hidden staging directory. ``subpartitions`` adds partition levels below each day."""
        df = conform_to_schema(df, self.schema)
        staging_dir = self.folder.new_staging()
        if not self._by_day:
            df.write.parquet(staging_dir.path)
            return staging_dir
        output_df = df.select(
            "*",
            self._day(),
            *(F.lit(value).alias(name) for name, value in subpartitions.items()),
        )
        # Unlike repartitioning by day, rebalancing splits a skewed day across multiple tasks.
        output_df = (
            output_df.hint("rebalance", "day") if self._gathers_days else output_df
        )
        output_df.write.partitionBy("day", *subpartitions).parquet(staging_dir.path)
        return staging_dir

    def _load(self, names: Collection[str]) -> DataFrame:
        if not names:
            return empty_dataframe(self.spark, self.schema)
        paths = ((self.folder / name).path for name in names)
        return self.spark.read.schema(to_ddl(self.schema)).parquet(
            *paths, recursiveFileLookup=True
        )


class AppendTable(_FileTable):
    """An append-only table with one directory per commit. Pre-existing files are read as part of the table.

    When partitioned by day, the layout is ``day=<date>/commit=<id>``, so a time range read lists only the matching
    partitions. A write is then committed by a single rename into ``_commits``, after which its partitions are moved
    into place one by one. If the job crashes partway through, retrying the append moves the remaining partitions.
    """

    def holds(self, commit_id: str) -> bool:
        """Return whether an append with this commit id has been committed."""
        return (self._commits() / f"commit={validate_commit_id(commit_id)}").exists()

    def append(self, df: DataFrame, commit_id: str) -> None:
        """Append the rows, unless an append with this commit id has already succeeded."""
        name = f"commit={commit_id}"
        if not self.holds(commit_id):
            self._commits().publish(self._stage(df, commit=commit_id), name)
        for day in self._days_in(name):
            if (pending_dir := self._commits() / name / day / name).exists():
                (self.folder / day).publish(pending_dir, name)

    def append_new(self, df: DataFrame, key: str, commit_id: str) -> None:
        """Append the rows whose ``key`` is not yet in the table. Rows with equal keys must fall on the same day."""
        if self.holds(commit_id) or not self.folder.exists():
            self.append(df, commit_id)
        elif self._by_day:
            with cached(df):
                days = set(self._days_of(df))
                self.append(
                    df.join(
                        self._read_days(lambda day: day in days).select(key),
                        key,
                        "left_anti",
                    ),
                    commit_id,
                )
        else:
            self.append(df.join(self.read().select(key), key, "left_anti"), commit_id)

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._load([""] if self.folder.exists() else [])

    def read_commit(self, commit_id: str) -> DataFrame:
        """Read the rows added by a single commit."""
        name = f"commit={commit_id}"
        return self._load(
            [f"{day}/{name}" for day in self._days_in(name)] if self._by_day else [name]
        )

    def read_between(
        self, column: str, after: datetime, before: datetime | None = None
    ) -> DataFrame:
        """Read the rows whose timestamp in ``column`` is strictly between the bounds."""
        first_day = day_partition_value(after.date())
        last_day = day_partition_value(((before or datetime.max) - MICROSECOND).date())
        df = (
            self._read_days(lambda day: first_day <= day <= last_day)
            if column == self._by_day
            else self.read()
        )
        df = df.filter(F.col(column) > wall_time(after))
        return df.filter(F.col(column) < wall_time(before)) if before else df

    def latest(self) -> datetime | None:
        """Return the maximum timestamp in the ``by_day`` column, read from the latest non-empty partition."""
        for candidate_day in sorted(
            set(self._entries().values()) - {None, "none"}, reverse=True
        ):
            max_time = (
                self._read_days(lambda day: day == candidate_day)
                .agg(F.max(self._by_day))
                .first()[0]
            )
            if max_time and day_partition_value(max_time.date()) >= candidate_day:
                return max_time
        return self.read().agg(F.max(self._by_day)).first()[0]

    def _commits(self) -> Folder:
        return self.folder / "_commits" if self._by_day else self.folder

    def _days_in(self, commit_name: str) -> list[str]:
        return (self._commits() / commit_name).names("day=") if self._by_day else []

    def _entries(self) -> dict[str, str | None]:
        """Map each visible entry in the table directory to its day, or to None if it may contain any day."""
        visible = (
            name for name in self.folder.names() if not name.startswith(("_", "."))
        )
        return {
            name: (match := _DAY_PARTITION_PATTERN.fullmatch(name)) and match[1]
            for name in visible
        }

    def _read_days(self, day_filter: Callable[[str], bool]) -> DataFrame:
        entries = self._entries()
        if not any(entries.values()):
            return self.read()
        return self._load(
            [name for name, day in entries.items() if day is None or day_filter(day)]
        )


class VersionedTable(_FileTable):
    """A single-writer, copy-on-write table that supports updates.

    Each write adds a directory ``v<number>-<extent>-<commit>``. The extent is ``full`` for a complete snapshot,
    ``days`` for changed partitions only, or ``from<date>`` for a retention marker with no data. Readers use the
    latest version of each partition. A superseded version is deleted only if it was written in this run, and only
    after ``VERSIONS_KEPT`` further writes, so that in-flight reads can finish.
    """

    VERSIONS_KEPT = 5

    def holds(self, commit_id: str) -> bool:
        """Return whether a version with this commit id exists."""
        return validate_commit_id(commit_id) in (
            version.split("-", 2)[2] for version in self._versions()
        )

    def exists(self) -> bool:
        """Return whether any version has been written."""
        return bool(self._versions())

    def current_folders(self) -> list[str]:
        """List the directories in the current snapshot, for readers that do not use this class."""
        return [
            (self.folder / name).path for name in self._live(self._versions()).values()
        ]

    def superseded_folders(self) -> list[str]:
        """List superseded versions, and superseded partitions of other versions, for an operator to delete."""
        versions = self._versions()
        stale = self._superseded(versions)
        live = set(self._live(versions).values())
        days = (
            f"{name}/{day}"
            for name in versions
            if name not in stale
            for day in (self.folder / name).names("day=")
        )
        return [
            (self.folder / name).path for name in (*stale, *days) if name not in live
        ]

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``days``, given as ``YYYY-MM-DD``."""
        return self._load(
            [
                name
                for day, name in self._live(self._versions()).items()
                if days is None or day in days
            ]
        )

    def keep_from(self, day: date, commit_id: str) -> None:
        """Logically delete the partitions before ``day`` without rewriting the others."""
        cutoff = day_partition_value(day)
        if any(stored_day < cutoff for stored_day in self._live(self._versions())):
            staging_dir = self.folder.new_staging()
            staging_dir.make()
            self._add_version(staging_dir, f"from{cutoff.replace('-', '')}", commit_id)

    def replace(self, df: DataFrame, commit_id: str) -> None:
        """Overwrite the entire table with ``df``."""
        if not self.holds(commit_id):
            self._add_version(self._stage(df), "full", commit_id)

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        commit_id: str,
    ) -> None:
        """Rewrite the partitions affected by ``changes`` with the result of ``combine(existing, changes)``."""
        if self.holds(commit_id):
            return
        if not self._by_day or not self.exists():
            self._add_version(
                self._stage(combine(self.read(), changes)), "full", commit_id
            )
            return
        with cached(changes):
            if days := self._days_of(changes):
                self._add_version(
                    self._stage(combine(self.read(days), changes)), "days", commit_id
                )

    def upsert(self, df: DataFrame, keys: Sequence[str], commit_id: str) -> None:
        """Upsert ``df``, which must have one row per key. Keys are matched with null-safe equality."""

        def apply_upsert(existing: DataFrame, changes: DataFrame) -> DataFrame:
            join_condition = [
                F.col(f"stored.{key}").eqNullSafe(F.col(f"changed.{key}"))
                for key in keys
            ]
            unchanged = existing.alias("stored").join(
                changes.alias("changed"), join_condition, "left_anti"
            )
            return unchanged.unionByName(conform_to_schema(changes, self.schema))

        self.merge(df, apply_upsert, commit_id)

    def _versions(self) -> list[str]:
        return [
            name
            for name in self.folder.names()
            if re.match(r"v\d{10}-(full|days|from\d{8})-", name)
        ]

    def _live(self, versions: list[str]) -> dict[str, str]:
        """Map each day to the relative path of its latest version."""
        if not self._by_day:
            return {"all": version for version in versions[-1:]}
        live_paths: dict[str, str] = {}
        cutoff = ""
        for version in reversed(versions):
            for name in (self.folder / version).names(prefix="day="):
                if (day := name.removeprefix("day=")) >= cutoff:
                    live_paths.setdefault(day, f"{version}/{name}")
            if (extent := _parse_extent(version)) == "full":
                break
            if extent != "days":
                cutoff = max(
                    cutoff, date.fromisoformat(extent.removeprefix("from")).isoformat()
                )
        return live_paths

    def _superseded(self, versions: list[str]) -> list[str]:
        """List obsolete versions. A version that masks older ones is retained even if it has no live partitions."""
        retained = {name.split("/")[0] for name in self._live(versions).values()}
        for version in reversed(versions):
            if _parse_extent(version) != "days":
                retained.add(version)
            if _parse_extent(version) == "full":
                break
        return [version for version in versions if version not in retained]

    def _add_version(self, staging_dir: Folder, extent: str, commit_id: str) -> None:
        versions = self._versions()
        version_number = (
            int(versions[-1].split("-")[0].removeprefix("v")) + 1 if versions else 0
        )
        versions.append(f"v{version_number:010d}-{extent}-{commit_id}")
        self.folder.publish(staging_dir, versions[-1])
        self.folder.withdraw(self._superseded(versions[: -self.VERSIONS_KEPT]))


def _parse_extent(version: str) -> str:
    return version.split("-")[1]
