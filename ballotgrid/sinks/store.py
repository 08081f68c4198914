"""Versioned Parquet tables that support upserts and deletes by key."""

import json
import uuid
from collections import defaultdict, deque
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, lit
from pyspark.sql.types import StringType, StructField, StructType

from ballotgrid.files import NewDirectory, SharedPath
from ballotgrid.sinks.datasets import repartition_for_write
from ballotgrid.workspace import create_empty_df

# Number of recent commits whose files stay on disk for in-flight readers.
RETAINED_COMMITS = 4
# (min, max) part counts. A partition is compacted once it has at least min parts and its deltas hold as many rows
# as its base, and always at max parts. On average, a change then rewrites about as many rows as it adds.
COMPACTION_PART_THRESHOLDS = (6, 500)


class _PartitionPart(NamedTuple):
    """One version's data for a partition. If `overrides` is set, its keys supersede matching rows in earlier parts."""

    version: str
    rows: int
    overrides: bool


class _RetentionTracker:
    """Track a table's version directories created by this process and delete those no retained commit references."""

    def __init__(self):
        self.folders: dict[str, NewDirectory] = {}
        self._commits: deque[set[str]] = deque(maxlen=RETAINED_COMMITS)

    def committed(self, versions: set[str]) -> None:
        self._commits.append(versions)
        for version in self.folders.keys() - set().union(*self._commits):
            self.folders.pop(version).discard()


_retention_trackers: dict[str, _RetentionTracker] = defaultdict(_RetentionTracker)


class VersionedStore:
    """A partitioned, single-writer table that stays readable if a write is interrupted.

    Each write stores only its new rows and the keys they replace in a new version directory. A small
    commit record listing the parts of every partition then makes it visible. Superseded rows are
    filtered out at read time (merge-on-read). Designed for few partitions, such as one per race.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_cols: Sequence[str] = (),
        order: Sequence[Column] = (),
    ):
        self._spark = spark
        self._path = path
        self._by = list(partition_cols)
        self._order = order
        self._commit = {
            "number": 0,
            "batch_id": None,
            "schema": None,
            "key": None,
            "parts": {},
        }
        if commit_number := self._last_commit_number():
            self._commit = json.loads(self._commit_file(commit_number).read_text())

    def exists(self) -> bool:
        return self._commit["number"] > 0

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed, which can happen after a stream restarts."""
        return (
            self._commit["batch_id"] is not None
            and batch_id <= self._commit["batch_id"]
        )

    def read(
        self, like: DataFrame | None = None, within: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally limited to the partitions present in `within`.

        If the table does not exist, return an empty DataFrame with the schema of `like`, or raise
        FileNotFoundError if `like` is not given.
        """
        if not self.exists():
            if like is None:
                raise FileNotFoundError(f"nothing is stored in {self._path}")
            return like.limit(0)
        return self._read(self._parts() if within is None else self._partitions(within))

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table."""
        self._write(df, kept={})

    def append(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        cleared: DataFrame | None = None,
    ) -> None:
        """Truncate the partitions present in `cleared` and append `df` in one atomic commit."""
        self._write(df, self._parts(without=cleared), batch_id)

    def replace(
        self,
        df: DataFrame,
        keys: DataFrame,
        batch_id: int | None = None,
        cleared: DataFrame | None = None,
    ) -> None:
        """Upsert `df`: like `append`, but also delete the existing rows that match `keys`.

        `keys` must cover every row of `df` and include the partition columns. Any additional key
        columns must be the same on every call.
        """
        if set(keys.columns) == set(self._by):
            return self.append(df, batch_id, cleared=keys)
        kept = self._parts(without=cleared)
        affected_partitions = kept.keys() & self._partitions(keys) if kept else set()
        if partitions_to_compact := {
            name for name in affected_partitions if _needs_compaction(kept[name])
        }:
            df = df.unionByName(
                self._read(partitions_to_compact).join(keys, keys.columns, "left_anti")
            )
        kept = {
            name: parts
            for name, parts in kept.items()
            if name not in partitions_to_compact
        }
        return self._write(
            df,
            kept,
            batch_id,
            keys,
            overridden=affected_partitions - partitions_to_compact,
        )

    def superseded_folders(self) -> list[str]:
        """List version directories with no current rows. The table's owner must remove those left by earlier runs."""
        active_dirs = {
            f"version={part.version}"
            for parts in self._parts().values()
            for part in parts
        }
        data_dir = f"{self._path}/data"
        next_version_prefix = f"version={self._commit['number'] + 1:010d}"
        dir_names = SharedPath(self._spark, data_dir).names()
        return [
            f"{data_dir}/{name}"
            for name in dir_names
            if name not in active_dirs and name < next_version_prefix
        ]

    def _commit_file(self, commit_number: int) -> SharedPath:
        return SharedPath(
            self._spark, f"{self._path}/commits/{commit_number:010d}.json"
        )

    def _last_commit_number(self) -> int:
        """Find the latest commit by exponential search. Numbers are contiguous, so even long histories need few probes."""
        commit_number, step = 0, 1
        while step:
            if self._commit_file(commit_number + step).exists():
                commit_number = commit_number + step
                step = step * 2
            else:
                step //= 2
        return commit_number

    def _parts(
        self, without: DataFrame | None = None
    ) -> dict[str, list[_PartitionPart]]:
        """Return each partition's parts, oldest first, excluding the partitions present in `without`."""
        manifest = self._commit["parts"]
        excluded = (
            self._partitions(without) if manifest and without is not None else set()
        )
        return {
            name: [_PartitionPart(*part) for part in parts]
            for name, parts in manifest.items()
            if name not in excluded
        }

    def _partition_name(self) -> Column:
        return concat_ws("/", lit(""), *(col(name).cast("string") for name in self._by))

    def _partitions(self, df: DataFrame) -> set[str]:
        return {
            name for (name,) in df.select(self._partition_name()).distinct().collect()
        }

    def _scan(
        self, versions: Iterable[str], content_type: str, schema: StructType
    ) -> DataFrame:
        """Read the `rows` or `keys` files of the given versions, including a `version` column."""
        paths = [
            f"{self._path}/data/version={version}/content={content_type}"
            for version in sorted(set(versions))
        ]
        reader = self._spark.read.schema(
            StructType([*schema, StructField("version", StringType())])
        )
        df = reader.option("basePath", f"{self._path}/data").parquet(*paths)
        # Spark writes empty partition values as null, so restore the empty strings.
        return df.fillna("", self._by) if self._by else df

    def _read(self, partitions: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(self._commit["schema"])
        manifest = self._parts()
        key_cols = self._commit["key"]
        parts = [(name, part) for name in partitions for part in manifest.get(name, ())]
        if not (
            non_empty_parts := [
                (name, part.version) for name, part in parts if part.rows
            ]
        ):
            return create_empty_df(self._spark, schema)
        df = self._scan((version for _, version in non_empty_parts), "rows", schema)
        active_part_ids = [version + name for name, version in non_empty_parts]
        df = df.where(concat("version", self._partition_name()).isin(active_part_ids))
        if overriding_versions := [part.version for _, part in parts if part.overrides]:
            keys = self._scan(
                overriding_versions,
                "keys",
                StructType([schema[name] for name in key_cols]),
            )
            df = df.join(
                keys.groupBy(*key_cols).agg(F.max("version").alias("replaced_in")),
                key_cols,
                "left",
            )
            df = df.where("replaced_in IS NULL OR version >= replaced_in")
        return df.select(*schema.names)

    def _write(
        self,
        df: DataFrame,
        kept: dict[str, list[_PartitionPart]],
        batch_id: int | None = None,
        keys: DataFrame | None = None,
        overridden: set[str] = frozenset(),
    ) -> None:
        commit_number = self._commit["number"] + 1
        retention = _retention_trackers[self._path]
        version = f"{commit_number:010d}-{uuid.uuid4().hex[:8]}"
        version_dir = retention.folders[version] = NewDirectory(
            self._spark, f"{self._path}/data/version={version}"
        )
        repartition_for_write(df, self._by, self._order).write.partitionBy(
            *self._by
        ).parquet(f"{version_dir.qualified()}/content=rows")
        if overridden:
            keys.write.parquet(f"{version_dir.qualified()}/content=keys")

        row_counts = dict(
            self._scan([version], "rows", df.schema)
            .groupBy(self._partition_name())
            .count()
            .collect()
        )
        new_parts = {
            name: _PartitionPart(version, row_counts.get(name, 0), name in overridden)
            for name in row_counts.keys() | overridden
        }
        commit = {
            "number": commit_number,
            "batch_id": self._commit["batch_id"] if batch_id is None else batch_id,
            "schema": df.schema.jsonValue(),
            "key": self._commit["key"] if keys is None else keys.columns,
            "parts": kept
            | {name: [*kept.get(name, ()), part] for name, part in new_parts.items()},
        }
        self._commit_file(commit_number).publish_text(json.dumps(commit))
        self._commit = commit
        retention.committed(
            {part.version for parts in self._parts().values() for part in parts}
        )


def _needs_compaction(parts: list[_PartitionPart]) -> bool:
    min_parts, max_parts = COMPACTION_PART_THRESHOLDS
    return len(parts) >= max_parts or (
        len(parts) >= min_parts
        and sum(part.rows for part in parts[1:]) >= parts[0].rows
    )
