"""Idempotent sinks that are safe to retry after a failure.

Every write goes to a hidden staging folder, which is renamed to ``version=<n>`` once it is complete. Readers
never see a partial version, and an existing version is never overwritten. With the micro-batch ID as the
version, replaying a batch is a no-op. Like Spark's own streaming checkpoints, this requires a file system
with atomic renames.
"""

import uuid
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from itertools import count

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import StructType

from streamlens import storage
from streamlens.operators.joins import null_safe_join, filter_by_recent_keys
from streamlens.operators.rows import to_nullable_schema, create_empty_df

_VERSION_PREFIX = "version="


class VersionedFolder:
    """A folder of numbered versions, read together as an append-only log or individually as snapshots."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        names = storage.list_names(self.spark, self.path)
        return sorted(
            int(name.removeprefix(_VERSION_PREFIX))
            for name in names
            if name.startswith(_VERSION_PREFIX)
        )

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there is none."""
        return max(self.versions(), default=-1) + 1

    def path_of(self, version: int) -> str:
        """Return the folder path of a version."""
        return f"{self.path}/{_VERSION_PREFIX}{version}"

    def pattern(self) -> str:
        """Return a glob pattern that matches every committed version, for reading the log as a stream."""
        return f"{self.path}/{_VERSION_PREFIX}*"

    def commit(self, writer: DataFrameWriter, version: int) -> None:
        """Write a version atomically, unless it already exists."""
        self.commit_files(writer.save, version)

    def commit_files(self, write_fn: Callable[[str], None], version: int) -> None:
        """Like ``commit``, but call ``write_fn`` to create and populate the staging folder."""
        if not storage.exists(self.spark, self.path_of(version)):
            staging_path = f"{self.path}/_staging-{uuid.uuid4().hex}"
            write_fn(staging_path)
            storage.rename(self.spark, staging_path, self.path_of(version))

    def write(self, df: DataFrame, version: int) -> None:
        """Commit ``df`` as Parquet."""
        self.commit(df.write.format("parquet"), version)

    def read(
        self, schema: StructType | str, versions: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the given versions as Parquet, defaulting to all versions."""
        paths = [
            self.path_of(version)
            for version in (self.versions() if versions is None else versions)
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )

    def read_latest(
        self, schema: StructType | str, before: int | None = None
    ) -> DataFrame:
        """Read the latest version, or the latest one below ``before``. The result is empty if there is none."""
        return self.read(
            schema,
            [
                version
                for version in self.versions()
                if before is None or version < before
            ][-1:],
        )


class KeyedTable:
    """A merge-on-read table with one row per key, supporting inserts, updates and deletes.

    The first write is a plain snapshot. Later writes store only the changed rows, which are merged in on read. Once
    a tier has more than ``max_changes`` change sets, they are compacted into one set in the next tier, so a row is
    rewritten a logarithmic number of times and the table is never rewritten in full. Compacted sets may be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        max_changes: int = 8,
    ) -> None:
        self.schema = to_nullable_schema(schema)
        self.keys = list(keys)
        self._spark = spark
        self._path = path
        self._max_changes = max_changes
        self._snapshots = VersionedFolder(spark, f"{path}/snapshots")

    def next_version(self) -> int:
        """Return the latest written version plus one, or 0 if there is none."""
        return self._tier(0).next_version() or self._snapshots.next_version()

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``matching`` on the key columns it contains."""
        df = self._snapshots.read_latest(self.schema)
        change_paths = [
            self._tier(level).path_of(version)
            for level, versions in enumerate(self._live())
            for version in versions
        ]
        if change_paths:
            snapshot_df = df.withColumns({"_deleted": lit(False), "_version": lit(-1)})
            df = snapshot_df.unionByName(
                self._spark.read.schema(self._marked()).parquet(*change_paths)
            )
        if matching is not None and self.next_version() > 0:
            df = filter_by_recent_keys(
                df, matching, [key for key in self.keys if key in matching.columns]
            )
        return (
            self._newest(df).filter(~col("_deleted")).select(*self.schema.names)
            if change_paths
            else df
        )

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        *,
        delete_if: Column | None = None,
    ) -> bool:
        """Upsert ``df``, which must have one row per key, and delete the keys of rows that satisfy ``delete_if``.

        ``df`` is evaluated once. If the table is already at or past ``version``, return ``False``
        without evaluating it.
        """
        next_version = self.next_version()
        version = next_version if version is None else version
        if version < next_version:
            return False
        is_deleted = lit(False) if delete_if is None else delete_if.eqNullSafe(True)
        if next_version == 0:
            self._snapshots.write(
                df.filter(~is_deleted).select(*self.schema.names), version
            )
            return True
        metadata_cols = [
            is_deleted.alias("_deleted"),
            lit(version).cast("long").alias("_version"),
        ]
        self._tier(0).write(df.select(*self.schema.names, *metadata_cols), version)
        for level in count():
            if len(live_versions := self._live()[level]) <= self._max_changes:
                break
            compacted_df = self._newest(
                self._tier(level).read(self._marked(), live_versions)
            )
            self._tier(level + 1).write(
                compacted_df.sortWithinPartitions(*self.keys), version
            )
        return True

    def accumulate(
        self, partials_df: DataFrame, merge_exprs: Sequence[Column], version: int
    ) -> None:
        """Merge partial aggregates, one row per key, into the stored aggregates using ``merge_exprs``."""
        next_version = self.next_version()
        if next_version == 0:
            self.upsert(partials_df, version)
        elif version >= next_version:
            with storage.cached(partials_df):
                self.upsert(
                    self.read(partials_df)
                    .unionByName(partials_df)
                    .groupBy(*self.keys)
                    .agg(*merge_exprs),
                    version,
                )

    def replace(self, df: DataFrame, among: DataFrame | None = None) -> None:
        """Upsert ``df`` and delete all other rows, or only the other rows that match ``among`` if it is given.

        Only the diff is written, so unchanged rows are not rewritten and the operation is idempotent.
        """
        if self.next_version() == 0:
            self.upsert(df)
            return
        with ExitStack() as stack:
            source_df = stack.enter_context(
                storage.cached(df.select(*self.schema.names))
            )
            if among is not None:
                join_keys = [key for key in self.keys if key in among.columns]
                among = among.select(*join_keys).union(source_df.select(*join_keys))
            existing_df = stack.enter_context(storage.cached(self.read(matching=among)))
            upserts_df = null_safe_join(
                source_df, existing_df, self.schema.names, "left_anti"
            ).withColumn("_gone", lit(False))
            deletes_df = null_safe_join(
                existing_df, source_df.select(*self.keys), self.keys, "left_anti"
            ).withColumn("_gone", lit(True))
            diff_df = stack.enter_context(
                storage.cached(upserts_df.unionByName(deletes_df))
            )
            if diff_df.count():
                self.upsert(diff_df, delete_if=col("_gone"))

    def _tier(self, level: int) -> VersionedFolder:
        return VersionedFolder(
            self._spark, f"{self._path}/changes" + (f"-{level}" if level else "")
        )

    def _live(self) -> list[list[int]]:
        """Return, for each tier, the versions not yet compacted into a higher tier."""
        tiers = []
        while versions := self._tier(len(tiers)).versions():
            tiers.append(versions)
        compacted_through = [higher_tier[-1] for higher_tier in tiers[1:]] + [-1]
        return [
            [version for version in versions if version > cutoff]
            for versions, cutoff in zip(tiers, compacted_through)
        ]

    def _marked(self) -> StructType:
        return (
            StructType([*self.schema.fields])
            .add("_deleted", "boolean")
            .add("_version", "long")
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_cols = (
            max_by(name, "_version").alias(name)
            for name in df.columns
            if name not in self.keys
        )
        return df.groupBy(*self.keys).agg(*latest_cols)
