"""A Parquet table that stores the current version of each review and supports batch upserts."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, isnull, struct

from thumbscale.operators.ordering import RANGE, range_cuts, with_range_id
from thumbscale.operators.versions import PRECEDENCE_COLUMNS, VERSION_SCHEMA, latest
from thumbscale.session import broadcast_if_small, checkpoint
from thumbscale.sources.snapshots import Snapshots

CHANGE_SCHEMA = f"{VERSION_SCHEMA}, replaced struct<{VERSION_SCHEMA}>"


class ReviewTable:
    """A merge-on-read table with a full snapshot under ``base`` and per-batch change sets under ``changes``.

    The base is range-partitioned by review id. A merge reads only the partitions its batch affects and writes only
    the changed rows. After ``max_change_sets`` change sets, they are compacted into a new base. Both are stored as
    :class:`Snapshots`, so an interrupted job always leaves the previous state readable. Base ``n`` includes all
    change sets numbered below ``n``.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_change_sets: int = 32
    ) -> None:
        self._spark = spark
        self._bases = Snapshots(spark, f"{path}/base")
        self._changes = Snapshots(spark, f"{path}/changes")
        self._max_change_sets = max_change_sets

    def exists(self) -> bool:
        return self._bases.next_number() > 0

    def create(self, versions: DataFrame) -> None:
        """Create the table from the latest version of each review. Raise ``FileExistsError`` if it already exists."""
        if self.exists():
            raise FileExistsError(
                "the review table exists already; merge into it instead"
            )
        self._write_base(latest(versions), range_cuts(versions, "review_id"))

    def read(self) -> DataFrame:
        """Return the current version of each review."""
        latest_changes = latest(
            self._changes.read(self._pending_changes(), VERSION_SCHEMA)
        )
        return (
            self._base()
            .join(latest_changes, "review_id", "left_anti")
            .unionByName(latest_changes)
        )

    def merge(self, versions: DataFrame) -> DataFrame:
        """Upsert new reviews and newer versions, and return the written rows with the prior version in ``replaced``.

        The merge is idempotent: replaying a batch commits nothing.
        """
        if len(self._pending_changes()) >= self._max_change_sets:
            self.compact()

        incoming = checkpoint(latest(versions))
        existing = self._changes.read(
            self._pending_changes(), VERSION_SCHEMA
        ).unionByName(self._base(around=incoming))
        matched = existing.join(
            broadcast_if_small(incoming.select("review_id")), "review_id", "semi"
        )
        stored = latest(matched).select("review_id", struct("*").alias("replaced"))
        is_newer = struct(*PRECEDENCE_COLUMNS) > struct(
            *(f"replaced.{name}" for name in PRECEDENCE_COLUMNS)
        )

        snapshot_dir = self._changes.begin()
        incoming.join(stored, "review_id", "left").filter(
            isnull("replaced") | is_newer
        ).write.parquet(snapshot_dir)
        upserted = self._changes.read([snapshot_dir], CHANGE_SCHEMA)
        if not upserted.isEmpty():
            self._changes.commit(snapshot_dir)
        return upserted

    def compact(self) -> None:
        """Compact all pending change sets into a new base. Readers that start later do not need older snapshots."""
        if pending_dirs := self._pending_changes():
            all_versions = self._base().unionByName(
                self._changes.read(pending_dirs, VERSION_SCHEMA)
            )
            self._write_base(self.read(), range_cuts(all_versions, "review_id"))

    def _write_base(self, df: DataFrame, bounds: list[float]) -> None:
        snapshot_dir = self._bases.begin(self._changes.next_number())
        sorted_df = (
            with_range_id(df, "review_id", bounds)
            .repartition(RANGE)
            .sortWithinPartitions(RANGE, "review_id")
        )
        sorted_df.write.partitionBy(RANGE).parquet(f"{snapshot_dir}/rows")
        bounds_df = self._spark.createDataFrame(
            pa.table({"cut": pa.array(bounds, pa.float64())})
        )
        bounds_df.coalesce(1).write.parquet(f"{snapshot_dir}/cuts")
        self._bases.commit(snapshot_dir)

    def _base(self, around: DataFrame | None = None) -> DataFrame:
        """Read the latest base, optionally pruned to the partitions covering the review ids in ``around``."""
        _, snapshot_dir = self._bases.newest()
        if snapshot_dir is None:
            raise FileNotFoundError("the review table has not been created yet")
        base_df = self._bases.read(
            [f"{snapshot_dir}/rows"], f"{VERSION_SCHEMA}, {RANGE} int"
        )
        if around is not None:
            # Safe to collect: both lists have at most one entry per range partition.
            bounds = [
                row["cut"]
                for row in self._bases.read(
                    [f"{snapshot_dir}/cuts"], "cut double"
                ).collect()
            ]
            range_ids = (
                with_range_id(around, "review_id", bounds)
                .agg(collect_set(RANGE))
                .first()[0]
            )
            base_df = base_df.filter(col(RANGE).isin(range_ids))
        return base_df.drop(RANGE)

    def _pending_changes(self) -> list[str]:
        # List change sets before reading the base: if a compaction finishes in between, reapplying them is harmless.
        return list(self._changes.committed(since=self._bases.newest()[0]).values())
