"""Base class for streaming jobs that commit one snapshot per micro-batch."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from thumbscale.operators.totals import sum_by_group
from thumbscale.session import is_local_mode
from thumbscale.sources.snapshots import Snapshots

# Cap the batch size to limit reprocessing after a failure and to publish a backlog incrementally.
DEFAULT_SOURCE_OPTIONS = {"maxBytesPerTrigger": str(64 * 1024**3)}

# State never expires, so keep it on disk in RocksDB and upload only the changelog with each batch.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Streams the files under ``source`` and writes each micro-batch as a snapshot numbered by its batch id.

    On restart, Spark replays the last micro-batch. The write is skipped if its snapshot is already committed, giving
    exactly-once semantics. ``source_options`` are passed to the file source and control the batch size.
    """

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        source_options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.source = source
        self.output = output
        self.source_options = dict(
            DEFAULT_SOURCE_OPTIONS if source_options is None else source_options
        )
        self.snapshots = Snapshots(spark, f"{output}/batches")

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`write`."""

    @abstractmethod
    def write(self, batch_df: DataFrame, batch_id: int, path: str) -> None:
        """Write one micro-batch to a new snapshot directory."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output of the committed batches. Safe to read while the job is running."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or else process available files and stop."""
        # Each shuffle partition gets a state store, so Spark's default of 200 only adds overhead in local mode.
        local_conf = {
            "spark.sql.shuffle.partitions": str(
                self.spark.sparkContext.defaultParallelism
            )
        }
        with _temporary_conf_defaults(
            self.spark,
            _STATE_SETTINGS | (local_conf if is_local_mode(self.spark) else {}),
        ):
            writer = (
                self.stream()
                .writeStream.outputMode(self.output_mode)
                .foreachBatch(self._write_once)
            )
            writer = writer.option("checkpointLocation", f"{self.output}/checkpoint")
            return (
                writer.trigger(processingTime=every)
                if every
                else writer.trigger(availableNow=True)
            ).start()

    def catch_up(self) -> DataFrame:
        """Process all available files and return the :meth:`result`."""
        self.start().awaitTermination()
        return self.result()

    def added_to_previous(
        self, deltas: DataFrame, batch_id: int, count_columns: Sequence[str]
    ) -> DataFrame:
        """Add a batch's count deltas to the running totals in the previous batch's snapshot."""
        group_keys = [name for name in deltas.columns if name not in count_columns]
        if batch_id > 0:
            previous_totals = self.spark.read.schema(deltas.schema).parquet(
                self.snapshots.folder(batch_id - 1)
            )
            deltas = deltas.unionByName(previous_totals)
        return sum_by_group(deltas, group_keys, count_columns)

    def _write_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.snapshots.folder(batch_id):
            # Stateful operators save their state only when the batch is consumed.
            batch_df.write.save(format="noop", mode="append")
            return
        snapshot_dir = self.snapshots.begin(batch_id)
        self.write(batch_df, batch_id, snapshot_dir)
        self.snapshots.commit(snapshot_dir)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings not already set on the session. A streaming query keeps the config it starts with."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
