"""Spark session setup for the CLI, and helpers for storing intermediate data in a shared directory."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from thumbscale.sources.filesystem import Location

# A million rows with a few numeric columns produce a hash table of about 100 MB.
MAX_BROADCAST_ROWS = 1_000_000

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Avoid overhead that exceeds the query time on small inputs: recording the call site of every expression,
    # formatting every plan update, and loading generated classes through a per-session class loader.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("thumbscale").config(
        map={**SESSION_SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_local_mode(spark: SparkSession) -> bool:
    return (
        re.fullmatch(r"local(-cluster)?(\[.*\])?", spark.sparkContext.master)
        is not None
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if shared_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = "file://" + tempfile.mkdtemp(prefix="thumbscale-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_output_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory for output that persists after the session ends."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path for intermediate data, in a new directory that is deleted when Spark exits."""
    scratch_dir = new_output_path(spark, "scratch")
    Location(spark, scratch_dir).create_temporary_folder()
    return f"{scratch_dir}/{purpose}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as Parquet, which is smaller than a :func:`checkpoint` at scale and allows column pruning.

    Use this for iterative joins. A checkpoint inherits its plan's size estimate, and the estimates multiply on
    every iteration until query planning stalls.

    Spark cleans up the write's shuffle files as soon as it finishes, without waiting for garbage collection.
    """
    return _written(df, scratch_path(df.sparkSession, purpose))


@contextmanager
def temporary_table(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like :func:`materialize_as_parquet`, but valid only in the ``with`` block. The directory is deleted on exit."""
    scratch_dir = new_output_path(df.sparkSession, "scratch")
    with Location(df.sparkSession, scratch_dir).short_lived_folder():
        yield _written(df, f"{scratch_dir}/{purpose}")


def _written(df: DataFrame, path: str) -> DataFrame:
    with settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True},
    ):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fits_broadcast(materialized_df: DataFrame) -> bool:
    """Return whether a materialized DataFrame is small enough to broadcast, assuming narrow rows."""
    return materialized_df.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough; otherwise leave it for a shuffle join."""
    return (
        broadcast(materialized_df)
        if fits_broadcast(materialized_df)
        else materialized_df
    )
