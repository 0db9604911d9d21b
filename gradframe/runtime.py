"""Spark session utilities for shared storage, checkpointing, partitioning and size estimation."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BROADCAST_BYTES_SETTING = "spark.gradframe.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 << 20
ROW_OVERHEAD_BYTES = 32
# Unused checkpoints up to this size are left to Spark's ContextCleaner.
SMALL_CHECKPOINT_BYTES = 1 << 18

SESSION_DEFAULTS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The default 4,096 rows per batch would use about a gigabyte per task for radar scenes.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with library defaults; master and resources come from ``spark-submit``."""
    options = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gradframe-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def pin(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so its rows and order survive executor loss."""
    sc = df.sparkSession.sparkContext
    shared_dir = get_shared_dir(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    checkpoint = df.checkpoint()
    plan = checkpoint._jdf.queryExecution().logical()
    if int(str(plan.stats().sizeInBytes())) < 1 << 63:
        return checkpoint
    # Reset the size estimate inherited from the original plan. Every join multiplies it, so in a
    # loop its digit count would double each iteration until planning takes longer than execution.
    jvm = df.sparkSession._jvm
    session = df.sparkSession._jsparkSession
    layout = (plan.outputPartitioning(), plan.outputOrdering())
    unset = jvm.scala.Option.empty()
    new_plan = plan.copy(
        plan.output(), plan.rdd(), *layout, False, unset, session, unset, unset
    )
    jdf = jvm.org.apache.spark.sql.classic.Dataset.ofRows(session, new_plan)
    return DataFrame(jdf, df.sparkSession)


def get_checkpoint_path(checkpoint: DataFrame) -> str:
    """Return the checkpoint path of a DataFrame returned by :func:`pin`."""
    return checkpoint._jdf.queryExecution().logical().rdd().getCheckpointFile().get()


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def releasing_shuffles(df: DataFrame) -> Iterator[DataFrame]:
    """Yield ``df`` for a single action, after which Spark deletes its shuffle files."""
    with session_settings(df.sparkSession, {SHUFFLE_CLEANUP_SETTING: "true"}):
        yield df.select("*")


def checkpoint_partitioned(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` with its partitioning, so same-key joins and groupings avoid a shuffle."""
    # Disable AQE because checkpointing an adaptive plan loses its output partitioning.
    with session_settings(df.sparkSession, {ADAPTIVE_SETTING: "false"}):
        with releasing_shuffles(df) as scoped_df:
            return pin(scoped_df)


class CheckpointManager:
    """Track the checkpoints created in a loop and delete them once they are no longer needed.

    Spark only cleans up checkpoints after garbage collection on the driver, and a driver that
    just submits jobs may not run GC before the disks fill up.
    """

    def __init__(self):
        self._own: list[DataFrame] = []

    def pin(self, df: DataFrame) -> DataFrame:
        """Create and track a checkpoint using :func:`checkpoint_partitioned`."""
        self._own.append(checkpoint_partitioned(df))
        return self._own[-1]

    def hand_out(self) -> None:
        """Untrack all checkpoints and leave cleanup to Spark, as callers may still read them."""
        self._own = []

    def keep_only(self, *retained: DataFrame) -> None:
        """Delete tracked checkpoints other than ``retained``, leaving small ones to Spark."""
        tracked, self._own = self._own, []
        for checkpoint in tracked:
            if any(checkpoint is df for df in retained):
                self._own.append(checkpoint)
                continue
            spark = checkpoint.sparkSession
            path = spark._jvm.org.apache.hadoop.fs.Path(get_checkpoint_path(checkpoint))
            fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
            if fs.getContentSummary(path).getLength() > SMALL_CHECKPOINT_BYTES:
                fs.delete(path, True)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse within a block and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def task_count(spark: SparkSession) -> int:
    """Return the partition count for CPU-bound stages, which AQE cannot size from bytes alone."""
    cores = spark.sparkContext.defaultParallelism
    if _is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None) is None:
        return cores
    return max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores for expensive row work, unless it has more partitions."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() <= cores else df


def repartition_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Hash-partition rows evenly by a unique ``key``, for work much costlier than the shuffle."""
    return df.repartition(task_count(df.sparkSession), F.xxhash64(*key))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns without computing them twice.

    Predicate pushdown moves a regular filter towards the scan and duplicates every expression it
    references. A generator that emits zero or one rows is not pushed down.
    """
    return df.withColumn("_kept", F.explode(F.when(condition, F.array(F.lit(1))))).drop(
        "_kept"
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes for tables that grow with the input data."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def _variable_size_terms(expr: str, dtype: DataType) -> list[str]:
    """Return SQL terms that estimate a value's size beyond its fixed eight-byte slot."""
    if isinstance(dtype, StringType | BinaryType):
        return [f"zeroifnull(octet_length({expr}))"]
    if isinstance(dtype, StructType):
        field_terms = (
            _variable_size_terms(f"{expr}.`{f.name}`".lstrip("."), f.dataType)
            for f in dtype
        )
        return [
            f"{8 * len(dtype)}L",
            *(term for terms in field_terms for term in terms),
        ]
    if not isinstance(dtype, ArrayType):
        return []
    if element_size := " + ".join(_variable_size_terms("item", dtype.elementType)):
        return [
            f"zeroifnull(aggregate({expr}, 0L, (total, item) -> total + 16 + {element_size}))"
        ]
    return [f"8L * zeroifnull(array_size({expr}))"]


def row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size in bytes of a row of scalars, strings, arrays and structs."""
    return F.expr(
        " + ".join([f"{ROW_OVERHEAD_BYTES}L", *_variable_size_terms("", df.schema)])
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check if ``df`` fits the broadcast limit. Runs a job, so checkpoint expensive input first."""
    size = df.agg(F.sum(row_bytes(df))).first()[0]
    return (size or 0) <= broadcast_limit(df.sparkSession)


def no_broadcast(df: DataFrame) -> DataFrame:
    """Prevent a broadcast join; Spark underestimates the output size of kernels and generators."""
    return df.hint("merge")
