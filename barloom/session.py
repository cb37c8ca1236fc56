"""Spark session utilities: configuration, parallelism, size estimates and scratch directories."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from barloom.sources.folders import HadoopPath, get_no_dictionary_options

CHECKPOINT_DIR = "spark.checkpoint.dir"
MAX_GROUP_ROWS = "spark.barloom.maxGroupRows"
WINDOW_BUFFER_ROWS = "spark.sql.windowExec.buffer.in.memory.threshold"

_DEFAULT_MAX_GROUP_ROWS = 250_000
_HEAVY_TASKS_PER_CORE = 2
_SMALL_INPUT_BYTES_PER_CORE = 32 * 2**20

_temp_dir_stack: ContextVar[ExitStack | None] = ContextVar(
    "passing_scratch", default=None
)


def create_session_builder() -> SparkSession.Builder:
    """Create a builder that leaves master, memory and partition counts to ``spark-submit``."""
    return (
        SparkSession.builder.appName("barloom").config("spark.ui.enabled", "false")
        # Capturing the Python call site costs about a dozen JVM calls per expression.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # A single job exceeds the default codegen cache size of 100 classes.
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        # By default a window requests execution memory once it buffers more than 4,096 rows. If a
        # downstream sort holds all of it, the task fails, as neither can make the other spill.
        .config(WINDOW_BUFFER_ROWS, 2 * _DEFAULT_MAX_GROUP_ROWS)
    )


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows in a group before it is split into chunks."""
    return int(spark.conf.get(MAX_GROUP_ROWS, str(_DEFAULT_MAX_GROUP_ROWS)))


def get_cpu_bound_task_count(spark: SparkSession) -> int:
    """Return a task count for CPU-bound work that costs far more per byte than AQE assumes."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        shuffle_partitions,
        _HEAVY_TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the stored size of the source tables of ``df``, skipping those of unknown size."""
    default_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (sources.apply(i).stats().sizeInBytes() for i in range(sources.size()))
    return sum(size for size in sizes if size < default_size)


def repartition_small_input(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition expensive-to-parse input if its files are too few and small to use every core.

    Large tables are already split by the file scan and are not shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or len(files := df.inputFiles()) >= n_cores:
        return df
    n_bytes = sum(
        HadoopPath(df.sparkSession, unquote(file)).n_bytes() for file in files
    )
    is_small = n_bytes < n_cores * _SMALL_INPUT_BYTES_PER_CORE
    return df.repartition(n_cores, unique_key) if is_small else df


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory that all executors share and that is deleted on application exit.

    It is created under ``spark.checkpoint.dir``, which is optional only in local mode.
    """
    parent_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if not parent_dir:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        parent_dir = tempfile.gettempdir()
    scratch_dir = HadoopPath(spark, parent_dir) / f"barloom-{uuid.uuid4().hex}"
    cleanup = scratch_dir.create_until_exit()
    if (cleanup_stack := _temp_dir_stack.get()) is not None:
        cleanup_stack.callback(cleanup)
    return scratch_dir.path


@contextmanager
def passing_scratch() -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created inside the block."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(
            _temp_dir_stack.reset, _temp_dir_stack.set(cleanup_stack)
        )
        yield


def materialize(df: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so it is computed once and survives executor loss.

    Uses a new scratch directory unless the caller provides ``output_dir``.
    """
    spark = df.sparkSession
    path = f"{output_dir or create_scratch_dir(spark)}/rows"
    df.write.options(**get_no_dictionary_options(df)).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
