"""Spark session configuration and shared storage for intermediate results."""

from __future__ import annotations

import atexit
import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import ParamSpec, TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SQL_DEFAULTS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let adaptive execution size the partitions of cached results too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Logger files and workbooks are a few kilobytes each: pack hundreds into a task, not dozens.
    "spark.sql.files.openCostInBytes": "256k",
}
OUTPUT_DIR_CONFIG_KEY = "spark.tilth.outputDir"

_Arguments = ParamSpec("_Arguments")
_Result = TypeVar("_Result")
_running_job: ContextVar[ExitStack | None] = ContextVar("running_job", default=None)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("tilth").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Recording the Python call site of every column expression slows down wide plans.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Enlarge the codegen cache: every micro-batch and loop iteration generates the same code.
            "spark.sql.codegen.cache.maxEntries": "1000",
            # Let Spark delete checkpoints that are no longer referenced.
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            **(settings or {}),
        }
    )
    return configure((builder.master(master) if master else builder).getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``SQL_DEFAULTS`` without overriding values already set on the session."""
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@functools.cache
def _get_local_temp_dir() -> str:
    temp_dir = tempfile.TemporaryDirectory(prefix="tilth-", ignore_cleanup_errors=True)
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may go without one; it gets a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_temp_dir()


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop file system for ``path`` and the fully qualified path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, deleted when the enclosing :func:`cleans_up` job, if any, ends."""
    path = f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    if cleanup_stack := _running_job.get():
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        cleanup_stack.callback(file_system.delete, hadoop_path, True)
    return path


def cleans_up(job: Callable[_Arguments, _Result]) -> Callable[_Arguments, _Result]:
    """Decorate a job to delete the work directories and staged tables it created, on success or failure.

    Use only for jobs that publish their results: the return value must not depend on those staged tables.
    """

    @functools.wraps(job)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> _Result:
        with ExitStack() as cleanup_stack:
            cleanup_stack.callback(_running_job.reset, _running_job.set(cleanup_stack))
            return job(*args, **kwargs)

    return wrapper


def new_output_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique output path for a built-in query, under ``OUTPUT_DIR_CONFIG_KEY`` or the shared directory."""
    return f"{spark.conf.get(OUTPUT_DIR_CONFIG_KEY, None) or get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def staged(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as a Parquet table in the shared directory, and read it back.

    The result survives executor loss, has no lineage and gives the optimizer accurate size statistics.
    """
    path = new_work_dir(rows.sparkSession, "stage")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Use instead of :func:`staged` when partitioning and row order must be preserved."""
    spark_context = rows.sparkSession.sparkContext
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across several writes, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_literal_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type)
