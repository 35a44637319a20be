"""Spark session setup, shared scratch storage, and concurrent execution of independent actions."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join when a batch's keys are small, to avoid sorting the dimension table.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Spark's default timestamp type has no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Pages compress so well that even small files benefit from one task per row group.
    "spark.sql.files.openCostInBytes": "512k",
    # A run writes to only one or two partitions, so concurrent writers let it skip the sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Streaming state has a row per recent user and per asset, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The next three settings reduce the overhead of planning the same queries in every run or batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the job defaults. ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("threatflow")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(options or {})}).getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which all executors share.

    Only a local session may fall back to a temporary folder when the setting is absent.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="threatflow-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{checkpoint_root(spark)}/threatflow-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a path from :func:`new_scratch_path` and delete it recursively on exit."""
    path = new_scratch_path(spark)
    try:
        yield path
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        fs.delete(hadoop_path, True)


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` qualified with the scheme and host of the file system Spark would use."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats ``path`` literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_folder_mtimes(spark: SparkSession, path: str) -> dict[str, int]:
    """Map each direct child's name to its modification time. Empty if not a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.isDirectory(hadoop_path) else []
    return {
        status.getPath().getName(): status.getModificationTime() for status in statuses
    }


def get_file_status(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Return a file's size and modification time in epoch milliseconds, or None if missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    status = fs.getFileStatus(hadoop_path)
    return status.getLen(), status.getModificationTime()


def largest_row_group(spark: SparkSession, path: str) -> int:
    """Return the row count of a Parquet file's largest row group, which Spark cannot split."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    reader = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader
    row_groups = reader.readFooter(fs.getConf(), hadoop_path).getBlocks()
    return max((row_group.getRowCount() for row_group in row_groups), default=0)


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def create_local_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it starts no Python tasks."""
    schema = StructType.fromDDL(schema_ddl)
    struct_array = pa.array(map(tuple, rows), to_arrow_type(schema))
    return spark.createDataFrame(pa.Table.from_struct_array(struct_array), schema)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and checkpoint it to storage that survives executor loss."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def materialize_iteration(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but for each iteration of a loop that performs a self-join.

    A checkpoint retains Spark's size estimate, which every self-join squares. After about a dozen
    iterations, the estimate has so many digits that query planning stalls. Writing to Parquet and
    reading it back resets the estimate to the actual file size.
    """
    return _write_and_reload(df, new_scratch_path(df.sparkSession))


class IterationMaterializer:
    """Like :func:`materialize_iteration`, for loops that need only the latest iteration's output."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def write(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``, then delete this instance's output from the previous iteration."""
        path = new_scratch_path(df.sparkSession)
        materialized_df = _write_and_reload(df, path)
        if self._folder:
            fs, previous_path = _get_filesystem_and_path(df.sparkSession, self._folder)
            fs.delete(previous_path, True)
        self._folder = path
        return materialized_df


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_short_files(df: DataFrame, path: str, rows_per_file: int) -> DataFrame:
    """Write ``df`` to a new directory without a shuffle, and read it back with one task per file.

    As with :func:`with_concurrent_writers`, the result belongs to a cloned session.
    """
    spark = df.sparkSession
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(
        path, compression="zstd"
    )
    split_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    session = _clone_session_with_conf(
        spark, "spark.sql.files.openCostInBytes", split_bytes
    )
    return session.read.schema(df.schema).parquet(path)


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for a stage whose cost is not proportional to its input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


@contextmanager
def bounded_scans(spark: SparkSession, max_bytes: int) -> Iterator[None]:
    """Temporarily limit each scan task to about ``max_bytes`` of input, or one row group.

    The setting is session-wide, so other threads using the session also get smaller tasks.
    """
    conf_key = "spark.sql.files.maxPartitionBytes"
    original_value = spark.conf.get(conf_key)
    size, unit = re.match(r"\s*(\d+)([kmgtp]?)", original_value.lower()).groups()
    if int(size) * 1024 ** "bkmgtp".index(unit or "b") <= max_bytes:
        yield
        return
    spark.conf.set(conf_key, max_bytes)
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)


def with_concurrent_writers(df: DataFrame, num_writers: int) -> DataFrame:
    """Return ``df`` configured so a task can write ``num_writers`` partitions without sorting.

    If the limit must be raised, the result belongs to a cloned session. Changing and restoring the
    setting on the shared session would break writes that other threads planned in the meantime.
    """
    spark = df.sparkSession
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    if int(spark.conf.get(conf_key)) >= num_writers:
        return df
    session = _clone_session_with_conf(spark, conf_key, num_writers)
    view = f"threatflow_{uuid.uuid4().hex}"
    df.createGlobalTempView(view)
    try:
        return session.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def _clone_session_with_conf(
    spark: SparkSession, conf_key: str, value: int | str
) -> SparkSession:
    session = spark.newSession()
    for key, parent_value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, parent_value)
    session.conf.set(conf_key, value)
    return session


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, wait for all, and return the results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        thread_targets = (
            inheritable_thread_target(spark)(action) for action in actions
        )
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]
