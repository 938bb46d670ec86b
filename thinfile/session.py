"""Spark session configuration, the shared working directory and helpers that run Spark jobs eagerly."""

import atexit
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from thinfile.errors import InvalidInputError

T = TypeVar("T")

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Above this many sketch groups per task, Spark falls back to sort-based aggregation. The default is 128.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Recording a call site for every Column operation dominates the planning time of wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Shuffle data is a few times the size of its Parquet input, and sorting it needs over ten times more space.
STORED_BYTES_PER_PARTITION = 1 << 22
SHUFFLED_BYTES_PER_TASK = 1 << 24

_working_folder_lock = threading.Lock()
_settings_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. All jobs also accept an externally created session."""
    builder = SparkSession.builder.appName("thinfile").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` without overriding keys that are already set on the session."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def scoped_shuffle_partitions(
    spark: SparkSession, input_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily scale the initial shuffle partition count with input size, and coalesce only small partitions.

    Use this for jobs whose tasks sort all their input: with a fixed partition count, they spill as the input grows.
    """
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        input_bytes // STORED_BYTES_PER_PARTITION,
    )
    settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(SHUFFLED_BYTES_PER_TASK),
    }
    return default_settings(spark, settings)


def get_working_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors for checkpoints and intermediate tables.

    On a cluster, configure it with ``spark.checkpoint.dir``. Only a local session may leave that unset, in which case
    it gets a temporary directory that is removed at process exit.
    """
    sc = spark.sparkContext
    with _working_folder_lock:
        working_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if working_dir is None:
            if not sc.master.startswith("local"):
                raise InvalidInputError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach"
                )
            temp_dir = tempfile.TemporaryDirectory(
                prefix="thinfile-", ignore_cleanup_errors=True
            )
            atexit.register(temp_dir.cleanup)
            working_dir = temp_dir.name
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(working_dir)
    return working_dir.rstrip("/")


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the working directory."""
    return f"{get_working_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the working directory so that it survives executor loss."""
    get_working_dir(df.sparkSession)
    return df.checkpoint()


def spread(df: DataFrame) -> DataFrame:
    """Ensure a stored or checkpointed table has at least one partition per core before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result, raising an error above ``limit`` rows to avoid running out of driver memory."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise InvalidInputError(f"Found more than {limit:,} {description}")
    return rows


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], at_once: int = 10
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
