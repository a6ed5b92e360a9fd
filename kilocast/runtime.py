"""Keeping intermediate results on shared storage, and keeping the cluster's cores busy."""

import atexit
import contextlib
import contextvars
import functools
import math
import shutil
import tempfile
import threading
import uuid
import weakref
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from kilocast.sources.files import FileSystemClient

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8
MIN_ROWS_PER_TASK = 100_000

_checkpoint_dir_lock = threading.Lock()
_row_counts: weakref.WeakKeyDictionary[DataFrame, int] = weakref.WeakKeyDictionary()
_cleanup_stack: contextvars.ContextVar[contextlib.ExitStack | None] = (
    contextvars.ContextVar("cleanup", default=None)
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The application's checkpoint folder, which every executor can reach and which outlives them."""
    context = spark.sparkContext
    with _checkpoint_dir_lock:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(
                spark.conf.get(CHECKPOINT_DIR_KEY, None)
                or _create_local_checkpoint_dir(context.master)
            )
        return context.getCheckpointDir()


def _create_local_checkpoint_dir(master: str) -> str:
    if not master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    folder = tempfile.mkdtemp(prefix="kilocast-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path in the shared folder."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextlib.contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete what is materialized within this block or function when it ends. Nothing may read that afterwards."""
    with contextlib.ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


def new_temporary_path(spark: SparkSession, purpose: str) -> str:
    """A ``scratch_folder`` that ends with the enclosing ``temporary_tables``, if there is one."""
    return _register_for_cleanup(spark, new_scratch_path(spark, purpose))


def _register_for_cleanup(spark: SparkSession, path: str) -> str:
    if cleanup := _cleanup_stack.get():
        cleanup.callback(FileSystemClient(spark, path).delete, path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a reliable checkpoint, for results that are read again."""
    get_checkpoint_dir(df.sparkSession)
    stored = df.checkpoint()
    _register_for_cleanup(
        df.sparkSession, stored._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    return stored


def materialize_columnar(df: DataFrame) -> DataFrame:
    """Like ``materialize``, as Parquet: slower to write, but far smaller, and later passes read only their columns.

    Use it too for a table that a loop joins in its next step. A checkpoint keeps the planner's size estimate, which
    each join multiplies, until planning does little else than multiply ever longer numbers. Files have a true size.
    """
    path = new_temporary_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """``materialize_columnar`` for what ``compute`` returns. The tables that it made on the way are then deleted."""
    path = new_temporary_path(spark, "table")
    with temporary_tables():
        result = compute()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)


def repartition_across_cores(materialized: DataFrame) -> DataFrame:
    """The rows in one partition per core, ahead of work that multiplies them.

    Adaptive execution sizes partitions by their bytes. That is left alone if it fills the cores anyway, or if it
    found so little data that one partition holds it.
    """
    cores = materialized.sparkSession.sparkContext.defaultParallelism
    return (
        materialized.repartition(cores)
        if 1 < materialized.rdd.getNumPartitions() < cores
        else materialized
    )


def repartition_for_fan_out(table: DataFrame, factor: int) -> DataFrame:
    """A small table in enough partitions for each of its rows to be turned into ``factor`` rows."""
    cores = table.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(
        cores, math.ceil(cached_row_count(table) * factor / MIN_ROWS_PER_TASK)
    )
    return table.repartition(n_tasks) if n_tasks > 1 else table


def cached_row_count(df: DataFrame) -> int:
    """``df.count()``, remembered for as long as ``df`` lives, so that repeated size checks cost one job."""
    if df not in _row_counts:
        _row_counts[df] = df.count()
    return _row_counts[df]


def step(compute: Callable[..., T]) -> property:
    """Like ``functools.cached_property``, but computed only once even if several threads ask at the same time."""

    @functools.wraps(compute)
    def get(owner: object) -> T:
        state, name = vars(owner), f"_{compute.__name__}"
        with state.setdefault(f"{name}_lock", threading.Lock()):
            if name not in state:
                state[name] = compute(owner)
            return state[name]

    return property(get)


def run_concurrently(spark: SparkSession, calls: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent calls at once, so that their small Spark jobs don't leave the cluster idle in turn."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        inheriting = inheritable_thread_target(spark)
        futures = [
            pool.submit(contextvars.copy_context().run, inheriting(call))
            for call in calls
        ]
        return [future.result() for future in futures]
