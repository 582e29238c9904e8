"""Spark session setup, tuning helpers and concurrent execution of actions."""

import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even when the result is then aggregated on the join key.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of each expression triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# At the maximum, sorting full transaction rows takes about 200 MB. Below the minimum, a task is not worth it.
MAX_SORTED_ROWS_PER_TASK = 250_000
MIN_SORTED_ROWS_PER_TASK = 10_000

# The JVM does not JIT-compile methods above this bytecode size, so they are interpreted for every row.
METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
MAX_COMPILED_METHOD = 8000

_limited_sessions: list[SparkSession] = []
_limit_lock = Lock()


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to spark-submit."""
    config = DEFAULT_SPARK_CONF | (settings or {})
    return SparkSession.builder.appName("policyrisk").config(map=config).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def estimate_sort_partitions(spark: SparkSession, n_rows: int) -> int:
    """Estimate the number of partitions needed to sort wide rows without spilling to disk."""
    target_parallelism = min(
        spark.sparkContext.defaultParallelism, n_rows // MIN_SORTED_ROWS_PER_TASK
    )
    return max(target_parallelism, math.ceil(n_rows / MAX_SORTED_ROWS_PER_TASK), 1)


@contextmanager
def compiled_stages(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable whole-stage codegen for stages whose generated method is too large to JIT-compile.

    A limit already configured on the session is preserved. Contexts may overlap across threads.
    """
    with _limit_lock:
        if (
            manages_limit := spark in _limited_sessions
            or spark.conf.get(METHOD_LIMIT_SETTING, None) is None
        ):
            spark.conf.set(METHOD_LIMIT_SETTING, MAX_COMPILED_METHOD)
            _limited_sessions.append(spark)
    try:
        yield
    finally:
        with _limit_lock:
            if manages_limit:
                _limited_sessions.remove(spark)
                if spark not in _limited_sessions:
                    spark.conf.unset(METHOD_LIMIT_SETTING)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        thread_targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, action) for action in thread_targets]
        return [future.result() for future in futures]
