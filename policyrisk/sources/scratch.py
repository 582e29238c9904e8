"""Scratch space for intermediate results, kept on shared storage to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from policyrisk.session import compiled_stages, is_local
from policyrisk.sources.files import HadoopFileSystem

_SCOPE_FOLDER: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for checkpoints.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root_dir = tempfile.mkdtemp(prefix="policyrisk-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root_dir)
    return root_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    parent_dir = (
        _SCOPE_FOLDER.get()
        or f"{get_scratch_root(spark)}/{spark.sparkContext.applicationId}"
    )
    return f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Place all ``new_scratch_path`` paths in this context under a new directory that is deleted on exit.

    Results needed after the context exits must be written to a caller-managed path.
    """
    scope_dir = new_scratch_path(spark, "scope")
    token = _SCOPE_FOLDER.set(scope_dir)
    try:
        yield
    finally:
        _SCOPE_FOLDER.reset(token)
        _remove(spark, scope_dir)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch space as Parquet and read it back, so it is computed only once.

    This truncates the lineage like a checkpoint. It also enables column pruning and gives the
    optimizer the actual size instead of an estimate compounded by every upstream join.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "scratch")
    with compiled_stages(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_checkpoint(spark: SparkSession, rdd: RDD) -> None:
    """Delete the checkpoint files this run wrote for an RDD that is no longer needed."""
    if checkpoint_path := rdd.getCheckpointFile():
        _remove(spark, checkpoint_path)


def _remove(spark: SparkSession, scratch_dir: str) -> None:
    fs = HadoopFileSystem(spark, scratch_dir)
    fs.system.delete(fs.path(scratch_dir), True)
