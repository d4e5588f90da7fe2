"""Materialize intermediate results on shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from deedbook.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def scratch_root(spark: SparkSession) -> str:
    """Return the directory set in ``spark.checkpoint.dir``, falling back to the one from ``setCheckpointDir``.

    Only local mode may leave both unset, in which case a temporary directory is created and deleted at process exit.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="deedbook-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_workspace(spark: SparkSession) -> str:
    """Return a new scratch path that is not cleaned up, for tables that back a returned DataFrame."""
    return files.ManagedFolder(spark, scratch_root(spark)).path


def temporary_workspace(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager for a new scratch directory that is deleted on exit."""
    return files.temporary_folder(spark, scratch_root(spark))


def checkpointed(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` eagerly to truncate its lineage. Intended for aggregates that are read several times."""
    scratch_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet at a new path (a new workspace by default) and read it back.

    Unlike a checkpoint, this allows column pruning and resets Spark's size estimate, which would
    otherwise grow without bound in iterative self-joins.
    """
    path = path or new_workspace(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
