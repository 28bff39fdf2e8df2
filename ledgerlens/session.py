"""Session helpers: the shared folder used for checkpoints and job scratch.

Jobs never pick a machine-local folder themselves.  They use the folder the
cluster names in ``spark.checkpoint.dir`` (or the one already registered on
the SparkContext); callers that run without one must set it first.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

_job_folder: ContextVar[str | None] = ContextVar("job_folder", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it on the context if needed.

    Sessions without a SparkContext (Spark Connect) read the setting only.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # Spark Connect sessions expose no SparkContext
        sc = None
    current = sc.getCheckpointDir() if sc is not None else None
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and sc is not None:
        configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if sc is not None:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    return configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the job's folder or, outside of jobs, the shared checkpoint folder."""
    root = (_job_folder.get() or checkpoint_root(spark)).rstrip("/")
    return f"{root}/ledgerlens-{name}-{uuid.uuid4().hex}"


@contextmanager
def job_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """Put everything that is written within the block below one new folder, whose path it gives.

    Results of the job read their tables from there, so the folder can go once nobody reads them any more.
    """
    token = _job_folder.set(scratch_path(spark, name))
    try:
        yield _job_folder.get()
    finally:
        _job_folder.reset(token)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table below the shared folder and return a reader of it.

    Cuts lineage like a checkpoint, in one pass over the data (a reliable RDD
    checkpoint recomputes its input to write it), and survives executor loss.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def dealt_out(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Rows dealt out by ``keys`` to as many tasks as the session has shuffle partitions.

    With a number given, Spark doesn't merge partitions that are few bytes;
    that is for rows which take far more memory sorted or joined than shuffled.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
