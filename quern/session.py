"""Session-level helpers: where jobs keep their durable outputs and checkpoints.

A job that writes tables, streams with state, or cuts lineage needs a folder
that every executor can reach.  On a cluster that is the shared folder named
by ``spark.checkpoint.dir``; the helpers here read it from the session and
never fall back to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured for this session.

    The ``spark.checkpoint.dir`` setting comes first: it is stable across
    application restarts, which a restarted stream needs to find its state.
    Otherwise the SparkContext's folder (set by ``setCheckpointDir``) is used.
    Raises when neither is set: the caller owns that choice.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str, out_dir: str | None = None) -> str:
    """Folder for a job's durable outputs.

    An explicit ``out_dir`` wins.  Otherwise the job writes under
    ``<checkpoint root>/quern/<job>``, in a folder named by a digest of its input
    ``source``.  The path is stable, so a rerun overwrites the previous result, and
    results over different inputs stay apart.
    """
    if out_dir:
        return out_dir.rstrip("/")
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/quern/{job}/{digest}"


# Version of the on-disk layout of stream state and tables; a new layout starts fresh state.
STATE_LAYOUT = "v5"


def source_job_dir(spark: SparkSession, job: str, source: str, out_dir: str | None = None) -> str:
    """Folder for a job whose state belongs to one input (a stream and its feed).

    The folder name carries a digest of the source path, so running the same
    job on another feed starts fresh state instead of resuming the old one.
    """
    if out_dir:
        return out_dir.rstrip("/")
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/quern/{job}/{STATE_LAYOUT}-source-{digest}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and return it.

    Used where an iterative job would otherwise replay a long plan; a reliable
    checkpoint survives the loss of the executors that computed it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that has fewer partitions than the cluster has cores.

    A small file is read by one task; for row-heavy parsing that leaves the
    other cores idle, so such inputs are dealt round-robin over all cores.
    Inputs that already have enough splits (anything large) are returned
    unchanged, with no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
