"""Spark session helpers.

Jobs write side outputs (stores, maps, audit rows, streaming checkpoints)
under the shared folder the cluster names in ``spark.checkpoint.dir``; they
read that setting from the session and never pick a machine-local folder
themselves. ``local_session`` is for command-line runs and tests on one
machine, where the caller supplies that folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession


#: Whether Spark deletes a query's shuffle files as soon as it ends, not when the driver next collects its garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class WorkDirError(RuntimeError):
    """The session names no shared folder for job outputs."""


def work_root(spark: SparkSession) -> str:
    """The shared output folder: ``spark.checkpoint.dir`` (or the context's checkpoint folder).

    Only a local-mode session without either setting gets a fresh folder of
    its own (single machine, as in tests); a cluster session must name one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise WorkDirError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="run-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work root."""
    return f"{work_root(spark)}/linktherm/{job}/{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, job: str, folder: str) -> str:
    """The one folder under the shared work root where ``job`` keeps its outputs for the tables of ``folder``."""
    return f"{work_root(spark)}/linktherm/{job}/{zlib.crc32(folder.rstrip('/').encode()):08x}"


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet in the session's shared folder and read it back.

    This cuts the lineage: a lost executor costs only the running stage, and
    later steps see one fixed set of rows. What was shuffled for it is deleted
    when it is written, so a job's disk holds one step's shuffles, not all.
    """
    path = run_folder(df.sparkSession, job)
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_session(checkpoint_dir: str, cores: int = 8, shuffle_partitions: int = 8,
                  app: str = "linktherm") -> SparkSession:
    """A local session for single-machine runs: UTC, AQE on, UI off."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
        .config("spark.checkpoint.dir", checkpoint_dir)
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Let Python workers run this package's functions without having it installed.

    Functions of this package are pickled by value, with everything they refer
    to in it, so executors need only the public libraries.
    """
    from pyspark import cloudpickle

    import linktherm

    cloudpickle.register_pickle_by_value(linktherm)
