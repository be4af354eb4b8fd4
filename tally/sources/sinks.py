"""Publishing results under a name and writing tables.

Jobs write their tables under a folder the caller passes, or else under a
new run folder inside the shared folder the session names in
``spark.checkpoint.dir``. A table is a folder with one partition per run, so a
job can run again into the same folder and nothing written earlier is lost.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` as a new run of the table at ``location``, created if absent, and return that run's rows.

    Reading the result back starts a fresh lineage for the steps that follow.
    Later jobs read the newest run with :func:`latest_run`.
    """
    run = f"{location}/run={_run_name()}"
    df.write.parquet(run)
    return df.sparkSession.read.parquet(run)


def latest_run(spark: SparkSession, location: str) -> DataFrame:
    """The rows that the newest run wrote to the table at ``location``."""
    runs = spark.read.parquet(location)
    return runs.where(F.col("run") == runs.agg(F.max("run")).scalar()).drop("run")


def _run_name() -> str:
    """Unique, and in order of time."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def materialize(df: DataFrame) -> DataFrame:
    """``df`` checkpointed to the session's shared checkpoint folder; an error if the session names none.

    For an intermediate result that several later steps read (totals per
    key, value counts): it is computed once, written reliably, and the later
    steps read it back instead of recomputing it from the raw data, also
    after losing executors.
    """
    if not df.sparkSession.sparkContext.getCheckpointDir():
        raise ValueError("no checkpoint folder: set spark.checkpoint.dir to storage that all executors share")
    return df.checkpoint(eager=True)


def publish(df: DataFrame, name: str) -> DataFrame:
    """Name ``df`` for SQL callers (a session view) and return it."""
    df.createOrReplaceTempView(name)
    return df


def output_root(spark: SparkSession, out: str | None = None) -> str:
    """Folder for the tables a job writes: ``out`` if given, else a new run folder.

    The run folder is ``<spark.checkpoint.dir>/tally/run-<time>-<id>``, unique
    per call, so every run keeps its own tables. On a cluster
    ``spark.checkpoint.dir`` names storage every executor and the driver can
    reach, so written tables survive the loss of executors.
    """
    if out:
        return out.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("no output folder: pass one or set spark.checkpoint.dir")
    return f"{base.rstrip('/')}/tally/run-{_run_name()}"
