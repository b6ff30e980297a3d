"""Spark session defaults and the shared working folders of a job."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock time and adaptive execution, so that
# shuffle partitions coalesce, small join sides turn into broadcasts once their real
# size is known, and skewed join partitions are split.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(app_name: str = "leadflow", master: str | None = None, **conf) -> SparkSession:
    """Create (or reuse) a session with the job defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs depend on to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings of a running session cannot change
            pass


def state_dir(spark: SparkSession) -> str:
    """The folder for state that later sessions must find again: ``spark.checkpoint.dir`` itself.

    Only a local session may leave the setting out; it then gets a temporary folder.
    On a cluster that would put state on one machine's disk, so it is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        path = tempfile.mkdtemp(prefix="leadflow-")
        spark.conf.set("spark.checkpoint.dir", path)
    return path.rstrip("/")


def shared_dir(spark: SparkSession) -> str:
    """This session's own folder below ``spark.checkpoint.dir``, for intermediate tables and lineage cuts."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(state_dir(spark))
    return sc.getCheckpointDir().rstrip("/")
