"""Spark session settings and the shared folder where jobs publish tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed around. AQE re-plans joins and coalesces
# shuffle partitions at run time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "pitchlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for published tables and model files.

    It is the cluster's ``spark.checkpoint.dir``. When that is unset and Spark
    runs in local mode, a fresh local folder is made and registered as the
    checkpoint folder; on a cluster an unset folder is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pitchlens-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def new_output_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared work folder for one published table."""
    app = spark.sparkContext.applicationId
    return f"{work_dir(spark)}/pitchlens/{app}/{name}-{uuid.uuid4().hex[:12]}"


def publish(df, spark: SparkSession, name: str, path: str | None = None):
    """Write ``df`` as Parquet and return the table read back.

    Reading back cuts the lineage: later jobs start from stored files instead
    of recomputing the plan, and a lost executor costs only re-reading them.
    """
    target = path or new_output_path(spark, name)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
