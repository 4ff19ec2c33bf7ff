"""Session helpers: building a session and finding shared scratch space."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "attrition_lens",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Create or reuse a session with the settings the operators expect.

    AQE stays on so shuffle partition counts and skewed joins are re-planned
    at run time.  ``checkpoint_dir`` is applied only when the cluster has not
    named one already.  ``driver_memory`` matters in local mode, where the
    driver also runs the tasks.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.conf.get(CHECKPOINT_CONF, None):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job tables."""
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; name a shared folder for job tables")
    return path.rstrip("/")


def new_job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/attrition_lens/{name}-{uuid.uuid4().hex}"


def materialize(df, name: str):
    """Write ``df`` as a Parquet table in a fresh shared folder and read it back.

    Cuts the lineage (a lost executor re-reads the table instead of
    recomputing the plan) and gives later stages a columnar, vectorized scan
    with exact size statistics.
    """
    spark = df.sparkSession
    path = new_job_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
