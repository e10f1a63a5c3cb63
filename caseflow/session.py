"""Spark session helpers: a session with sensible defaults, table loading and
the shared work folder used for checkpoints and job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "caseflow") -> SparkSession:
    """Session used by tests and local runs. On a cluster, pass the cluster's own
    builder settings instead and keep AQE on."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table `<tables_dir>/<name>.parquet`."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin `df` over the cluster's cores when its source yields fewer
    partitions than cores (a few large files, one row group each); a large
    input keeps its scan partitioning and pays no extra shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written tables.

    Taken from `spark.checkpoint.dir` (or the context's checkpoint folder). Only a
    local-mode session without one gets a fresh temporary folder; on a cluster the
    setting is required, because a machine-local folder would not survive the loss
    of an executor."""
    sc = spark.sparkContext
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    ctx_dir = sc.getCheckpointDir()
    if conf_dir:
        if not ctx_dir:
            sc.setCheckpointDir(conf_dir)
        return conf_dir
    if ctx_dir:
        return ctx_dir
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="caseflow-"))
    return sc.getCheckpointDir()


def job_path(spark: SparkSession, *parts: str) -> str:
    """A path under the work folder for one job's output."""
    return os.path.join(work_dir(spark), *parts)


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise `df` as a Parquet table in the shared work folder and read it
    back. The plan runs once; later actions read columnar files (with column
    pruning) instead of recomputing the lineage, and the files survive the
    loss of any executor. They are deleted when the application ends."""
    spark = df.sparkSession
    path = job_path(spark, "_stages", f"{name}-{uuid.uuid4().hex}")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    df.write.mode("error").parquet(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
