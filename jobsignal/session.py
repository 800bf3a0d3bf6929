"""Session settings and the shared work folder.

Jobs that write tables, checkpoints or export files put them under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``). Only a local
session without that setting gets a fresh temporary folder instead.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings for the jobs at scale: adaptive execution coalesces small shuffle
# partitions and splits skewed join partitions at run time; the Python
# workers are reused and fed Arrow batches.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "4096",
    "spark.python.worker.reuse": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "jobsignal", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints.

    ``spark.checkpoint.dir`` (or the context's checkpoint folder) when set;
    otherwise, for local sessions only, a fresh temporary folder, which is
    then also registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="jobsignal-"))
    return sc.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` checkpointed to the shared folder, which is set up first if the session has none."""
    work_root(df.sparkSession)
    return df.checkpoint()


def job_folder(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A folder for one job's outputs under the work root.

    ``fresh`` gives a new folder per call (for runs that must not see earlier
    state); otherwise the same folder throughout the application, so a job
    that runs again replaces its outputs.
    """
    base = f"{work_root(spark)}/jobsignal/{spark.sparkContext.applicationId}/{name}"
    return f"{base}/{uuid.uuid4().hex}" if fresh else base


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the work root and read back.

    For results that are joined with themselves round after round: a
    checkpoint would keep the size Spark estimated for the plan, which such
    rounds multiply.
    """
    path = job_folder(df.sparkSession, name, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system it names."""
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(sc._jsc.hadoopConfiguration()).exists(p)
