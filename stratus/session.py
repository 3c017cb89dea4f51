"""Spark session and working-folder helpers.

Every job in this package is a chain of DataFrame transformations; the only
session-level concerns are a few settings that matter for correctness
(UTC session time zone, ANSI casts) and for scale (adaptive execution with
skew-join splitting and partition coalescing), plus a shared folder for
checkpoints and streaming state.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that every job relies on. Adaptive execution re-plans joins from
# runtime sizes, splits skewed shuffle partitions and coalesces small ones.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
    "spark.sql.files.maxPartitionBytes": "128m",
    # A low per-file open cost lets small inputs split across all cores;
    # large inputs are split by maxPartitionBytes either way.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "stratus",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster leave ``master`` unset so the launcher decides; size
    ``shuffle_partitions`` to the data (about 128 MB of shuffle per partition).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stores and streaming state.

    It is read from ``spark.checkpoint.dir``. Only a local-mode session with
    the setting unset gets a fresh private folder, because a machine-local
    folder is not visible to the executors of a cluster.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by the cluster"
        )
    folder = tempfile.mkdtemp(prefix="stratus-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, name: str) -> str:
    """A new path for one run of a job under the checkpoint root.

    The folder itself is created by whichever job writes to it, on the file
    system that the path names.
    """
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    The files survive a lost executor. Spark's context cleaner deletes them
    once nothing refers to the result any more
    (``spark.cleaner.referenceTracking.cleanCheckpoints``).
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
