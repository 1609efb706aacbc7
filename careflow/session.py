"""Spark session settings and shared-storage locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Settings the jobs are tuned for.  Adaptive execution re-plans joins from
# runtime sizes (broadcasting a side only when it really is small), merges
# small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "careflow", **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Falls back to a directory already set on the SparkContext.  A session in
    local mode (one machine is the whole cluster) with neither set gets a
    fresh temporary folder; any other session must name a shared folder, so
    jobs never put stage tables on one executor's local disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="careflow-ckpt-")
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def read_if_written(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame | None:
    """The Parquet rows under ``path``, or None if nothing has been written there yet.

    Any other failure to read surfaces, so unreadable data is never taken for missing data.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


_made: set[str] = set()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint root for one run's files."""
    path = f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    _made.add(path)
    return path


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Deletes a folder that :func:`scratch_dir` named in this process, once nothing reads it any more."""
    if path not in _made:
        raise ValueError(f"{path} was not made by this run")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    _made.remove(path)
