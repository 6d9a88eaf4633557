"""Spark session settings the jobs are designed for, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on. Adaptive execution re-plans joins from measured sizes
# (broadcasting only sides that are measured small), coalesces small shuffle partitions
# and splits skewed ones; the session time zone is UTC so timestamps and dates agree
# with the survey's UTC fields. The adaptive broadcast limit is raised to 64 MB so the
# tile-header side of point decoding (one row of about 80 bytes per file, some 800,000
# files) stays a broadcast instead of shuffling every point by tile; above the measured
# limit the join falls back to a sort-merge join with skew splitting. A 1 MB file open
# cost lets Spark split a small table (a few row groups of a few MB) over every core;
# large files are split at 32 MB: point records are stored in 20 bytes each, but take about ten
# times as much while a task sorts them for a shuffle.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app: str = "pointgrid",
                  extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings.

    Without `shuffle_partitions`, a local session gets 8 and a cluster keeps its own setting.
    """
    b = SparkSession.builder.master(master).appName(app).config("spark.ui.enabled", "false")
    if shuffle_partitions or master.startswith("local"):
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions or 8))
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder jobs cut lineage into.

    It is read from the session (`spark.checkpoint.dir`, or one already set on the
    context). Only a local-mode session without one gets a fresh temporary folder; on a
    cluster a shared folder must be configured, since a machine-local folder would be lost
    with its executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        conf = tempfile.mkdtemp(prefix="pointgrid-checkpoint-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir()


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at `path`, or None when nothing has been written there yet."""
    try:
        r = spark.read.schema(schema) if schema is not None else spark.read
        return r.parquet(path)
    except AnalysisException:
        return None


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path under the checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/tables/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write `df` once as Parquet under the checkpoint folder and read it back.

    This cuts the lineage like a reliable checkpoint, but computes the frame in a single
    job (an eager checkpoint computes it once to count and again to save). The folder is
    shared storage on a cluster, so a lost executor does not lose the table.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    table = spark.read.parquet(path)
    table._written_to = path
    return table


def discard(table: DataFrame) -> None:
    """Delete a table that `materialize` returned, once nothing reads it any more."""
    path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(table._written_to)
    path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
