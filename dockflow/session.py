"""Session settings and small helpers shared by every job.

All jobs assume a session whose time zone is UTC: snapshot times are naive
local wall-clock values, and a UTC session keeps them unshifted when they are
cast between ``timestamp_ntz`` and ``timestamp`` or truncated to the hour.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on. AQE coalesces small partitions and splits skewed
# ones at run time.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # AQE only ever merges partitions. Starting from many keeps what a task sorts or
    # gathers at the advisory size, up to 16 GB shuffled; small shuffles are merged.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "256",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Snapshots take some ten bytes a row in Parquet and hundreds in memory, so
    # a task reads less of a file than Spark's 128 MB.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Month partitions (`ym=202403`) are read back as text, as written.
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
}

# Most bytes a side may have to be broadcast to every executor.
DEFAULT_BROADCAST_BYTES = 64 << 20


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on to an existing session, and
    make this package importable by the session's Python workers."""
    for key, value in SESSION_CONF.items():
        spark.conf.set(key, value)
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Zip this package once per SparkContext and add it with ``addPyFile``,
    so pandas UDFs can import it on every executor."""
    sc = spark.sparkContext
    if getattr(sc, "_dockflow_shipped", False):
        return
    root = os.path.dirname(os.path.abspath(__file__))
    fd, path = tempfile.mkstemp(prefix="dockflow-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(path)
    sc._dockflow_shipped = True


def build_session(master: str | None = None, app_name: str = "dockflow", **conf) -> SparkSession:
    """Create (or reuse) a session with the settings of :data:`SESSION_CONF`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ship_package(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Stored tables, stream checkpoints and lineage cuts all live below it, so
    they survive the loss of any executor. Where neither the setting nor the
    context names one, a folder on Hadoop's default file system is used; if
    that is the local disk, only a local session may go on.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        fs, path = hadoop_path(spark, f"/tmp/dockflow/{spark.sparkContext.applicationId}", default_fs=True)
        if fs.getUri().getScheme() == "file" and not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that every executor can reach")
        root = fs.makeQualified(path).toString()
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder below the checkpoint root for one job over the given inputs
    (and this version of the package, so a new version never reuses results
    of an older one)."""
    from dockflow import __version__

    tag = hashlib.sha1("\x00".join((__version__, *inputs)).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/dockflow/{job}/{tag}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the configured checkpoint root."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (reliable checkpoint)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def sized_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Broadcast hint for a side whose size is measured first.

    ``df`` should be small and already materialised (a checkpointed clock or
    model table), so reading it is cheap. The size is that of its rows as
    JSON text. Above ``max_bytes`` the side is returned unhinted and the join
    falls back to a shuffle.
    """
    size = df.agg(F.sum(F.length(F.to_json(F.struct(*df.columns))))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def hadoop_path(spark: SparkSession, path: str, default_fs: bool = False):
    """The Hadoop file system of ``path`` and the path on it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    if default_fs:
        return spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.get(conf), found
    return found.getFileSystem(conf), found


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system Hadoop resolves for it."""
    fs, found = hadoop_path(spark, path)
    return fs.exists(found)
