"""Spark session settings and shared-folder helpers.

Every job runs with the session time zone pinned to UTC, ANSI SQL semantics and
adaptive query execution (coalescing of small shuffle partitions, skew-join
splitting, runtime broadcast of sides that turn out small).

Jobs that must write (reports, extracts, the usage table, stream checkpoints)
default to a folder under the cluster's shared ``spark.checkpoint.dir``.
That setting is read from the session; only a local session without it gets a
fresh temporary folder.
"""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
    # Small inputs still split across cores; large files keep 128 MB splits.
    "spark.sql.files.openCostInBytes": str(1 << 20),
}


def build_session(
    app_name: str = "billtide",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_sql_defaults(spark)
    return spark


def apply_sql_defaults(spark: SparkSession) -> None:
    """Pin the runtime SQL settings the jobs depend on (UTC, ANSI, the last of a JSON object's repeated keys counts)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    Reads ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context). A local session without one gets a fresh temporary folder, which
    also becomes its checkpoint folder; a cluster session without one is an
    error, because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running jobs"
        )
    local = tempfile.mkdtemp(prefix="billtide-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique output folder for one run of ``job``."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/billtide/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def _located(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and those above it, if they are missing."""
    fs, hadoop_path = _located(spark, path)
    fs.mkdirs(hadoop_path)


def move_path(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to a path that is still free."""
    fs, from_path = _located(spark, source)
    _, to_path = _located(spark, target)
    fs.mkdirs(to_path.getParent())
    if fs.exists(to_path) or not fs.rename(from_path, to_path):
        raise OSError(f"could not move {source} to {target}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (read-only check)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a plain file (not a folder)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path)) and bool(fs.getFileStatus(hadoop_path).isFile())


@contextlib.contextmanager
def sql_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily set SQL settings, restoring the previous values after."""
    previous = {}
    for name, value in settings.items():
        previous[name] = spark.conf.get(name, None)
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def text_pieces(spark: SparkSession) -> contextlib.AbstractContextManager[None]:
    """Within this context, tables are read in pieces whose text a task can sort in memory.

    Text packs so tightly in Parquet that a piece of the usual 128 MB holds gigabytes
    of it, which would be spilled to disk. The same table is dealt to tasks alike each time.
    """
    pieces = {
        "spark.sql.files.maxPartitionBytes": "16m",
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism),
    }
    return sql_conf(spark, pieces)
