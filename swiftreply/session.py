"""Session setup and the shared working folder.

Jobs that write intermediate or final files (staging, tables, streaming
checkpoints) put them under the cluster's shared checkpoint folder, named by
``spark.checkpoint.dir``.  The setting is read from the session; only a local
session without it gets a fresh temporary folder of its own, so a cluster job
never writes to a machine-local path.
"""

from __future__ import annotations

import contextlib
import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings every job here is written for: UTC wall clock, adaptive execution
# (partition coalescing and skew-join splitting) and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "swiftreply", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Order: ``spark.checkpoint.dir``, then a folder set with
    ``SparkContext.setCheckpointDir``.  A local-mode session with neither gets a
    new temporary folder, which is also installed as its checkpoint folder.  A
    cluster session with neither is a configuration error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/").rpartition("/")[0]  # Spark adds a folder of its own for each session
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="swiftreply-")
    sc.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder."""
    return "/".join([checkpoint_root(spark), "swiftreply", *parts])


def input_key(*paths: str) -> str:
    """Short stable name for a set of input paths, so reruns on the same input reuse one folder."""
    digest = hashlib.sha1("\n".join(paths).encode("utf-8")).hexdigest()
    return digest[:16]


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a directory on its file system (any Hadoop-supported scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def file_versions(spark: SparkSession, path: str) -> dict[str, str]:
    """Length and modification time of each data file at or below ``path``, by its full name."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(hpath, True)
    found = {}
    while files.hasNext():
        status = files.next()
        if not status.getPath().getName().startswith(("_", ".")):
            found[status.getPath().toString()] = f"{status.getLen()}-{status.getModificationTime()}"
    return found


@contextlib.contextmanager
def shuffle_partitions(spark: SparkSession, n: int | None):
    """Run a block (such as starting a stream) with ``spark.sql.shuffle.partitions`` set to ``n``.

    A streaming query copies the session settings when it starts and fixes its
    number of state partitions in the checkpoint on the first start, so the
    setting only needs to hold while the query is started.
    """
    if not n:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, before)
