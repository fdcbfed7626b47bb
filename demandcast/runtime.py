"""Session-level helpers: shared work folders and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``. Only a local-mode session may
    run without one; it then gets a fresh folder of its own, registered as
    the checkpoint directory.
    """
    conf = spark.sparkContext.getConf()
    path = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="demandcast-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared folder that belongs to this application run."""
    base = shared_dir(spark).rstrip("/")
    app = spark.sparkContext.applicationId
    return "/".join([base, "demandcast", app, *parts])


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under this run's folder."""
    return run_dir(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it.

    Used where a plan is reused by many jobs (model search) or is long, so
    that a lost executor recomputes from the checkpoint, not from the sources.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the filesystem that Spark writes to."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def file_stamps(spark: SparkSession, path: str) -> list[str]:
    """Path, size and modification time of every file at or below ``path``, in order of path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(hpath, True)
    stamps = []
    while files.hasNext():
        f = files.next()
        stamps.append(f"{f.getPath().toString()}:{f.getLen()}:{f.getModificationTime()}")
    return sorted(stamps)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, as tables of several part files are."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (metadata) through Hadoop's filesystem API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file written by :func:`write_text`."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def rename_path(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename ``src`` to ``dst`` (atomic on HDFS-like stores); False if ``dst`` exists."""
    jvm = spark.sparkContext._jvm
    s, d = jvm.org.apache.hadoop.fs.Path(src), jvm.org.apache.hadoop.fs.Path(dst)
    fs = s.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(d):
        return False
    return bool(fs.rename(s, d))


def scale_conf(input_bytes: int, cores: int, partition_bytes: int = 256 * 1024 ** 2) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes`` on ``cores`` task slots.

    Shuffle partitions are sized so that each holds about ``partition_bytes``
    of input (never fewer than two waves of tasks); scan splits use the same
    size; adaptive execution coalesces small partitions, splits skewed join
    partitions and switches joins to broadcast only after measuring the
    small side.
    """
    shuffle = max(2 * cores, -(-int(input_bytes) // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 ** 2),
    }


def apply_conf(spark: SparkSession, conf: dict[str, str]) -> None:
    """Set runtime SQL settings on the session."""
    for k, v in conf.items():
        spark.conf.set(k, v)


__all__ = [
    "shared_dir", "run_dir", "fresh_dir", "cut_lineage", "path_exists",
    "write_text", "read_text", "scale_conf", "apply_conf",
    "rename_path", "file_stamps", "is_folder",
]
