"""File-system helpers that work on any Hadoop-compatible store (local disk,
HDFS, object stores), through the session's Hadoop configuration."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_files(spark: SparkSession, folder: str, prefix: str = "", suffix: str = "") -> list[str]:
    """Full paths of the plain files directly inside ``folder``."""
    p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isFile() and name.startswith(prefix) and name.endswith(suffix):
            out.append(st.getPath().toString())
    return sorted(out)


def count_files(spark: SparkSession, pattern: str) -> int:
    """Number of files that match ``pattern`` or lie in a folder that does."""
    p, fs = _fs(spark, pattern)
    return sum(fs.getContentSummary(found.getPath()).getFileCount() for found in fs.globStatus(p) or ())


def move_replacing(spark: SparkSession, src: str, dst: str) -> None:
    """Move file ``src`` to ``dst``, replacing ``dst`` if it exists."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    s, sfs = _fs(spark, src)
    d, dfs = _fs(spark, dst)
    jvm.org.apache.hadoop.fs.FileUtil.copy(sfs, s, dfs, d, True, True, conf)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete ``path`` recursively. Only for folders this process created."""
    p, fs = _fs(spark, path)
    fs.delete(p, True)


def scratch_sibling(path: str, tag: str) -> str:
    """A fresh, unique folder name next to ``path`` for one run's staging."""
    parent = path.rstrip("/").rsplit("/", 1)[0]
    return f"{parent}/_{tag}-{uuid.uuid4().hex}"
