"""Where jobs keep intermediate tables, progress logs and materialized results.

Everything a job writes for itself goes under the shared folder the cluster
names in ``spark.checkpoint.dir``, so that it survives the loss of any
executor and every executor can read it.  Without that setting, it goes under
the user's home folder in the cluster's default file system.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; one in the home folder if none is set.

    On a cluster whose default file system is local, executors could not read
    each other's files, so the setting is required there.
    """
    configured = spark.conf.get(_CONF_KEY, None)
    if configured:
        _ensure_context_checkpoint(spark, configured)
        return configured.rstrip("/")
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return str(current.get()).rstrip("/")
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs.FileSystem.get(spark.sparkContext._jsc.hadoopConfiguration())
    is_one_machine = spark.sparkContext.master.split("[")[0] == "local"
    if fs.getScheme() == "file" and not is_one_machine:
        raise ValueError(f"{_CONF_KEY} must name a folder that all executors share")
    folder = f"{fs.getHomeDirectory().toString().rstrip('/')}/.clickreports"
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def _ensure_context_checkpoint(spark: SparkSession, folder: str) -> None:
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(folder)


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as a Hadoop ``Path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def _sibling(path: str, purpose: str) -> str:
    folder, name = path.rstrip("/").rsplit("/", 1)
    return f"{folder}/_{name}-{purpose}"


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder; ``target`` must not exist."""
    fs, hpath = hadoop_fs(spark, source)
    if not fs.rename(hpath, hadoop_fs(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """A new folder to write to, which takes the place of ``path`` if the block ends well.

    ``path`` keeps its contents until the new ones are complete.  What it held then stays
    beside it as ``_<name>-before-<id>``, for a retention job to remove.
    """
    finish_replacing(spark, path)
    new = _sibling(path, f"new-{uuid.uuid4().hex[:8]}")
    yield new
    move(spark, new, _sibling(path, "next"))
    finish_replacing(spark, path)


def finish_replacing(spark: SparkSession, path: str) -> None:
    """Put a complete new folder in the place of ``path`` if a stopped run left one waiting."""
    waiting = _sibling(path, "next")
    if is_folder(spark, waiting):
        if is_folder(spark, path):
            move(spark, path, _sibling(path, f"before-{uuid.uuid4().hex[:8]}"))
        move(spark, waiting, path)


def read_small_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small marker file, or None if it does not exist."""
    fs, hpath = hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file at ``path`` atomically; it must not exist yet.

    The text goes to a temporary sibling made by this call, which is then
    renamed to ``path``: readers see the whole file or none.  Nothing is
    ever overwritten or deleted.
    """
    fs, hpath = hadoop_fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex[:8]}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(hpath) or not fs.rename(tmp, hpath):
        raise FileExistsError(f"{path} already exists")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder (none if it does not exist)."""
    fs, hpath = hadoop_fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]
