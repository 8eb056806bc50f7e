"""Filesystem operations through Hadoop's FileSystem, so any cluster URI works.

Local paths, HDFS and object-store connectors configured on the cluster are
all reached the same way; nothing here assumes a local disk.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Entry:
    path: str
    name: str
    is_dir: bool
    modified: int
    length: int


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst``, creating the target's parent; fail if it does not move."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this job created itself in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def list_dir(spark: SparkSession, path: str) -> list[Entry]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        sp = st.getPath()
        out.append(Entry(sp.toString(), sp.getName(), bool(st.isDirectory()), int(st.getModificationTime()), int(st.getLen())))
    return out


def glob(spark: SparkSession, pattern: str) -> list[Entry]:
    fs, p = _fs(spark, pattern)
    found = fs.globStatus(p)
    if found is None:
        return []
    return [Entry(st.getPath().toString(), st.getPath().getName(), bool(st.isDirectory()),
                  int(st.getModificationTime()), int(st.getLen())) for st in found]


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (with scheme), as Spark reports file paths."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString()


def read_text(spark: SparkSession, path: str) -> str:
    """The contents of a small text file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def put_text_if_absent(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file that appears complete or not at all; False if the path is taken."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    fs, target = _fs(spark, path)
    own = target.suffix(f".{uuid.uuid4().hex[:12]}.tmp")
    out = fs.create(own, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.makeQualified(target).toUri(), conf)
    try:
        # unlike FileSystem.rename, this never replaces a file
        context.rename(fs.makeQualified(own), fs.makeQualified(target), spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0))
        return True
    except Py4JJavaError as error:
        fs.delete(own, False)
        if "FileAlreadyExistsException" in str(error.java_exception):
            return False
        raise


def run_concurrently(calls, threads: int = 16) -> list:
    """Run independent filesystem calls (renames, existence checks) from a thread pool.

    Metadata calls on object stores and HDFS are latency-bound; issuing them
    concurrently from the driver keeps moving many files from taking one
    round trip per file in sequence.  Results keep the order of ``calls``.
    """
    from concurrent.futures import ThreadPoolExecutor

    calls = list(calls)
    if len(calls) <= 1:
        return [c() for c in calls]
    with ThreadPoolExecutor(max_workers=min(threads, len(calls))) as pool:
        return list(pool.map(lambda c: c(), calls))
