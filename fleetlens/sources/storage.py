"""Small file-system operations through Hadoop's FileSystem API.

Going through the JVM keeps every path scheme the cluster supports (HDFS,
object stores, local files) working the same way for markers and listings.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from fleetlens.session import work_path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isFile())


def list_names(spark: SparkSession, path: str, directories: bool = True) -> list[str]:
    """Names of the entries of a folder (folders only by default); [] if absent."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if (not directories or s.isDirectory()))


def file_states(spark: SparkSession, path: str) -> list[list]:
    """Name, size and time of change of every file in a folder, to tell whether any has changed."""
    fs, jpath = _fs(spark, path)
    found = fs.listStatus(jpath) if fs.exists(jpath) else []
    return sorted([s.getPath().getName(), s.getLen(), s.getModificationTime()] for s in found if s.isFile())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing it."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file so that readers see either the old text or the new one, whole."""
    jvm = spark.sparkContext._jvm
    fresh = f"{path}.{uuid.uuid4().hex}"
    write_text(spark, fresh, text)
    source, target = jvm.org.apache.hadoop.fs.Path(fresh), jvm.org.apache.hadoop.fs.Path(path)
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    uri = source.getFileSystem(conf).makeQualified(source).toUri()
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(uri, conf).rename(source, target, options)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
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


def first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a text file, of which no more is read; None for an empty file."""
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        java = spark.sparkContext._jvm.java.io
        return java.BufferedReader(java.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (never a caller-supplied path)."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def output_for(spark: SparkSession, kind: str, source: str) -> str:
    """A stable output folder for ``kind`` derived from ``source`` under the
    shared working area, so rerunning a job replaces its earlier output."""
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    return work_path(spark, kind, f"{posixpath.basename(source.rstrip('/')) or 'root'}-{digest}")


@contextmanager
def published(spark: SparkSession, kind: str, source: str, output: str | None = None) -> Iterator[str]:
    """The folder for one run of a job: ``output`` where given, else a new version.

    A new version becomes the current one when the run has ended without an
    error.  Earlier versions stay as they are, so results already handed out can
    still be read; how long to keep them is up to the owner of the storage."""
    if output:
        yield output
        return
    home = output_for(spark, kind, source)
    version = posixpath.join(home, f"version-{uuid.uuid4().hex}")
    yield version
    write_text(spark, posixpath.join(home, "current"), version)


def current_version(spark: SparkSession, kind: str, source: str) -> str | None:
    """The folder that the latest finished run of a job has published, if any."""
    return read_text(spark, posixpath.join(output_for(spark, kind, source), "current"))
