"""File-system operations through Hadoop's FileSystem API.

These are metadata operations (list, rename, exists) that the Spark driver
performs anyway when it plans a scan or commits a write; file contents are
always read and written by Spark tasks.
"""

from __future__ import annotations

import fnmatch
import urllib.parse
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    path: str           # relative to the listed root, '/' separated
    length: int         # bytes
    modified_ms: int    # modification time, milliseconds since the epoch


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def filesystem(spark: SparkSession, uri: str):
    path = _jvm(spark).org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def qualified(spark: SparkSession, uri: str) -> str:
    fs, path = filesystem(spark, uri)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, uri: str) -> bool:
    fs, path = filesystem(spark, uri)
    return bool(fs.exists(path))


def mkdirs(spark: SparkSession, uri: str) -> None:
    fs, path = filesystem(spark, uri)
    fs.mkdirs(path)


def list_tree(spark: SparkSession, root: str, name_glob: str = "*") -> list[FileEntry]:
    """Every file at any depth below ``root`` whose name matches the glob, spelled as stored."""
    fs, path = filesystem(spark, root)
    if not fs.exists(path):
        return []
    base = fs.makeQualified(path).toString().rstrip("/") + "/"
    entries = []
    it = fs.listFiles(path, True)
    while it.hasNext():
        status = it.next()
        p = status.getPath()
        name = p.getName()
        full = p.toString()
        rel = full[len(base):] if full.startswith(base) else name
        if fnmatch.fnmatchcase(name, name_glob):
            entries.append(FileEntry(rel, int(status.getLen()), int(status.getModificationTime())))
    return entries


def readable(paths: list[str]) -> list[str]:
    """The same paths; fails if Spark's readers would pass over one because a name starts with ``_`` or ``.``."""
    hidden = [p for p in paths if any(part.startswith(("_", ".")) for part in p.split("/"))]
    if hidden:
        raise ValueError(f"Spark does not read files or folders whose names start with _ or .: {hidden[:10]}")
    return paths


def rename(spark: SparkSession, src: str, dst: str, replace: bool = False) -> None:
    """Move ``src`` to ``dst``, creating parent folders; with ``replace`` an existing ``dst`` file is replaced."""
    fs, s = filesystem(spark, src)
    _, d = filesystem(spark, dst)
    if fs.exists(d):
        if not replace:
            raise FileExistsError(dst)
        fs.delete(d, False)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def child_dirs(spark: SparkSession, uri: str) -> list[str]:
    fs, path = filesystem(spark, uri)
    if not fs.exists(path):
        return []
    return [st.getPath().getName() for st in fs.listStatus(path) if st.isDirectory()]


def data_files(spark: SparkSession, uri: str) -> list[str]:
    """Data files directly inside a folder (Spark's bookkeeping files skipped), sorted by name."""
    fs, path = filesystem(spark, uri)
    names = [st.getPath().toString() for st in fs.listStatus(path)
             if st.isFile() and not st.getPath().getName().startswith(("_", "."))]
    return sorted(names)


def unescape_partition(name: str) -> str:
    """Undo Spark's %XX escaping of a partition value in a folder name."""
    return urllib.parse.unquote(name)
