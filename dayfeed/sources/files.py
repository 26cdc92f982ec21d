"""File-system access through the session's Hadoop configuration.

Listing a folder, moving a finished folder and renaming a finished file are
metadata operations that Spark's DataFrame API does not expose, so they go
through Hadoop's ``FileSystem`` with the session's configuration.  Any scheme
the cluster can read (``file:``, ``hdfs:``, ``s3a:`` ...) works the same way.
Paths on the local file system (``file:`` URIs, or plain paths when the
default file system is local) take Python's own calls, which skip a round
trip to the JVM per operation.  Nothing here reads file contents; that is
left to Spark's readers.
"""

from __future__ import annotations

import os
import shutil
from typing import NamedTuple

from pyspark.sql import SparkSession

from dayfeed.session import local_path


class FileState(NamedTuple):
    """Size in bytes and time of the last change in milliseconds: a corrected file differs in one of them."""

    size: int
    modified: int


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf), jpath


def _local(spark: SparkSession, path: str) -> str | None:
    """The local path of ``path`` when it lives on the local file system, else None."""
    if path.startswith("file:"):
        return local_path(path)
    if "://" in path:
        return None
    default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS") or "file:///"
    return os.path.abspath(path) if default.startswith("file:") else None


def _uri(local: str) -> str:
    # The form Hadoop gives local paths, so callers see one form either way.
    return "file:" + local


def _is_data_name(name: str) -> bool:
    # Spark's readers skip the same names: markers, checksums, hidden files.
    return not (name.startswith("_") or name.startswith("."))


def exists(spark: SparkSession, path: str) -> bool:
    local = _local(spark, path)
    if local is not None:
        return os.path.exists(local)
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_file(spark: SparkSession, path: str) -> bool:
    local = _local(spark, path)
    if local is not None:
        return os.path.isfile(local)
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isFile())


def list_data_files(spark: SparkSession, folder: str) -> list[str]:
    """Data files directly inside ``folder``; an absent folder has none.

    Only the folder itself is listed, never a prefix of it, so a look-alike
    folder such as ``202401151`` is never mistaken for ``20240115``.
    """
    return list(data_file_states(spark, folder))


def data_file_states(spark: SparkSession, folder: str) -> dict[str, FileState]:
    """Data files directly inside ``folder`` in order of name, with their states."""
    local = _local(spark, folder)
    if local is not None:
        if not os.path.isdir(local):
            return {}
        listed = ((_uri(e.path), e.stat()) for e in os.scandir(local) if e.is_file() and _is_data_name(e.name))
        found = {uri: FileState(s.st_size, s.st_mtime_ns // 1_000_000) for uri, s in listed}
        return dict(sorted(found.items()))
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath) or not fs.getFileStatus(jpath).isDirectory():
        return {}
    found = {
        s.getPath().toString(): FileState(int(s.getLen()), int(s.getModificationTime()))
        for s in fs.listStatus(jpath)
        if s.isFile() and _is_data_name(s.getPath().getName())
    }
    return dict(sorted(found.items()))


def holds_data(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a file or a folder with a data file at any depth, as partitioned tables have."""
    if is_file(spark, path) or list_data_files(spark, path):
        return True
    return any(holds_data(spark, f"{path}/{folder}") for folder in list_folders(spark, path))


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the sub-folders directly inside ``folder``."""
    local = _local(spark, folder)
    if local is not None:
        if not os.path.isdir(local):
            return []
        return sorted(e.name for e in os.scandir(local) if e.is_dir() and _is_data_name(e.name))
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    return sorted(
        s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory() and _is_data_name(s.getPath().getName())
    )


#: Writer option that leaves marking a folder complete to :func:`mark_complete`.
NO_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def completed_from(spark: SparkSession, folder: str) -> str | None:
    """What :func:`mark_complete` noted in ``folder``; None where no write finished."""
    marker = folder.rstrip("/") + "/_SUCCESS"
    if not exists(spark, marker):
        return None
    local = _local(spark, marker)
    if local is not None:
        with open(local, encoding="utf-8") as file:
            return file.read()
    fs, jpath = _fs(spark, marker)
    stream = fs.open(jpath)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of ``path`` as Hadoop reports it."""
    fs, jpath = _fs(spark, path)
    return fs.makeQualified(jpath).toString()


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` onto ``target`` in one rename, replacing an older target."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src = jvm.org.apache.hadoop.fs.Path(source)
    dst = jvm.org.apache.hadoop.fs.Path(target)
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(src.toUri(), conf)
    overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(src, dst, _rename_options(spark, overwrite))


def _rename_options(spark: SparkSession, option):
    arr = spark.sparkContext._gateway.new_array(spark.sparkContext._jvm.org.apache.hadoop.fs.Options.Rename, 1)
    arr[0] = option
    return arr


def move_new(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` (file or folder) to ``target``, which must not exist yet."""
    src_local, dst_local = _local(spark, source), _local(spark, target)
    if src_local is not None and dst_local is not None:
        if os.path.exists(dst_local):
            raise FileExistsError(target)
        os.makedirs(os.path.dirname(dst_local), exist_ok=True)
        os.rename(src_local, dst_local)
        return
    fs, src = _fs(spark, source)
    _, dst = _fs(spark, target)
    if fs.exists(dst):
        raise FileExistsError(target)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy one file to ``target``, creating its folder."""
    src_local, dst_local = _local(spark, source), _local(spark, target)
    if src_local is not None and dst_local is not None:
        os.makedirs(os.path.dirname(dst_local), exist_ok=True)
        shutil.copyfile(src_local, dst_local)
        return
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    fs, src = _fs(spark, source)
    dfs, dst = _fs(spark, target)
    jvm.org.apache.hadoop.fs.FileUtil.copy(fs, src, dfs, dst, False, True, conf)


def mark_complete(spark: SparkSession, folder: str, made_from: str = "") -> None:
    """Write the ``_SUCCESS`` marker of a finished ``folder``, noting what it was made from.

    The folder must come from a write that left no marker of its own
    (:data:`NO_MARKER`).
    """
    marker = folder.rstrip("/") + "/_SUCCESS"
    local = _local(spark, marker)
    if local is not None:
        with open(local, "w", encoding="utf-8") as file:
            file.write(made_from)
        return
    fs, jpath = _fs(spark, marker)
    stream = fs.create(jpath, True)
    try:
        stream.write(bytearray(made_from.encode("utf-8")))
    finally:
        stream.close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created itself in the current run."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)
