"""Shared storage utilities for any Hadoop file system: scratch space, checkpointing and small-file I/O."""

import codecs
import hashlib
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_GLOB_CHARACTERS = str.maketrans(
    {character: "\\" + character for character in "\\*?[]{}"}
)

# Scratch folders created in the innermost ``scratch_scope``.
_scoped_folders: ContextVar[list[str]] = ContextVar("scoped_folders")
_verified_shared_folders: set[str] = set()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _require_shared_storage(spark: SparkSession, folder: str) -> None:
    """Check that a local path is a shared mount by having an executor read a probe file written by the driver."""
    if not folder.startswith("file:"):
        return
    write_text(spark, probe_path := f"{folder}/sirena-{uuid.uuid4().hex}", "seen\n")
    try:
        if (
            spark.read.option("ignoreMissingFiles", True)
            .text(literal_path(probe_path))
            .isEmpty()
        ):
            raise RuntimeError(
                f"Executors don't see {folder}; set {CHECKPOINT_SETTING} to a shared folder"
            )
    finally:
        discard(spark, probe_path)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    on_cluster = sc.master.partition("[")[0] != "local"
    if not folder:
        if on_cluster:
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="sirena-")
        file_system, hadoop_path = _get_fs_and_path(spark, f"file:{folder}")
        file_system.deleteOnExit(hadoop_path)
    if on_cluster and folder not in _verified_shared_folders:
        _require_shared_storage(spark, qualify_path(spark, folder))
        _verified_shared_folders.add(folder)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder on shared storage that is deleted when the application or enclosing ``scratch_scope`` exits."""
    folder = qualify_path(
        spark, f"{get_shared_folder(spark)}/sirena-{uuid.uuid4().hex}"
    )
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    _scoped_folders.get([]).append(folder)
    return folder


def discard(spark: SparkSession, own_path: str) -> None:
    """Recursively delete a file or folder. Use only on paths that the caller created during this run."""
    file_system, hadoop_path = _get_fs_and_path(spark, own_path)
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders created inside the block. Results must be written elsewhere."""
    folders = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            discard(spark, folder)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, which preserves partition order and survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def _materialize_to_parquet(folder: str, df: DataFrame) -> DataFrame:
    df.write.parquet(f"{folder}/table")
    return df.sparkSession.read.schema(df.schema).parquet(
        literal_path(f"{folder}/table")
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so that it is computed only once.

    Unlike a checkpoint, the table supports column pruning and has size statistics, so Spark broadcasts
    it in a join if it is under ``spark.sql.autoBroadcastJoinThreshold``, and shuffles otherwise.
    """
    return _materialize_to_parquet(create_scratch_folder(df.sparkSession), df)


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table on exit so that streaming jobs don't accumulate scratch tables."""
    folder = create_scratch_folder(df.sparkSession)
    try:
        yield _materialize_to_parquet(folder, df)
    finally:
        discard(df.sparkSession, folder)


def literal_path(path: str) -> str:
    """Escape glob characters in a path, since Spark's readers treat every path as a glob pattern."""
    return path.translate(_GLOB_CHARACTERS)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def require_filename_encoding(spark: SparkSession, folder: str) -> None:
    """Raise if Spark would miss files: a JVM started without a locale skips non-ASCII local file names."""
    folder = qualify_path(spark, folder)
    if folder.startswith("file:") and _name_encoding(spark) == "ascii":
        for path in Path(folder.removeprefix("file:")).rglob("*"):
            if not path.name.isascii():
                raise RuntimeError(
                    f"Spark can't see {path}; start it with a UTF-8 locale, such as LC_ALL=C.UTF-8"
                )


def _name_encoding(spark: SparkSession) -> str:
    return codecs.lookup(
        spark._jvm.java.lang.System.getProperty("sun.jnu.encoding", "UTF-8")
    ).name


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under a folder that match a glob pattern."""
    file_system, hadoop_path = _get_fs_and_path(
        spark, f"{literal_path(folder)}/{pattern}"
    )
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


class ListedFile(NamedTuple):
    """Metadata for a file, identified by the percent-encoded URI that Spark scans report."""

    uri: str
    length: int
    modified_millis: int


def normalize_uri(uri: str) -> str:
    """Normalize a URI without a host from ``scheme:///path`` to ``scheme:/path``, the form this library uses."""
    return re.sub("^([^:/]+):///", r"\1:/", uri)


def walk(
    spark: SparkSession, path: str, recursive: bool = True
) -> Iterator[ListedFile]:
    """Yield the file at a path or all files under it, including empty and hidden files that Spark's readers skip."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    folders = [hadoop_path]
    while folders:
        for status in file_system.listStatus(folders.pop()):
            if not status.isDirectory():
                uri = normalize_uri(status.getPath().toUri().toString())
                yield ListedFile(uri, status.getLen(), status.getModificationTime())
            elif recursive:
                folders.append(status.getPath())


def fingerprint_paths(spark: SparkSession, paths: Iterable[str]) -> str:
    """Return a hash that changes whenever a file under any of the paths is added, removed or modified."""
    files = sorted(
        file for path in paths if exists(spark, path) for file in walk(spark, path)
    )
    return hashlib.sha256(repr(files).encode()).hexdigest()


def can_read(spark: SparkSession, path: str) -> bool:
    """Return whether a file can be opened through the Hadoop file system that Spark scans use."""
    try:
        file_system, hadoop_path = _get_fs_and_path(spark, path)
        file_system.open(hadoop_path).close()
    except (Py4JJavaError, PySparkException):
        return False
    return True


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_bytes(
    spark: SparkSession, path: str, content: bytes, followed_by: Iterable[str] = ()
) -> None:
    """Write ``content`` to a small file, then append the contents of the files in ``followed_by``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    output_stream = file_system.create(hadoop_path, True)
    try:
        output_stream.write(content)
        for source_path in followed_by:
            source_file_system, source_hadoop_path = _get_fs_and_path(
                spark, source_path
            )
            input_stream = source_file_system.open(source_hadoop_path)
            try:
                input_stream.transferTo(output_stream)
            finally:
                input_stream.close()
    finally:
        output_stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return None if it doesn't exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    input_stream = file_system.open(hadoop_path)
    try:
        return bytes(input_stream.readAllBytes()).decode("utf-8")
    finally:
        input_stream.close()
