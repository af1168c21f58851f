"""Open Hadoop paths from Python tasks using PyArrow file systems."""

import re
import sys

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def open_file_system(
    location: str, fs_cache: dict[str, tuple[fs.FileSystem, str]]
) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified path to a file system and a path within it. ``fs_cache`` holds connections for reuse."""
    scheme, authority, path = re.fullmatch(
        r"(?s)([^:/]+):(?://([^/]*))?(/.*)", location
    ).groups("")
    root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if root_uri not in fs_cache:
        fs_cache[root_uri] = fs.FileSystem.from_uri(root_uri)
    file_system, prefix = fs_cache[root_uri]
    return file_system, prefix.rstrip("/") + path


def can_open(location: str) -> bool:
    """Return whether PyArrow can access this Hadoop path with the available libraries and credentials."""
    try:
        file_system, path = open_file_system(location, {})
        return file_system.get_file_info(path).type != fs.FileType.NotFound
    except (OSError, pa.ArrowException):
        return False


# Serialize this module with task closures so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
