"""File system operations that Spark's readers and writers don't provide.

They use the session's Hadoop FileSystem client, so they work wherever Spark can read and write.
"""

import math
import re
from urllib.parse import unquote, urlparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_MAX_FILES_TO_MEASURE = 128


def join(folder: str, *names: str) -> str:
    return "/".join([folder.rstrip("/"), *names])


def resolve_path(path: str, base: str) -> str:
    """Resolve a relative path against ``base``. Absolute paths are returned unchanged."""
    return path if urlparse(path).path.startswith("/") else join(base, path)


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, as Spark's readers report it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def has_at_most_entries(spark: SparkSession, folder: str, limit: int) -> bool:
    """Return whether a folder tree has at most ``limit`` entries. Listing stops once it has more."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    pending_folders = [hadoop_path] if fs.exists(hadoop_path) else []
    while pending_folders and limit >= 0:
        statuses = fs.listStatusIterator(pending_folders.pop())
        while limit >= 0 and statuses.hasNext():
            status, limit = statuses.next(), limit - 1
            if status.isDirectory():
                pending_folders.append(status.getPath())
    return limit >= 0


def get_input_size(df: DataFrame) -> float:
    """Return the total bytes of the input files, or infinity if there are none or too many to stat."""
    # Unlike ``df.inputFiles()``, this does not fetch each name from the JVM just to count them.
    uris = df._jdf.inputFiles()
    if not 0 < len(uris) <= _MAX_FILES_TO_MEASURE:
        return math.inf
    fs_paths = (_get_filesystem_and_path(df.sparkSession, unquote(uri)) for uri in uris)
    return sum(fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in fs_paths)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under a folder that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(
        spark, join(escape_glob(folder), pattern)
    )
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def list_partition_folders(spark: SparkSession, folder: str, depth: int) -> list[str]:
    """List the ``column=value`` partition folders ``depth`` levels below a folder."""
    return glob_paths(spark, folder, "/".join(["*=*"] * depth))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a text file. Raise FileExistsError rather than overwrite an existing one."""
    fs, target_path = _get_filesystem_and_path(spark, path)
    temp_path = target_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(path)


def create_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    fs, hadoop_path = _get_filesystem_and_path(
        spark, join(parent, f"{prefix}-{uuid4().hex}")
    )
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()
