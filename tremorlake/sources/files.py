"""File and directory helpers for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession

# Maximum number of directories to list individually. Above this, the whole table is listed once.
_FOLDER_LISTING_THRESHOLD = 32


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so readers and the catalog resolve it identically."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move_into(spark: SparkSession, path: str, folder: str) -> None:
    """Move a file or directory into ``folder`` on the same file system, keeping its name."""
    file_system, source = resolve_hadoop_path(spark, path)
    make_folder(spark, folder)
    if not file_system.rename(
        source, resolve_hadoop_path(spark, f"{folder}/{source.getName()}")[1]
    ):
        raise OSError(f"Could not move {path} into {folder}.")


def list_file_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the names of the files that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [
        path.rpartition("/")[2] for path in _glob_paths(spark, file_system, hadoop_path)
    ]


def list_nonempty_subfolders(
    spark: SparkSession, folder: str, suffix: str, candidates: set[str] | None = None
) -> list[str]:
    """Return the names of subdirectories containing a file that ends in ``suffix``, without opening any files."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if candidates == set() or not file_system.exists(hadoop_path):
        return []
    if candidates and len(candidates) <= _FOLDER_LISTING_THRESHOLD:
        return [
            name
            for name in sorted(candidates)
            if file_system.globStatus(hadoop_path.suffix(f"/{name}/*{suffix}"))
        ]
    root = f"{file_system.makeQualified(hadoop_path)}/"
    path_parts = (
        path.removeprefix(root).split("/")
        for path in _list_nested_files(spark, file_system, hadoop_path)
    )
    nonempty = {
        parts[0]
        for parts in path_parts
        if len(parts) == 2 and parts[1].endswith(suffix)
    }
    return sorted(
        name
        for name in nonempty
        if not name.startswith((".", "_"))
        and (candidates is None or name in candidates)
    )


def _list_nested_files(spark: SparkSession, file_system, hadoop_path) -> Iterator[str]:
    """Yield the paths of files in the immediate subdirectories. Files at other depths may also be included."""
    if file_system.getUri().getScheme() == "file":
        # On the local file system, a recursive listing spawns a process per file to read its permissions.
        yield from _glob_paths(spark, file_system, hadoop_path.suffix("/*/*"))
        return
    statuses = file_system.listFiles(hadoop_path, True)
    while statuses.hasNext():
        yield statuses.next().getPath().toString()


def _glob_paths(spark: SparkSession, file_system, pattern) -> list[str]:
    """Return the paths matching a glob, fetched from the JVM as one string to avoid a slow Py4J call per path."""
    statuses = file_system.globStatus(pattern)
    jvm = spark._jvm
    if not statuses:
        return []
    paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    return jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")
