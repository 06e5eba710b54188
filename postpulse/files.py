"""Hadoop file system utilities for operations that Spark's readers and writers don't provide."""

import json
from collections.abc import Callable
from contextlib import closing
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Spark's readers skip files and directories with these name prefixes.
_HIDDEN = ("_", ".")


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that equivalent paths compare equal."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the existing paths that match a glob pattern, sorted."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def find_first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return any one file Spark would read from a file, directory or glob, or None if not found."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)

    def search(status: JavaObject) -> str | None:
        if status.isFile():
            return status.getPath().toString()
        children = fs.listStatusIterator(status.getPath())
        while children.hasNext():
            child = children.next()
            if not child.getPath().getName().startswith(_HIDDEN) and (
                data_file := search(child)
            ):
                return data_file
        return None

    return next(filter(None, map(search, fs.globStatus(hadoop_path) or ())), None)


def file_starts_with(spark: SparkSession, path: str, prefix: bytes) -> bool:
    """Return whether the file starts with the given bytes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readNBytes(len(prefix)) == prefix


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file, a directory or all matches of a glob."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    statuses = fs.globStatus(hadoop_path) or ()
    return sum(
        fs.getContentSummary(status.getPath()).getLength() for status in statuses
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create the folder {path}")


def make_temporary_folder(spark: SparkSession, path: str) -> Callable[[], object]:
    """Create a new directory that is deleted on exit, and return a callback to delete it early."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    make_folder(spark, path)
    fs.deleteOnExit(hadoop_path)
    return lambda: fs.delete(hadoop_path, True) and fs.cancelDeleteOnExit(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Atomically rename a file or directory, overwriting any file at ``target``."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    source_path, target_path = (
        hadoop.Path(qualify_path(spark, path)) for path in (source, target)
    )
    context = hadoop.FileContext.getFileContext(
        target_path.toUri(), spark._jsc.hadoopConfiguration()
    )
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context.rename(source_path, target_path, options)


def move_data(spark: SparkSession, source: str, target: str) -> None:
    """Recursively move the data files in ``source`` to ``target``, preserving relative paths."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    for child in fs.listStatus(source_path):
        name = child.getPath().getName()
        if name.startswith(_HIDDEN):
            continue
        _, target_path = _get_filesystem_and_path(spark, f"{target}/{name}")
        if fs.isDirectory(target_path):
            move_data(spark, f"{source}/{name}", f"{target}/{name}")
        elif not fs.rename(child.getPath(), target_path):
            raise OSError(f"cannot move {source}/{name} to {target}")


def write_bytes(spark: SparkSession, folder: str, name: str, content: bytes) -> None:
    """Write a small file atomically, so that readers never see a partial write."""
    temp_path = f"{folder}/_draft-{uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(content))
    move(spark, temp_path, f"{folder}/{name}")


def write_json(spark: SparkSession, folder: str, name: str, value: Any) -> None:
    """Write a small JSON file atomically."""
    write_bytes(
        spark, folder, name, (json.dumps(value, allow_nan=False) + "\n").encode("utf-8")
    )


def read_json(spark: SparkSession, folder: str, name: str) -> Any:
    """Read a small JSON file, or return None if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{folder}/{name}")
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


class ManagedFolders:
    """Tracks the directories it creates and only ever deletes those."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._created: set[str] = set()

    def create(self, path: str) -> None:
        """Create and track a directory. A pre-existing directory is left unmanaged."""
        fs, hadoop_path = _get_filesystem_and_path(self._spark, path)
        if not fs.exists(hadoop_path):
            make_folder(self._spark, path)
            self._created.add(path)

    def discard(self, path: str) -> None:
        """Delete a directory if this instance created it; otherwise do nothing."""
        if path in self._created:
            fs, hadoop_path = _get_filesystem_and_path(self._spark, path)
            fs.delete(hadoop_path, True)
            self._created.remove(path)


def validate_paths(spark: SparkSession, output: str, **inputs: str | None) -> None:
    """Raise ValueError unless the input paths exist and don't overlap the output directory."""
    if not output.strip():
        raise ValueError("the output path is empty")
    if is_file(spark, output):
        raise ValueError(f"the output path must be a folder, but is a file: {output}")
    output_prefix = qualify_path(spark, output).rstrip("/") + "/"
    for name, path in inputs.items():
        if path is None:
            continue
        if not path.strip() or not matching(spark, path):
            raise ValueError(f"the {name} path does not exist: {path!r}")
        input_prefix = qualify_path(spark, path).rstrip("/") + "/"
        if input_prefix.startswith(output_prefix) or output_prefix.startswith(
            input_prefix
        ):
            raise ValueError(
                f"the output folder and the {name} path must not hold each other"
            )
