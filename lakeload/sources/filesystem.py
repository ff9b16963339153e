"""Helpers for listings and small metadata files on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they don't exist."""
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


def remove_at_exit(spark: SparkSession, temp_folder: str) -> None:
    """Mark a temporary folder just created by this application for deletion on exit."""
    fs, hadoop_path = _locate(spark, temp_folder)
    fs.deleteOnExit(hadoop_path)


def remove_now(spark: SparkSession, temp_folder: str) -> None:
    """Recursively delete a temporary folder that this application created and no longer needs."""
    fs, hadoop_path = _locate(spark, temp_folder)
    fs.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute form of ``path``, including its file system scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def overlaps(spark: SparkSession, path_a: str, path_b: str) -> bool:
    """Return whether two paths, once fully qualified, are equal or one contains the other."""
    prefix_a = qualify_path(spark, path_a) + "/"
    prefix_b = qualify_path(spark, path_b) + "/"
    return prefix_a.startswith(prefix_b) or prefix_b.startswith(prefix_a)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or ``[]`` if it doesn't exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def has_subfolders(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder has subfolders, ignoring those Spark treats as hidden."""
    fs, hadoop_path = _locate(spark, folder)
    subfolders = (
        status for status in fs.listStatus(hadoop_path) if status.isDirectory()
    )
    return any(
        not status.getPath().getName().startswith(("_", ".")) for status in subfolders
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    fs, target_path = _locate(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_locate(spark, source)[1], target_path):
        raise OSError(f"{source} could not be renamed to {target}")


@contextmanager
def open_stream(spark: SparkSession, path: str) -> Iterator[JavaObject]:
    """Open a file as a Java input stream."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        yield stream


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    with open_stream(spark, path) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file. The file must not already exist."""
    if exists(spark, path):
        raise FileExistsError(path)
    rename(spark, _write_temp_file(spark, path, text), path)


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create or overwrite a small UTF-8 file."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    fs, hadoop_path = _locate(spark, path)
    _, temp_path = _locate(spark, _write_temp_file(spark, path, text))
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(temp_path, hadoop_path, rename_options)


def _write_temp_file(spark: SparkSession, path: str, text: str) -> str:
    fs, hadoop_path = _locate(spark, path)
    temp_path = f"{hadoop_path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
    with closing(fs.create(_locate(spark, temp_path)[1], False)) as stream:
        stream.write(text.encode())
    return temp_path
