"""File utilities built on the Hadoop FileSystem API, supporting local, HDFS and object store paths."""

from collections.abc import Iterable, Iterator
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if the path is not a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not file_system.isDirectory(hadoop_path):
        return []
    # Concatenate the paths in the JVM to fetch a long listing in one Py4J call rather than three per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\0") if path)


def parquet_sizes(spark: SparkSession, paths: Iterable[str]) -> dict[str, int]:
    """Return the size in bytes of every Parquet file at or under the given paths."""

    def walk(
        file_system: JavaObject, path: str, status: JavaObject
    ) -> Iterator[tuple[str, int]]:
        if status.isDirectory():
            for child in file_system.listStatus(status.getPath()):
                yield from walk(
                    file_system, f"{path}/{child.getPath().getName()}", child
                )
        elif path.endswith(".parquet"):
            yield path, status.getLen()

    sizes = {}
    for path in paths:
        file_system, hadoop_path = _resolve_hadoop_path(spark, path)
        sizes.update(walk(file_system, path, file_system.getFileStatus(hadoop_path)))
    return sizes


def read_file(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def create_file(spark: SparkSession, path: str, content: str | bytes = "") -> None:
    """Write a small file, encoding text as UTF-8. Fail if the file already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content.encode() if isinstance(content, str) else content)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Raise ``FileExistsError`` if the target already exists."""
    file_system, target_path = _resolve_hadoop_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"Could not rename {source} to {target}")


def remove_owned_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or directory the caller created in this run. Never pass a user-supplied path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)
