"""Hadoop FileSystem helpers for small files on local disk, HDFS or an object store."""

from contextlib import closing
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def basename(spark: SparkSession, path: str) -> str:
    """Return the final component of a path."""
    return qualify_path(spark, path).rpartition("/")[2]


def sibling_path(spark: SparkSession, path: str, name: str) -> str:
    """Return the path of ``name`` in the parent directory of ``path``."""
    return f"{qualify_path(spark, path).rpartition('/')[0]}/{name}"


def sanitize_name(text: str) -> str:
    """Percent-encode a data value for use in a path component, so that it cannot introduce path separators."""
    return quote(text, safe="")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a file rather than a directory."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def require_exists(spark: SparkSession, path: str, what: str) -> None:
    """Raise ``FileNotFoundError`` unless the path exists."""
    if not exists(spark, path):
        raise FileNotFoundError(f"No {what} at {path}")


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory. A file returns its own name; a missing path, an empty list."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Join the paths in the JVM to avoid several Py4J round trips per entry in large directories.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        paths
    ).mkString("\0")
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\0") if path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, target_path = resolve_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(resolve_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a file as bytes."""
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a file, creating parent directories as needed."""
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def write_lines(spark: SparkSession, path: str, lines: list[str]) -> None:
    """Write a UTF-8 text file."""
    write_bytes(spark, path, "".join(f"{line}\n" for line in lines).encode())
