"""Hadoop file system helpers for small control files on HDFS, object stores or local disk."""

from contextlib import closing

from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    """Append ``parts`` to a directory path or URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the URI scheme and authority."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def strip_scheme_and_authority(spark: SparkSession, path: str) -> str:
    """Return the absolute path without the URI scheme and authority."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise ``ValueError`` if the target equals, contains or is nested under the source.

    Otherwise Spark would delete input data before reading it.
    """
    outer, inner = sorted(
        join_path(qualify_path(spark, path), "") for path in (source, target)
    )
    if inner.startswith(outer):
        raise ValueError(f"the output {target} must lie apart from the input {source}")


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def get_last_entry_name(spark: SparkSession, folder: str) -> str | None:
    """Return a directory's last non-hidden name in sort order, or None if it is empty or missing."""
    fs, pattern = get_fs_and_path(spark, join_path(folder, "[^._]*"))
    statuses = fs.globStatus(pattern)
    return statuses[len(statuses) - 1].getPath().getName() if statuses else None


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.create(hadoop_path, True).close()


def read_bytes(spark: SparkSession, path: str, limit: int) -> bytes:
    """Read a file as bytes, raising ``ValueError`` if it exceeds ``limit`` bytes."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if fs.getFileStatus(hadoop_path).getLen() > limit:
        raise ValueError(f"{path} is larger than {limit} bytes")
    return bytes(spark.read.load(path, "binaryFile").first().content)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a job's control file as text."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, content: str) -> None:
    """Write a control file, overwriting any existing file."""
    _write(spark, path, content.encode())


def write_new_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file by renaming a hidden temp file, so readers never see a partial write."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    temp_path = join_path(
        hadoop_path.getParent().toString(), f"_{hadoop_path.getName()}.draft"
    )
    _write(spark, temp_path, content)
    if not fs.rename(get_fs_and_path(spark, temp_path)[1], hadoop_path):
        raise OSError(f"could not create {path}")


def _write(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)
