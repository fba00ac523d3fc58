"""Small-file utilities for any Hadoop file system available to the session."""

import hashlib
import uuid
from collections.abc import Callable
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def has_magic_bytes(spark: SparkSession, path: str, magic: bytes) -> bool:
    """Return whether a file starts with the given bytes."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readNBytes(len(magic)) == magic


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the normalized, fully qualified URI of ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def short_hash(value: object) -> str:
    """Return a short, filename-safe hash of ``repr(value)``."""
    return hashlib.sha256(repr(value).encode()).hexdigest()[:32]


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def first_line(spark: SparkSession, path: str) -> str | None:
    """Read the first line of an optionally compressed UTF-8 file. Returns None if the file is empty."""
    jvm = spark._jvm
    fs, hadoop_path = get_fs_and_path(spark, path)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        fs.getConf()
    ).getCodec(hadoop_path)
    with closing(fs.open(hadoop_path)) as raw_stream:
        stream = raw_stream if codec is None else codec.createInputStream(raw_stream)
        return jvm.java.io.BufferedReader(
            jvm.java.io.InputStreamReader(stream, "UTF-8")
        ).readLine()


def create_text_file_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Like :func:`create_file_atomic`, for UTF-8 text."""
    create_file_atomic(spark, path, text.encode())


def create_file_atomic(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically by writing and renaming a temporary file. Never overwrites an existing file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(content)
    move(spark, temp_path.toString(), path)


def create_directory_atomic(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Create a directory atomically: ``write_fn`` writes a hidden staging directory, which is renamed to ``path``."""
    parent, _, name = path.rstrip("/").rpartition("/")
    staging_dir = f"{parent}/.{name}.{uuid.uuid4().hex}.draft"
    write_fn(staging_dir)
    move(spark, staging_dir, path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory. Raises ``FileExistsError`` if ``target`` exists or the rename fails."""
    fs, target_path = get_fs_and_path(spark, target)
    fs.mkdirs(fs.makeQualified(target_path).getParent())
    if fs.exists(target_path) or not fs.rename(
        get_fs_and_path(spark, source)[1], target_path
    ):
        raise FileExistsError(f"another writer created {target} first")
