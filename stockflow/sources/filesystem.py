"""File utilities for any file system accessible to the session: local, HDFS or object store."""

import re
from urllib.parse import unquote

from pyspark.sql import SparkSession


def join_path(base_path: str, *parts: str) -> str:
    """Join path segments onto a base path or URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so readers that expand globs match the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_same_path(spark: SparkSession, path: str, other: str) -> bool:
    """Return whether two paths are equal once fully qualified."""
    (fs, hadoop_path), (other_fs, other_path) = resolve_hadoop_path(
        spark, path
    ), resolve_hadoop_path(spark, other)
    return fs.makeQualified(hadoop_path).equals(other_fs.makeQualified(other_path))


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given a URI from ``DataFrame.inputFiles``."""
    fs, hadoop_path = resolve_hadoop_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    return (
        sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else []
    )


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first non-blank line of an optionally compressed UTF-8 file, or None if there is none."""
    jvm, (fs, hadoop_path) = spark._jvm, resolve_hadoop_path(spark, path)
    codec_factory = getattr(
        jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(fs.getConf())
    codec = codec_factory.getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    try:
        reader = getattr(jvm, "java.io.InputStreamReader")(
            codec.createInputStream(stream) if codec else stream, "UTF-8"
        )
        lines = iter(getattr(jvm, "java.io.BufferedReader")(reader).readLine, None)
        return next(
            (
                text
                for line in lines
                if (text := line.removeprefix("\N{BYTE ORDER MARK}")).strip()
            ),
            None,
        )
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small metadata file as text."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, note: str) -> None:
    """Write text to a small metadata file, overwriting any existing content."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(note.encode())
    finally:
        stream.close()


def rename_if_free(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a file in a single operation. Return False without making changes if the target exists."""
    fs, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    return not fs.exists(target_path) and fs.rename(source_path, target_path)
