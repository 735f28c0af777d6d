"""Path utilities for Hadoop-compatible file systems, and safety checks for overwriting output."""

import json
import os
import re
from collections.abc import Iterable
from functools import cache
from typing import NamedTuple

from pyspark.sql import SparkSession

# Output of Spark's file writers: part files, checksums, success markers and staging directories.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"\.?(part-\d+-.*|_SUCCESS.*|_temporary|spark-staging-.*)"
)

# Schema of the JSON lines produced by `write_listing`.
LISTING_SCHEMA = "path string, len long, file boolean"


class ListingEntry(NamedTuple):
    """A file or subdirectory in a directory listing."""

    name: str
    path: str
    n_bytes: int
    is_file: bool


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether `directory` has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{directory}/_SUCCESS")


def list_complete_partitions(spark: SparkSession, directory: str) -> list[str]:
    """List the subdirectories of `directory` that have a `_SUCCESS` marker."""
    fs, marker_glob = hadoop_path(spark, f"{without_wildcards(directory)}/*/_SUCCESS")
    marker_paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.globStatus(marker_glob)
    )
    return sorted(
        path.rpartition("/")[0] for path in paths_from_jvm(spark, marker_paths)
    )


def paths_from_jvm(spark: SparkSession, jvm_paths) -> list[str]:
    """Convert a JVM array of paths to a list of strings, avoiding a Py4J call per path."""
    if not jvm_paths:
        return []
    path_seq = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(jvm_paths)
    return path_seq.mkString("\0").split("\0")


def paths_to_jvm(spark: SparkSession, paths: Iterable[str]):
    """Build a JVM array of glob-escaped paths for Spark readers, avoiding a Py4J call per path."""
    joined = "\0".join(map(without_wildcards, paths))
    return spark._jvm.org.apache.commons.lang3.StringUtils.split(joined, "\0")


def list_folder(spark: SparkSession, directory: str) -> list[ListingEntry]:
    """List `directory` non-recursively, sorted by name."""
    buffer = spark._jvm.java.io.StringWriter()
    write_listing(spark, directory, buffer)
    rows = (json.loads(line) for line in buffer.toString().split("\n") if line)
    return sorted(
        ListingEntry(r["path"].rpartition("/")[2], r["path"], r["len"], r["file"])
        for r in rows
    )


def write_listing(spark: SparkSession, directory: str, stream) -> None:
    """Write a non-recursive listing of `directory` to a JVM stream as JSON lines, then close it.

    Each line has the `path`, its size `len` and a `file` flag. Serialization runs entirely in the
    JVM, because reading the listing from Python would take several Py4J calls per file.
    """
    fs, jvm_path = hadoop_path(spark, directory)
    scala = spark._jvm.scala
    json_writer = _status_writer(spark._jvm).writeValues(stream)
    try:
        statuses = scala.collection.immutable.ArraySeq.unsafeWrapArray(
            fs.listStatus(jvm_path)
        )
        json_writer.writeAll(
            scala.jdk.javaapi.CollectionConverters.asJavaCollection(statuses)
        )
    finally:
        json_writer.close()
        stream.close()


def without_wildcards(path: str) -> str:
    """Escape glob characters so that Spark readers treat `path` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def check_no_overlap(
    spark: SparkSession, output_dir: str, input_paths: Iterable[str]
) -> None:
    """Raise `ValueError` if `output_dir` equals or contains any of `input_paths`."""
    resolved_output = _resolve_path(spark, output_dir)
    for path in input_paths:
        if _resolve_path(spark, path).startswith(resolved_output):
            raise ValueError(
                f"the output folder {output_dir} is or contains the input {path}"
            )


def check_replaceable(spark: SparkSession, output_dir: str) -> None:
    """Raise `ValueError` if `output_dir` contains anything other than previous Spark output."""
    if not exists(spark, output_dir):
        return
    for entry in list_folder(spark, output_dir):
        if not _SPARK_OUTPUT_PATTERN.fullmatch(entry.name):
            raise ValueError(
                f"{output_dir} holds {entry.name}, which is not earlier output"
            )


def _resolve_path(spark: SparkSession, path: str) -> str:
    """Return the canonical URI: with a scheme and trailing slash, and without symlinks or `..`."""
    fs, jvm_path = hadoop_path(spark, path)
    uri = fs.makeQualified(jvm_path).toUri()
    scheme, uri_path = uri.getScheme(), uri.getPath()
    if scheme == "file":
        uri_path = os.path.realpath(uri_path)
    return f"{scheme}://{uri.getAuthority() or ''}{uri_path.rstrip('/')}/"


@cache
def _status_writer(jvm):
    jackson = jvm.com.fasterxml.jackson
    hadoop = jvm.org.apache.hadoop.fs
    databind = jackson.databind
    status_class = hadoop.FileStatus._java_lang_class
    path_module = databind.module.SimpleModule()
    path_module.addSerializer(
        hadoop.Path._java_lang_class, databind.ser.std.ToStringSerializer()
    )
    # These properties require an extra lookup per file, or fail for regular files.
    ignored_properties = {"owner", "group", "permission", "symlink"}
    mapper = databind.ObjectMapper().registerModule(path_module)
    ignored = jackson.annotation.JsonIgnoreProperties.Value.forIgnoredProperties(
        ignored_properties
    )
    mapper.configOverride(status_class).setIgnorals(ignored)
    return mapper.writerFor(status_class).withRootValueSeparator("\n")
