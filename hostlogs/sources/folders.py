"""Reading syslog text files laid out as one folder per source.

``root/<source>/.../<file>``: every file below a source folder belongs to that
source. All folders are read by one scan with a fixed one-column schema, and
the source label is cut from each row's file path, so thousands of sources
make one plan node rather than thousands of unions.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from urllib.parse import quote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TEXT_SCHEMA = "value string"


def read_lines(spark: SparkSession, paths: str | Sequence[str], recursive: bool = True) -> DataFrame:
    """Plain text files as rows of ``line``; LF, CRLF and CR all end a line.

    Compressed files (``.gz`` and other Hadoop codecs) are decompressed by
    their suffix; hidden files and ``_``-prefixed files are skipped.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read.schema(TEXT_SCHEMA).format("text")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(paths).withColumnRenamed("value", "line")


def _root_marker(root: str) -> str:
    """The root folder's path as it appears inside Spark's file URIs, with a trailing '/'."""
    parsed = urlparse(root)
    path = parsed.path if parsed.scheme and len(parsed.scheme) > 1 else os.path.abspath(root)
    return quote(path.rstrip("/"), safe="/") + "/"


def read_log_folders(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every file under ``root/<source>/``, labelled with the folder name: (source, line).

    The label is the first path segment below ``root``, never a file name or a
    host written in the text. A source folder without files adds no rows.
    """
    marker = _root_marker(root)
    path = F.col("_metadata.file_path")
    below_root = F.substr(path, F.locate(marker, path) + F.lit(len(marker)))
    segment = F.substring_index(below_root, "/", 1)
    # File URIs percent-encode special characters; '+' is literal in a URI path.
    source = F.url_decode(F.regexp_replace(segment, r"\+", "%2B"))
    return read_lines(spark, root).select(source.alias("source"), "line")


def source_folders(spark: SparkSession, root: str) -> list[str]:
    """The names of the folders right below ``root``, empty ones included, in order."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(entry.getPath().getName() for entry in store.listStatus(path) if entry.isDirectory())


def read_labelled(spark: SparkSession, sources: Mapping[str, str | Sequence[str]]) -> DataFrame:
    """Lines of several locations, each labelled with its given name: (source, line)."""
    frames = [
        read_lines(spark, paths).select(F.lit(label).alias("source"), "line") for label, paths in sources.items()
    ]
    if not frames:
        raise ValueError("no sources given")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
