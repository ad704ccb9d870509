"""Distributed file listing and line reading on the executors.

Spark's built-in file sources keep the file listing on the driver, and silently skip empty files and
names that start with a dot or an underscore. Here the listing is a regular DataFrame that includes
those files. Tasks access files through Arrow, which supports local disks, HDFS, S3, Google Cloud
Storage and Azure. A ``viewfs`` mount is resolved to its target first.
"""

import codecs
import fnmatch
import math
import re
import string
from collections.abc import Iterator
from contextlib import closing
from functools import partial
from itertools import batched
from typing import NamedTuple
from urllib.parse import quote, unquote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    inline,
    lit,
    regexp_extract,
    sequence,
    when,
)

from pricebars import settings
from pricebars.sources import filesystem
from pricebars.validation import InputError

SCHEMES = ("file", "hdfs", "s3", "s3a", "s3n", "gs", "abfs", "abfss")
COMPRESSED_EXTENSIONS = (".gz", ".bz2", ".zst", ".lz4")
FILES_PER_TASK = 1_000

_ENTRY_SCHEMA = "folder string, file_path string, size_bytes bigint"
_FAN_OUT_LEVELS = 2
_BYTES_PER_TASK = 128 << 20
_MIN_SPLIT_BYTES = 64
_BLOCK_BYTES = 4 << 20
_PEEK_BYTES = 4 << 10


class FileNameFilter(NamedTuple):
    """Case-sensitive glob filter on file names. Supports ``*``, ``?``, ``[...]`` and ``{a,b}``."""

    glob: str = "*"
    skip_prefixes: tuple[str, ...] = ()

    def pattern(self) -> re.Pattern:
        exclusions = "".join(
            f"(?!{re.escape(prefix)})" for prefix in self.skip_prefixes
        )
        alternatives = map(
            fnmatch.translate, _expand_braces(self.glob.replace("[^", "[!"))
        )
        return re.compile(f"{exclusions}(?:{'|'.join(alternatives)})")


def folder_uri(spark: SparkSession, path: str) -> str:
    """Resolve a directory to a URI for executors; raise ``InputError`` if missing or unsupported."""
    hadoop_fs, hadoop_path = filesystem.resolve(spark, path)
    if not hadoop_fs.isDirectory(hadoop_path):
        raise InputError(f"no such folder: {path}")
    uri = hadoop_fs.resolvePath(hadoop_path).toUri()
    if uri.getScheme() not in SCHEMES:
        raise InputError(f"{path} is on none of the file systems {', '.join(SCHEMES)}")
    return quote(uri.toString(), safe=string.punctuation)


def list_folder(
    spark: SparkSession, path: str, name_filter: FileNameFilter, recursive: bool
) -> DataFrame:
    """List the matching files in a single directory. See ``list_files``."""
    uri = lit(folder_uri(spark, path)).alias("folder")
    return list_files(
        spark.range(1, numPartitions=1).select(uri), name_filter, recursive
    )


def list_files(
    folders_df: DataFrame, name_filter: FileNameFilter, recursive: bool
) -> DataFrame:
    """Return the ``folder``, relative ``file_path`` and ``size_bytes`` of each matching file.

    ``folders_df`` holds URIs and may be streaming. Subdirectories are listed in parallel.
    """
    num_partitions = folders_df.sparkSession.sparkContext.defaultParallelism
    root_columns = {"file_path": lit(""), "size_bytes": lit(None).cast("bigint")}
    entries_df = folders_df.select("folder").withColumns(root_columns)
    for level in range(1 + _FAN_OUT_LEVELS * recursive):
        expand = partial(
            _expand_folders,
            wanted=name_filter.pattern(),
            to_the_bottom=level == _FAN_OUT_LEVELS,
        )
        entries_df = (
            entries_df.repartition(num_partitions) if level else entries_df
        ).mapInArrow(expand, _ENTRY_SCHEMA)
    return entries_df.filter(col("size_bytes").isNotNull())


def with_first_line(files_df: DataFrame, num_files: int) -> DataFrame:
    """Add each file's first non-blank line as ``first_line``, or an empty string if it has none.

    Also adds ``body_start``, a byte offset between the start of that line and of the next.
    """

    def read_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = _FileSystemCache()
        for batch in batches:
            first_lines = [
                _read_first_line(fs_cache, file) for file in batch.to_pylist()
            ]
            batch = batch.append_column(
                "first_line", pa.concat_arrays([line for line, _ in first_lines])
            )
            yield batch.append_column("body_start", [start for _, start in first_lines])

    num_partitions = max(
        files_df.sparkSession.sparkContext.defaultParallelism,
        num_files // FILES_PER_TASK,
    )
    schema = f"{files_df.schema.toDDL()}, first_line string, body_start bigint"
    return files_df.repartition(num_partitions).mapInArrow(read_first_lines, schema)


def read_lines(files_df: DataFrame, num_files: int, total_bytes: int) -> DataFrame:
    """Read each non-blank ``line`` from ``body_start`` on, with its byte ``offset`` and file columns.

    All files use the same reader and are divided into splits that are read in parallel; a
    compressed file is a single split. Lines end at CR or LF, and a leading byte-order mark in a
    file is dropped.
    """
    spark = files_df.sparkSession
    split_bytes = max(settings.WHOLE_FILE_BYTES.of(spark), _MIN_SPLIT_BYTES)
    is_compressed = regexp_extract("file_path", r"\.[^./]*\z", 0).isin(
        *COMPRESSED_EXTENSIONS
    )
    last_byte = when(is_compressed, 0).otherwise(col("size_bytes") - 1)
    split_starts = explode(sequence(lit(0), last_byte, lit(split_bytes)))
    splits_df = files_df.filter(col("size_bytes") > 0).withColumn(
        "split_start", split_starts
    )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = _FileSystemCache()
        for batch in batches:
            splits = batch.select(["folder", "file_path", "body_start", "split_start"])
            for index, split in enumerate(splits.to_pylist()):
                start = split["split_start"]
                for lines, offsets in _read_line_blocks(
                    fs_cache, split, start, start + split_bytes, _BLOCK_BYTES
                ):
                    block = pa.StructArray.from_arrays(
                        [lines, offsets], ["line", "offset"]
                    )
                    block = block.filter(offsets >= split["body_start"])
                    block_column = pa.ListArray.from_arrays([0, len(block)], block)
                    yield batch.slice(index, 1).append_column("block", block_column)

    estimated_tasks = num_files // FILES_PER_TASK + total_bytes // _BYTES_PER_TASK
    schema = (
        f"{splits_df.schema.toDDL()}, block array<struct<line: string, offset: bigint>>"
    )
    repartitioned_df = splits_df.repartition(
        max(spark.sparkContext.defaultParallelism, estimated_tasks)
    )
    return repartitioned_df.mapInArrow(read_splits, schema).select(
        *files_df.columns, inline("block")
    )


class _FileSystemCache(dict):
    """Per-task cache that maps a directory URI to its Arrow file system and root path."""

    def __missing__(self, uri: str) -> tuple[fs.FileSystem, str]:
        if uri.startswith("file:"):
            arrow_fs = fs.LocalFileSystem()
            path = unquote(urlsplit(uri).path)
        else:
            arrow_fs, path = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
        self[uri] = arrow_fs, path.rstrip("/") + "/"
        return self[uri]


def _expand_folders(
    batches: Iterator[pa.RecordBatch], wanted: re.Pattern, to_the_bottom: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each directory entry (null size) with its children and pass file entries through."""
    fs_cache = _FileSystemCache()

    def list_children(entry: dict) -> Iterator[dict]:
        arrow_fs, root = fs_cache[entry["folder"]]
        selector = fs.FileSelector(root + entry["file_path"], True, to_the_bottom)
        for child in arrow_fs.get_file_info(selector):
            needs_expansion = child.type == fs.FileType.Directory and not to_the_bottom
            if needs_expansion or child.is_file and wanted.match(child.base_name):
                size = child.size if child.is_file else None
                yield entry | {
                    "file_path": child.path.removeprefix(root),
                    "size_bytes": size,
                }

    for batch in batches:
        yield batch.drop_null()
        folders = batch.filter(batch["size_bytes"].is_null()).to_pylist()
        for children in batched(
            (child for entry in folders for child in list_children(entry)), 10_000
        ):
            yield pa.RecordBatch.from_pylist(list(children), batch.schema)


def _read_first_line(
    fs_cache: _FileSystemCache, file: dict
) -> tuple[pa.StringArray, int]:
    with closing(_read_line_blocks(fs_cache, file, 0, math.inf, _PEEK_BYTES)) as blocks:
        for lines, offsets in blocks:
            return lines.take([0]), int(offsets[0]) + 1
    return pa.array([""]), 0


def _read_line_blocks(
    fs_cache: _FileSystemCache, file: dict, start: int, end: float, block_bytes: int
) -> Iterator[tuple[pa.StringArray, np.ndarray]]:
    """Yield blocks of non-blank lines that begin in ``[start, end)``, with their byte offsets."""
    arrow_fs, root = fs_cache[file["folder"]]
    path = root + file["file_path"]
    position = max(start - 1, 0)
    remainder = b""
    if path.endswith(COMPRESSED_EXTENSIONS):
        stream = arrow_fs.open_input_stream(path)
        end = math.inf
    else:
        stream = arrow_fs.open_input_file(path)
        stream.seek(position)
    with stream:
        while position < end:
            chunk = stream.read(
                min(block_bytes, end - position + _PEEK_BYTES) + len(remainder)
            )
            text = remainder + (chunk or b"\n")
            data = np.frombuffer(text, np.uint8)
            bounds = np.append(
                0, np.flatnonzero((data == ord("\n")) | (data == ord("\r"))) + 1
            )
            offsets, consumed_bytes = position + bounds[:-1], int(bounds[-1])
            if position == 0 and text.startswith(codecs.BOM_UTF8):
                bounds[0] = len(codecs.BOM_UTF8)
            has_text = np.maximum.reduceat(data[:consumed_bytes], bounds[:-1]) > ord(
                " "
            )
            if (line_mask := has_text & (offsets >= start) & (offsets < end)).any():
                buffers = map(pa.py_buffer, (bounds.astype(np.int32), text))
                lines = pa.StringArray.from_buffers(len(offsets), *buffers)
                yield pc.ascii_rtrim(lines.filter(line_mask), "\r\n"), offsets[
                    line_mask
                ]
            if not chunk:
                return
            position, remainder = position + consumed_bytes, text[consumed_bytes:]


def _expand_braces(glob: str) -> list[str]:
    group = re.search(r"\{([^{}]*)\}", glob)
    if not group:
        return [glob]
    alternatives = (
        glob[: group.start()] + part + glob[group.end() :]
        for part in group[1].split(",")
    )
    return [
        expanded
        for alternative in alternatives
        for expanded in _expand_braces(alternative)
    ]
