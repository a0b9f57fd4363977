"""Reading zipped uploads on the executors.

Each archive is one row (``archive_name``, ``content``).  Archives are decoded
where they are read (spread by ``archive_name`` only when the input has fewer
partitions than cores) and decoded with Python's ``zipfile`` inside
``mapInArrow``; one archive is never split, and each member is streamed line by
line, emitted in bounded Arrow batches, so no member is ever held whole in
memory and nothing is unpacked to disk.

Line rules: a line ends at LF; a CR directly before that LF is not part of the
line; a last line without terminator counts; the empty text after a final
terminator gives no row.  Only members whose name ends in ``.csv``
(case-sensitive) are read as text.
"""

from __future__ import annotations

import sys
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.executors import ship_by_value
from trialscope.operators.partitioning import spread

BATCH_ROWS = 8192
TEXT_SUFFIX = ".csv"

LINES_SCHEMA = "archive_name string, member string, line_no bigint, line string"
ENTRIES_SCHEMA = ("archive_name string, member string, is_directory boolean, "
                  "bytes bigint, lines bigint, uploaded_at timestamp")


def member_lines(handle) -> Iterator[str]:
    """Lines of a binary member stream, following the line rules above."""
    for raw in handle:
        if raw.endswith(b"\n"):
            raw = raw[:-1]
            if raw.endswith(b"\r"):
                raw = raw[:-1]
        yield raw.decode("utf-8", errors="replace")


def _is_text_member(info: zipfile.ZipInfo) -> bool:
    return not info.is_dir() and info.filename.endswith(TEXT_SUFFIX)


def _archives(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.BufferReader]]:
    """Name and content of one archive after the other, read in place: no archive is copied."""
    for name, content in zip(batch.column("archive_name"), batch.column("content")):
        yield name.as_py(), pa.BufferReader(content.as_buffer())


def _lines_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, members, numbers, texts = [], [], [], []

    def flush():
        batch = pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array(members, pa.string()),
             pa.array(numbers, pa.int64()), pa.array(texts, pa.string())],
            names=["archive_name", "member", "line_no", "line"])
        names.clear(), members.clear(), numbers.clear(), texts.clear()
        return batch

    for batch in batches:
        for archive_name, content in _archives(batch):
            with zipfile.ZipFile(content) as archive:
                for info in archive.infolist():
                    if not _is_text_member(info):
                        continue
                    with archive.open(info) as handle:
                        for number, text in enumerate(member_lines(handle), start=1):
                            names.append(archive_name)
                            members.append(info.filename)
                            numbers.append(number)
                            texts.append(text)
                            if len(texts) >= BATCH_ROWS:
                                yield flush()
    if texts:
        yield flush()


def _entries_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = {"archive_name": [], "member": [], "is_directory": [], "bytes": [], "lines": [],
                "uploaded_at": []}
        uploaded = batch.column("uploaded_at")
        for position, (archive_name, content) in enumerate(_archives(batch)):
            with zipfile.ZipFile(content) as archive:
                for info in archive.infolist():
                    lines = None
                    if _is_text_member(info):
                        with archive.open(info) as handle:
                            lines = sum(1 for _ in member_lines(handle))
                    rows["archive_name"].append(archive_name)
                    rows["member"].append(info.filename)
                    rows["is_directory"].append(info.filename.endswith("/"))
                    rows["bytes"].append(info.file_size)
                    rows["lines"].append(lines)
                    rows["uploaded_at"].append(uploaded[position])
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows["archive_name"], pa.string()), pa.array(rows["member"], pa.string()),
             pa.array(rows["is_directory"], pa.bool_()), pa.array(rows["bytes"], pa.int64()),
             pa.array(rows["lines"], pa.int64()),
             pa.array(rows["uploaded_at"], uploaded.type) if rows["uploaded_at"] else pa.array([], uploaded.type)],
            names=list(rows))


def _spread(archives: DataFrame, *columns: str) -> DataFrame:
    """One archive per row; spread by name when the input has fewer partitions than cores."""
    ship_by_value(sys.modules[__name__])
    return spread(archives.select("archive_name", *columns, "content"), ("archive_name",))


def unzip_lines(archives: DataFrame) -> DataFrame:
    """Every line of every ``.csv`` member: ``archive_name, member, line_no, line``."""
    return _spread(archives).mapInArrow(_lines_batches, LINES_SCHEMA)


def archive_entries(archives: DataFrame) -> DataFrame:
    """Every entry of every archive, with uncompressed size and (for .csv members) line count."""
    return _spread(archives, "uploaded_at").mapInArrow(_entries_batches, ENTRIES_SCHEMA)


def read_zip_files(spark: SparkSession, path: str, pattern: str = "*.zip") -> DataFrame:
    """Zip files from storage as archive rows (``archive_name``, ``uploaded_at``, ``content``)."""
    raw = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)
    return raw.select(F.element_at(F.split("path", "/"), -1).alias("archive_name"),
                      F.col("modificationTime").alias("uploaded_at"), "content")
