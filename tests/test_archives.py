"""Zipped uploads: lines and entries equal a direct decode with zipfile.

The archives are built here from made-up export lines, with several members,
a directory entry, a non-export member, CRLF endings and a last line without
terminator.
"""

import io
import zipfile

import pytest

from helpers import rows, same_bag
from trialscope import jobs
from trialscope.sources.archives import archive_entries, unzip_lines
from trialscope.sources.registry import trials_from_lines

MEMBER_A = 'Id\tTitle\r\n"NCT00000001\tA study",,\r\n"NCT00000002\tAnother"\r\n'
MEMBER_B = 'Id\tTitle\n"NCT00000003\tLast line has no terminator"'
MEMBER_C = "\n\nline after blanks\r"


def _zip(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members:
            if name.endswith("/"):
                archive.writestr(zipfile.ZipInfo(name), b"")
            else:
                archive.writestr(name, text.encode("utf-8"))
    return buffer.getvalue()


@pytest.fixture(scope="module")
def archives(spark):
    first = _zip([("exports/", ""), ("exports/upload_a.csv", MEMBER_A), ("exports/README.txt", "not an export"),
                  ("exports/upload_b.csv", MEMBER_B)])
    second = _zip([("exports/upload_c.csv", MEMBER_C), ("exports/UPPER.CSV", "skipped")])
    import datetime
    when = datetime.datetime(2024, 1, 1)
    return spark.createDataFrame([("one.zip", when, bytearray(first)), ("two.zip", when, bytearray(second))],
                                 "archive_name string, uploaded_at timestamp, content binary")


def _expected_lines(archive_name, member, text):
    pieces = text.split("\n")
    if pieces[-1] == "":
        pieces = pieces[:-1]
    out = []
    for i, piece in enumerate(pieces, start=1):
        terminated = i < len(text.split("\n"))
        if terminated and piece.endswith("\r"):
            piece = piece[:-1]
        out.append((archive_name, member, i, piece))
    return out


def test_lines(archives):
    expected = (_expected_lines("one.zip", "exports/upload_a.csv", MEMBER_A)
                + _expected_lines("one.zip", "exports/upload_b.csv", MEMBER_B)
                + _expected_lines("two.zip", "exports/upload_c.csv", MEMBER_C))
    assert same_bag(rows(unzip_lines(archives)), expected)
    assert ("two.zip", "exports/upload_c.csv", 3, "line after blanks\r") in expected


def test_entries(archives):
    got = {(r.archive_name, r.member): (r.is_directory, r.bytes, r.lines) for r in archive_entries(archives).collect()}
    assert got[("one.zip", "exports/")] == (True, 0, None)
    assert got[("one.zip", "exports/README.txt")] == (False, len("not an export"), None)
    assert got[("one.zip", "exports/upload_a.csv")] == (False, len(MEMBER_A.encode()), 3)
    assert got[("one.zip", "exports/upload_b.csv")][2] == 2
    assert got[("two.zip", "exports/UPPER.CSV")][2] is None
    assert len(got) == 6


def test_loaded_records(archives):
    lines = unzip_lines(archives)
    loaded = trials_from_lines(lines, ("archive_name", "member", "line_no"), dedupe=False)
    assert sorted(r.study_id for r in loaded.collect()) == [
        "NCT00000001", "NCT00000002", "NCT00000003", "line after blanks\r"]


def test_given_archives_match_zipfile(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/export_archives.parquet").collect()
    expected = []
    for r in raw:
        with zipfile.ZipFile(io.BytesIO(r.content)) as archive:
            for info in archive.infolist():
                if info.filename.endswith(".csv") and not info.is_dir():
                    expected += _expected_lines(r.archive_name, info.filename, archive.read(info).decode("utf-8"))
    assert same_bag(rows(jobs.unzip_registry_archives(spark, sf001)), expected)


def test_zip_files_from_storage_match_the_table(spark, sf001, scratch):
    from trialscope.sources.archives import read_zip_files
    folder = f"{scratch}/zips"
    import os
    os.makedirs(folder, exist_ok=True)
    table = spark.read.parquet(f"{sf001}/export_archives.parquet")
    for r in table.collect():
        with open(f"{folder}/{r.archive_name}", "wb") as handle:
            handle.write(bytes(r.content))
    from_files = unzip_lines(read_zip_files(spark, folder))
    assert same_bag(rows(from_files), rows(unzip_lines(table)))


def test_export_round_trips_through_zip_files(spark, sf001, scratch):
    """The given export, packed here into zip archives with CRLF endings, loads to the same trials."""
    from trialscope.sources.archives import read_zip_files
    from trialscope.sources.registry import load_trials, trials_from_lines
    import os
    lines = spark.read.parquet(f"{sf001}/registry_lines.parquet").dropDuplicates(["file_name", "line_no"])
    folder = f"{scratch}/zipped_export"
    os.makedirs(folder, exist_ok=True)
    by_file = {}
    for r in lines.collect():
        by_file.setdefault(r.file_name, []).append((r.line_no, r.line))
    members = {}
    for name, numbered in by_file.items():
        ordered = [text for _, text in sorted(numbered)]
        half = len(ordered) // 2
        members[name] = [(f"exports/{name}.part0.csv", ordered[:half]), (f"exports/{name}.part1.csv", ordered[half:])]
        with zipfile.ZipFile(f"{folder}/{name}.zip", "w", zipfile.ZIP_DEFLATED) as archive:
            archive.writestr(zipfile.ZipInfo("exports/"), b"")
            for member, texts in members[name]:
                archive.writestr(member, ("\r\n".join(texts) + "\r\n").encode("utf-8"))
    unzipped = unzip_lines(read_zip_files(spark, folder))
    from_zip = trials_from_lines(unzipped, ("archive_name", "member", "line_no"), dedupe=False)
    got = sorted(tuple(r)[3:] for r in from_zip.collect())
    first_halves_header = sum(1 for name in members for member, texts in members[name]
                              if member.endswith("part1.csv") and texts and texts[0].startswith('"Id\t'))
    expected = sorted(tuple(r)[2:] for r in load_trials(lines).collect())
    assert first_halves_header == 0
    assert got == expected
