"""Merging the archive's files: the same lines before, during and after, also beside a stream and after a crash."""

from __future__ import annotations

import datetime as dt

import pytest

from basketry.sources import store
from basketry.streaming import archive


def _archive(spark, root, batch, records):
    """Archives made-up records (hour, text) as one batch."""
    attempt = store.new_attempt_name()
    rows = [(text, dt.datetime(2026, 3, 2, hour, 30, tzinfo=dt.timezone.utc)) for hour, text in records]
    store.write_batch_output(spark.createDataFrame(rows, "record string, received_at timestamp"), f"{root}/log", batch, attempt)
    commits = spark.createDataFrame([("0", attempt, batch)], archive.COMMIT_SCHEMA)
    archive.archive_batch(commits, batch, f"{root}/log", f"{root}/archive")


def _lines(spark, root):
    return sorted((row.hour, row.line) for row in archive.read_archive(spark, f"{root}/archive").collect())


def _files(spark, root):
    return {row.hour: (row.lines, row.files) for row in archive.hour_report(spark, f"{root}/archive").collect()}


def test_lines_stay_and_files_become_one(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    batches = [[(3, "a"), (3, "a"), (4, "only")], [(3, "b"), (5, "c")], [(3, "a"), (5, "Zoë")]]
    for batch, records in enumerate(batches):
        _archive(spark, root, batch, records)
    before = _lines(spark, root)
    assert before == sorted((f"{hour:02d}", text) for records in batches for hour, text in records)
    reader = archive.read_archive(spark, f"{root}/archive")

    with monkeypatch.context() as crash:  # stops between the merged files and their entry
        crash.setattr("pyspark.sql.DataFrameWriter.json", lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            archive.compact_archive(spark, f"{root}/archive")
    assert _lines(spark, root) == before

    assert archive.compact_archive(spark, f"{root}/archive") == 2
    assert _lines(spark, root) == before
    assert sorted((row.hour, row.line) for row in reader.collect()) == before
    assert _files(spark, root) == {"03": (4, 1), "04": (1, 1), "05": (2, 1)}
    assert archive.compact_archive(spark, f"{root}/archive") == 0

    _archive(spark, root, 3, [(3, "late")])
    assert archive.compact_archive(spark, f"{root}/archive") == 1
    assert _lines(spark, root) == sorted([*before, ("03", "late")])
    assert _files(spark, root)["03"] == (5, 1)


def test_large_hours_get_several_files(spark, tmp_path):
    root = str(tmp_path)
    for batch in range(6):
        _archive(spark, root, batch, [(7, f"{batch} {n:06d}") for n in range(100)])
    archive.compact_archive(spark, f"{root}/archive", file_bytes=2000)
    lines, files = _files(spark, root)["07"]
    assert lines == 600 and 2 <= files <= 3
    assert archive.compact_archive(spark, f"{root}/archive", file_bytes=2000) == 0
