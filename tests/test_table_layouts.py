"""Streams give the same rows for a table in one file and for a folder of part files."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from deskline.sources.tables import SCHEMAS
from deskline.streaming import feeds, notify, threads


@pytest.fixture(scope="module")
def folder_tables(spark, small_dir, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("layout")
    for name in SCHEMAS:
        if name in ("raw_tickets", "ticket_history", "issue_comments"):
            spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
        else:
            shutil.copy(Path(small_dir, f"{name}.parquet"), folder)
    return str(folder)


@pytest.mark.parametrize("job", [feeds.stream_ticket_feed, feeds.stream_new_history, threads.stream_correlate,
                                 notify.notify_once_stream])
def test_folder_tables_read_like_files(spark, small_dir, folder_tables, job):
    one, parts = (sorted(map(str, job(spark, d).collect())) for d in (small_dir, folder_tables))
    assert one == parts and one
