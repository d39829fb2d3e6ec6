"""Streams stopped and restarted from their checkpoints give the batch results."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

from parley import jobs
from parley.plans.scratch import new_scratch_path
from parley.schemas import RAW_COLUMNS
from parley.streaming import chats as sc
from parley.streaming import replies as sr
from tests.conftest import sorted_rows, spark_rows

UTC = dt.timezone.utc


def land_in_parts(source: str, folder: str, parts: int, order_by: str | None = None) -> list[str]:
    """Split one landed table into ``parts`` files, returned in landing order."""
    import os

    table = pq.read_table(source)
    if order_by:
        table = table.sort_by([(order_by, "ascending")])
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.fixture()
def scratch(spark):
    return new_scratch_path(spark, "stream-test").replace("file:", "")


def _staged_landing(spark, scratch, data_dir, table_name, parts, order_by=None):
    """Land the first half of the parts, return (landing folder, callable landing the rest)."""
    import shutil

    staging = f"{scratch}/all"
    paths = land_in_parts(f"{data_dir}/{table_name}.parquet", staging, parts, order_by)
    landing = f"{scratch}/landing"
    import os

    os.makedirs(landing)
    half = len(paths) // 2
    for p in paths[:half]:
        shutil.copy(p, landing)

    def land_rest():
        for p in paths[half:]:
            shutil.copy(p, landing)

    return landing, land_rest


def test_daily_counts_survive_restart(spark, odd_dir, scratch):
    landing, land_rest = _staged_landing(spark, scratch, odd_dir, "chat_records", 6)
    out, cp = f"{scratch}/out", f"{scratch}/cp"
    sc.count_daily(sc.read_chat_stream(spark, landing, 1), jobs.EXPORT_AS_OF, out, cp)
    land_rest()
    sc.count_daily(sc.read_chat_stream(spark, landing, 1), jobs.EXPORT_AS_OF, out, cp)
    got = spark_rows(spark.read.parquet(out).select("chat_date", "chat_count", "total_messages", "unique_visitors"))
    want = spark_rows(jobs.report_newest_first(spark, odd_dir))
    assert sorted_rows(got) == sorted_rows(want)


def test_labels_neither_lost_nor_repeated(spark, odd_dir, scratch):
    landing, land_rest = _staged_landing(spark, scratch, odd_dir, "chat_records", 4)
    out, cp = f"{scratch}/out", f"{scratch}/cp"
    sc.label_messages(sc.read_chat_stream(spark, landing, 1), out, cp)
    land_rest()
    sc.label_messages(sc.read_chat_stream(spark, landing, 1), out, cp)
    sc.label_messages(sc.read_chat_stream(spark, landing, 1), out, cp)
    got = spark_rows(spark.read.parquet(out))
    want = spark_rows(jobs.message_availability(spark, odd_dir))
    assert sorted_rows(got) == sorted_rows(want)


def test_error_stream_matches_batch(spark, mid_dir, scratch):
    landing, land_rest = _staged_landing(spark, scratch, mid_dir, "chat_responses", 4, "fetched_at")
    out, cp = f"{scratch}/out", f"{scratch}/cp"
    sr.stream_errors(sr.read_reply_stream(spark, landing, 1), out, cp)
    land_rest()
    sr.stream_errors(sr.read_reply_stream(spark, landing, 1), out, cp)
    assert sorted_rows(spark_rows(spark.read.parquet(out))) == sorted_rows(spark_rows(jobs.fetch_errors(spark, mid_dir)))
