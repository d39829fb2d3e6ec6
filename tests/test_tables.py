"""Table states: replacing app-days, deletes, schema changes, compaction and reading back."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from parley import jobs
from parley.plans.table import read_location
from tests.builders import replies_frame

UTC = dt.timezone.utc
D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)


def at(day: dt.date, hour: int = 12) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, hour, tzinfo=UTC)


def start(day: dt.date) -> str:
    return f"{day.isoformat()} 10:00:00 AM"


def ids_by_day(table) -> dict:
    out = {}
    for r in table.read().select("chat_date", "id").collect():
        out.setdefault(r["chat_date"], []).append(r["id"])
    return {k: sorted(v) for k, v in out.items()}


LATER = at(D3 + dt.timedelta(days=30))


def test_delete_range_keeps_undated_and_outside_days(spark):
    table = jobs.new_table(spark, "t_range")
    table.create()
    chats = jobs.enriched_export(spark, _odd())
    table.append(chats)
    table.delete_range(dt.date(2024, 3, 1), dt.date(2024, 3, 31))
    left = read_location(spark, table.location)
    want = chats.where(F.col("chat_date").isNull() | ~F.col("chat_date").between("2024-03-01", "2024-03-31"))
    assert left.count() == want.count()
    assert left.where(F.col("chat_date").between("2024-03-01", "2024-03-31")).count() == 0
    assert left.where(F.col("chat_date").isNull()).count() == want.where(F.col("chat_date").isNull()).count()


def _odd():
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_compaction_keeps_rows_and_bounds_files(spark):
    table = jobs.new_table(spark, "t_compact")
    table.create()
    chats = jobs.enriched_export(spark, _odd()).where("chat_date < '2024-02-01'")
    for i in range(6):
        table.append(chats.where(F.pmod(F.xxhash64("id"), F.lit(6)) == i))
    before = sorted(map(str, table.read().collect()))
    crowded = table.files_per_day().where("files > 1").count()
    assert crowded > 0
    rewritten = table.compact()
    assert len(rewritten) >= crowded
    assert all(files_before > 1 and files_after == 1 for files_before, files_after in rewritten.values())
    assert table.files_per_day().where("files > 1").count() == 0
    assert sorted(map(str, table.read().collect())) == before


def test_overwrite_with_schema_drops_old_columns(spark):
    out = jobs.overwrite_with_schema(spark, _odd())
    assert out.columns == ["chat_date", "visitorName", "agentName", "duration", "message_count"]
    assert out.count() == jobs.enriched_export(spark, _odd()).count()


def test_chats_of_a_visitor_stand_together_in_files_with_bloom_filters(spark):
    table = jobs.new_table(spark, "t_visitors")
    table.create()
    ids = F.sha1(F.col("id").cast("string"))
    visitors = spark.range(60_000).select(F.lit(D1).alias("chat_date"), ids.alias("visitorId"), F.concat(ids, F.lit("x")).alias("id"))
    table.append(visitors.repartition(4))
    conf, jvm = spark.sparkContext._jsc.hadoopConfiguration(), spark.sparkContext._jvm
    (file,) = [r.file for r in table.read().select(F.input_file_name().alias("file")).distinct().collect()]
    source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(jvm.org.apache.hadoop.fs.Path(file), conf)
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
    columns = reader.getFooter().getBlocks().get(0).getColumns()
    offsets = {c.getPath().toDotString(): c.getBloomFilterOffset() for c in columns}
    reader.close()
    assert offsets["visitorId"] > 0 > offsets["id"]
    stored = [r.visitorId for r in spark.read.parquet(file).select("visitorId").limit(5000).collect()]
    assert stored == sorted(stored)
