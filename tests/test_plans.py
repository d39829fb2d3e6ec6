"""Physical plans: partition and column pruning, no Python in the hot path, narrow shuffles."""

from __future__ import annotations

import re

import pytest

from parley import jobs
from parley.operators import reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def exchange_inputs(plan: str) -> list[str]:
    """The ``Input`` line of every Exchange section in a formatted plan."""
    sections = re.split(r"\n\(\d+\) ", plan)
    return [s.split("Input ", 1)[1].split("\n", 1)[0] for s in sections if s.startswith("Exchange") and "Input " in s]


def test_report_on_the_table_prunes_days_and_columns(spark, odd_dir):
    table = jobs.new_table(spark, "t_plan")
    table.create()
    table.append(jobs.enriched_export(spark, odd_dir))
    plan = formatted(reports.daily_activity_report(table.read(), jobs.EXPORT_AS_OF))
    assert "PartitionFilters: [" in plan and "chat_date" in plan.split("PartitionFilters: [", 1)[1].split("]")[0]
    read_schema = plan.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert "messages" not in read_schema and "visitorId" in read_schema
    # Partial aggregation runs before every shuffle of the grouping.
    assert plan.count("partial_count") >= 1


@pytest.mark.parametrize(
    "name",
    ["daily_activity_report", "report_newest_first", "agent_daily_activity", "chats_by_availability",
     "top_visitors", "duplicate_chat_ids", "normalize_messages", "message_availability", "contact_route",
     "typed_chat_records", "chat_api_scan", "fetch_errors", "newest_successful_reply", "unknown_record_keys"],
)
def test_no_python_in_the_plan(spark, mid_dir, name):
    plan = formatted(getattr(jobs, name)(spark, mid_dir))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_reply_bodies_never_cross_a_shuffle(spark, mid_dir):
    plan = formatted(jobs.chat_api_scan(spark, mid_dir))
    inputs = exchange_inputs(plan)
    assert inputs, "expected shuffles in the plan"
    assert not any("body#" in line or "record_v#" in line for line in inputs)
    assert "BroadcastHashJoin LeftSemi" in plan or "LeftSemi" in plan


def test_duplicate_ids_shuffle_only_ids_first(spark, mid_dir):
    plan = formatted(jobs.duplicate_chat_ids(spark, mid_dir))
    inputs = exchange_inputs(plan)
    assert any(line.startswith("[2]") or line.startswith("[1]") for line in inputs)


@pytest.mark.parametrize("name", ["daily_activity_report", "agent_daily_activity", "row_counts", "first_reply_seconds"])
def test_export_reports_skip_message_bodies(spark, mid_dir, name):
    plan = formatted(getattr(jobs, name)(spark, mid_dir))
    read_schema = plan.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert "messages" in read_schema and "body" not in read_schema and "nickname" not in read_schema


def test_table_writes_rebalance_on_the_partition_day(spark, odd_dir):
    table = jobs.new_table(spark, "t_plan_write")
    table.create()
    plan = formatted(table._balanced(table._aligned(jobs.enriched_export(spark, odd_dir))))
    assert "REBALANCE_PARTITIONS_BY_COL" in plan and "chat_date" in plan.split("REBALANCE_PARTITIONS_BY_COL")[0][-400:]
