"""Jobs on single chats, whole accounts and reply promises, each against a plain-Python version."""

from __future__ import annotations

import collections
import datetime as dt
import re
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from parley import jobs
from parley.operators.privacy import mask_long_numbers
from parley.plans import upkeep
from parley.plans.scratch import new_scratch_path
from parley.plans.table import ChatTable
from parley.schemas import MESSAGE_ROW, STORED_COLUMNS
from parley.sources import replies as rp
from parley.sources.files import read_account_replies, read_chat_export, read_erasure_requests, read_replies
from tests import reply_model as model
from tests.builders import chat, replies_frame, reply
from tests.test_tables import D1, D2, at, start

DAY = 24 * 3600 * 1000


def counted(rows) -> collections.Counter:
    return collections.Counter(repr(r.asDict(recursive=True)) for r in rows)


def test_deduplicate_keeps_the_longest_version(spark, odd_dir):
    before = jobs.enriched_export(spark, odd_dir).collect()
    table = jobs.new_table(spark, "t_dedupe")
    table.create()
    table.append(jobs.enriched_export(spark, odd_dir))
    removed = upkeep.deduplicate(table)
    after = table.read().select(*STORED_COLUMNS).collect()
    assert removed == len(before) - len(after) > 0
    assert not counted(after) - counted(before)
    length = lambda r: -(2**40) if r.duration is None else r.duration
    longest = {}
    for r in before:
        longest[r.id] = max(longest.get(r.id, -(2**41)), length(r))
    assert {r.id: length(r) for r in after if r.id} == {k: v for k, v in longest.items() if k}
    assert len([r for r in after if r.id is not None]) == len([k for k in longest if k is not None])
    assert counted([r for r in after if r.id is None]) == counted([r for r in before if r.id is None])
    assert upkeep.deduplicate(table) == 0


def written_plans(monkeypatch) -> list[str]:
    """Collects the plan of every write to a chat table from now on."""
    plans, balanced = [], ChatTable._balanced

    def noted(self, *args):
        rows = balanced(self, *args)
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return rows

    monkeypatch.setattr(ChatTable, "_balanced", noted)
    return plans


def test_deduplicate_shuffles_no_whole_chats(spark, small_dir, monkeypatch):
    table = jobs.new_table(spark, "t_dedupe_plan")
    table.create()
    few = jobs.enriched_export(spark, small_dir).where("chat_date between '2024-03-01' and '2024-03-04' and id is not null")
    table.append(few.unionAll(few))
    plans = written_plans(monkeypatch)
    assert upkeep.deduplicate(table) >= few.count() > 0
    assert plans and not any("Exchange hashpartitioning" in plan for plan in plans)


def test_erasure_reaches_both_tables(spark, odd_dir):
    chats = jobs.enriched_export(spark, odd_dir)
    table, said = jobs.new_table(spark, "t_erase"), jobs.new_table(spark, "t_erase_said", schema=MESSAGE_ROW)
    for stored, rows in ((table, chats), (said, jobs.messages.normalize_messages(chats, jobs.EXPORT_AS_OF))):
        stored.create()
        stored.append(rows)
    requests = read_erasure_requests(spark, odd_dir)
    report = upkeep.erase_visitors(table, requests, said, jobs.EXPORT_AS_OF).collect()
    plain = lambda email: (email or "").lower().strip(" \t\r\n") or None
    asked = requests.collect()
    hits = lambda r, q: (q.visitor_id is not None and r.visitorId == q.visitor_id) or (plain(q.email) is not None and plain(r.visitorEmail) == plain(q.email))
    rows = chats.collect()
    assert counted(table.read().select(*STORED_COLUMNS).collect()) == counted([r for r in rows if not any(hits(r, q) for q in asked)])
    left = jobs.messages.normalize_messages(table.read(), jobs.EXPORT_AS_OF).select(*MESSAGE_ROW.names)
    assert counted(said.read().select(*MESSAGE_ROW.names).collect()) == counted(left.collect())
    matched = {r.request_id: r.matched_chats for r in report}
    assert sum(matched.values()) > 0
    assert matched == {i: sum(any(hits(r, q) for q in asked if q.request_id == i) for r in rows) for i in matched}


def test_erasure_shuffles_no_whole_chats(spark, small_dir, monkeypatch):
    table, said = jobs.new_table(spark, "t_erase_plan"), jobs.new_table(spark, "t_erase_plan_said", schema=MESSAGE_ROW)
    few = jobs.enriched_export(spark, small_dir).where("chat_date between '2024-03-01' and '2024-03-04'")
    for stored, rows in ((table, few), (said, jobs.messages.normalize_messages(few, jobs.EXPORT_AS_OF))):
        stored.create()
        stored.append(rows)
    asked = few.where("visitorId is not null").limit(1).selectExpr("'r' as request_id", "visitorId as visitor_id", "cast(null as string) as email")
    plans = written_plans(monkeypatch)
    assert upkeep.erase_visitors(table, asked, said, jobs.EXPORT_AS_OF).first().matched_chats > 0
    assert len(plans) == 2 and not any("REBALANCE" in plan for plan in plans)


def test_replies_stored_by_day_are_read_by_day(spark, small_dir):
    replies = read_replies(spark, small_dir)
    stored = rp.stored_by_day(replies, new_scratch_path(spark, "t-replies"))
    assert stored.columns == replies.columns and counted(stored.collect()) == counted(replies.collect())
    day = stored.where("date_from = date_to").first().date_from
    one = rp.request_window(stored, day, day)
    assert counted(one.collect()) == counted(rp.request_window(replies, day, day).collect())
    assert "PartitionFilters: [isnotnull(date_from" in one._jdf.queryExecution().executedPlan().toString()


def test_offline_reply_promise(spark, odd_dir):
    chats = read_chat_export(spark, odd_dir).select("visitorId", "messages").collect()
    sent = collections.defaultdict(list)
    times = lambda r, who: [m.timestamp for m in r.messages or [] if m and m.type == who and (m.timestamp or 0) >= 100_000_000_000]
    for r in chats:
        sent[r.visitorId] += times(r, "agent")
    want = collections.Counter()
    for r in chats:
        if not (asked := times(r, "visitor")):
            continue
        local = dt.datetime.fromtimestamp(min(asked) / 1000, ZoneInfo("America/New_York"))
        if local.weekday() < 5 and 9 <= local.hour < 17:
            continue
        replies = times(r, "agent") if r.visitorId is None else sent[r.visitorId]
        answered = any(min(asked) < t <= min(asked) + DAY for t in replies)
        want[local.date(), "weekend" if local.weekday() > 4 else "after_hours", answered] += 1
    got = collections.Counter()
    for r in jobs.offline_reply_promise(spark, odd_dir).collect():
        assert r.questions == r.answered + r.overdue
        got += collections.Counter({(r.question_date, r.availability, True): r.answered, (r.question_date, r.availability, False): r.overdue})
    assert got == want


def test_account_replies_apply_in_order(spark, odd_dir):
    stored = []
    for r in sorted(read_account_replies(spark, odd_dir).collect(), key=lambda r: (r.fetched_at, r.response_id)):
        row = r.asDict()
        accepted = [e for e in model.chat_elements(row) if model.misfit(e)[0]] if model.successful(row) else []
        if not accepted:
            continue
        inside = lambda day: day is not None and r.date_from <= day <= r.date_to
        if r.mode != "manual":
            stored = [s for s in stored if not (s[0] == r.account_id and inside(s[1]))]
            accepted = [e for e in accepted if inside(model.chat_date(e))]
        stored += [(r.account_id, model.chat_date(e), repr((model.typed(e), r.fetched_at))) for e in accepted]
    got = [r.asDict(recursive=True) for r in jobs.pull_account_ranges(spark, odd_dir).collect()]
    assert collections.Counter(repr(({c: r[c] for c in jobs.RAW_COLUMNS}, r["ingestion_timestamp"])) for r in got) == collections.Counter(s[2] for s in stored)


def test_long_numbers_are_masked(spark):
    # Made-up numbers.
    texts = ["no 9999-1234-5678-9012.", "123456789012", "1 2 3 4 5 6 7 8 9 0 1 2 3", "1234567--8901234", "", None,
             "a1234567890123b 12345678901234567890- 1", "7" * 50_000, "x\n4111 1111 1111 1111\n"]

    def plain(text):
        star = lambda m: re.sub(r"\d(?=(?:[ -]?\d){4})", "*", m[0])
        return re.subn(r"[0-9](?:[ -]?[0-9]){12,}", star, text) if text is not None else (None, None)

    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, body string")
    got = rows.select("i", *mask_long_numbers(F.col("body"))).orderBy("i").collect()
    assert [tuple(r)[1:] for r in got] == [plain(t) for t in texts]
    assert got[0][1] == "no ****-****-****-9012."


@pytest.mark.parametrize("body", ["{'apiStatus': 'Success', 'chats': []}", '{"apiStatus": "Success", "chats": [], "n": NaN}',
                                  '{"apiStatus": "Success", "chats": []} x', '{"apiStatus": "Success", "chats": []}, 1', "[]", ""])
def test_bodies_that_are_not_one_json_object_fail(spark, body):
    # Deliberately broken bodies, made up for the test.
    row = (*reply(1, "app-1", D1, at(D2))[:-1], body)
    assert [r.error_kind for r in rp.fetch_errors(rp.parse_replies(replies_frame(spark, [row]))).collect()] == ["json"]
