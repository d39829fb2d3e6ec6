"""People behind visitor ids, emails and phones against a plain union of sets."""

from __future__ import annotations

import collections
import re

from pyspark.sql import functions as F

from parley import jobs
from parley.operators.people import connected, unify_visitors
from parley.plans.scratch import new_scratch_path


def plain_people(rows) -> collections.Counter:
    parent: dict = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    plain = lambda text: (text or "").lower().strip(" \t\r\n")
    groups, links = collections.defaultdict(list), []
    for i, r in enumerate(rows):
        phone, name = re.sub("[^0-9]", "", r.visitorPhone or ""), plain(r.visitorName)
        own = [("v", r.visitorId)] * bool(r.visitorId) + [("e", plain(r.visitorEmail))] * bool(plain(r.visitorEmail)) + [("p", phone, name)] * bool(phone and name)
        for value in own:
            parent[root(value)] = root(("row", i))
        links.append(own)
    for i, r in enumerate(rows):
        groups[root(("row", i))].append((links[i], r.chat_date))
    listed = lambda members, kind: sorted({v[1] for own, _ in members for v in own if v[0] == kind}, key=str.encode)
    days = lambda members: [d for _, d in members if d] or [None]
    return collections.Counter(repr((listed(m, "v"), listed(m, "e"), len(m), min(days(m)), max(days(m)))) for m in groups.values())


def test_people_equal_a_plain_union(spark, odd_dir):
    # A made-up chain of visitors, each sharing an email or a phone with the next.
    chain = [(f"c{i}", f" Mail{i // 2}@x.y" if i % 2 else f"mail{i // 2}@X.Y\n", "Ann" if i % 4 == 3 or i % 4 == 0 and i else None, f"+{(i + 1) // 4} 5") for i in range(60)]
    made = spark.createDataFrame([*chain, (None, " ", "", "5"), (None, None, None, None)], "visitorId string, visitorEmail string, visitorName string, visitorPhone string")
    chats = jobs.enriched_export(spark, odd_dir).select("visitorId", "visitorEmail", "visitorName", "visitorPhone", "chat_date")
    both = chats.unionByName(made.withColumn("chat_date", F.lit(None).cast("date")))
    people, identities = unify_visitors(both)
    assert collections.Counter(repr(tuple(r)) for r in people.collect()) == plain_people(both.collect())
    assert identities.count() == identities.drop("person").distinct().count()


def test_chains_of_numbers_end_at_their_least(spark):
    links = [(i + 1, i) for i in range(20)] + [(40, 30), (40, 35)]
    found = connected(spark.createDataFrame(links, "node long, label long"), new_scratch_path(spark, "t-people"))
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(1, 21)} | {(35, 30), (40, 30)}
