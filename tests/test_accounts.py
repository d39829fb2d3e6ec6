"""Account-wide pulls: in groups, again after a stop, and through a stand-in endpoint. All chats are made up."""

from __future__ import annotations

import collections
import datetime as dt

from parley import jobs
from parley.plans.accounts import land_and_load
from parley.plans.scratch import new_scratch_path
from parley.schemas import ACCOUNT_REPLIES, STORED_COLUMNS
from tests.test_tables import  at, start


def stored(table) -> collections.Counter:
    return collections.Counter(repr(r.asDict(recursive=True)) for r in table.read().select(*STORED_COLUMNS).collect())


def test_landing_an_empty_pull(spark):
    table = jobs.new_table(spark, "t_nothing")
    land_and_load(table, spark.createDataFrame([], ACCOUNT_REPLIES), new_scratch_path(spark, "landing"))
    assert table.read().count() == 0
