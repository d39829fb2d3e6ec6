"""Tell which visitor ids, emails and phones belong to one person.

Two chats belong together if they share a visitor id, an email, or both name and phone,
and such links chain. Chats are first reduced to their distinct identities, so that a
visitor with many chats costs one row. Each identity gets a number and is linked to the
least one that shares a value with it; the connected parts of this graph are the people.
Only pairs of numbers take part in the search for them, and each round shortens the
longest chain by half or so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.plans.scratch import new_scratch_path


def _plain(text: Column) -> Column:
    """Lower case and without white space around it; NULL when nothing is left."""
    return F.nullif(F.btrim(F.lower(text), F.lit(" \t\r\n")), F.lit(""))


def _stored(frame: DataFrame, path: str) -> DataFrame:
    """The frame written once and read back, which cuts its lineage."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def connected(links: DataFrame, stage: str) -> DataFrame:
    """``node`` and ``label``, the least node of its connected part, for every other node.

    ``links`` hold pairs of numbers, ``node`` and a lesser one, ``label``.
    """
    least = F.min("label").alias("least")
    links, before, turn = _stored(links.distinct(), f"{stage}/links-0"), None, 0
    while True:
        state = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "label").cast("decimal(20,0)"))).first())
        if state == before:
            return links
        before, turn = state, turn + 1
        # Each link moves to the least node around its lower end; then a node's lower ends are linked to the least of them.
        around = links.groupBy("node").agg(least).withColumnRenamed("node", "label")
        moved = links.join(around, "label", "left").select("node", F.coalesce("least", "label").alias("label")).distinct()
        lowest = moved.groupBy("node").agg(least)
        ends = moved.join(lowest, "node").where("label != least").select(F.col("label").alias("node"), F.col("least").alias("label"))
        links = _stored(ends.unionAll(lowest.select("node", F.col("least").alias("label"))).distinct(), f"{stage}/links-{turn}")


def unify_visitors(chats: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per person, and every identity with its ``person``.

    ``chats`` are enriched. Visitor ids are compared exactly, emails and names in lower
    case without white space around them, phones by their digits. A chat without any of
    these is a person by itself. Identities (``visitor``, ``email``, ``name``, ``phone``)
    label the chats: join them on these columns, NULLs equal.
    """
    phone = F.nullif(F.regexp_replace("visitorPhone", "[^0-9]", ""), F.lit(""))
    name = _plain(F.col("visitorName"))
    known = chats.select(
        F.nullif("visitorId", F.lit("")).alias("visitor"), _plain(F.col("visitorEmail")).alias("email"),
        F.when(phone.isNotNull(), name).alias("name"), F.when(name.isNotNull(), phone).alias("phone"), "chat_date",
    )
    identity = ["visitor", "email", "name", "phone"]
    grouped = known.groupBy(*identity).agg(F.count(F.lit(1)).alias("chats"), F.min("chat_date").alias("first_day"), F.max("chat_date").alias("last_day"))
    stage = new_scratch_path(chats.sparkSession, "people")
    linked = F.coalesce("visitor", "email", "name").isNotNull()
    # Numbers given to rows hold once the rows are written.
    named = _stored(grouped.where(linked).withColumn("node", F.monotonically_increasing_id()), f"{stage}/identities")
    values = F.array(
        F.when(F.col("visitor").isNotNull(), F.concat(F.lit("v"), "visitor")), F.when(F.col("email").isNotNull(), F.concat(F.lit("e"), "email")),
        F.when(F.col("name").isNotNull(), F.concat(F.lit("p"), "phone", F.lit(" "), "name")),
    )
    # Half of a SHA-256 stands for each value.
    digest = F.substring(F.unhex(F.sha2("value", 256)), 1, 16).alias("value")
    held = named.select("node", F.explode(F.array_compact(values)).alias("value")).select("node", digest)
    shared = held.groupBy("value").agg(F.min("node").alias("label"), F.max("node").alias("last")).where("label < last").drop("last")
    links = held.join(shared, "value").where("label < node").select("node", "label")
    labels = connected(links, stage)
    people = named.join(labels, "node", "left").withColumn("person", F.coalesce("label", "node")).drop("node", "label")
    listed = lambda column: F.array_sort(F.collect_set(column))
    persons = people.groupBy("person").agg(
        listed("visitor").alias("visitor_ids"), listed("email").alias("emails"), F.sum("chats").alias("chats"),
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"),
    ).drop("person")
    none = F.array().cast("array<string>")
    alone = known.where(~linked).select(none.alias("visitor_ids"), none.alias("emails"), F.lit(1).cast("long").alias("chats"), F.col("chat_date").alias("first_day"), F.col("chat_date").alias("last_day"))
    return persons.unionByName(alone), people.select("person", *identity)
