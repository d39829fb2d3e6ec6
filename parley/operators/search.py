"""Find the chats that best match a few words.

Chats are ranked by how often they hold the words, how rare the words are and how much
else is said. One pass counts the wanted words of each chat; only these counts are
shuffled and ranked, never the transcripts.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{N}]+"
#: How fast further occurrences of a word stop counting, and how much long chats are marked down.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def query_words(query: str) -> list[str]:
    """The distinct words of a query, lower-cased."""
    return list(dict.fromkeys(w for w in re.findall(r"[^\W_]+", query.lower())))


def _occurrences(words: Column, term: str) -> Column:
    return F.size(F.filter(words, lambda word: word == term))


def search_transcripts(chats: DataFrame, queries: list[str], most: int = 10) -> DataFrame:
    """The ``most`` best chats for each query: ``query``, ``rank``, ``id`` and ``score``.

    Words are runs of letters and digits in what visitors and agents wrote. Rows with one
    id and the same words are one chat. Chats without any word of the query don't appear;
    equal scores are ranked by id, NULL last.
    """
    spark = chats.sparkSession
    wanted = {q: query_words(q) for q in queries}
    terms = sorted({word for words in wanted.values() for word in words})
    said = F.filter("messages", lambda m: m["type"].isin("visitor", "agent") & m["body"].isNotNull())
    text = F.lower(F.array_join(F.transform(said, lambda m: m["body"]), "\n"))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    # One lambda variable holds the words, so each text is taken apart once.
    counted = F.transform(F.array(words), lambda w: F.struct(
        F.size(w).alias("n"), F.sha2(F.array_join(w, " "), 256).alias("digest"),
        F.array(*[_occurrences(w, term) for term in terms]).cast("array<int>").alias("found"),
    ))[0]
    distinct = chats.select("id", counted.alias("c")).groupBy("id", "c.digest").agg(F.first("c").alias("c"))
    distinct = distinct.where("c.n > 0").select("id", F.col("c.n").alias("n"), F.col("c.found").alias("found"))
    # One row: how many chats there are, their mean length, and how many hold each word.
    totals = distinct.agg(F.count(F.lit(1)).alias("chats"), F.avg("n").alias("mean"), *[F.count_if(F.col("found")[i] > 0).alias(f"t{i}") for i in range(len(terms))]).first()
    rarity = lambda i: F.log1p(F.lit((totals["chats"] - totals[f"t{i}"] + 0.5) / (totals[f"t{i}"] + 0.5)))

    def score(i: int):
        f = F.col("found")[i]
        length = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("n") / F.lit(totals["mean"]))
        return F.when(f > 0, rarity(i) * (SATURATION + 1) * f / (f + length)).otherwise(0.0)

    if not totals["chats"] or not terms:
        return spark.createDataFrame([], "query string, rank int, id string, score double")
    scores = [
        F.struct(F.lit(query).alias("query"), F.round(sum((score(terms.index(w)) for w in own), F.lit(0.0)), 6).alias("score"))
        for query, own in wanted.items() if own
    ]
    hits = distinct.where(F.exists("found", lambda f: f > 0)).select("id", F.explode(F.array(*scores)).alias("s")).select("id", "s.*").where("score > 0")
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select("query", "rank", "id", "score")
