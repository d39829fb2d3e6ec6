"""Landed replies of the vendor's chats endpoint, turned into typed chats.

Each reply answers one request for one app and one day. Its body is the
endpoint's JSON envelope ``{apiStatus, apiStatusMessage, chats: [...]}``.

* A reply is *successful* when its HTTP status is 200, its body is a JSON
  object and ``apiStatus`` is exactly ``Success``. Any other reply yields an
  error row (transport, http, json or api) and no chats, so a failed fetch is
  never mistaken for an empty day.
* The envelope is read with ``from_json`` and each element of ``chats`` is kept
  as a VARIANT, so every chat record keeps the JSON type of its values and is
  typed on its own: one bad value rejects only its record. Records are typed in
  the task that unwraps them, so none crosses a shuffle untyped.
* For each (app, day) the newest successful reply wins (latest ``fetched_at``,
  ties to the larger ``response_id``). Winners are found on a narrow projection
  and joined back by id, so reply bodies never cross a shuffle.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.functions import jsontyping as jt
from parley.functions.clock import utc_clock
from parley.functions.runclock import date_literal
from parley.operators.enrich import enrich_chats
from parley.schemas import RAW_COLUMNS, STORED_CHAT, STORED_COLUMNS

ENVELOPE = "struct<apiStatus:string,apiStatusMessage:string,chats:array<variant>,_unparsed:string>"
STRICT = {
    "columnNameOfCorruptRecord": "_unparsed",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
UNKNOWN_ERROR = "Unknown error"


def _one_value(body):
    """Whether ``body`` is one JSON value with nothing after it.

    Spark's JSON functions stop reading behind the first value. Inside an array
    followed by a mark of its own, anything left over moves or breaks the mark.
    """
    mark = F.hex(F.xxhash64(body))
    return F.get_json_object(F.concat(F.lit("["), body, F.lit(',"'), mark, F.lit('"]')), "$[1]") == mark


def parse_replies(replies: DataFrame) -> DataFrame:
    """Add the envelope's fields, the success flag and the failure kind and message.

    The body is parsed once per reply: every envelope field is read from the
    same ``from_json`` value outside any condition, so Spark computes it once.
    Text that is not a JSON object lands in ``_unparsed``; only then is the
    body parsed again, since an object whose ``chats`` is not an array lands
    there too. Single quotes, ``NaN`` and text after the object are not JSON.
    """
    body = F.col("body")
    env = F.from_json(body, ENVELOPE, STRICT)
    other_object = F.schema_of_variant(F.try_parse_json(body)).startswith("OBJECT")
    is_object = env.isNotNull() & (env["_unparsed"].isNull() | other_object) & _one_value(body)
    status = F.col("http_status")
    out = replies.withColumns(
        {
            "is_object": F.coalesce(is_object, F.lit(False)),
            "api_status": env["apiStatus"],
            "api_message": env["apiStatusMessage"],
            "chats": env["chats"],
        }
    )
    successful = (status == 200) & F.col("is_object") & (F.col("api_status") == F.lit("Success"))
    out = out.withColumn("successful", F.coalesce(successful, F.lit(False)))
    kind = (
        F.when(status.isNull(), F.lit("transport"))
        .when(status != 200, F.lit("http"))
        .when(~F.col("is_object"), F.lit("json"))
        .when(~F.col("successful"), F.lit("api"))
    )
    message = (
        F.when(kind == "transport", F.col("transport_error"))
        .when(kind == "http", F.concat(F.lit("HTTP status "), status.cast("string")))
        .when((kind == "json") & F.col("body").isNull(), F.lit("empty body"))
        .when(kind == "json", F.lit("body is not a JSON object"))
        .when(kind == "api", F.coalesce(F.col("api_message"), F.lit(UNKNOWN_ERROR)))
    )
    return out.withColumns({"error_kind": kind, "error_message": message})


def chat_array_size(parsed: DataFrame):
    """Elements in a parsed reply's chats array; 0 when missing, NULL or empty."""
    return F.coalesce(F.array_size(parsed["chats"]), F.lit(0)).cast("bigint")


def fetch_errors(parsed: DataFrame) -> DataFrame:
    """One row per failed reply: kind of failure and message."""
    return parsed.where(~F.col("successful")).select(
        "response_id",
        "app_id",
        F.col("date_from").alias("request_day"),
        "error_kind",
        F.col("error_message").alias("message"),
    )


def records(parsed: DataFrame) -> DataFrame:
    """One row per chat element of every successful reply, as a VARIANT ``record_v``."""
    ok = parsed.where(F.col("successful"))
    exploded = ok.select(
        "response_id",
        "app_id",
        F.col("date_from").alias("request_day"),
        "fetched_at",
        F.posexplode("chats").alias("pos0", "record_v"),
    )
    return exploded.select(
        "response_id",
        "app_id",
        "request_day",
        "fetched_at",
        (F.col("pos0") + 1).cast("int").alias("chat_index"),
        "record_v",
    )


def envelope_unwrap(parsed: DataFrame) -> DataFrame:
    """Successful replies' chat elements as JSON text, with their 1-based position."""
    return records(parsed).select(
        "response_id", "chat_index", F.to_json(F.col("record_v")).alias("record")
    )


def check_records(recs: DataFrame) -> DataFrame:
    """Add ``fits`` and, for misfits, ``field`` (first bad field) and ``reason``."""
    v = F.col("record_v")
    is_object = jt.is_json_object(v)
    misfit = jt.first_misfit(v)
    return recs.withColumns(
        {
            "field": F.when(is_object, misfit),
            "reason": F.when(~is_object, F.lit("not_an_object")).when(
                misfit.isNotNull(), F.lit("wrong_type")
            ),
        }
    ).withColumn("fits", F.col("reason").isNull())


def typed_records(checked: DataFrame, *keep: str) -> DataFrame:
    """Accepted records as the 17 raw chat columns, preceded by ``keep`` columns."""
    typed = checked.where(F.col("fits")).withColumn("chat", jt.typed_record(F.col("record_v")))
    return typed.select(*keep, *[F.col("chat")[c].alias(c) for c in RAW_COLUMNS])


def _readable_id(v):
    """The record's chat id where it is a text."""
    id_value = F.try_variant_get(v, "$.id", "variant")
    return F.when(
        jt.is_json_object(v) & (F.schema_of_variant(id_value) == F.lit("STRING")),
        F.try_variant_get(v, "$.id", "string"),
    )


def rejected_records(checked: DataFrame, *keep: str) -> DataFrame:
    """Records that failed typing, with the chat id when readable and the first bad field."""
    return checked.where(~F.col("fits")).select(
        *keep, "response_id", "chat_index", _readable_id(F.col("record_v")).alias("chat_id"), "field", "reason"
    )


def unknown_record_keys(recs: DataFrame) -> DataFrame:
    """Top-level record keys outside the 17 chat fields, with the records holding each."""
    objects = recs.where(jt.is_json_object(F.col("record_v")))
    keys = objects.select(F.explode(jt.object_keys(F.col("record_v"))).alias("key_name"))
    unknown = keys.where(~F.col("key_name").isin(*RAW_COLUMNS))
    return unknown.groupBy("key_name").agg(F.count(F.lit(1)).alias("records"))


def newest_successful_reply(parsed: DataFrame) -> DataFrame:
    """Per (app, requested day): the newest successful reply, all attempts and its chat count."""
    narrow = parsed.select(
        "app_id",
        F.col("date_from").alias("request_day"),
        F.when(
            F.col("successful"),
            F.struct("fetched_at", "response_id", chat_array_size(parsed).alias("chat_count")),
        ).alias("ok"),
    )
    per_day = narrow.groupBy("app_id", "request_day").agg(
        F.max("ok").alias("newest"), F.count(F.lit(1)).alias("attempts")
    )
    return per_day.where(F.col("newest").isNotNull()).select(
        "app_id",
        "request_day",
        F.col("newest.response_id").alias("response_id"),
        F.col("newest.fetched_at").alias("fetched_at"),
        "attempts",
        F.col("newest.chat_count").alias("chat_count"),
    )


def request_window(
    replies: DataFrame,
    date_from: dt.date | None,
    date_to: dt.date | None,
    app_id: str | None = None,
    fetched_by=None,
) -> DataFrame:
    """One-day requests inside the window, optionally for one app and landed by a cutoff.

    These are plain column predicates, so the Parquet scan receives them.
    """
    out = replies.where(F.col("date_from") == F.col("date_to"))
    if date_from is not None:
        out = out.where(F.col("date_from") >= date_literal(date_from))
    if date_to is not None:
        out = out.where(F.col("date_from") <= date_literal(date_to))
    if app_id:
        out = out.where(F.col("app_id") == F.lit(app_id))
    if fetched_by is not None:
        out = out.where(F.col("fetched_at") <= fetched_by)
    return out


def stored_by_day(replies: DataFrame, path: str) -> DataFrame:
    """The replies, copied to ``path`` in one folder per first requested day.

    Loads of single days then read their own day's bodies instead of all.
    """
    replies.hint("rebalance", "date_from").write.partitionBy("date_from").parquet(path)
    return replies.sparkSession.read.schema(replies.schema).parquet(path).select(*replies.columns)


def outcomes(parsed: DataFrame, *keep: str) -> DataFrame:
    """What became of each reply, without its body: enough for :func:`winners` and :func:`fetch_errors`."""
    return parsed.select(
        "response_id", "app_id", "date_from", "fetched_at", "successful", "error_kind", "error_message", *keep
    )


def winners(parsed: DataFrame) -> DataFrame:
    """(app_id, request_day, response_id, fetched_at) of the newest successful reply per request."""
    best = (
        parsed.where(F.col("successful"))
        .groupBy("app_id", F.col("date_from").alias("request_day"))
        .agg(F.max(F.struct("fetched_at", "response_id")).alias("newest"))
    )
    return best.select(
        "app_id",
        "request_day",
        F.col("newest.response_id").alias("response_id"),
        F.col("newest.fetched_at").alias("fetched_at"),
    )


@dataclass
class ReplyBatch:
    """Everything one pass over a set of requests produces.

    ``chats``: typed chats of the chosen replies, with ``response_id``,
    ``request_day`` and ``chat_index``; ``requests``: the (app, day) requests
    that have a chosen reply; ``errors``: failed replies; ``rejected``: records
    that did not fit the schema.
    """

    chats: DataFrame
    requests: DataFrame
    errors: DataFrame
    rejected: DataFrame


def chosen_replies(replies: DataFrame) -> ReplyBatch:
    """Type the chats of each request's newest successful reply."""
    parsed = parse_replies(replies)
    return replies_of(parsed, winners(parsed))


def replies_of(parsed: DataFrame, chosen_ids: DataFrame) -> ReplyBatch:
    """Type the chats of the parsed replies whose ids ``chosen_ids`` lists."""
    chosen = parsed.join(chosen_ids.select("response_id"), "response_id", "left_semi")
    checked = check_records(records(chosen))
    chats = typed_records(checked, "response_id", "app_id", "request_day", "chat_index")
    return ReplyBatch(
        chats=chats,
        requests=chosen_ids,
        errors=fetch_errors(parsed),
        rejected=rejected_records(checked, "app_id", "request_day"),
    )


def scan_chats(
    replies: DataFrame,
    date_from: dt.date | None = None,
    date_to: dt.date | None = None,
    app_id: str | None = None,
    visitor_id: str | None = None,
) -> ReplyBatch:
    """Typed chats of the newest successful reply of every one-day request in range.

    Optional app and visitor filters compare exactly; NULL or empty means no
    filter. The result equals the union of the same scan run day by day.
    """
    batch = chosen_replies(request_window(replies, date_from, date_to, app_id))
    chats = batch.chats
    if app_id:
        chats = chats.where(F.col("appId") == F.lit(app_id))
    if visitor_id:
        chats = chats.where(F.col("visitorId") == F.lit(visitor_id))
    return ReplyBatch(chats, batch.requests, batch.errors, batch.rejected)


REQUEST_KEYS = ("response_id", "app_id", "request_day", "chat_index")


def enrich_batch(chats: DataFrame, as_of) -> DataFrame:
    """Enrich typed chats, keeping the request keys in front of the 22 stored columns."""
    return enrich_chats(chats, as_of, keep=REQUEST_KEYS)


def table_rows(records: DataFrame) -> DataFrame:
    """Accepted records as rows of the chat table, which tell the request that stored them.

    A chat may lack its ``appId`` or name another than its reply was asked for. It
    stays as sent; the next load of the same request still finds and replaces it.
    """
    account = F.col("account_id") if "account_id" in records.columns else F.lit(None).cast("string")
    return records.select(
        *STORED_COLUMNS,
        F.col("app_id").alias("request_app_id"),
        account.alias("request_account_id"),
        F.col("response_id").alias("request_response_id"),
    )


def enriched_records(parsed: DataFrame, chosen_ids: DataFrame, as_of) -> DataFrame:
    """Every record of the chosen replies in one pass, keyed like :func:`enrich_batch`.

    Accepted records are typed and enriched. Misfits have a ``reason``, with
    ``field`` and ``misfit_id`` (the chat id when readable) and no chat columns.
    """
    chosen = parsed.join(chosen_ids.select("response_id"), "response_id", "left_semi")
    checked = check_records(records(chosen))
    v = F.col("record_v")
    typed = checked.withColumn("chat", F.when(F.col("fits"), jt.typed_record(v))).withColumn(
        "misfit_id", F.when(~F.col("fits"), _readable_id(v))
    )
    misfit_keys = ("misfit_id", "field", "reason")
    chats = typed.select(*REQUEST_KEYS, *misfit_keys, *[F.col("chat")[c].alias(c) for c in RAW_COLUMNS])
    return enrich_chats(chats, as_of, keep=(*REQUEST_KEYS, *misfit_keys))


def stray_chats(chats_enriched: DataFrame) -> DataFrame:
    """Chats whose start date is missing or differs from the requested day."""
    stray = chats_enriched.where(
        F.col("chat_date").isNull() | (F.col("chat_date") != F.col("request_day"))
    )
    return stray.select(
        "response_id",
        "app_id",
        "request_day",
        "id",
        "startDate",
        "chat_date",
        F.when(F.col("chat_date").isNull(), F.lit("undated")).otherwise(F.lit("other_day")).alias("reason"),
    )


def empty_stored_batch(spark) -> DataFrame:
    """An empty batch in the 22 stored columns."""
    return spark.createDataFrame([], STORED_CHAT)


def landing_lag(parsed: DataFrame) -> DataFrame:
    """Per (app, requested day): when the first successful reply landed, relative to the day's end.

    The day ends at local midnight in the request's zone (New York when none
    is given). ``lag_hours`` is NULL while no successful reply has landed;
    ``failed_before`` counts the failed replies that landed before it.
    """
    zone = F.coalesce(F.col("time_zone"), F.lit("America/New_York"))
    # Both instants as UTC wall clock, so the difference ignores the session zone.
    day_end = F.convert_timezone(zone, F.lit("UTC"), F.date_add(F.col("date_from"), 1).cast("timestamp_ntz"))
    landed = utc_clock(F.col("fetched_at"))
    narrow = parsed.select(
        "app_id",
        F.col("date_from").alias("request_day"),
        "successful",
        day_end.alias("day_end_utc"),
        landed.alias("landed_utc"),
    )
    firsts = narrow.groupBy("app_id", "request_day").agg(
        F.first("day_end_utc").alias("day_end_utc"),
        F.min(F.when(F.col("successful"), F.col("landed_utc"))).alias("first_success_utc"),
    )
    attempts = narrow.select("app_id", "request_day", "successful", "landed_utc").join(
        firsts, ["app_id", "request_day"]
    )
    early_failure = ~F.col("successful") & (
        F.col("first_success_utc").isNull() | (F.col("landed_utc") < F.col("first_success_utc"))
    )
    per_day = attempts.groupBy("app_id", "request_day", "day_end_utc", "first_success_utc").agg(
        F.count_if(early_failure).alias("failed_before")
    )
    lag = F.timestamp_diff("SECOND", F.col("day_end_utc"), F.col("first_success_utc")) / F.lit(3600.0)
    return per_day.select(
        "app_id",
        "request_day",
        F.col("first_success_utc").alias("first_success_at_utc"),
        lag.alias("lag_hours"),
        "failed_before",
    )
