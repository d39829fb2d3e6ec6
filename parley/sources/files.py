"""Readers of the landed tables, each with its declared schema.

Declaring the schema keeps reads from inferring anything and lets the Parquet
scan map columns by name, prune the unused ones and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parley.schemas import ACCOUNT_REPLIES, ERASURE_REQUESTS, LOAD_RUNS, RAW_CHAT, REPLIES

CHAT_EXPORT = "chat_records"
REPLY_LOG = "chat_responses"
LOAD_LOG = "load_runs"
ACCOUNT_REPLY_LOG = "range_responses"
ERASURE_LOG = "erasure_requests"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_glob(data_dir: str, name: str) -> str:
    """A glob matching exactly one landed table file.

    File streams watch a folder or a glob; a one-alternative group makes the
    glob match just this table while its folder stays the base path.
    """
    return f"{data_dir.rstrip('/')}/{{{name}}}.parquet"


def read_chat_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vendor's raw chat export: one row per exported chat, in the nested shape."""
    return spark.read.schema(RAW_CHAT).parquet(table_path(data_dir, CHAT_EXPORT))


def read_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed replies of the chats endpoint: one row per reply."""
    return spark.read.schema(REPLIES).parquet(table_path(data_dir, REPLY_LOG))


def read_load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load-request log: one row per requested load."""
    return spark.read.schema(LOAD_RUNS).parquet(table_path(data_dir, LOAD_LOG))


def read_account_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed replies to requests for a whole account and a range of days."""
    return spark.read.schema(ACCOUNT_REPLIES).parquet(table_path(data_dir, ACCOUNT_REPLY_LOG))


def read_erasure_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors who asked for their chats to be deleted."""
    return spark.read.schema(ERASURE_REQUESTS).parquet(table_path(data_dir, ERASURE_LOG))
