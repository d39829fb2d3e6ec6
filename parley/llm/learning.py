"""Which labelled rows a model may learn from, and a bounded sample of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(doc_id: str, divisor: int) -> Column:
    """The remainder of the CRC-32 of the id's text, which deals rows into folds."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % divisor


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows at most, the same ones every time, chosen by the hash of ``key``."""
    share = min(1.0, most / max(rows.count(), 1))
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) < int(share * 1_000_000))
