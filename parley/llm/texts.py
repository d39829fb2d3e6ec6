"""Helpers that the text operators share: whole texts in, one struct per text out.

Texts travel to Python in Arrow batches and each one is processed whole. Word
hashes and rolling digests are numpy arrays of unsigned 64-bit integers, so a
text of any length costs a few vector operations rather than a loop.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from parley.plans.scratch import checkpoint_root

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
#: Maps every ASCII byte that is not a digit or letter to a space and A-Z to a-z.
_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


#: Bytes of text whose results are held together.
SLICE_BYTES = 2_000_000


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in order, few enough at a time that their results take little room."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    begin = 0
    while begin < len(texts):
        before = int(ends[begin - 1]) if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, before + SLICE_BYTES)))
        yield texts.slice(begin, end - begin)
        begin = end


def per_batch(function: Callable[[list], Sequence], returns: str, raw: bool = False) -> Callable[[Column], Column]:
    """A column function that applies ``function`` to lists of texts (NULL reads as empty).

    ``function`` returns one sequence of values per field of the ``returns``
    struct. With ``raw`` it gets the texts' UTF-8 bytes instead of strings.
    """
    struct = T.StructType.fromDDL(returns)
    fields = to_arrow_type(struct)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            if raw:
                texts = texts.cast(pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary())
            for part in slices(texts):
                columns = function([t or (b"" if raw else "") for t in part.to_pylist()])
                yield pa.StructArray.from_arrays(
                    [pa.array(values, f.type) for values, f in zip(columns, fields, strict=True)], fields=list(fields)
                )

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, struct)


def per_text(function: Callable[[str], tuple], returns: str, raw: bool = False) -> Callable[[Column], Column]:
    """Like :func:`per_batch`, for a ``function`` of one text that returns one value per field."""
    width = len(T.StructType.fromDDL(returns))
    return per_batch(lambda texts: list(zip(*map(function, texts), strict=True)) or [[]] * width, returns, raw)


def alphanumeric_words(text: bytes) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, with A-Z lower-cased."""
    return text.translate(_PLAIN).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


@lru_cache(maxsize=1)
def _powers(capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd step and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(_STEP), -1, 1 << 64))
    out = []
    for base in (_STEP, inverse):
        powers = np.full(capacity, base, np.uint64)
        powers[0] = 1
        out.append(np.cumprod(powers, dtype=np.uint64))
    return out[0], out[1]


def run_digests(hashes: np.ndarray, size: int) -> np.ndarray:
    """A digest of every run of ``size`` consecutive hashes, equal for equal runs."""
    n = len(hashes)
    if n < size:
        return np.empty(0, np.uint64)
    power, inverse = _powers(max(1 << 16, 1 << n.bit_length()))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * power[:n], out=sums[1:])
    return mixed((sums[size:] - sums[:-size]) * inverse[: n - size + 1])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of each value over all of its bits (one to one)."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(32))


def sliding(values: np.ndarray, size: int, reduce: Callable = np.minimum) -> np.ndarray:
    """The least (or greatest) of every ``size`` consecutive values, by doubling."""
    done = 1
    while done * 2 <= size:
        values = reduce(values[:-done], values[done:])
        done *= 2
    return reduce(values[: len(values) - (size - done)], values[size - done :]) if done < size else values


class KeySet:
    """A set of 64-bit keys that looks up whole arrays at once."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = np.unique(keys)
        self.mask = np.uint64((1 << max(10, (8 * len(self.keys)).bit_length())) - 1)
        self.seen = np.zeros(int(self.mask) + 1, bool)
        self.seen[self.keys & self.mask] = True

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``wanted`` whose key is in the set, and each key's rank."""
        at = np.flatnonzero(self.seen[wanted & self.mask])
        rank = np.searchsorted(self.keys, wanted[at])
        rank[rank == len(self.keys)] = 0
        same = self.keys[rank] == wanted[at] if len(self.keys) else np.zeros(len(at), bool)
        return at[same], rank[same]


def checkpointed(frame: DataFrame) -> DataFrame:
    """Cut the frame's lineage in the cluster's shared checkpoint folder."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def ascii_lower(text: str) -> str:
    """The text with A-Z lower-cased where that alone keeps every character's place."""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(c.lower() if c.isascii() else c for c in text)


def listed(spans: list[tuple[str, int, int]]) -> str:
    """Spans as ``kind:start:end``, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def join_hot(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Join on ``keys`` so that adaptive execution can split a key that many rows share.

    It only splits shuffles that stand right below the join. An aggregate over the same
    keys would share its shuffle with the join; one more key gives the join its own.
    """
    own = F.xxhash64(*keys)
    return left.withColumn("_key", own).join(right.withColumn("_key", own), [*keys, "_key"]).drop("_key")
