"""Short digests of texts whose difference tells how alike the texts are.

A digest counts the text's hashed byte triplets in buckets, encodes for each
bucket in which quartile of all buckets its count lies, and adds the length
on a logarithmic scale. Alike texts have alike counts, so their digests
differ in few places.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 1024  # a power of two
# Mean step between the quartile codes of two unrelated texts; that and more counts as no likeness.
UNRELATED_STEP = 1.0
LENGTH_STEPS_PER_DOUBLING = 8


def quartile_digest(text: str) -> str:
    """Hexadecimal digest: one byte for the length, then two bits for each bucket.

    Equal texts have equal digests. Texts under three bytes have no triplets
    and differ in the length alone.
    """
    data = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    length = min(255, round(LENGTH_STEPS_PER_DOUBLING * math.log2(len(data) + 1)))
    triplets = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    # Multiplicative hashing: the top bits of the product choose the bucket.
    bits = BUCKETS.bit_length() - 1
    counts = np.bincount((triplets * np.uint32(2654435761)) >> np.uint32(32 - bits), minlength=BUCKETS)
    codes = np.searchsorted(np.sort(counts)[[BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4]], counts).astype(np.uint8)
    return bytes([length, *(codes.reshape(-1, 4) @ np.array([64, 16, 4, 1], np.uint8))]).hex()


def likeness(a: str, b: str) -> float:
    """1 for equal digests, falling to 0 as quartile codes and lengths move apart."""
    x, y = (np.frombuffer(bytes.fromhex(d), np.uint8) for d in (a, b))
    codes = [(d[1:, None] >> np.array([6, 4, 2, 0], np.uint8)) & 3 for d in (x, y)]
    step = np.abs(codes[0].astype(np.int8) - codes[1].astype(np.int8)).mean()
    octaves = max(0, abs(int(x[0]) - int(y[0])) / LENGTH_STEPS_PER_DOUBLING - 1)
    return max(0.0, 1.0 - step / UNRELATED_STEP - octaves / 8)


def digest_of(text: Column) -> Column:
    """The digest of a text column; a null text counts as empty."""
    @F.pandas_udf("string")
    def digests(texts: pd.Series) -> pd.Series:
        return texts.map(quartile_digest)

    return digests(F.coalesce(text, F.lit("")))


def likeness_of(a: Column, b: Column) -> Column:
    """The likeness, from 0 to 1, of two columns of digests; null if either is null."""
    @F.pandas_udf("double")
    def scores(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([None if p is None or q is None else likeness(p, q) for p, q in zip(x, y)], dtype="float64")

    return scores(a, b)
