"""Bottom-k sketches of word shingles: small fingerprints of documents of any size.

A fingerprint holds the k smallest different hashes of a text's shingles (runs
of five words).  Two fingerprints merge into the fingerprint of both texts
together.  From fingerprints alone one can estimate how much two documents
resemble each other, how much of one lies in the other, and how many different
shingles a document has.
"""

from __future__ import annotations

import base64

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from barsmith.llm.byte_hashes import FACTOR, mix, range_hashes
from barsmith.llm.text_batches import series_slices, text_bytes

SIZE = 128
SHINGLE_WORDS = 5
HASH_BYTES = 6
HASHES = 1 << (8 * HASH_BYTES)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def text_sketches(raw: np.ndarray, offsets: np.ndarray, size: int = SIZE,
                  shingle: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The ``size`` smallest different shingle hashes of each text, in rising order.

    Letters A-Z count as a-z.  A text of fewer words than a shingle has is one
    shingle; a text without words has none.
    """
    text = _LOWER[np.insert(raw, offsets, 32)]
    places = offsets + np.arange(len(offsets))
    space = _IS_SPACE[text]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    words = range_hashes(text, starts, ends)
    first = np.searchsorted(starts, places)
    whole = words.copy()
    for step in range(1, shingle):
        whole[:-step] = whole[:-step] * np.uint64(FACTOR) + words[step:]
    whole = mix(whole) >> np.uint64(64 - 8 * HASH_BYTES)
    found = []
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if end - begin >= shingle:
            values = whole[begin: end - shingle + 1]
        else:
            joined = 0
            for word in words[begin:end].tolist():
                joined = (joined * FACTOR + word + 1) % (1 << 64)
            values = mix(np.array([joined] * (end > begin), np.uint64)) >> np.uint64(16)
        if len(values) > 4 * size:
            # Repeated shingles share a hash, so more than ``size`` values may be needed.
            least = np.unique(np.partition(values, 2 * size)[: 2 * size])
            values = least if len(least) >= size else values
        found.append(np.unique(values)[:size])
    return found


def to_text(sketch: np.ndarray) -> str:
    """A fingerprint as a string."""
    return base64.b64encode(sketch.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    """The hashes of a fingerprint."""
    packed = np.frombuffer(base64.b64decode(fingerprint), np.uint8).reshape(-1, HASH_BYTES)
    return np.pad(packed, ((0, 0), (2, 0))).reshape(-1).view(">u8").astype(np.uint64)


def merge(one: np.ndarray, other: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The sketch of two texts together."""
    return np.union1d(one, other)[:size]


def resemblance(one: np.ndarray, other: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of common shingles among all of both texts; 1 for two texts without words."""
    both = merge(one, other, size)
    if len(both) == 0:
        return 1.0
    return float((np.isin(both, one) & np.isin(both, other)).mean())


def distinct_shingles(sketch: np.ndarray, size: int = SIZE) -> float:
    """Estimated number of different shingles; exact below ``size``."""
    if len(sketch) < size:
        return float(len(sketch))
    return (size - 1) * HASHES / (float(sketch[-1]) + 1)


def containment(one: np.ndarray, other: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of the first text's shingles that the second one has; 1 if it has none."""
    if len(one) == 0:
        return 1.0
    common = resemblance(one, other, size) * distinct_shingles(merge(one, other, size), size)
    return min(1.0, common / distinct_shingles(one, size))


@F.pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """The fingerprint of every whole text; null texts count as empty, with an empty fingerprint.

    Equal texts have equal fingerprints.
    """
    made = [to_text(sketch) for part in series_slices(texts)
            for sketch in text_sketches(*text_bytes(part))]
    return pd.Series(made, dtype=object)


@F.pandas_udf(DoubleType())
def likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    """Estimated resemblance of two fingerprint columns, from 0 to 1; null counts as no words."""
    return pd.Series([resemblance(from_text(a or ""), from_text(b or ""))
                      for a, b in zip(one, other, strict=True)], dtype="float64")
