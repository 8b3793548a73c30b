"""Finding benchmark passages in documents with Wu-Manber multi-pattern search.

Texts are reduced to lower-case words.  Every run of ``window`` words of a
benchmark item is a search string.  The search looks at one block of bytes at a
time: a shift table says how far the next possible match is, so most of the text
is skipped.  Where the shift is zero, the block's hash selects the few search
strings that end in it, and direct comparison confirms an occurrence.

The search runs in many lanes of a text slice at once, as numpy operations.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.text_batches import series_slices, text_bytes

WINDOW = 10
PASS_BYTES = 32_000_000
BLOCK, TABLE_BITS, LANE = 8, 20, 2048
SPACE, BREAK = 32, 10

FOUND_TYPE = ("struct<n_words:long, hit_starts:array<long>, hit_ends:array<long>, "
              "items:array<string>>")

# Word characters: digits, letters and everything outside ASCII; A-Z become a-z.
NORMAL = np.full(256, SPACE, np.uint8)
NORMAL[48:58] = np.arange(48, 58)
NORMAL[65:91] = np.arange(97, 123)
NORMAL[97:123] = np.arange(97, 123)
NORMAL[128:] = np.arange(128, 256)


def normal_words(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts as lower-case words with single spaces, each after a break; positions of the breaks."""
    text = np.insert(NORMAL[raw], offsets, BREAK)
    breaks = offsets + np.arange(len(offsets))
    word = text > SPACE
    keep = word.copy()
    keep[1:] |= word[:-1]
    keep[breaks] = True
    return text[keep], np.cumsum(keep)[breaks] - 1


def search_strings(text: str, window: int = WINDOW) -> list[bytes]:
    """All runs of ``window`` words of an item; a shorter item is one string, an empty one none."""
    raw = np.frombuffer(text.encode(), np.uint8)
    words = normal_words(raw, np.array([0, len(raw)]))[0].tobytes().split()
    return [b" ".join(words[i: i + window]) for i in range(max(1, len(words) - window + 1))] if words else []


class StringGroup:
    """Shift table and hash buckets of search strings whose lengths are alike."""

    def __init__(self, strings: list[bytes]) -> None:
        self.strings = strings
        self.least = min(map(len, strings))
        self.block = min(BLOCK, self.least)
        self.mask = np.uint64(2 ** (8 * self.block) - 1)
        self.shift = np.full(1 << TABLE_BITS, self.least - self.block + 1, np.int32)
        heads = np.frombuffer(b"".join(s[: self.least] for s in strings) + bytes(8), np.uint8)
        for end in range(self.block, self.least + 1):
            at = np.arange(len(strings)) * self.least + end - self.block
            codes = self.codes(heads, at)
            self.shift[codes] = np.minimum(self.shift[codes], self.least - end)
        self.buckets = defaultdict(list)
        for code, string in zip(codes.tolist(), strings, strict=True):
            self.buckets[code].append(string)

    def codes(self, text: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Hashes of the blocks that start at the given positions."""
        words = np.lib.stride_tricks.as_strided(text[:8].view("<u8"), (len(text) - 7,), (1,))
        mixed = (words[at] & self.mask) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def find(self, text: np.ndarray, raw: bytes) -> Iterator[tuple[int, bytes]]:
        """(position, string) of every occurrence between word ends; ``text`` has 8 spare bytes."""
        last = len(raw) - self.least
        at = np.arange(0, max(last + 1, 0), LANE)
        stop = np.minimum(at + LANE, last + 1)
        while len(at):
            codes = self.codes(text, at + self.least - self.block)
            shift = self.shift[codes]
            for i in np.flatnonzero(shift == 0).tolist():
                start = int(at[i])
                if start and raw[start - 1] > SPACE:
                    continue
                for string in self.buckets.get(int(codes[i]), ()):
                    end = start + len(string)
                    if raw.startswith(string, start) and text[end] <= SPACE:
                        yield start, string
            at = at + np.maximum(shift, 1)
            live = at < stop
            at, stop = at[live], stop[live]


def string_groups(strings: list[bytes]) -> list[StringGroup]:
    """Strings grouped by length (powers of two up to 32), so short ones don't shorten all shifts."""
    by_size = defaultdict(list)
    for string in strings:
        by_size[min(len(string).bit_length(), 6)].append(string)
    return [StringGroup(group) for group in by_size.values()]


def benchmark_passes(benchmark: DataFrame, id_col: str, text_col: str, window: int,
                     limit: int = PASS_BYTES) -> Iterator[dict[bytes, list[str]]]:
    """Search strings with the ids of their items, in parts of about ``limit`` bytes.

    Items are read one partition at a time.
    """
    owners: dict[bytes, list[str]] = {}
    size, passes = 0, 0
    rows = benchmark.select(F.col(id_col).cast("string"), F.col(text_col).cast("string"))
    for item, text in rows.toLocalIterator():
        for string in search_strings(text or "", window):
            if string not in owners:
                owners[string] = []
                size += len(string)
            if item is not None and item not in owners[string]:
                owners[string].append(item)
        if size >= limit:
            yield owners
            owners, size, passes = {}, 0, passes + 1
    if owners or not passes:
        yield owners


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans without overlap."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                            item_id_col: str = "item_id", item_text_col: str = "text",
                            window: int = WINDOW, into: str = "passages") -> DataFrame:
    """The documents with a column ``into`` that says which words are benchmark passages.

    It holds ``n_words``, ``hit_starts`` and ``hit_ends`` (for each run of hit
    words the numbers of the first word and of the one after the last) and
    ``items``, the ids of the items found.  Null and empty texts have no words.
    Repeated items count once; an item without id marks words but is not listed.
    An empty benchmark finds nothing.  A column that has the name ``into`` already
    is replaced; all others stay.

    The benchmark is broadcast in parts of bounded size, one after another;
    documents are never shuffled.
    """
    spark = docs.sparkSession

    def scan(owners):
        @F.pandas_udf(FOUND_TYPE)
        def run(texts: pd.Series, found: pd.DataFrame) -> pd.DataFrame:
            strings = owners.value
            groups = string_groups(list(strings))
            starts, ends, items = (found[n].map(list).tolist() for n in ("hit_starts", "hit_ends", "items"))
            counts, first = [], 0
            for part in series_slices(texts):
                last = first + len(part)
                counts += scan_slice(part, groups, strings, starts, ends, items, first)
                first = last
            return pd.DataFrame({"n_words": counts, "hit_starts": starts, "hit_ends": ends,
                                 "items": items})
        return run

    found = F.struct(F.lit(0).cast("long").alias("n_words"), *(
        F.array().cast(f"array<{kind}>").alias(name)
        for name, kind in (("hit_starts", "long"), ("hit_ends", "long"), ("items", "string"))))
    for owners in benchmark_passes(benchmark, item_id_col, item_text_col, window):
        search = scan(spark.sparkContext.broadcast(owners))
        found = search(F.col(text_col).cast("string"), found)
    return docs.withColumn(into, found)


def scan_slice(texts: pa.Array, groups: list[StringGroup], owners: dict[bytes, list[str]],
               starts: list, ends: list, items: list, first_row: int) -> list[int]:
    """Add the occurrences in a slice of texts to the rows from ``first_row`` on; the word counts."""
    text, breaks = normal_words(*text_bytes(texts))
    raw = text.tobytes()
    text = np.concatenate([text, np.zeros(8, np.uint8)])
    first = np.flatnonzero((text[1:] > SPACE) & (text[:-1] <= SPACE)) + 1
    before = np.searchsorted(first, breaks)
    spans, found = defaultdict(list), defaultdict(set)
    for group in groups:
        for at, string in group.find(text, raw):
            doc = int(np.searchsorted(breaks, at, side="right")) - 1
            word = int(np.searchsorted(first, at)) - int(before[doc])
            spans[doc].append((word, word + string.count(b" ") + 1))
            found[doc].update(owners[string])
    for doc, new in spans.items():
        row = first_row + doc
        merged = merge_spans(new + list(zip(starts[row], ends[row], strict=True)))
        starts[row], ends[row] = map(list, zip(*merged, strict=True))
        items[row] = sorted(found[doc] | set(items[row]))
    return np.diff(before).tolist()


def contamination_report(found: DataFrame, id_col: str = "doc_id",
                         passages: str = "passages") -> DataFrame:
    """Counts for each document, and a SHA-256 digest of the sorted ids of the items found."""
    items = F.col(f"{passages}.items")
    hit = F.aggregate(F.zip_with(f"{passages}.hit_starts", f"{passages}.hit_ends", lambda a, b: b - a),
                      F.lit(0).cast("long"), lambda total, n: total + n)
    return found.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(f"{passages}.n_words").alias("n_words"),
        hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array(items), ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"))
