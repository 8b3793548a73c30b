"""Removing long passages that occur more than once, by a distributed suffix array.

A byte goes if it lies in a string of ``length`` bytes that starts anywhere else
too.  Sorting every suffix would do, but only few can matter:

1. Every string of ``length`` bytes is represented by its sub-string of half that
   length with the smallest hash, its anchor.  Equal strings have equal anchors,
   so only anchors that occur twice need a closer look.
2. The suffixes that start at these anchors, with the bytes before them, are
   sorted within each task and exchanged as front-coded runs: each entry stores
   only what differs from the one before it.
3. Each bucket merges its runs with a loser tree that keeps common-prefix lengths
   and never compares a known prefix again.  The merged order and its common
   prefixes, together with the bytes before the anchors, tell exactly which
   strings occur again.

Texts that are repeated as a whole are found by digest and enter step 1 once.

Runs of words are found in the same way, with a code of four bytes for each word.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.byte_hashes import FACTOR, mix, powers
from barsmith.llm.text_batches import limit_batches, slices, text_bytes
from barsmith.session import work_path

LENGTH = 400
FREQUENT = 1000
WORD_BYTES = 4
SPACES = re.compile(rb"\s+")

ANCHOR_SCHEMA = "digest binary, doc_id long, size long, grams array<long>, places array<long>"
RUN_SCHEMA = ("bucket int, prefixes array<int>, tails array<binary>, before_prefixes array<int>, "
              "before_tails array<binary>, digests array<binary>, places array<long>")


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The CRC-32 of each word as bytes, and the n + 1 offsets of the texts."""
    words = [text.encode().split() for text in texts.to_pylist()]
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
    codes = np.fromiter(map(zlib.crc32, chain.from_iterable(words)), np.uint32, ends[-1] if len(ends) else 0)
    return codes.view(np.uint8), np.concatenate([[0], ends]) * WORD_BYTES


def word_places(text: str, ranges: str) -> Column:
    """The byte ranges of texts for ranges of their word codes; each goes up to the next word."""
    @F.pandas_udf("array<struct<start:long, end:long>>")
    def places(texts: pd.Series, found: pd.Series) -> pd.Series:
        made = []
        for text, spans in zip(texts, found, strict=True):
            made.append([])
            if spans is None:
                continue
            raw = text.encode()
            starts = [word.start() for word in re.finditer(rb"\S+", raw)] + [len(raw)]
            starts[0] = 0
            for span in spans:
                # A range can reach a few bytes into the code of a word that differs.
                first, last = -(-span["start"] // WORD_BYTES), span["end"] // WORD_BYTES
                made[-1].append({"start": starts[first], "end": starts[last]})
        return pd.Series(made, dtype=object)

    return places(text, ranges)


def whole_words(raw: bytes, start: int, end: int) -> tuple[int, int]:
    """The part of a range that holds whole words only, up to the next word."""
    if start and not raw[start - 1: start].isspace():
        start = next((m.end() for m in SPACES.finditer(raw, start, end)), end)
    if end < len(raw) and not raw[end - 1: end].isspace():
        while end > start and not raw[end - 1: end].isspace():
            end -= 1
    return start, end


def spans_to_cut(raw: bytes, ranges: Iterable[dict[str, int]], least: int,
                 words: int | None) -> list[tuple[int, int]]:
    """Maximal ranges of at least ``least`` bytes, and the whole words of others that have ``words``."""
    spans: list[list[int]] = []
    for found in ranges:
        if spans and found["start"] <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], found["end"])
        else:
            spans.append([found["start"], found["end"]])
    made = []
    for start, end in spans:
        if end - start < least:
            start, end = whole_words(raw, start, end)
            if words is None or len(raw[start:end].split()) < words:
                continue
        made.append((start, end))
    return made


def sliding(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """The minimum or maximum of every ``width`` neighbours."""
    rows = -(-len(values) // width)
    padded = np.full(rows * width, values[-1], values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(rows, width)
    ahead = choose.accumulate(blocks, axis=1).reshape(-1)
    behind = choose.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    count = len(values) - width + 1
    return choose(behind[:count], ahead[width - 1: width - 1 + count])


def anchors(raw: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the anchors of all strings of ``length`` bytes within the texts.

    An anchor has half the length.  Ties are all kept.
    """
    gram = length // 2
    if len(raw) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers(FACTOR, len(raw)), out=sums[1:])
    back = powers(pow(FACTOR, -1, 1 << 64), len(raw) - gram + 1)
    hashes = mix((sums[gram:] - sums[:-gram]) * back) | np.uint64(1)
    width = length - gram + 1
    least = sliding(hashes, width, np.minimum)
    inside = np.zeros(len(raw) + 1, np.int32)
    fits = np.diff(offsets) >= length
    np.add.at(inside, offsets[:-1][fits], 1)
    np.add.at(inside, offsets[1:][fits] - length + 1, -1)
    least[np.cumsum(inside)[: len(least)] == 0] = 0
    edge = np.zeros(width - 1, np.uint64)
    highest = sliding(np.concatenate([edge, least, edge]), width, np.maximum)
    places = np.flatnonzero(highest == hashes)
    return hashes[places], places


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that agree in the first ``known`` bytes."""
    end = min(len(a), len(b))
    step = 32
    while known < end and a[known: known + step] == b[known: known + step]:
        known += step
    while known < end and a[known] == b[known]:
        known += 1
    return min(known, end)


def front_code(strings: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Common-prefix length with the string before, and the rest, for each string."""
    prefixes, tails, before = [], [], b""
    for string in strings:
        prefixes.append(common_prefix(before, string, 0))
        tails.append(string[prefixes[-1]:])
        before = string
    return prefixes, tails


def front_decode(prefixes: list[int], tails: list[bytes]) -> Iterator[bytes]:
    """The strings that were front-coded."""
    string = b""
    for prefix, tail in zip(prefixes, tails, strict=True):
        string = string[:prefix] + tail
        yield string


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, bytes, int]]:
    """Merge front-coded sorted runs: (run, entry, string, common prefix with the one before).

    A loser tree in which every loser keeps the length of the prefix that it shares
    with its winner.  A contender that shares more with the last string given out
    comes first without a comparison; equal lengths are compared from there on.
    """
    entries = [enumerate(zip(front_decode(*run), run[0], strict=True)) for run in runs]

    def following(run: int) -> tuple | None:
        found = next(entries[run], None)
        return None if found is None else (found[1][0], found[1][1], run, found[0])

    def play(one: tuple | None, other: tuple | None) -> tuple:
        """(winner, loser); contenders are (string, shared prefix, run, entry)."""
        if one is None or other is None:
            return (other, one) if one is None else (one, other)
        if one[1] != other[1]:
            return (one, other) if one[1] > other[1] else (other, one)
        shared = common_prefix(one[0], other[0], one[1])
        if one[0][shared: shared + 1] <= other[0][shared: shared + 1]:
            return one, (other[0], shared, *other[2:])
        return other, (one[0], shared, *one[2:])

    size = 1
    while size < len(runs):
        size *= 2
    losers: list[tuple | None] = [None] * size
    level = [following(r) if r < len(runs) else None for r in range(size)]
    level = [None if c is None else (c[0], 0, *c[2:]) for c in level]
    first = size // 2
    while len(level) > 1:
        winners = []
        for i in range(0, len(level), 2):
            winner, losers[first + i // 2] = play(level[i], level[i + 1])
            winners.append(winner)
        level, first = winners, first // 2
    winner = level[0]
    while winner is not None:
        string, shared, run, entry = winner
        yield run, entry, string, shared
        winner, node = following(run), (size + run) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def repeated_range(shared: np.ndarray, before: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """For sorted suffixes: the least and greatest number of bytes before it at which a repeated string starts.

    ``shared`` is each suffix's common prefix with the one above; ``before`` are the
    reversed bytes that precede each.  A string that starts d bytes before the
    anchor occurs again if another suffix agrees in length - d bytes after the
    anchor and in d bytes before it.  The least is -1 where nothing is repeated.
    """
    count, reach = len(shared), length - length // 2
    sizes = np.fromiter(map(len, before), np.int64, count)
    table = np.frombuffer(b"".join(b.ljust(reach, b"\0") for b in before), np.uint8).reshape(count, reach)
    least, greatest = np.full(count, -1), np.full(count, -1)
    same_before = np.zeros(count, np.int64)
    live = np.arange(count)
    for d in range(reach + 1):
        if d:
            live = live[sizes[live] >= d]
            if len(live) < 2:
                break
            same_before[live] = np.unique(same_before[live] * 256 + table[live, d - 1], return_inverse=True)[1]
        same_after = np.cumsum(shared < length - d)
        _, groups, members = np.unique(same_after[live] * (count + 1) + same_before[live],
                                       return_inverse=True, return_counts=True)
        again = live[members[groups] > 1]
        least[again] = np.where(least[again] < 0, d, least[again])
        greatest[again] = d
        # Who agrees with nobody in d bytes before the anchor and the anchor itself never will again.
        _, groups, members = np.unique(
            np.cumsum(shared < length - reach)[live] * (count + 1) + same_before[live],
            return_inverse=True, return_counts=True)
        live = live[members[groups] > 1]
    return least, greatest


def plain_text(text_col: str) -> Column:
    """The text, empty where it is null."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def same_text(docs: DataFrame, id_col: str, other: DataFrame, other_id: str) -> Column:
    """Join condition on digest and id; the id spreads the copies of one text over all tasks."""
    return (docs["digest"] == other["digest"]) & docs[id_col].eqNullSafe(other[other_id])


def repeated_spans(docs: DataFrame, id_col: str, text_col: str, length: int = LENGTH,
                   read: Callable = text_bytes) -> DataFrame:
    """(digest, doc_id, spans): the removed byte ranges of each document that has any.

    ``docs`` has the text's digest, the text and the id; ``read`` gives the bytes that are
    compared.  All columns of ``docs`` are shuffled here, so that Spark uses this shuffle again
    when the caller joins the ranges to the documents.
    """
    spark = docs.sparkSession
    path = work_path(spark, "passages", unique=True)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    reach = length - length // 2

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                raw, offsets = read(part.column("text"))
                hashes, places = anchors(raw, offsets, length)
                firsts = np.searchsorted(places, offsets)
                places = places - np.repeat(offsets[:-1], np.diff(firsts))
                lists = pa.array(firsts, pa.int32())
                yield pa.RecordBatch.from_arrays([
                    part.column("digest"), part.column("doc_id"), pa.array(np.diff(offsets)),
                    pa.ListArray.from_arrays(lists, pa.array(hashes.view(np.int64))),
                    pa.ListArray.from_arrays(lists, pa.array(places))],
                    names=["digest", "doc_id", "size", "grams", "places"])

    (docs.select("digest", F.col(id_col).cast("long").alias("doc_id"), plain_text(text_col).alias("text"))
     .mapInArrow(find, ANCHOR_SCHEMA).write.parquet(path))
    found = spark.read.schema(ANCHOR_SCHEMA).parquet(path)
    texts = found.groupBy("digest").agg(F.count("*").alias("copies"), F.min("doc_id").alias("keeper"),
                                        F.max("size").alias("size"))
    whole = texts.where((F.col("copies") > 1) & (F.col("size") >= length)).select(
        "digest", F.lit(0).cast("long").alias("start"), F.col("size").alias("end"))

    listed = (found.join(texts.select("digest", "keeper"), "digest")
              .where(F.col("doc_id").eqNullSafe(F.col("keeper")))
              .select("digest", F.explode(F.arrays_zip("grams", "places")).alias("anchor"))
              .select("digest", "anchor.grams", "anchor.places"))
    again = listed.groupBy("grams").agg(F.count("*").alias("n")).where("n > 1")
    # The most frequent anchors, a fixed number, are known to occur again.  Their rows
    # are spread by a hash of their own, so no anchor brings its rows into one task.
    frequent = again.orderBy(F.desc("n")).limit(FREQUENT).select("grams", F.lit(True).alias("frequent"))
    spread = F.when(F.col("frequent"), F.xxhash64("digest", "places")).otherwise(F.col("grams"))
    found_again = again.select(F.col("grams").alias("key"), F.lit(True).alias("again"))
    wanted = (listed.join(F.broadcast(frequent), "grams", "left").withColumn("key", spread)
              .join(found_again, "key", "left").where("frequent or again").groupBy("digest")
              .agg(F.collect_list(F.struct("places", "grams")).alias("wanted"))
              .join(texts.select("digest", "keeper"), "digest"))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                entries: dict[int, list] = {}
                texts, offsets = read(part.column("text"))
                for digest, chosen, start, end in zip(*(part.column(n).to_pylist() for n in (
                        "digest", "wanted")), offsets[:-1], offsets[1:], strict=True):
                    raw = texts[start:end].tobytes()
                    for anchor in chosen:
                        at = anchor["places"]
                        entries.setdefault(anchor["grams"] % buckets, []).append(
                            (raw[at: at + length], raw[max(0, at - reach): at][::-1], digest, at))
                for bucket, run in entries.items():
                    run.sort()
                    after, before, digests, places = zip(*run, strict=True)
                    columns = [bucket, *front_code(after), *front_code(before), digests, places]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([value], kind) for value, kind in zip(columns, (
                            pa.int32(), pa.list_(pa.int32()), pa.list_(pa.binary()), pa.list_(pa.int32()),
                            pa.list_(pa.binary()), pa.list_(pa.binary()), pa.list_(pa.int64())), strict=True)],
                        names=["bucket", "prefixes", "tails", "before_prefixes", "before_tails", "digests",
                               "places"])

    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        coded = [(p.tolist(), t.tolist()) for p, t in zip(rows["prefixes"], rows["tails"], strict=True)]
        before = [list(front_decode(p.tolist(), t.tolist())) for p, t in zip(
            rows["before_prefixes"], rows["before_tails"], strict=True)]
        order = [(run, entry, shared) for run, entry, _, shared in merge_runs(coded)]
        least, greatest = repeated_range(np.array([shared for _, _, shared in order]),
                                         [before[run][entry] for run, entry, _ in order], length)
        places = np.array([rows["places"].iloc[run][entry] for run, entry, _ in order])
        kept = np.flatnonzero(least >= 0)
        return pd.DataFrame({"digest": [rows["digests"].iloc[order[i][0]][order[i][1]] for i in kept.tolist()],
                             "start": (places - greatest)[kept], "end": (places - least + length)[kept]})

    spans = (docs.join(wanted, same_text(docs, id_col, wanted, "keeper"))
             .select(docs["digest"], "wanted", F.col(text_col).cast("string").alias("text"),
                     *(name for name in docs.columns if name not in ("digest", text_col)))
             .mapInArrow(runs, RUN_SCHEMA)
             .groupBy("bucket").applyInPandas(combine, "digest binary, start long, end long"))
    by_text = (spans.union(whole).groupBy("digest")
               .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")))
    return found.select("digest", "doc_id").distinct().join(by_text, "digest")


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, text_col: str = "text",
                             id_col: str = "doc_id", into: str = "passages",
                             words: int | None = None, least: int | None = None,
                             least_words: int | None = None, as_text: bool = False) -> DataFrame:
    """The documents with a struct column ``into``: kept, n_bytes, n_removed, n_spans.

    ``kept`` is the UTF-8 text without any byte that lies in a string of ``length``
    bytes which also starts anywhere else, in the same text or another; it is binary
    because a cut can go through a character.  ``as_text`` leaves out bytes that are no
    whole character and gives a string.  All strings are judged on the input.
    With ``words``, every run of so many words that starts anywhere else goes too,
    whatever its length and the white space in it; this takes a second search.
    With ``least`` or ``least_words``, a run of such strings only goes if it has so many bytes
    or whole words; of a shorter run than ``least``, only whole words go.
    Null texts count as empty.  Texts shorter than ``length`` stay whole.  Repeated
    rows of longer texts lose everything.  A column with the name ``into`` is
    replaced; the others stay.
    """
    limit_batches(docs.sparkSession)
    row = docs.drop(into)
    # Numbered names cannot clash with the columns added here.
    names = [f"c{i}" for i in range(len(row.columns))]
    places = dict(zip(row.columns, names, strict=True))
    text = plain_text(places[text_col])
    # Never null, so that both joins of the texts can share one shuffle.
    digest = F.coalesce(F.substring(F.unhex(F.sha2(text, 256)), 1, 16), F.lit(b""))
    held = row.toDF(*names).select("*", digest.alias("digest"))
    spans = repeated_spans(held, places[id_col], places[text_col], length)

    @F.pandas_udf(f"struct<kept:{'string' if as_text else 'binary'}, n_bytes:long, n_removed:long, n_spans:long>")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        made = []
        for text, ranges in zip(texts, found, strict=True):
            raw, kept, done = text.encode(), [], 0
            gone = spans_to_cut(raw, ranges if ranges is not None else (), least or 0, least_words)
            for start, end in gone:
                kept.append(raw[done:start])
                done = end
            left = b"".join([*kept, raw[done:]])
            made.append((left.decode(errors="ignore") if as_text else left, len(raw), len(raw) - len(left),
                         len(gone)))
        return pd.DataFrame(made, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    # Not deterministic in name only: a filter on the result then doesn't run the function again.
    found, gone = held.join(spans, same_text(held, places[id_col], spans, "doc_id"), "left"), F.col("spans")
    found = found.withColumn("text", text)
    if words is not None:
        runs = (repeated_spans(held, places[id_col], places[text_col], words * WORD_BYTES, word_codes)
                .withColumnRenamed("spans", "word_spans"))
        found = found.join(runs, same_text(held, places[id_col], runs, "doc_id"), "left")
        gone = F.sort_array(F.concat(F.coalesce(gone, F.array()), word_places("text", "word_spans")))
    return found.select(*[F.col(new).alias(old) for old, new in places.items()],
                        cut.asNondeterministic()("text", gone).alias(into))
