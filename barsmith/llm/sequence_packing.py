"""Packing tokenized documents into fixed-length training sequences.

Documents longer than a sequence are cut into full pieces; everything shorter
stays whole.  The short pieces are packed by a grouping genetic algorithm:

- A solution is a set of bins (sequences).  Crossover injects whole well-filled
  bins of one parent into the other, removes the bins that now hold a document
  twice, and puts the displaced documents back by best fit.
- Pieces are dealt into groups of bounded size, and several islands evolve a
  population for each group in parallel.  After each epoch an island sends its
  best solution to the next one.

A solution only names lengths, so islands exchange small arrays, never texts.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.text_batches import id_and_text, slices
from barsmith.llm.tokenize_texts import ENCODED_BYTES, END_ID, FEW_BYTES, KEPT, REMEMBER, encoder_for
from barsmith.session import work_path

CAPACITY = 2048
GROUP_PIECES = 6000
ISLANDS = 3
EPOCHS = 2
POPULATION = 4
GENERATIONS = 6

PIECE_SCHEMA = ("doc_id long, piece long, start long, length long, ids_crc32 long, "
                "task long, row long")


def cut_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY,
               id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID,
               remember: int = REMEMBER) -> DataFrame:
    """Token pieces of whole texts: doc_id, piece, start, length, ids_crc32.

    A document of at most ``capacity`` tokens is one piece.  A longer one is cut
    into full pieces, the first of which takes the remainder.  Null texts count
    as empty and give one piece that holds the end id.  ``task`` and ``row``
    tell rows with equal ids apart.
    """
    limit = FEW_BYTES if remember < KEPT else ENCODED_BYTES

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with encoder_for(tokenizer_json, remember) as encoder:
            yield from pieces(encoder, batches)

    def pieces(encoder, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in slices(batch, limit=limit):
                ids, offsets = encoder.encode(part.column("text"), end_id)
                sizes = np.diff(offsets)
                counts = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), counts)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
                first = sizes - (counts - 1) * capacity
                start = np.where(piece == 0, 0, first[doc] + (piece - 1) * capacity)
                length = np.where(piece == 0, first[doc], capacity)
                raw = memoryview(ids.astype("<u4").tobytes())
                begin = offsets[:-1][doc] + start
                checks = [zlib.crc32(raw[4 * b: 4 * (b + n)])
                          for b, n in zip(begin.tolist(), length.tolist(), strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id").take(pa.array(doc)),
                    "piece": pa.array(piece, pa.int64()), "start": pa.array(start, pa.int64()),
                    "length": pa.array(length, pa.int64()), "ids_crc32": pa.array(checks, pa.int64()),
                    "task": pa.array(np.full(len(doc), task), pa.int64()),
                    "row": pa.array(made + np.arange(len(doc)), pa.int64())})
                made += len(doc)

    return id_and_text(docs, id_col, text_col).mapInArrow(cut, PIECE_SCHEMA)


def best_fit(bins: np.ndarray, lengths: np.ndarray, loose: np.ndarray, capacity: int) -> np.ndarray:
    """Put each loose document, in the order given, into the fullest bin that still has room.

    ``bins`` holds the bin of every other document (-1 for loose ones).
    """
    bins = bins.copy()
    placed = bins >= 0
    fill = np.bincount(bins[placed], weights=lengths[placed]).astype(np.int64)
    used = np.flatnonzero(fill)
    room = sorted(zip((capacity - fill[used]).tolist(), used.tolist(), strict=True))
    new = len(fill)
    for item, length in zip(loose.tolist(), lengths[loose].tolist(), strict=True):
        at = bisect_left(room, (length, -1))
        if at == len(room):
            left, number, new = capacity, new, new + 1
        else:
            left, number = room.pop(at)
        bins[item] = number
        if left > length:
            insort(room, (left - length, number))
    return np.unique(bins, return_inverse=True)[1].astype(np.int32)


def fitness(bins: np.ndarray, lengths: np.ndarray) -> tuple[int, float]:
    """Fewer bins first, then unevenly filled ones, which leave room for more."""
    fill = np.bincount(bins, weights=lengths)
    return -len(fill), float(np.square(fill).sum())


def cross(receiver: np.ndarray, donor: np.ndarray, lengths: np.ndarray, capacity: int,
          rng: np.random.Generator) -> np.ndarray:
    """A child that keeps whole well-filled bins of the donor and what it can of the receiver."""
    fill = np.bincount(donor, weights=lengths)
    good = np.flatnonzero(fill >= np.quantile(fill, 0.5))
    chosen = np.zeros(len(fill), bool)
    chosen[rng.choice(good, max(1, len(good) // 4), replace=False)] = True
    injected = chosen[donor]
    broken = np.zeros(int(receiver.max()) + 1, bool)
    broken[receiver[injected]] = True
    child = np.where(injected, donor + len(broken), np.where(broken[receiver], -1, receiver))
    loose = np.flatnonzero(child < 0)
    return best_fit(child, lengths, loose[np.argsort(-lengths[loose], kind="stable")], capacity)


def evolve(lengths: np.ndarray, population: list[np.ndarray], capacity: int, seed: int,
           size: int = POPULATION, generations: int = GENERATIONS) -> list[np.ndarray]:
    """Some generations of one island; the best solution comes first.

    An empty population starts with best fit by falling length and with
    disturbed orders of it.  Evolution ends early at the least possible number
    of bins.
    """
    rng = np.random.default_rng(seed)
    least = math.ceil(int(lengths.sum()) / capacity)
    population = sorted(population, key=lambda b: fitness(b, lengths), reverse=True)
    while len(population) < size and (not population or population[0].max() + 1 > least):
        noise = rng.normal(0, 0.1 * capacity * len(population), len(lengths)) if population else 0
        order = np.argsort(noise - lengths, kind="stable")
        population.append(best_fit(np.full(len(lengths), -1), lengths, order, capacity))
        population.sort(key=lambda b: fitness(b, lengths), reverse=True)
    for _ in range(generations):
        if population[0].max() + 1 <= least:
            break
        one, two = rng.choice(len(population), 2, replace=False)
        population += [cross(population[one], population[two], lengths, capacity, rng),
                       cross(population[two], population[one], lengths, capacity, rng)]
        population = sorted(population, key=lambda b: fitness(b, lengths), reverse=True)[:size]
    return population[:size]


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES,
                islands: int = ISLANDS, epochs: int = EPOCHS) -> DataFrame:
    """Add sequence_id and offset to the stored rows of ``cut_pieces``.

    Every piece gets a place; the places of a sequence follow each other without
    gaps and end at ``capacity`` or before.
    """
    groups = max(1, math.ceil(pieces.count() / group_pieces))
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("task", "row"), F.lit(groups)))
    state = "group long, island int, lengths array<int>, bins array<int>, bin_count int"

    def epoch(number: int):
        def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            group, island = key
            lengths = np.asarray(rows["lengths"].iloc[0], np.int64)
            solutions = [np.asarray(b, np.int64) for b in rows["bins"] if b is not None and len(b)]
            seed = (int(group) * islands + int(island)) * epochs + number
            best = evolve(lengths, solutions, capacity, seed)
            # The best solution also goes to the next island; the rest stays.
            places = [(island, b) for b in best] + [((island + 1) % islands, best[0])]
            return pd.DataFrame({
                "group": group, "island": [i for i, _ in places],
                "lengths": [lengths.astype(np.int32)] * len(places),
                "bins": [b.astype(np.int32) for _, b in places],
                "bin_count": [int(b.max()) + 1 for _, b in places]})
        return run

    solutions = (
        dealt.where(F.col("length") < capacity).groupBy("group")
        .agg(F.sort_array(F.collect_list(F.col("length").cast("int")), asc=False).alias("lengths"))
        .select("group", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"),
                "lengths", F.array().cast("array<int>").alias("bins"), F.lit(0).alias("bin_count")))
    for number in range(epochs):
        solutions = solutions.groupBy("group", "island").applyInPandas(epoch(number), state)
    best = solutions.groupBy("group").agg(F.min_by("bins", "bin_count").alias("bins"))

    def place(key: tuple, rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "task", "row"], ascending=[False, True, True])
        full = int((rows["length"] == capacity).sum())
        bins = np.arange(len(rows))
        if len(found):
            bins[full:] = full + np.asarray(found["bins"].iloc[0])
        length = rows["length"].to_numpy()
        order = np.argsort(bins, kind="stable")
        before = np.cumsum(length[order]) - length[order]
        starts = np.flatnonzero(np.diff(bins[order], prepend=-1))
        offset = np.zeros(len(rows), np.int64)
        offset[order] = before - np.repeat(before[starts], np.diff(starts, append=len(rows)))
        rows["sequence_id"] = (int(key[0]) << 32) + bins
        rows["offset"] = offset
        return rows[["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]]

    return (dealt.groupBy("group").cogroup(best.groupBy("group"))
            .applyInPandas(place, "doc_id long, piece int, start long, length long, "
                                  "ids_crc32 long, sequence_id long, offset long"))


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY,
                   id_col: str = "doc_id", text_col: str = "text",
                   remember: int = REMEMBER) -> DataFrame:
    """Pack whole texts into as few sequences of ``capacity`` tokens as the search finds.

    The piece table is stored once in the shared work folder, so texts are
    tokenized once.  An empty table gives no rows; repeated rows are packed as
    often as they occur; columns other than the id and the text are ignored.
    ``remember`` bounds the memory that an encoder spends on known text parts.
    """
    spark = docs.sparkSession
    path = work_path(spark, "packing", unique=True)
    cut_pieces(docs, tokenizer_json, capacity, id_col, text_col, remember=remember).write.parquet(path)
    return pack_pieces(spark.read.schema(PIECE_SCHEMA).parquet(path), capacity)
