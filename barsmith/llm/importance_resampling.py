"""Choosing the documents that look most like a target text collection.

Texts are described by hashed runs of one to three words.  A hash bucket's gain is
the logarithm of its share in the target over its share in the documents; a
document's weight is the sum over its features, added up in arrays.  Gumbel noise
on the weights turns "take the highest" into sampling without replacement in
proportion to the weights' exponentials.

Exact ranks come from parallel sorting by regular sampling: every task sorts its
rows, regular samples of these runs give splitters, the segments between splitters
are exchanged and merged, and the counts of earlier segments complete each rank.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.decontamination import normal_words
from barsmith.llm.text_batches import id_and_text, slices, sums_between, text_bytes
from barsmith.session import checkpoint_root

BUCKETS = 10_000
LONGEST_RUN = 3
# Regular samples that the driver gets at most, besides one for each task.
SAMPLES = 100_000
# Appended zero bytes that one table lookup accounts for.
STEP = 64


def _zero_byte_tables() -> np.ndarray:
    """tables[n, k, b]: what byte k of a CRC-32, having the value b, becomes after n zero bytes."""
    one = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
    tables = np.zeros((STEP + 1, 4, 256), np.uint32)
    tables[0] = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    for n in range(1, STEP + 1):
        tables[n] = tables[n - 1] >> 8 ^ one[tables[n - 1] & 0xFF]
    return tables


ZERO_BYTES = _zero_byte_tables()


def joined_crc(first: np.ndarray, second: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRC-32 of joined strings, from the CRC-32 of both halves and the second halves' sizes."""
    def after_zero_bytes(crc: np.ndarray, count: np.ndarray) -> np.ndarray:
        return (ZERO_BYTES[count, 0, crc & 0xFF] ^ ZERO_BYTES[count, 1, crc >> 8 & 0xFF]
                ^ ZERO_BYTES[count, 2, crc >> 16 & 0xFF] ^ ZERO_BYTES[count, 3, crc >> 24])

    shifted, left = after_zero_bytes(first, np.minimum(sizes, STEP)), sizes - STEP
    while len(long := np.flatnonzero(left > 0)):
        shifted[long] = after_zero_bytes(shifted[long], np.minimum(left[long], STEP))
        left[long] -= STEP
    return shifted ^ second


def hashed_runs(texts: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash buckets of all features, the texts' offsets in them, and the texts' word counts.

    A feature is a run of one to three neighbouring words joined by a space; its
    bucket is the CRC-32 of its UTF-8 bytes modulo ``buckets``.
    """
    normal, breaks = normal_words(*text_bytes(texts))
    of_text = [part.split() for part in normal.tobytes().split(b"\n")[1:len(texts) + 1]]
    n_words = np.fromiter(map(len, of_text), np.int64, len(texts))
    words = [word for part in of_text for word in part]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    crc = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    spaced = joined_crc(np.full(len(words), zlib.crc32(b" "), np.uint32), crc, sizes)
    ends = np.repeat(np.cumsum(n_words), n_words)
    found, run = np.full((len(words), LONGEST_RUN), -1, np.int64), crc
    for more in range(min(LONGEST_RUN, len(words))):
        if more:
            run = joined_crc(run[:-1], spaced[more:], sizes[more:] + 1)
        inside = np.arange(more, len(words)) < ends[: len(run)]
        found[: len(run), more] = np.where(inside, (run % np.uint32(buckets)).astype(np.int64), -1)
    features = sum(np.maximum(n_words - more, 0) for more in range(LONGEST_RUN))
    return found[found >= 0], np.concatenate([[0], np.cumsum(features)]), n_words


def bucket_counts(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each hash bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch):
                counts += np.bincount(hashed_runs(part.column("text"), buckets)[0], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(counts)], ["bucket", "n"])

    rows = (id_and_text(texts.select(F.lit(0).alias("id"), F.col(text_col).alias("text")), "id")
            .mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect())
    counts = np.zeros(buckets, np.int64)
    for bucket, n in rows:
        counts[bucket] = n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """floor(1000 x log ratio) of each bucket's smoothed shares in the target and the documents."""
    n, all_documents, all_target = len(documents), float(documents.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log(
        (t + 1.0) * (all_documents + n) / ((s + 1.0) * (all_target + n))))
        for s, t in zip(documents.tolist(), target.tolist(), strict=True)], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """doc_id, n_words, n_features and weight (the sum of the features' gains) of every text."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found, offsets, n_words = hashed_runs(part.column("text"), len(gains))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n_words), pa.array(np.diff(offsets)),
                     pa.array(sums_between(gains[found], offsets))],
                    ["doc_id", "n_words", "n_features", "weight"])

    return id_and_text(docs, id_col, text_col).mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(id_col: str, seed: int) -> Column:
    """floor(1000 x Gumbel noise) drawn from a hash of the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    drawn = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(F.lit(-1000.0) * F.log(-F.log(drawn)))


def _regular_samples(runs: DataFrame) -> list[tuple[int, int, int]]:
    """(falling score, doc_id, rows up to the next sample) at regular places of every sorted run, in order.

    The driver gets ``SAMPLES`` rows, or one for each run where there are more runs.
    """
    each = max(1, SAMPLES // max(1, runs.rdd.getNumPartitions()))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = [(np.asarray(b.column("falling")), np.asarray(b.column("key"))) for b in batches]
        if size := sum(len(falling) for falling, _ in keys):
            falling, key = (np.concatenate(part) for part in zip(*keys, strict=True))
            places = np.unique(np.arange(each) * size // each)
            yield pa.RecordBatch.from_arrays(
                [pa.array(falling[places]), pa.array(key[places]), pa.array(np.diff(places, append=size))],
                ["falling", "key", "n"])

    return sorted(map(tuple, runs.select("falling", "key").mapInArrow(
        pick, "falling long, key long, n long").collect()))


def _segment(splitters: list[tuple[int, int]]) -> Column:
    """How many splitters are at or before a row's (falling, key)."""
    scores, ids = np.array(splitters, np.int64).reshape(-1, 2).T

    @F.arrow_udf("int")
    def segment(falling: pa.Array, key: pa.Array) -> pa.Array:
        falling, key = np.asarray(falling), np.asarray(key)
        at, last = np.searchsorted(scores, falling), np.searchsorted(scores, falling, side="right")
        for start in np.unique(at[at < last]).tolist():  # splitters with the same score differ by id
            tied = np.flatnonzero((at == start) & (at < last))
            at[tied] += np.searchsorted(ids[start: last[tied[0]]], key[tied], side="right")
        return pa.array(at, pa.int32())

    return segment("falling", "key")


def draw_documents(weighed: DataFrame, percent: int = 5, least_words: int = 20,
                   seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words by their weights.

    Takes the rows of ``weigh_documents`` and adds score (weight and noise) and rank:
    1, 2, 3 and so on by falling score, equal scores by rising doc_id with missing ids
    first, and null for every document that is not drawn.  Repeated rows count as often
    as they occur; an empty table gives no rows.
    """
    spark = weighed.sparkSession
    checkpoint_root(spark)
    scored = weighed.withColumn("score", F.col("weight") + gumbel_noise("doc_id", seed))
    runs = (scored.withColumn("falling", -F.col("score"))
            .withColumn("key", F.coalesce("doc_id", F.lit(-2**63)))
            .sortWithinPartitions("falling", "key").checkpoint())
    able = runs.where(F.col("n_words") >= least_words)
    samples = _regular_samples(able)
    before = np.cumsum([0, *(n for _, _, n in samples)])
    total = int(before[-1])
    count = percent * total // 100

    # Even segments among the rows that can be drawn, and even ones over all rows.
    segments = int(spark.conf.get("spark.sql.shuffle.partitions"))
    wanted = [whole * i // segments for whole in (count, total) for i in range(1, segments + 1)]
    places = np.unique(np.searchsorted(before[:-1], wanted)) if samples else []
    dealt = able.withColumn("segment", _segment([samples[i][:2] for i in places if i < len(samples)]))
    sizes = dict(dealt.groupBy("segment").count().collect())
    starts, first = {}, 0
    for number in sorted(sizes):
        starts[number], first = first, first + sizes[number]
    drawn_from = [number for number, start in starts.items() if start < count]

    merged = Window.partitionBy("segment").orderBy("falling", "key")
    offsets = F.create_map(*(F.lit(v) for number in drawn_from for v in (number, starts[number])))
    columns = [*weighed.columns, "score"]
    if not drawn_from:
        return runs.select(*columns, F.lit(None).cast("long").alias("rank"))
    rank = F.row_number().over(merged) + offsets[F.col("segment")]
    contended = (dealt.where(F.col("segment").isin(drawn_from)).withColumn("rank", rank.cast("long"))
                 .withColumn("rank", F.when(F.col("rank") <= count, F.col("rank"))))
    others = dealt.where(~F.col("segment").isin(drawn_from)).unionByName(
        runs.where(F.col("n_words") < least_words), allowMissingColumns=True)
    return contended.select(*columns, "rank").unionByName(
        others.select(*columns, F.lit(None).cast("long").alias("rank")))
