"""Near-duplicate documents by SimHash fingerprints and the generalised pigeonhole principle.

Two 64-bit fingerprints that differ in at most ``distance`` bits must agree
closely in at least one part of a division of the bits.  With a threshold t for
each part and sum(t + 1) = distance + 1, one part differs in at most t bits.

Correlated bits go into one part.  How many thresholds each part gets is found
by dynamic programming on the candidates that a bounded sample predicts.  Each
fingerprint is filed under all part values within half the part's threshold, so
near ones meet in a bucket, where their full distance is checked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.components import component_roots
from barsmith.llm.text_batches import id_and_text, slices
from barsmith.session import work_path

BITS = 64
SHINGLE_WORDS = 3
DISTANCE = 3
SEED = 42
SAMPLE = 4000
BLOCK = 4096
COMPARED_AT_ONCE = 4_000_000


def text_fingerprint(text: str, shingle: int = SHINGLE_WORDS, seed: int = SEED) -> int:
    """The SimHash of a whole text: each bit is 1 if set in over half of the shingle hashes.

    Letters A-Z count as a-z; repeated shingles count as often as they occur.  A
    text with fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[start:end], seed) for start, end in zip(
        starts[: len(words) - size + 1].tolist(), ends[size - 1:].tolist(), strict=True)], ">u8")
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS)
    ones = bits.sum(0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and bits (the fingerprint as a signed long) of every whole text; null counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                made = np.array([text_fingerprint(text, shingle)
                                 for text in part.column("text").to_pylist()], np.uint64)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(made.view(np.int64))],
                                                 names=["doc_id", "bits"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, "doc_id long, bits long")


def grouped_bits(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Divide the bit positions into parts of equal size, correlated ones together.

    ``bits`` is a sample as a matrix of 0 and 1.
    """
    centred = bits - bits.mean(0)
    spread = np.sqrt((centred**2).sum(0)) + 1e-9
    likeness = np.abs(centred.T @ centred) / np.outer(spread, spread)
    left, groups = list(range(BITS)), []
    for number in range(parts):
        size = len(left) // (parts - number)
        group = [left.pop(0)]
        while len(group) < size:
            group.append(left.pop(int(likeness[np.ix_(left, group)].sum(1).argmax())))
        groups.append(sorted(group))
    return groups


def allocate(costs: np.ndarray, distance: int) -> tuple[float, list[int]]:
    """Thresholds of least total cost with sum(t + 1) = distance + 1.

    ``costs[i, t + 1]`` is the cost of threshold t in part i; -1 leaves a part out.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for row in costs:
        after: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for more in range(distance + 2 - used):
                total = cost + row[more]
                if used + more not in after or total < after[used + more][0]:
                    after[used + more] = (total, [*chosen, more - 1])
        best = after
    return best[distance + 1]


def probe_plan(sample: np.ndarray, count: int, distance: int) -> list[tuple[int, list[int], int]]:
    """(mask of the part's bits, its bits, threshold) for each part that is searched.

    ``sample`` holds different fingerprints, ``count`` is how many there are in all.
    """
    bits = np.unpackbits(sample.astype(">u8").view(np.uint8)).reshape(-1, BITS)[:, ::-1].astype(np.float64)
    half = len(sample) // 2
    pairs = max(1, half * (len(sample) - half))
    best = (math.inf, [])
    for parts in range(2, distance + 4):
        groups = grouped_bits(bits, parts)
        costs = np.zeros((parts, distance + 2))
        for i, group in enumerate(groups):
            one, other = bits[:half, group], bits[half:, group]
            apart = one.sum(1)[:, None] + other.sum(1) - 2 * one @ other.T
            for threshold in range(distance + 1):
                radius = -(-threshold // 2)
                probes = sum(math.comb(len(group), r) for r in range(radius + 1))
                # Never below what independent bits would give: the sample is small.
                chance = max((apart <= threshold).sum() / pairs, probes * probes / 2.0 ** len(group))
                costs[i, threshold + 1] = 50.0 * count * probes + chance * count * count / 2
        cost, thresholds = allocate(costs, distance)
        if cost < best[0]:
            best = (cost, [(sum(1 << b for b in group), group, threshold)
                           for group, threshold in zip(groups, thresholds, strict=True) if threshold >= 0])
    return best[1]


def part_keys(plan: list[tuple[int, list[int], int]]):
    """A function from fingerprints to rows (part, key, bits), one for each filed value."""
    flips = [np.array([sum(1 << b for b in chosen) for r in range(-(-threshold // 2) + 1)
                       for chosen in combinations(group, r)], np.uint64) for _, group, threshold in plan]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column("bits").to_numpy().view(np.uint64)
            for part, ((mask, _, _), flip) in enumerate(zip(plan, flips, strict=True)):
                key = ((bits & np.uint64(mask))[:, None] ^ flip).reshape(-1)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array(np.full(len(key), part, np.int32)), "key": pa.array(key.view(np.int64)),
                    "bits": pa.array(np.repeat(bits, len(flip)).view(np.int64))})

    return run


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as keep the same nodes connected: each node with its component's first one."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[a], label[b])
        after = label.copy()
        np.minimum.at(after, a, least)
        np.minimum.at(after, b, least)
        after = after[after]
        if np.array_equal(after, label):
            linked = label != np.arange(len(nodes))
            return nodes[linked], nodes[label[linked]]
        label = after


def links_in_buckets(distance: int):
    """A function from rows sorted by bucket to links between near fingerprints of a bucket."""
    def links(bucket: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found, held = [(bits[:0], bits[:0])], 0
        at, step = np.arange(len(bits) - 1), 1
        while len(at):
            at = at[bucket[at] == bucket[at + step]]
            near = at[np.bitwise_count(bits[at] ^ bits[at + step]) <= distance]
            found.append((bits[near], bits[near + step]))
            held += len(near)
            if held > 1_000_000:
                found = [forest(*map(np.concatenate, zip(*found, strict=True)))]
                held = len(found[0][0])
            step += 1
            at = at[at + step < len(bits)]
        return forest(*map(np.concatenate, zip(*found, strict=True)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame({"bucket": np.zeros(0, np.int64), "bits": np.zeros(0, np.int64)})
        for batch in batches:
            rows = pd.concat([held, batch])
            bucket = rows["bucket"].to_numpy()
            cut = int(np.searchsorted(bucket, bucket[-1])) if len(rows) else 0
            done, held = rows.iloc[:cut], rows.iloc[cut:]
            a, b = links(done["bucket"].to_numpy(), done["bits"].to_numpy().view(np.uint64))
            yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})
        a, b = links(held["bucket"].to_numpy(), held["bits"].to_numpy().view(np.uint64))
        yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return run


def near_links(distinct: DataFrame, distance: int = DISTANCE, sample: int = SAMPLE,
               block: int = BLOCK) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``distance`` bits of each other.

    ``distinct`` has different fingerprints in ``bits``.  A bucket gives at most one
    link for each of its members, which keep connected what is connected.  A bucket
    of more than ``block`` members is dealt into blocks, and every pair of blocks
    is compared by itself, so no task gets a whole large bucket.
    """
    count = distinct.count()
    rows = distinct.orderBy(F.xxhash64("bits")).limit(sample).collect()
    if len(rows) < 2:
        return distinct.sparkSession.createDataFrame([], "a long, b long")
    plan = probe_plan(np.array([r.bits for r in rows], np.int64).view(np.uint64), count, distance)
    filed = distinct.select("bits").mapInArrow(part_keys(plan), "part int, key long, bits long")
    shared = filed.groupBy("part", "key").agg(F.count("*").alias("members")).where("members > 1")
    last = F.ceil(F.col("members") / block).cast("int") - 1
    own = F.pmod(F.xxhash64("bits"), last + 1).cast("int")
    dealt = (filed.join(shared, ["part", "key"]).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), last)))
             .select(F.xxhash64("part", "key", F.least("own", "other"), F.greatest("own", "other"))
                     .alias("bucket"), "bits"))
    return (dealt.repartition("bucket").sortWithinPartitions("bucket")
            .mapInPandas(links_in_buckets(distance), "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits; the component id is the smallest document id that links lead to.  Null
    texts count as empty, and documents without words are linked with each other.
    Repeated rows stay; an empty table gives no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    path = work_path(spark, "simhash", unique=True)
    fingerprints(docs, id_col, text_col, shingle).write.parquet(path)
    printed = spark.read.schema("doc_id long, bits long").parquet(path)
    distinct = printed.groupBy("bits").agg(F.min("doc_id").alias("least"))
    roots = component_roots(near_links(distinct.select("bits"), distance))
    rooted = (distinct.join(roots, distinct["bits"] == roots["node"], "left")
              .select("bits", "least", F.coalesce("root", "bits").alias("root")))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    return (printed.join(named.select("bits", "component_id"), "bits")
            .select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"))
