"""SimHash near-duplicates: fingerprints and components against a plain computation."""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from barsmith.llm.simhash import allocate, near_duplicates, near_links, probe_plan
from barsmith.llm.text_batches import read_text_table


def plain_fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i: i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(prints):
    """Smallest reachable id of every document, by comparing all pairs."""
    ids, bits = np.array(list(prints)), np.array(list(prints.values()), np.uint64)
    label = ids.copy()
    near = [np.flatnonzero(np.bitwise_count(bits ^ b) <= 3) for b in bits]
    while True:
        after = np.array([label[n].min() for n in near])
        if np.array_equal(after, label):
            return dict(zip(ids.tolist(), label.tolist(), strict=True))
        label = after


def check(docs):
    prints = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    expected = components(prints)
    rows = near_duplicates(docs).collect()
    assert len(rows) == len(prints)
    for row in rows:
        assert row.fingerprint == f"{prints[row.doc_id]:016x}"
        assert row.component_id == expected[row.doc_id]
    return len(set(expected.values()))


def test_real_documents(spark, tiny_root):
    assert check(read_text_table(spark, tiny_root, "documents")) < 200


def test_odd_rows(odd_documents, no_documents):
    check(odd_documents.where("length(text) < 20000 or text is null"))
    assert near_duplicates(no_documents).count() == 0


def test_links_reach_every_near_pair(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 300, np.uint64)
    near = centres.copy()
    for _ in range(3):
        near ^= np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64)
    crowd = centres[0] ^ (np.uint64(1) << np.arange(64, dtype=np.uint64))  # all within two bits
    bits = np.unique(np.concatenate([centres, near, crowd])).view(np.int64)
    rows = spark.createDataFrame([(int(b),) for b in bits], "bits long")
    expected = components(dict(zip(range(len(bits)), bits.view(np.uint64), strict=True)))
    for block in (4096, 16):
        links = near_links(rows, block=block).select(F.least("a", "b").alias("a"), F.greatest("a", "b")).collect()
        number = {int(b): i for i, b in enumerate(bits)}
        found = list(range(len(bits)))

        def top(node, found=found):
            while found[node] != node:
                node = found[node]
            return node

        for a, b in links:
            one, other = sorted((top(number[a]), top(number[b])))
            found[other] = one
        assert {n: top(n) for n in expected} == expected


def test_thresholds_fulfil_the_pigeonhole_sum():
    assert allocate(np.array([[0, 5, 6, 7, 8], [0, 1, 9, 9, 9], [0, 4, 4.5, 90, 90]]), 3) == (8, [2, 0, -1])
    sample = np.random.default_rng(1).integers(0, 2**63, 500, np.uint64)
    for count in (1000, 10**6, 10**9):
        plan = probe_plan(sample, count, 3)
        assert sum(threshold + 1 for _, _, threshold in plan) == 4
        assert len({b for _, group, _ in plan for b in group}) == sum(len(group) for _, group, _ in plan)
