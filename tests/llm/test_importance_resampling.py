"""Importance resampling against a plain version that counts every feature by itself."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow as pa

from barsmith.llm.importance_resampling import (bucket_counts, bucket_gains, draw_documents, hashed_runs,
                                                weigh_documents)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def buckets_of(text: str | None) -> list[int]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return [zlib.crc32(" ".join(words[i: i + n]).encode()) % 10000
            for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain_draw(docs: list[tuple[int, str]], target: list[str], share: int = 5) -> dict[int, tuple]:
    """n_features, weight, score and rank by doc_id."""
    s, t = (Counter(b for text in texts for b in buckets_of(text)) for texts in ([d[1] for d in docs], target))
    all_s, all_t = s.total(), t.total()
    made, able = {}, []
    for doc, text in docs:
        found = buckets_of(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000))))
                     for b in found)
        h = int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        made[doc] = (len(found), weight, score)
        if len(found) >= 57:  # runs of one to three words in a text of 20 words
            able.append((-score, doc))
    drawn = {doc: n + 1 for n, (_, doc) in enumerate(sorted(able)[: share * len(able) // 100])}
    return {doc: (*row, drawn.get(doc)) for doc, row in made.items()}


def drawn_rows(docs, target, share: int = 5) -> dict[int, tuple]:
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    rows = draw_documents(weigh_documents(docs, gains), share).collect()
    made = {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in rows}
    assert len(made) == len(rows)
    return made


def test_features_of_odd_texts():
    texts = ["", "  ", "one", "Über-naïve A1_b2", "x" * 500 + " y " + "zé" * 200, "a b c d e"]
    found, offsets, n_words = hashed_runs(pa.array(texts, pa.large_string()))
    assert n_words.tolist() == [0, 0, 1, 4, 3, 5]
    for text, start, end in zip(texts, offsets[:-1], offsets[1:], strict=True):
        assert sorted(found[start:end].tolist()) == sorted(buckets_of(text)), text


def test_draw_equals_the_plain_version(spark, odd_documents):
    target = ["river stone light", None, "garden window letter winter", "x1"]
    table = spark.createDataFrame([(t,) for t in target], "text string")
    docs = [(r.doc_id, r.text) for r in odd_documents.collect()]
    for share in (5, 40, 100):
        assert drawn_rows(odd_documents, table, share) == plain_draw(docs, target, share)


def test_many_equal_texts_over_many_tasks(spark):
    text = "the river and the stone " * 5
    docs = [(i, text if i % 3 else f"{text} {i}") for i in range(-50, 3000)]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(13)
    target = spark.createDataFrame([("the river",)], "text string")
    assert drawn_rows(table, target, 30) == plain_draw(docs, ["the river"], 30)


def test_equal_scores_rank_by_id(spark):
    from barsmith.llm.importance_resampling import _segment

    rows = spark.createDataFrame([(5, i) for i in range(10)] + [(7, 0)], "falling long, key long")
    made = rows.select("falling", "key", _segment([(5, 2), (5, 6), (6, 0)]).alias("s")).collect()
    assert [r.s for r in sorted(made)] == [0, 0, 1, 1, 1, 1, 2, 2, 2, 2, 3]


def test_empty_tables_and_missing_ids(spark, no_documents):
    nothing = spark.createDataFrame([], "text string")
    assert drawn_rows(no_documents, nothing) == {}
    rows = spark.createDataFrame([(None, "a " * 20), (None, "a " * 20), (1, None)], "doc_id long, text string")
    gains = bucket_gains(bucket_counts(rows), bucket_counts(nothing))
    made = draw_documents(weigh_documents(rows, gains), 100).collect()
    assert sorted((r.doc_id or 0, r["rank"] or 0) for r in made) == [(0, 1), (0, 2), (1, 0)]
