"""The language model: exact counts, normalised probabilities and a better score on held-out texts."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from barsmith.llm.language_model import (END, FREQUENT, SHARED, score_texts, train_contrastive,
                                         train_word_model)
from barsmith.llm.queries import text_probabilities
from barsmith.llm.text_batches import read_text_table


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def test_scores_of_real_documents(spark, small_root):
    docs = {r.doc_id: tokens(r.text) for r in read_text_table(spark, small_root, "documents").collect()}
    held = {doc for doc in docs if zlib.crc32(str(doc).encode()) % 7 == 2}
    counts = Counter(t for doc, words in docs.items() if doc not in held for t in words)
    total, distinct = sum(counts.values()), len(counts)
    rows = text_probabilities(spark, small_root).collect()
    assert len(rows) == len(docs)
    for row in rows:
        words = docs[row.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        assert row.held_out == (row.doc_id in held)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(words), sum(w in counts for w in words), total)
        assert row.base_score == pytest.approx(base, rel=1e-9)
    unseen = [r for r in rows if r.held_out]
    gain = sum(r.score - r.base_score for r in unseen) / sum(r.n_tokens for r in unseen)
    assert gain > 0.05
    assert np.mean([r.score > r.base_score for r in unseen]) > 0.8


def test_few_words_in_memory(spark):
    words = ["a", "b", "xy", "zy", "q"]
    docs = spark.createDataFrame([(i, " ".join(words[: 1 + i % 5])) for i in range(50)], "doc_id long, text string")
    model = train_word_model(docs, in_memory=2)
    assert set(model.in_memory) == {END, b"a"}  # the other words are found by the join
    before = model.table[model.frequent[END]]
    rows = score_texts(docs, model).collect()
    one = next(r for r in rows if r.n_tokens == 2)
    expected = before[model.frequent[b"a"]] + model.table[model.frequent[b"a"], model.frequent[END]]
    assert one.score == pytest.approx(expected)
    assert np.allclose((10.0**model.table).sum(1), 1)


def test_contrast_finds_the_pair_frequencies():
    rng = np.random.default_rng(1)
    pairs = np.outer(rng.integers(50, 500, 8), rng.integers(5, 50, 8)) * rng.integers(1, 4, (8, 8)) * 1.0
    learned = 10.0 ** train_contrastive(pairs, dimensions=8, steps=1500)
    assert np.allclose(learned, pairs / pairs.sum(1, keepdims=True), atol=0.01)


def test_odd_rows(odd_documents, no_documents):
    model = train_word_model(odd_documents)
    rows = score_texts(odd_documents, model).collect()
    assert len(rows) == odd_documents.count()
    assert {r.n_tokens for r in rows if r.doc_id < 12} == {1}
    assert all(r.score < 0 and r.n_known == r.n_tokens for r in rows)
    assert score_texts(no_documents, model).count() == 0
    unknown = score_texts(odd_documents, train_word_model(no_documents)).collect()
    assert all(r.n_known == 0 and r.base_score == 0 and r.score < 0 for r in unknown)
    assert FREQUENT + SHARED == len(model.table)


def test_more_words_get_their_own_class_in_a_rich_vocabulary(spark):
    docs = spark.range(400).selectExpr(
        "id AS doc_id", "concat_ws(' ', transform(sequence(0, 999), i -> concat('w', id * 1000 + i))) AS text")
    model = train_word_model(docs.union(docs.limit(1)))
    assert model.distinct == 400_001
    assert FREQUENT < len(model.frequent) == len(model.table) - SHARED
    assert np.allclose((10.0**model.table).sum(1), 1)
