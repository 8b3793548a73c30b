"""Benchmark passages: the search against a plain comparison of word windows."""

from __future__ import annotations

import hashlib
import re

from barsmith.llm.decontamination import contamination_report, find_benchmark_passages
from barsmith.llm.text_batches import read_text_table
from llm.conftest import prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def compared(text, items):
    """(n_words, n_hit, item ids) by comparing every window with every window."""
    document, hit, found = words(text), set(), set()
    for item_id, item in items:
        own = words(item)
        size = min(10, len(own))
        windows = {tuple(own[i: i + size]) for i in range(len(own) - size + 1)} if own else set()
        for start in range(len(document) - size + 1):
            if tuple(document[start: start + size]) in windows:
                hit |= set(range(start, start + size))
                found |= {item_id} - {None}
    return len(document), len(hit), sorted(map(str, found))


def check(docs, benchmark):
    items = [(r.item_id, r.text) for r in benchmark.collect()]
    report = {r.doc_id: r for r in contamination_report(find_benchmark_passages(docs, benchmark)).collect()}
    contaminated = 0
    for row in docs.collect():
        n_words, n_hit, found = compared(row.text, items)
        got = report[row.doc_id]
        assert (got.n_words, got.n_hit, got.n_items) == (n_words, n_hit, len(found))
        assert got.items_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()
        assert got.contaminated == (n_hit > 0)
        contaminated += n_hit > 0
    return contaminated


def test_real_tables(spark, tiny_root):
    assert check(read_text_table(spark, tiny_root, "documents"),
                 read_text_table(spark, tiny_root, "benchmark")) > 0


def test_odd_rows(spark, odd_documents):
    long_item = prose(1, 300).upper().replace("É", "é").replace("Ï", "ï").replace("Ü", "Ü")
    items = [(10, long_item), (2, prose(4, 30)), (2, prose(4, 30)), (None, prose(5, 12)), (3, None), (4, "!"),
             (5, "one"), (6, "river stone"), (7, "stone,\nRIVER light"), (8, "é" * 900)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert check(odd_documents.where("length(text) < 20000 or text is null"), benchmark) > 5
    assert check(odd_documents.limit(9), benchmark.limit(0)) == 0


def test_several_passes_add_up(odd_documents, spark, monkeypatch):
    monkeypatch.setattr("barsmith.llm.decontamination.benchmark_passes.__defaults__", (300,))
    benchmark = spark.createDataFrame([(n, prose(n, 30)) for n in range(3, 12)], "item_id long, text string")
    assert check(odd_documents.where("length(text) < 20000"), benchmark) >= 9
