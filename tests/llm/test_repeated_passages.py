"""Repeated passages: the suffix sort against a plain count of all strings."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from barsmith.llm.repeated_passages import front_code, merge_runs, remove_repeated_passages
from barsmith.llm.text_batches import read_text_table
from llm.conftest import prose


def plain(texts, length):
    raws = [(t or "").encode() for t in texts]
    seen = Counter(raw[i: i + length] for raw in raws for i in range(len(raw) - length + 1))
    for raw in raws:
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - length + 1):
            if seen[raw[i: i + length]] > 1:
                gone[i: i + length] = True
        yield (bytes(np.frombuffer(raw, np.uint8)[~gone]), len(raw), int(gone.sum()),
               int((np.diff(gone.astype(int), prepend=0) == 1).sum()))


def check(docs, length):
    rows = sorted(docs.select("doc_id", "text").collect())
    expected = dict(zip([r.doc_id for r in rows], plain([r.text for r in rows], length), strict=True))
    found = remove_repeated_passages(docs, length).collect()
    assert len(found) == len(rows)
    for row in found:
        p = row.passages
        assert (bytes(p.kept), p.n_bytes, p.n_removed, p.n_spans) == expected[row.doc_id], row.doc_id
    return sum(e[2] for e in expected.values())


def test_real_documents(spark, tiny_root):
    assert check(read_text_table(spark, tiny_root, "documents"), 400) > 0


def test_edited_copies(spark):
    rng = random.Random(5)
    base = [prose(n, 60) for n in range(6)]
    texts = []
    for n in range(150):
        words = " ".join(rng.choice(base) for _ in range(rng.randint(1, 3))).split()
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(len(words))] = f"new{n}"
        texts.append(" ".join(words)[rng.randint(0, 30):])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert check(docs, 60) > 0
    assert check(docs, 201) > 0


def test_odd_rows(odd_documents, no_documents, spark):
    docs = odd_documents.where("length(text) < 20000 or text is null")
    assert check(docs, 400) > 1800  # among others a text of one repeated letter
    made = remove_repeated_passages(docs.withColumnRenamed("row", "passages").withColumnRenamed("label", "digest"))
    assert made.columns == ["doc_id", "text", "digest", "passages"]
    assert remove_repeated_passages(no_documents).count() == 0


def test_merging_keeps_order_and_prefixes():
    rng = random.Random(2)
    for count in (1, 2, 3, 7):
        runs = [sorted("".join(rng.choices("ab", k=rng.randint(0, 12))).encode() for _ in range(rng.randint(0, 40)))
                for _ in range(count)]
        merged = list(merge_runs([front_code(run) for run in runs]))
        strings = [string for _, _, string, _ in merged]
        assert strings == sorted(s for run in runs for s in run)
        assert all(runs[run][entry] == string for run, entry, string, _ in merged)
        expected = front_code(strings)[0]
        assert [shared for *_, shared in merged] == expected


def test_runs_of_words(spark):
    rng = random.Random(8)
    base = [prose(n, 40).split() for n in range(6)]
    texts = ["", " \n ", "  " + " ".join(base[0]), " ".join(base[0])]
    for n in range(120):
        words = [word for _ in range(rng.randint(1, 3)) for word in rng.choice(base)]
        for _ in range(rng.randint(0, 9)):
            words[rng.randrange(len(words))] = f"new{n}"
        texts.append("".join(word + rng.choice([" ", "\n", "  "]) for word in words[rng.randint(0, 9):]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    size = 12
    seen = Counter(tuple(t.split()[i: i + size]) for t in texts for i in range(len(t.split()) - size + 1))
    removed = 0
    for row in remove_repeated_passages(docs, 100_000, words=size).collect():
        words = row.text.split()
        gone = {i + k for i in range(len(words) - size + 1) if seen[tuple(words[i: i + size])] > 1
                for k in range(size)}
        assert bytes(row.passages.kept).decode().split() == [w for i, w in enumerate(words) if i not in gone]
        removed += len(gone)
    assert removed > 0


def test_texts_with_more_columns_are_shuffled_once(spark):
    docs = spark.createDataFrame([(i, f"made up {i} " * 60, "en") for i in range(20)],
                                 "doc_id long, text string, lang string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        made = remove_repeated_passages(docs)
        assert len(made.collect()) == 20
        plan = made._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # c0, c1 and c2 are the documents' columns.
    assert any("ReusedExchange [c0#" in line and "c1#" in line and "c2#" in line for line in plan)
