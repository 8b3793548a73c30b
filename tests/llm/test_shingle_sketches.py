"""Bottom-k sketches: estimates against exact shingle sets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from barsmith.llm.shingle_sketches import (containment, distinct_shingles, fingerprint, from_text, likeness,
                                           merge, resemblance, text_sketches, to_text)
from barsmith.llm.text_batches import text_bytes


def sketches(texts):
    return text_sketches(*text_bytes(pa.array(texts, pa.large_string())))


def numbered(start, end):
    return " ".join(f"w{n}" for n in range(start, end))


def test_estimates_are_close():
    one, other, part = sketches([numbered(0, 8000), numbered(4000, 12000), numbered(1000, 3000)])
    assert abs(resemblance(one, other) - 1 / 3) < 0.12
    assert containment(part, one) > 0.75
    assert abs(distinct_shingles(one) / 7996 - 1) < 0.3
    assert np.array_equal(merge(one, part), one)


def test_small_texts_are_exact():
    texts = ["", " \n", "a b", "A  b", "a b c d e f", "b c d e f g", numbered(0, 50) + " " + numbered(0, 50)]
    found = sketches(texts)
    assert [len(s) for s in found] == [0, 0, 1, 1, 2, 2, 50]
    assert np.array_equal(found[2], found[3])
    assert resemblance(found[0], found[1]) == 1
    assert resemblance(found[4], found[5]) == 1 / 3
    for sketch in found:
        assert np.array_equal(from_text(to_text(sketch)), sketch)


def test_repeated_shingles_leave_room_for_the_rest():
    text = "a b c d e " * 3000 + numbered(0, 400)
    assert len(sketches([text])[0]) == 128


def test_columns(odd_documents):
    rows = odd_documents.select("row", fingerprint("text").alias("a")).withColumn(
        "same", likeness("a", "a")).orderBy("row").collect()
    assert all(r.same == 1 for r in rows)
    assert rows[7].a == rows[8].a
    assert rows[0].a == rows[1].a == ""
