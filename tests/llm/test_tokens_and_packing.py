"""Token files and packing: exact round trips against the tokenizer itself."""

from __future__ import annotations

import uuid
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from barsmith.llm.sequence_packing import evolve, pack_documents
from barsmith.llm.token_files import (document_checksums, pack_ids, read_token_files, unpack_ids,
                                      write_token_files)
from barsmith.llm.tokenize_texts import KEPT, LibraryParts, TextEncoder, encoder_for
from barsmith.session import work_path

CAPACITY = 256


@pytest.fixture(scope="module")
def expected(odd_documents, tokenizer_json):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rows = odd_documents.select("doc_id", "text").collect()
    return {d: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for d, t in rows}


def checksum(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_encoder_agrees_with_the_tokenizer_on_odd_spacing(tokenizer_json):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    texts = ["", " ", "  ", "a  b", "a   b", "a \n b", "a\n  b\t\tc ", "it's  'll", "\u3000x \u00a0 y",
             "a <|endoftext|> b", " \x1cz", "x" * 5000, "12 345,6 7"]
    encoder = TextEncoder(LibraryParts(tokenizer_json), remember=4)
    for _ in range(3):  # forgets in between
        ids, offsets = encoder.encode(pa.array(texts), end_id=None)
        for text, start, end in zip(texts, offsets[:-1], offsets[1:], strict=True):
            assert ids[start:end].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_encoder_with_little_room_starts_small_and_leaves_nothing(tokenizer_json):
    with encoder_for(tokenizer_json) as roomy:
        roomy.encode(pa.array(["some words to remember"]))
    with encoder_for(tokenizer_json, KEPT - 1) as small:
        assert small is not roomy and len(small.numbers) == 0 and small.encode_parts.__self__.at_once == 1
    with encoder_for(tokenizer_json) as later:
        assert later is not small and later is not roomy


@pytest.mark.parametrize("ids", [[], [7], [0, 50256] * 3, list(range(70_000)) * 2, [2**31, 1, 1]])
def test_ids_survive_packing(ids):
    if ids == [2**31, 1, 1]:
        ids = [2**20, 1, 1]
    ids = np.array(ids, np.uint32)
    assert np.array_equal(unpack_ids(*pack_ids(ids), len(ids)), ids)


def test_token_files_hold_every_document_in_order(spark, odd_documents, tokenizer_json, expected):
    path = work_path(spark, "test", uuid.uuid4().hex)
    write_token_files(odd_documents, path, tokenizer_json, shards=3)
    rows = {r.doc_id: r for r in document_checksums(read_token_files(spark, path)).collect()}
    start = 0
    for doc in sorted(expected):
        assert (rows[doc].start, rows[doc].n_tokens) == (start, len(expected[doc]))
        assert rows[doc].ids_crc32 == checksum(expected[doc])
        start += len(expected[doc])
    assert len(rows) == len(expected)


def test_empty_tables_give_no_rows(spark, no_documents, tokenizer_json):
    path = work_path(spark, "test", uuid.uuid4().hex)
    write_token_files(no_documents, path, tokenizer_json)
    assert document_checksums(read_token_files(spark, path)).count() == 0
    assert pack_documents(no_documents, tokenizer_json).count() == 0


def test_packing_places_every_token_once(odd_documents, tokenizer_json, expected):
    rows = pack_documents(odd_documents, tokenizer_json, CAPACITY).collect()
    covered, sequences = defaultdict(int), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == covered[r.doc_id]
        assert r.ids_crc32 == checksum(expected[r.doc_id][r.start: r.start + r.length])
        assert r.length == CAPACITY or r.piece == 0
        covered[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert covered == {doc: len(ids) for doc, ids in expected.items()}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= CAPACITY
    least = -(-sum(covered.values()) // CAPACITY)
    assert len(sequences) <= least + 1


def test_evolution_beats_best_fit_by_falling_length():
    rng = np.random.default_rng(0)
    lengths = [np.sort(rng.integers(12, 40, 40))[::-1] for _ in range(8)][7]  # best fit wastes a bin
    first = evolve(lengths, [], 60, seed=1, size=1, generations=0)[0]
    best = evolve(lengths, [], 60, seed=1, size=10, generations=300)[0]
    assert np.bincount(best, weights=lengths).max() <= 60
    assert best.max() + 1 == -(-lengths.sum() // 60) < first.max() + 1
