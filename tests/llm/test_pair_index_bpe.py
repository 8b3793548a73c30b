"""BPE by pair occurrences against the tokenizers library, and exact round trips."""

from __future__ import annotations

import json

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from barsmith.llm.pair_index_bpe import MergeRules, PairIndexParts, decoded_text, encode_texts
from barsmith.llm.tokenize_texts import TextEncoder

# Made up: spacing, special-token strings, repeated letters, letters of new Unicode versions.
ODD_TEXTS = ["", " ", "  ", "a  b", "a \n b ", "\n", "it's  'll we've", "a <|endoftext|> b<|endoftext|>",
             "<|endoftext|>", "<|endoftext", "a" * 3000, "aaaa aaa aa a " * 9, "　x   y", "\x00\x1c \x85z",
             "x՘y ₏1 \U000323b0z", "日本語の文 и русский текст", "👩‍👩‍👧 � é", "12 3456,7.8!?"]


def test_ids_equal_the_library(tokenizer_json):
    library = Tokenizer.from_str(tokenizer_json)
    encoder = TextEncoder(PairIndexParts(MergeRules(tokenizer_json)), remember=8)
    for _ in range(2):
        ids, offsets = encoder.encode(pa.array(ODD_TEXTS), end_id=None)
        for text, start, end in zip(ODD_TEXTS, offsets[:-1], offsets[1:], strict=True):
            assert ids[start:end].tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_whole_tables_come_back(spark, odd_documents, tokenizer_json):
    library = Tokenizer.from_str(tokenizer_json)
    encoded = encode_texts(odd_documents, tokenizer_json)
    rows = encoded.select("doc_id", "ids", decoded_text("ids", tokenizer_json).alias("back")).collect()
    texts = {r.doc_id: r.text or "" for r in odd_documents.collect()}
    assert len(rows) == len(texts)
    for row in rows:
        assert row.back == texts[row.doc_id]
        assert row.ids == library.encode(row.back, add_special_tokens=False).ids


def test_ids_that_cut_a_character_decode_as_the_library_does(spark, tokenizer_json):
    library = Tokenizer.from_str(tokenizer_json)
    ids = [i for i in library.encode("€ 👩 ü", add_special_tokens=False).ids][1:] + [50256, 222, 224]
    table = spark.createDataFrame([(ids,), (None,), ([],)], "ids array<int>")
    made = [r[0] for r in table.select(decoded_text("ids", tokenizer_json)).collect()]
    assert made == [library.decode(ids, skip_special_tokens=False), None, ""]


def test_rows_without_id_and_empty_tables(spark, no_documents, tokenizer_json):
    assert encode_texts(no_documents, tokenizer_json).count() == 0
    rows = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, None)], "doc_id long, text string")
    made = sorted((len(r.ids), r.doc_id) for r in encode_texts(rows, tokenizer_json).collect())
    assert made == [(0, 1), (2, None), (2, None)]


def test_merge_lists_out_of_order_are_refused(tokenizer_json):
    file = json.loads(tokenizer_json)
    file["model"]["merges"].reverse()
    with pytest.raises(ValueError, match="before another rule makes it"):
        MergeRules(json.dumps(file))
