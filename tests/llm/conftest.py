"""Small document tables with odd rows, built by the tests."""

from __future__ import annotations

import os
import random

import pytest

WORDS = ["the", "of", "and", "Über", "naïve", "a", "ordre", "señal", "x1", "river", "stone", "light",
         "garden", "window", "letter", "winter", "summer", "paper", "silver", "copper", "amber"]


def prose(seed: int, words: int) -> str:
    """Invented text of random words."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", ".\n"]) for _ in range(words))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, empty, blank, repeated and very long texts, and columns with clashing names."""
    texts = [None, "", "   ", "\n\t \n", "one", "a  b   c \n d", "!?", prose(1, 300), prose(1, 300),
             prose(2, 40_000), "é" * 900, " lead and trail ", *(prose(n, 30) for n in range(3, 30))]
    rows = [(i * 3, text, "text", i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, label string, row int")


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string")


@pytest.fixture(scope="session")
def tokenizer_json():
    from barsmith.llm.tokenize_texts import default_tokenizer, read_tokenizer

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    return read_tokenizer(default_tokenizer())
