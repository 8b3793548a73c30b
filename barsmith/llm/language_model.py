"""Scoring texts with a log-bilinear neural language model.

Frequent words are classes of their own, the more the richer the vocabulary; all
others share classes by their last two bytes.  The network gives the probability of the next class after the last
one.  It is trained by noise-contrastive estimation on the class pairs of the
whole training corpus, counted in Spark.  One matrix product then gives the
normalised log-probabilities of all classes after each class.  Within a shared
class, words have smoothed relative frequencies, so every text has a proper
probability.

Word counts cover the whole corpus and stay in a table.  Tasks hold the most
frequent words in memory; the rest of the words meet their counts in a join.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import nsmallest
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.text_batches import id_and_text, slices, sums_between
from barsmith.session import work_path

FREQUENT = 512
SHARED = 256
IN_MEMORY = 200_000
DIMENSIONS = 32
NOISE = 20
STEPS = 400

END = b"\n"  # cannot be a word


def own_classes(distinct: int) -> int:
    """How many words get a class of their own, for a number of distinct words.

    It grows with the cube root, so the table of class pairs, which every task
    holds, grows more slowly than the vocabulary.
    """
    return max(FREQUENT, round(8 * distinct ** (1 / 3)))


def shared_class(word: bytes) -> int:
    """The class of a word that has none of its own."""
    return zlib.crc32(word[-2:]) % SHARED


def text_words(texts: list[str]) -> list[list[bytes]]:
    """The words of each text with A-Z in lower case, and an end mark."""
    return [[*text.encode().lower().split(), END] for text in texts]


@dataclass
class WordModel:
    """What tasks need to score texts; ``counts`` holds (word, n) of all training tokens."""

    counts: DataFrame
    tokens: int
    distinct: int
    frequent: dict[bytes, int]
    in_memory: dict[bytes, int]
    class_tokens: np.ndarray
    class_words: np.ndarray
    table: np.ndarray


def count_words(docs: DataFrame, most: int = 500_000) -> DataFrame:
    """(word, n) of all tokens; tasks add up their own counts first, ``most`` words at a time."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for part in slices(batch):
                counts.update(chain.from_iterable(text_words(part.column("text").to_pylist())))
                if len(counts) > most:
                    yield pair_batch(counts)
                    counts = Counter()
        yield pair_batch(counts)

    def pair_batch(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()),
                                           pa.array(counts.values(), pa.int64())], names=["word", "n"])

    return (docs.select("text").mapInArrow(count, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def count_class_pairs(docs: DataFrame, frequent: dict[bytes, int], size: int) -> np.ndarray:
    """How often each of ``size`` classes follows each other one (or begins a text, after the end mark)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(size * size, np.int64)
        for batch in batches:
            for part in slices(batch):
                words = list(chain.from_iterable(text_words(part.column("text").to_pylist())))
                classes = word_classes(words, frequent)
                before = np.concatenate([[frequent[END]], classes[:-1]])
                found, times = np.unique(before * size + classes, return_counts=True)
                pairs[found] += times
        used = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(pairs[used])], names=["pair", "n"])

    rows = (docs.select("text").mapInArrow(count, "pair long, n long")
            .groupBy("pair").agg(F.sum("n").alias("n")).toPandas())
    pairs = np.zeros(size * size)
    pairs[rows["pair"].to_numpy(np.int64)] = rows["n"].to_numpy(np.float64)
    return pairs.reshape(size, size)


def word_classes(words: list[bytes], frequent: dict[bytes, int]) -> np.ndarray:
    """The class of each word."""
    classes = np.fromiter(map(frequent.get, words, repeat(-1)), np.int64, len(words))
    others = np.flatnonzero(classes < 0)
    classes[others] = np.fromiter((shared_class(words[i]) for i in others.tolist()), np.int64, len(others))
    return classes


def train_contrastive(pairs: np.ndarray, dimensions: int = DIMENSIONS, noise: int = NOISE,
                      steps: int = STEPS, seed: int = 7) -> np.ndarray:
    """log10 probabilities (class before x class) from class-pair counts.

    The score of a class is the product of its vector with a linear map of the vector
    of the class before, plus a bias.  The network learns to tell observed pairs from
    ``noise`` times as many whose second class is drawn by frequency alone.  Noise
    is taken by expectation over all pairs instead of by drawing.
    """
    size = len(pairs)
    total = pairs.sum()
    drawn = (pairs.sum(0) + 1) / (total + size)
    seen = pairs / max(1.0, total)
    imagined = noise * seen.sum(1, keepdims=True) * drawn
    offset = np.log(noise * drawn)
    rng = np.random.default_rng(seed)
    weights = {"before": rng.normal(0, 0.1, (size, dimensions)), "map": np.eye(dimensions),
               "after": rng.normal(0, 0.1, (size, dimensions)), "bias": np.log(drawn)}
    mean = {k: np.zeros_like(v) for k, v in weights.items()}
    spread = {k: np.zeros_like(v) for k, v in weights.items()}
    for step in range(1, steps + 1):
        context = weights["before"] @ weights["map"]
        chance = 1 / (1 + np.exp(offset - context @ weights["after"].T - weights["bias"]))
        error = (seen + imagined) * chance - seen
        back = error @ weights["after"]
        slopes = {"before": back @ weights["map"].T, "map": weights["before"].T @ back,
                  "after": error.T @ context, "bias": error.sum(0)}
        for name, slope in slopes.items():
            mean[name] = 0.9 * mean[name] + 0.1 * slope
            spread[name] = 0.99 * spread[name] + 0.01 * slope**2
            weights[name] -= 0.03 * (1 - step / (steps + 1)) * mean[name] / (1 - 0.9**step) / (
                np.sqrt(spread[name] / (1 - 0.99**step)) + 1e-12)
    scores = weights["before"] @ weights["map"] @ weights["after"].T + weights["bias"]
    top = scores.max(1, keepdims=True)
    return (scores - top - np.log(np.exp(scores - top).sum(1, keepdims=True))) / np.log(10)


def frequency_limit(counts: DataFrame, most: int) -> int:
    """The lowest count that at most ``most`` words reach.

    It comes from how many words have each count, a table that hardly grows.
    """
    limit, reached = 1 << 62, 0
    for n, words in counts.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        reached += words
        if reached > most:
            break
        limit = n
    return limit


def train_word_model(docs: DataFrame, text_col: str = "text", in_memory: int = IN_MEMORY) -> WordModel:
    """Learn from all whole texts of ``docs``; null texts count as empty.

    The driver holds at most ``in_memory`` words, the most frequent ones, and one number for each
    pair of classes, whatever the size of the corpus.
    """
    spark = docs.sparkSession
    docs = id_and_text(docs.withColumn("doc_id", F.lit(None)), "doc_id", text_col)
    path = work_path(spark, "word_counts", unique=True)
    count_words(docs).write.parquet(path)
    counts = spark.read.schema("word binary, n long").parquet(path)
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    often = frequency_limit(counts, in_memory)
    rows = counts.where((F.col("n") >= often) | (F.col("word") == F.lit(END))).toPandas()
    kept = dict(zip(map(bytes, rows["word"]), rows["n"].tolist(), strict=True))
    most = own_classes(distinct)
    frequent = {END: SHARED}
    for word in nsmallest(most, kept, key=lambda word: (-kept[word], word)):
        if len(frequent) < most:
            frequent.setdefault(word, SHARED + len(frequent))
    own = spark.createDataFrame([(bytearray(word),) for word in frequent], "word binary")
    rows = (counts.join(F.broadcast(own), "word", "left_anti")
            .groupBy((F.crc32(F.expr("substring(word, -2, 2)")) % SHARED).alias("class"))
            .agg(F.sum("n"), F.count("*")).collect())
    class_tokens, class_words = np.zeros(SHARED), np.zeros(SHARED)
    for number, n, words in rows:
        class_tokens[number], class_words[number] = n, words
    return WordModel(counts, tokens, distinct, frequent, kept, class_tokens, class_words,
                     train_contrastive(count_class_pairs(docs, frequent, SHARED + most)))


def score_texts(docs: DataFrame, model: WordModel, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every whole text.

    ``score`` is the model's log10 probability of the text with its end mark,
    ``base_score`` that of independent words with add-one smoothing, and ``n_known``
    counts tokens that occur in training.  Null texts count as empty, so they have
    one token.  Repeated rows stay; other columns are ignored.
    """
    spark = docs.sparkSession
    frequent, table = model.frequent, model.table
    shared = spark.sparkContext.broadcast(model.in_memory)
    base_total = np.log10(model.tokens + model.distinct + 1)
    # Own classes hold one word; a shared class spreads over its words and one unknown.
    within = np.zeros(len(table))
    within[:SHARED] = -np.log10(model.class_tokens + model.class_words + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in slices(batch):
                texts = text_words(part.column("text").to_pylist())
                sizes = np.fromiter(map(len, texts), np.int64, len(texts))
                offsets = np.concatenate([[0], np.cumsum(sizes)])
                words = list(chain.from_iterable(texts))
                classes = word_classes(words, frequent)
                before = np.concatenate([[frequent[END]], classes[:-1]])
                known = np.fromiter(map(counts.get, words, repeat(0)), np.float64, len(words))
                seen = np.log10(known + 1)
                chance = table[before, classes] + within[classes] + np.where(classes < SHARED, seen, 0)
                rows = first + np.arange(len(texts))
                first += len(texts)
                rest = np.flatnonzero(known == 0)
                owner = np.searchsorted(offsets, rest, side="right") - 1
                # The document's own row has a word that no text can have.
                yield pa.RecordBatch.from_pydict({
                    "row": pa.array(rows), "doc_id": part.column("doc_id"),
                    "word": pa.array([b" %d" % row for row in rows.tolist()], pa.binary()),
                    "n_tokens": pa.array(sizes), "n_known": pa.array(sums_between(
                        (known > 0).astype(np.int64), offsets)),
                    "base_score": pa.array(sums_between(seen - base_total, offsets)),
                    "score": pa.array(sums_between(chance, offsets))})
                yield pa.RecordBatch.from_pydict({
                    "row": pa.array(rows[owner]), "doc_id": pa.nulls(len(rest), pa.int64()),
                    "word": pa.array([words[i] for i in rest.tolist()], pa.binary()),
                    "n_tokens": pa.nulls(len(rest), pa.int64()), "n_known": pa.nulls(len(rest), pa.int64()),
                    "base_score": pa.nulls(len(rest), pa.float64()),
                    "score": pa.nulls(len(rest), pa.float64())})

    parts = id_and_text(docs, id_col, text_col).mapInArrow(
        score, "row long, doc_id long, word binary, n_tokens long, n_known long, "
               "base_score double, score double")
    found = F.coalesce(F.log10(F.col("n") + 1), F.lit(0.0))
    return (parts.join(model.counts, "word", "left")
            .groupBy("row").agg(
                F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"),
                (F.sum("n_known") + F.count("n")).alias("n_known"),
                F.lit(model.tokens).cast("long").alias("train_tokens"),
                (F.sum("base_score") + F.sum(found)).alias("base_score"),
                (F.sum("score") + F.sum(found)).alias("score")).drop("row"))
