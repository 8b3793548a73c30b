"""Language of texts by sparse multinomial logistic regression on character n-grams.

Features are hashed pairs and triples of characters, weighted by relative
frequency times inverse document frequency.  The weights are learned with
follow-the-regularised-leader and elastic-net penalties, which leaves most of
them at zero.  A temperature, fitted on documents kept back from training,
makes the scores match how often the predictions are right.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.samples import labelled_sample
from barsmith.llm.text_batches import id_and_text, slices, sums_between

BITS = 16
SAMPLE = 3000
EACH = 100
EPOCHS = 3
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Languages, and for each n-gram hash the evidence it adds for every language."""

    languages: list[str]
    evidence: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0


def ngram_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all character pairs and triples within each text; n + 1 offsets of the texts.

    Texts are lower-cased, and each stands between two spaces.
    """
    padded = [f" {text.lower()} " for text in texts]
    sizes = np.fromiter(map(len, padded), np.int64, len(padded))
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint32)
    ends = np.cumsum(sizes)
    if len(codes) < 2:
        return np.zeros(0, np.uint16), np.zeros(len(texts) + 1, np.int64)
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)
    triples = pairs[:-1] * np.uint32(0xC2B2AE3D) + codes[2:] * np.uint32(0x27D4EB2F)
    inside = np.ones(len(pairs), bool)
    inside[ends[:-1] - 1] = False
    hashes = np.zeros((len(codes), 2), np.uint16)
    used = np.zeros((len(codes), 2), bool)
    hashes[:-1, 0], used[:-1, 0] = (pairs ^ pairs >> np.uint32(15)) >> np.uint32(16), inside
    hashes[:-2, 1] = (triples ^ triples >> np.uint32(15)) >> np.uint32(16)
    used[:-2, 1] = inside[:-1] & inside[1:]
    counts = np.concatenate([[0], np.cumsum(used.sum(1))])
    return hashes[used], counts[np.concatenate([[0], ends])]


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each n-gram hash occurs, and how many texts there are.

    Counts cover the whole table and are added up in Spark; the driver gets one
    row for each of the 2 ** BITS hashes at most.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = np.zeros(1 << BITS, np.int64), 0
        for batch in batches:
            for part in slices(batch):
                hashes, offsets = ngram_hashes(part.column("text").to_pylist())
                for start, end in zip(offsets[:-1], offsets[1:], strict=True):
                    flags = np.zeros(1 << BITS, bool)
                    flags[hashes[start:end]] = True
                    seen += flags
                total += part.num_rows
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(used, -1)), pa.array(np.append(seen[used], total))], names=["hash", "n"])

    seen, total = np.zeros(1 << BITS, np.int64), 0
    for number, n in (docs.select("text").mapInArrow(count, "hash long, n long")
                      .groupBy("hash").agg(F.sum("n")).collect()):
        if number < 0:
            total = n
        else:
            seen[number] = n
    return seen, total


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int,
             epochs: int = EPOCHS, alpha: float = 0.5, beta: float = 1.0, l1: float = 1e-3,
             l2: float = 1e-3, seed: int = 7) -> np.ndarray:
    """Weights (features x classes) from sparse rows of (feature numbers, values).

    The last feature number is a constant that every row holds.
    """
    z = np.zeros(((1 << BITS) + 1, classes))
    n = np.zeros_like(z)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) <= l1, 0, shrunk / ((beta + np.sqrt(n[at])) / alpha + l2))

    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for row in rng.permutation(len(rows)):
            at, values = rows[row]
            now = weights(at)
            chance = softmax(values @ now)
            chance[labels[row]] -= 1
            gradient = values[:, None] * chance
            step = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha
            z[at] += gradient - step * now
            n[at] += gradient**2
    return weights(slice(None))


def softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(-1, keepdims=True))
    return raised / raised.sum(-1, keepdims=True)


def train_language_id(docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id",
                      text_col: str = "text", sample: int = SAMPLE) -> LanguageModel:
    """Learn from the rows of ``docs`` that have a language.

    Document frequencies cover all these rows; weights are fitted on at most
    ``sample`` of them and up to ``EACH`` of every language, so that rare ones are learned
    too.  Four fifths of each language serve for the weights, the rest for the temperature.
    """
    labelled = docs.where(F.col(lang_col).isNotNull())
    texts = id_and_text(labelled, id_col, text_col)
    chosen = labelled_sample(texts, labelled.select(F.col(id_col).cast("long").alias("doc_id"),
                                                    F.col(lang_col).alias("label")), "label", sample, EACH)
    languages = sorted({label for _, _, label in chosen})
    if not languages:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32), np.zeros(0))
    seen, total = document_frequencies(texts)
    weight = np.log((1 + total) / (1 + seen)) + 1
    labels = np.array([languages.index(label) for _, _, label in chosen])
    hashes, offsets = ngram_hashes([text for _, text, _ in chosen])
    rows = []
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        at, counts = np.unique(hashes[start:end], return_counts=True)
        values = counts / max(1, end - start) * weight[at] * 10
        rows.append((np.append(at.astype(np.int64), 1 << BITS), np.append(values, 1.0)))
    turn = np.zeros(len(rows), np.int64)
    for language in range(len(languages)):
        own = np.flatnonzero(labels == language)
        turn[own] = np.arange(len(own))
    fitted = turn % 5 != 4
    learned = fit_ftrl([r for r, use in zip(rows, fitted, strict=True) if use], labels[fitted],
                       len(languages))
    kept = np.flatnonzero(~fitted)
    temperature = 1.0
    if len(kept):
        logits = np.array([rows[i][1] @ learned[rows[i][0]] for i in kept])
        tried = np.geomspace(0.05, 20, 121)
        loss = [-np.log(softmax(logits / t)[np.arange(len(kept)), labels[kept]] + 1e-12).mean()
                for t in tried]
        temperature = float(tried[int(np.argmin(loss))])
    return LanguageModel(languages, (learned[:-1] * weight[:, None] * 10).astype(np.float32),
                         learned[-1], temperature)


def predict_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """doc_id, lang_pred and score (the calibrated probability) of every whole text.

    A text that is null or has no letter gets ``und`` and score 0, and so does
    every text if the model learned no language.  Repeated rows are predicted
    alike; other columns are ignored.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text").to_pylist()
                known = np.array([bool(model.languages) and any(map(str.isalpha, t)) for t in texts])
                best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
                if known.any():
                    hashes, offsets = ngram_hashes(texts)
                    sums = np.stack([sums_between(column[hashes].astype(np.float64), offsets)
                                     for column in np.ascontiguousarray(model.evidence.T)], axis=1)
                    logits = sums / np.maximum(1, np.diff(offsets))[:, None] + model.bias
                    chance = softmax(logits / model.temperature)
                    best, score = chance.argmax(1), np.where(known, chance.max(1), 0)
                names = [model.languages[b] if k else UNKNOWN
                         for b, k in zip(best.tolist(), known.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names, pa.string()), pa.array(score)],
                    names=["doc_id", "lang_pred", "score"])

    return id_and_text(docs, id_col, text_col).mapInArrow(
        predict, "doc_id long, lang_pred string, score double")
