"""Document quality by attention-based multiple-instance learning.

Labels belong to documents, but what makes a text poor often fills only some of
its passages.  Every passage is encoded, a gated attention network weighs the
passages, and a logistic output scores the weighted mean.  All weights are
learned together from document labels alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.samples import labelled_sample
from barsmith.llm.text_batches import id_and_text, series_slices, text_bytes

PASSAGE_BYTES = 512
FEATURES = 768
HIDDEN, GATES = 16, 8
SAMPLE = 2500
STEPS = 300

Weights = dict[str, np.ndarray]


def passage_features(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row for each passage of each text, and the n + 1 offsets of the texts' passages.

    Features are square roots of relative frequencies: 256 of bytes, 512 of
    hashed byte pairs.  Every text has at least one passage; an empty text has
    one without features.
    """
    sizes = np.diff(offsets)
    counts = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    firsts = np.concatenate([[0], np.cumsum(counts)])
    passage = np.repeat(firsts[:-1], sizes) + (
        np.arange(len(raw)) - np.repeat(offsets[:-1], sizes)) // PASSAGE_BYTES
    table = np.bincount(passage * FEATURES + raw, minlength=firsts[-1] * FEATURES)
    if len(raw) > 1:
        pair = (raw[:-1].astype(np.int64) * 31 + raw[1:] * 7) % 512 + 256
        same = passage[1:] == passage[:-1]
        table += np.bincount((passage[:-1] * FEATURES + pair)[same], minlength=len(table))
    table = table.reshape(-1, FEATURES).astype(np.float32)
    total = np.maximum(table[:, :256].sum(1, keepdims=True), 1)
    return np.sqrt(table / total), firsts


def forward(weights: Weights, x: np.ndarray, firsts: np.ndarray) -> dict[str, np.ndarray]:
    """Encodings, attention weights and the score of each document."""
    h = np.tanh(x @ weights["encode"] + weights["encode_bias"])
    look, gate = np.tanh(h @ weights["look"]), sigmoid(h @ weights["gate"])
    logits = (look * gate) @ weights["attend"]
    doc = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    raised = np.exp(logits - np.maximum.reduceat(logits, firsts[:-1])[doc])
    attention = raised / np.add.reduceat(raised, firsts[:-1])[doc]
    pooled = np.add.reduceat(h * attention[:, None], firsts[:-1])
    score = sigmoid(pooled @ weights["score"] + weights["score_bias"])
    return {"h": h, "look": look, "gate": gate, "doc": doc, "attention": attention,
            "pooled": pooled, "score": score}


def gradients(weights: Weights, x: np.ndarray, firsts: np.ndarray, labels: np.ndarray) -> Weights:
    """Gradients of the mean log loss."""
    f = forward(weights, x, firsts)
    h, look, gate, doc, attention = f["h"], f["look"], f["gate"], f["doc"], f["attention"]
    error = (f["score"] - labels) / len(labels)
    to_pooled = error[:, None] * weights["score"]
    to_attention = (to_pooled[doc] * h).sum(1)
    mean = np.add.reduceat(attention * to_attention, firsts[:-1])
    to_logit = (attention * (to_attention - mean[doc]))[:, None]
    to_look = to_logit * weights["attend"] * gate * (1 - look**2)
    to_gate = to_logit * weights["attend"] * look * gate * (1 - gate)
    to_h = (to_pooled[doc] * attention[:, None] + to_look @ weights["look"].T
            + to_gate @ weights["gate"].T) * (1 - h**2)
    return {"encode": x.T @ to_h, "encode_bias": to_h.sum(0), "look": h.T @ to_look,
            "gate": h.T @ to_gate, "attend": ((look * gate) * to_logit).sum(0),
            "score": f["pooled"].T @ error, "score_bias": error.sum(keepdims=True)}


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(texts: list[str], labels: list[int], steps: int = STEPS, seed: int = 7,
        decay: float = 1e-4) -> Weights:
    """Learn all weights by Adam on whole texts and their labels (0 or 1)."""
    rng = np.random.default_rng(seed)
    shapes = {"encode": (FEATURES, HIDDEN), "encode_bias": (HIDDEN,), "look": (HIDDEN, GATES),
              "gate": (HIDDEN, GATES), "attend": (GATES,), "score": (HIDDEN,), "score_bias": (1,)}
    weights = {name: rng.normal(0, 0 if "bias" in name else shape[0] ** -0.5, shape)
               .astype(np.float32) for name, shape in shapes.items()}
    if not texts:
        return weights
    parts = [passage_features(*text_bytes(part)) for part in series_slices(pd.Series(texts, dtype=object))]
    x = np.concatenate([rows for rows, _ in parts])
    firsts = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(ends) for _, ends in parts]))])
    y = np.asarray(labels, np.float32)
    mean = {k: np.zeros_like(v) for k, v in weights.items()}
    spread = {k: np.zeros_like(v) for k, v in weights.items()}
    for step in range(1, steps + 1):
        for name, gradient in gradients(weights, x, firsts, y).items():
            gradient = gradient + decay * weights[name]
            mean[name] = 0.9 * mean[name] + 0.1 * gradient
            spread[name] = 0.99 * spread[name] + 0.01 * gradient**2
            weights[name] = weights[name] - (0.01 * mean[name] / (1 - 0.9**step) / (
                np.sqrt(spread[name] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return weights


def train_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality",
                  sample: int = SAMPLE) -> Weights:
    """Fit on at most ``sample`` labelled documents; ``labels`` has doc_id and the label.

    Null labels and ids are left out.  Without any label, the weights are the
    initial ones.
    """
    rows = labelled_sample(id_and_text(docs), labels, label_col, sample)
    return fit([text for _, text, _ in rows], [int(label == 1) for _, _, label in rows])


def quality_score(weights: Weights):
    """A column function: the score (0 to 1, higher is better) of whole texts; null counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        scores = [forward(weights, *passage_features(*text_bytes(part)))["score"]
                  for part in series_slices(texts)]
        return pd.Series(np.concatenate([*scores, np.zeros(0)]), dtype="float64")

    return score


def score_quality(docs: DataFrame, weights: Weights, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """doc_id, score and predicted (1 from a score of 0.5) for every whole text.

    Null texts are scored as empty ones, repeated rows alike.  Other columns are
    ignored.
    """
    return (id_and_text(docs, id_col, text_col)
            .select("doc_id", quality_score(weights)("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
