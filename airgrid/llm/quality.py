"""Quality classifier over averaged subword vectors.

Every word and every run of four bytes (case kept) is hashed to a learned
vector; a text is the mean of its vectors, and a softmax over that mean gives the
probability of label 1.  Scoring uses that the mean and the softmax's scores are
linear: each hashed feature's contribution is worked out once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.texts import map_texts, read_table, split_class, word_hashes

BITS = 18
# A word that repeats the word before it.
_REPEATED = 0


def features(text: bytes) -> np.ndarray:
    """Hashed features of a whole text, repeats included."""
    raw = np.frombuffer(b" " + text + b" ", np.uint8).astype(np.uint32)
    runs = raw[:-3] | raw[1:-2] << np.uint32(8) | raw[2:-1] << np.uint32(16) | raw[3:] << np.uint32(24) if len(raw) > 3 else raw[:0]
    words = word_hashes(text)
    again = words[1:][words[1:] == words[:-1]]
    return np.concatenate((
        (runs * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS),
        (words >> np.uint64(64 - BITS)).astype(np.uint32),
        np.full(4 * len(again), _REPEATED, np.uint32),
    ))


@dataclass
class QualityModel:
    """``weights``: what each hashed feature adds to the log odds of label 1; ``bias``: the log odds of an empty text."""

    weights: np.ndarray
    bias: float

    def score(self, text: bytes) -> float:
        found = features(text) if text else ()
        odds = self.bias + (self.weights[found].mean(dtype=np.float64) if len(found) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(odds, -500, 500))))


def train(
    texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, share: float, width: int = 16, epochs: int = 12, rate: float = 0.5
) -> QualityModel:
    """Stochastic gradient descent on (feature, count) lists; ``share`` is label 1's share among all labelled texts.

    Classes weigh alike in training, and the bias then restores their share.
    """
    draw = np.random.default_rng(7)
    vectors = draw.uniform(-1 / width, 1 / width, (1 << BITS, width)).astype(np.float32)
    output = np.zeros((width, 2), np.float32)
    bias = np.zeros(2, np.float32)
    weight = len(labels) / (2 * np.maximum(np.bincount(labels, minlength=2), 1))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in draw.permutation(len(labels)):
            ids, counts = texts[i]
            if not len(ids):
                continue
            part = (counts / counts.sum()).astype(np.float32)
            mean = part @ vectors[ids]
            scores = mean @ output + bias
            p = np.exp(scores - scores.max())
            p /= p.sum()
            p[labels[i]] -= 1
            p *= step * min(weight[labels[i]], 5.0)
            back = output @ p
            output -= np.outer(mean, p)
            bias -= 0.1 * p
            # The gradient of a mean is tiny per vector; scaling by the number of features keeps the usual step per token.
            vectors[ids] -= np.outer(np.minimum(part * 50, 1.0), back)
    prior = np.log(max(share, 1e-3) / max(1 - share, 1e-3))
    return QualityModel(vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0] + prior))


def fit_quality(
    docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality", texts_per_label: int = 1500
) -> QualityModel:
    """Learn from about ``texts_per_label`` whole texts of either label, chosen by a hash of their key.

    Null labels and labels other than 0 and 1 are ignored; without any labelled text every score is 0.5.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).filter("label in (0, 1) and key is not null")
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if not sizes:
        return QualityModel(np.zeros(1 << BITS, np.float32), 0.0)
    draw = F.pmod(F.xxhash64("key"), F.lit(1_000_003)) / 1_000_003.0
    share = F.when(F.col("label") == 1, texts_per_label / sizes.get(1, 1)).otherwise(texts_per_label / sizes.get(0, 1))
    chosen = known.filter(draw < share).dropDuplicates(["key"])
    # At most a few thousand keys, so that every task can hold them.
    sample = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")

    def function():
        def compute(texts: list) -> dict:
            found = [np.unique(features(t or b""), return_counts=True) for t in texts]
            return {"ids": [f.astype(np.int32) for f, _ in found], "counts": [n.astype(np.int32) for _, n in found]}

        return compute

    rows = map_texts(sample, ["key", "label"], "text", function, "ids array<int>, counts array<int>").toArrow().sort_by("key")
    parts = [(np.asarray(i.values), np.asarray(n.values)) for i, n in zip(rows["ids"], rows["counts"])]
    return train(parts, np.array(rows["label"].to_pylist(), np.int64), sizes.get(1, 0) / sum(sizes.values()))


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text", keep: tuple[str, ...] = ("doc_id",), threshold: float = 0.3
) -> DataFrame:
    """Probability of label 1 per row from its whole text; null and empty texts get the share of label 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def function():
        known = shared.value

        def compute(texts: list) -> dict:
            scores = np.array([known.score(t) for t in texts])
            return {"score": scores, "predicted": (scores >= threshold).astype(np.int32)}

        return compute

    return map_texts(docs, [*keep], text, function, "score double, predicted int")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", split_class(F.col("doc_id"), 5) == 0)
    labels = read_table(spark, data_dir, "labels").filter(split_class(F.col("doc_id"), 5) != 0)
    return score_quality(docs, fit_quality(docs.filter("not held_out"), labels), keep=("doc_id", "held_out"))
