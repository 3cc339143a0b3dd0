"""Scoring texts with a log-bilinear neural language model.

The most frequent words are outputs of their own; all others share classes by
their last two bytes.  The model predicts the next output from the vector of the
one before it and is trained by noise-contrastive estimation.  A word of a class
is then drawn by its count in the training texts, so every text, whatever its
words, gets a normalised probability.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.texts import map_texts, read_table, split_class
from airgrid.sources.sinks import materialize

# The end of a text as a token; words are never empty.
END = b""
CLASSES = 120


def words_of(text: bytes | None) -> list[bytes]:
    """White-space separated words with A-Z as a-z, then the end."""
    words = text.lower().split() if text else []
    words.append(END)
    return words


def count_words(texts: DataFrame, text: str = "text") -> DataFrame:
    """Counts (word, n) over whole texts, the end included; each batch is counted before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for content in batch.column(0).to_pylist():
                found.update(words_of(content))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    rows = texts.select(F.col(text).cast("binary").alias("text")).mapInArrow(count, "word binary, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("n"))


def _class_of(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % CLASSES


@dataclass
class Vocabulary:
    """The most frequent words with their counts.  The first ``outputs`` are outputs of the model.

    ``class_size`` holds, per class, what the counts of its words are divided by.
    """

    words: dict[bytes, int]
    counts: np.ndarray
    outputs: int
    class_size: np.ndarray
    tokens: int
    distinct: int

    def __post_init__(self) -> None:
        self.log_count = np.log10(self.counts + 1.0)
        self.output = np.arange(len(self.counts))
        self.within = np.zeros(len(self.counts))
        for word, i in self.words.items():
            if i >= self.outputs:
                c = _class_of(word)
                self.output[i] = self.outputs + c
                self.within[i] = self.log_count[i] - np.log10(self.class_size[c])

    @property
    def end(self) -> int:
        return self.words[END]

    def read(self, text: bytes | None) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
        """Words, their places in the vocabulary (-1 for none), their outputs, and the positions without a place."""
        words = words_of(text)
        get = self.words.get
        places = np.array([get(w, -1) for w in words])
        outputs = self.output[places]
        rest = np.flatnonzero(places < 0)
        outputs[rest] = [self.outputs + _class_of(words[i]) for i in rest]
        return words, places, outputs, rest


def choose_vocabulary(counts: DataFrame, outputs: int = 900, held: int = 200_000) -> Vocabulary:
    """Hold the ``held`` most frequent words in memory; the scores of rarer ones come from a join with ``counts``."""
    total = counts.agg(F.sum("n"), F.count("*")).first()
    first = counts.orderBy(F.length("word") > 0, F.desc("n"), "word").limit(held)
    table = first.toArrow()
    words, n = table["word"].to_pylist(), np.array(table["n"].to_pylist(), np.int64)
    if END not in words:  # no training text at all
        words, n = [END, *words], np.concatenate((np.zeros(1, np.int64), n))
    outputs = min(outputs, len(words))
    share = (F.crc32(F.substring("word", -2, 2)) % CLASSES).cast("int").alias("class")
    size = np.ones(CLASSES)
    for r in counts.groupBy(share).agg(F.sum(F.col("n") + 1).alias("n")).collect():
        size[r["class"]] += r["n"]
    for word, c in zip(words[:outputs], n[:outputs]):
        if c:
            size[_class_of(word)] -= c + 1
    return Vocabulary({w: i for i, w in enumerate(words)}, n, outputs, size, total[0] or 0, total[1])


def count_pairs(texts: DataFrame, vocabulary, size: int, text: str = "text") -> np.ndarray:
    """How often each output follows each other one over whole texts; texts start after an end."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        pairs = np.zeros(size * size, np.int64)
        for batch in batches:
            for content in batch.column(0).to_pylist():
                outputs = known.read(content)[2]
                np.add.at(pairs, np.concatenate(([known.end], outputs[:-1])) * size + outputs, 1)
        rows = pairs.reshape(size, size)
        used = np.flatnonzero(rows.any(axis=1))
        if len(used):
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([rows[i].tobytes() for i in used], pa.binary())], names=["before", "counts"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(x, np.int64) for x in rows["counts"]], axis=0)
        return pd.DataFrame({"before": rows["before"][:1], "counts": [total.tobytes()]})

    schema = "before long, counts binary"
    found = texts.select(F.col(text).cast("binary").alias("text")).mapInArrow(count, schema).groupBy("before").applyInPandas(add, schema)
    pairs = np.zeros((size, size))
    for r in found.collect():  # one row per output of the model
        pairs[r["before"]] = np.frombuffer(r["counts"], np.int64)
    return pairs


def train(pairs: np.ndarray, width: int = 24, noise: int = 20, steps: int = 200, rate: float = 0.05) -> np.ndarray:
    """Log10 probabilities [before, next] of a log-bilinear model fitted to pair counts.

    Noise-contrastive estimation tells each observed pair from ``noise`` draws of
    the word frequencies.  As the pairs are counted, both expectations are taken
    exactly, so training has no sampling noise and gives the same model each time.
    """
    size = len(pairs)
    draw = np.random.default_rng(3)
    total = max(pairs.sum(), 1.0)
    frequency = ((pairs.sum(axis=0) + 0.5) / (total + 0.5 * size)).astype(np.float32)
    data = (pairs / total).astype(np.float32)
    false = noise * data.sum(axis=1, keepdims=True) * frequency
    log_noise = np.log(noise * frequency)
    values = {
        "before": draw.normal(0, 0.1, (size, width)).astype(np.float32),
        "next": draw.normal(0, 0.1, (size, width)).astype(np.float32),
        "bias": np.log(frequency),
    }
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in values.items()}
    for step in range(1, steps + 1):
        odds = values["before"] @ values["next"].T + values["bias"] - log_noise
        real = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        slope = false * real - data * (1 - real)
        slopes = {"before": slope @ values["next"], "next": slope.T @ values["before"], "bias": slope.sum(axis=0)}
        pace = rate * (1 - step / (steps + 1))
        for k, g in slopes.items():
            first, second = moments[k]
            first += 0.1 * (g - first)
            second += 0.01 * (g * g - second)
            values[k] -= pace * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-10)
    scores = (values["before"] @ values["next"].T + values["bias"]).astype(np.float64)
    scores -= scores.max(axis=1, keepdims=True)
    return ((scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))) / np.log(10)).astype(np.float32)


def score_texts(docs: DataFrame, training: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Log10 probability of each row's whole text, by the model and by word frequencies alone.

    Words and counts come from all of ``training``.  ``base_score`` adds one to
    every count; ``n_known`` counts the tokens that the training texts hold, and
    ``train_tokens`` all of their tokens.  Null and empty texts consist of the end
    alone.  Without training texts every token is unknown.
    """
    session = docs.sparkSession
    counts = materialize(count_words(training, text), "word-counts")
    vocabulary = choose_vocabulary(counts)
    size = vocabulary.outputs + CLASSES
    shared = session.sparkContext.broadcast(vocabulary)
    table = session.sparkContext.broadcast(train(count_pairs(training, shared, size, text)))

    def function():
        known, log_p = shared.value, table.value

        def one(content: bytes | None) -> tuple:
            words, places, outputs, rest = known.read(content)
            held = places[places >= 0]
            before = np.concatenate(([known.end], outputs[:-1]))
            score = log_p[before, outputs].sum(dtype=np.float64) + known.within[held].sum()
            score -= np.log10(known.class_size[outputs[rest] - known.outputs]).sum()
            return len(words), int((known.counts[held] > 0).sum()), known.log_count[held].sum(), score, [words[i] for i in rest]

        def compute(texts: list) -> dict:
            return dict(zip(("n_tokens", "n_held", "log_counts", "partial", "rare"), zip(*map(one, texts)))) if texts else {
                k: [] for k in ("n_tokens", "n_held", "log_counts", "partial", "rare")
            }

        return compute

    scored = map_texts(docs, [*keep], text, function, "n_tokens long, n_held long, log_counts double, partial double, rare array<binary>")
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = (
        scored.select("row", F.explode("rare").alias("word")).join(counts, "word")
        .groupBy("row").agg(F.sum(F.log10(F.col("n") + 1.0)).alias("log_rare"), F.count("*").alias("n_rare"))
    )
    smoothing = float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))
    log_rare = F.coalesce("log_rare", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        *keep, "n_tokens", (F.col("n_held") + F.coalesce("n_rare", F.lit(0))).alias("n_known"), F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + log_rare - F.col("n_tokens") * smoothing).alias("base_score"), (F.col("partial") + log_rare).alias("score"),
    )


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", split_class(F.col("doc_id"), 7) == 2)
    return score_texts(docs, docs.filter("not held_out"), keep=("doc_id", "held_out"))
