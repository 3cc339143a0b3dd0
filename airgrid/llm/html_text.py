"""Main text of web pages, found by a recurrent labeller that reads all blocks of a page.

A bidirectional LSTM in numpy gets a vector per block (tag path, words, length,
links) and labels each block as article or not, with the whole page as context.
It learns from pages composed of the corpus's own texts, whose labels are known.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.html_blocks import INPUTS, compose_page, cut_blocks, vectors
from airgrid.llm.texts import map_texts, read_table

HIDDEN = 20


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class BlockLabeller:
    """Weights by direction: ``into`` [inputs, 4 x hidden], ``again`` [hidden, 4 x hidden], ``gate``; and the output layer."""

    weights: dict[str, np.ndarray]

    @classmethod
    def start(cls, draw: np.random.Generator) -> BlockLabeller:
        weights = {"out": draw.normal(0, 0.1, 2 * HIDDEN), "bias": np.zeros(1)}
        for way in ("f", "b"):
            weights[f"into_{way}"] = draw.normal(0, 0.1, (INPUTS, 4 * HIDDEN))
            weights[f"again_{way}"] = draw.normal(0, 0.15, (HIDDEN, 4 * HIDDEN))
            weights[f"gate_{way}"] = np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN)
        return cls({k: v.astype(np.float32) for k, v in weights.items()})

    def _run(self, x: np.ndarray, mask: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """Hidden states [time, page, hidden]; padding leaves the state as it is."""
        steps = range(len(x)) if way == "f" else range(len(x) - 1, -1, -1)
        driven = x @ self.weights[f"into_{way}"] + self.weights[f"gate_{way}"]
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        states, trace = np.empty((*x.shape[:2], HIDDEN), np.float32), []
        for t in steps:
            z = driven[t] + h @ self.weights[f"again_{way}"]
            gates, new = _sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
            i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
            m = mask[t][:, None]
            c_next = np.where(m, f * c + i * new, c)
            squashed = np.tanh(c_next)
            trace.append((t, h, c, i, f, o, new, squashed, m))
            h, c = np.where(m, o * squashed, h), c_next
            states[t] = h
        return states, trace

    def probabilities(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Probability [time, page] that a block belongs to the article."""
        both = np.concatenate([self._run(x, mask, way)[0] for way in ("f", "b")], axis=2)
        return _sigmoid(both @ self.weights["out"] + self.weights["bias"])

    def slopes(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy, by backpropagation through time."""
        runs = {way: self._run(x, mask, way) for way in ("f", "b")}
        both = np.concatenate([runs[way][0] for way in ("f", "b")], axis=2)
        error = (_sigmoid(both @ self.weights["out"] + self.weights["bias"]) - labels) * mask / mask.sum()
        out = {"out": np.einsum("tp,tph->h", error, both), "bias": error.sum(keepdims=True).ravel()}
        for n, way in enumerate(("f", "b")):
            again = self.weights[f"again_{way}"]
            from_output = error[:, :, None] * self.weights["out"][n * HIDDEN : (n + 1) * HIDDEN]
            dz_all = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
            d_again = np.zeros_like(again)
            dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
            for t, h, c, i, f, o, new, squashed, m in reversed(runs[way][1]):
                dh = dh + from_output[t]
                dh_in = np.where(m, dh, 0)
                dc_in = np.where(m, dc + dh_in * o * (1 - squashed**2), 0)
                dz = np.concatenate([
                    dc_in * new * i * (1 - i), dc_in * c * f * (1 - f), dh_in * squashed * o * (1 - o), dc_in * i * (1 - new**2)
                ], axis=1)
                dz_all[t] = dz
                d_again += h.T @ dz
                dh, dc = np.where(m, dz @ again.T, dh), np.where(m, dc_in * f, dc)
            out[f"into_{way}"] = np.einsum("tpi,tpz->iz", x, dz_all, optimize=True)
            out[f"again_{way}"], out[f"gate_{way}"] = d_again, dz_all.sum(axis=(0, 1))
        return out


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(len(p) for p in pages)
    x, mask = np.zeros((longest, len(pages), INPUTS), np.float32), np.zeros((longest, len(pages)), bool)
    for i, p in enumerate(pages):
        x[: len(p), i], mask[: len(p), i] = p, True
    return x, mask


def train(texts: list[str], pages: int = 2500, epochs: int = 4, batch: int = 25, rate: float = 0.01) -> BlockLabeller:
    """Fit the labeller to composed pages with Adam."""
    draw = np.random.default_rng(11)
    made = [compose_page(texts, draw) for _ in range(pages)]
    made = sorted(((vectors(b), y) for b, y in made if len(b)), key=lambda m: len(m[1]))
    model = BlockLabeller.start(draw)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.weights.items()}
    batches, step = [made[i : i + batch] for i in range(0, len(made), batch)], 0
    for epoch in range(epochs):
        for k in draw.permutation(len(batches)):
            x, mask = padded([v for v, _ in batches[k]])
            labels = np.zeros(mask.shape, np.float32)
            for i, (_, y) in enumerate(batches[k]):
                labels[: len(y), i] = y
            step += 1
            pace = rate * (1 - step / (epochs * len(batches) + 1))
            for name, g in model.slopes(x, mask, labels).items():
                first, second = moments[name]
                first += 0.1 * (g - first)
                second += 0.01 * (g * g - second)
                model.weights[name] -= pace * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return model


def label_pages(model: BlockLabeller, pages: list[str], at_once: int = 64) -> list[str]:
    """The article of each page: its blocks in order, one per line.  Pages of like length are read together."""
    cut = [cut_blocks(p) for p in pages]
    out = [""] * len(pages)
    order = sorted((i for i in range(len(pages)) if cut[i]), key=lambda i: len(cut[i]))
    while order:
        group = order[: max(1, min(at_once, 20_000 // len(cut[order[min(at_once, len(order)) - 1]])))]
        order = order[len(group) :]
        article = model.probabilities(*padded([vectors(cut[i]) for i in group])) >= 0.5
        for n, i in enumerate(group):
            out[i] = "\n".join(b.text for b, keep in zip(cut[i], article[:, n]) if keep)
    return out


def fit_labeller(pages: DataFrame, html: str = "html", texts: int = 300) -> BlockLabeller:
    """Learn from pages composed of the blocks of ``texts`` pages, those with the smallest hashes."""
    rows = pages.select(F.col(html).alias("html"), F.xxhash64(html).alias("hash")).filter("html is not null")
    # The hashes are chosen first, so that no other page is sent anywhere; copies count once.
    chosen = [r["hash"] for r in rows.select("hash").distinct().orderBy("hash").limit(texts).collect()]
    some = rows.filter(F.col("hash").isin(chosen)).groupBy("hash").agg(F.min("html").alias("html")).orderBy("hash").collect()
    found = sorted({b.text for r in some for b in cut_blocks(r["html"]) if b.text.count(" ") >= 3})
    return train(found or ["No text was found."])


def extract_text(pages: DataFrame, model: BlockLabeller, html: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """Main text and its number of characters per row; null and empty pages, and pages without an article, give an empty text."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def function():
        def compute(contents: list) -> dict:
            found = label_pages(shared.value, [(c or b"").decode("utf-8", "replace") for c in contents])
            return {"text": found, "n_chars": [len(t) for t in found]}

        return compute

    return map_texts(pages, [*keep], html, function, "text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    return extract_text(pages, fit_labeller(pages))
