"""Language identification with interpolated Kneser-Ney character models.

Per language, a character n-gram model is estimated from labelled texts and kept
as sorted arrays of n-gram hashes with one log probability per language.  A text
gets the language with the lowest cross-entropy per character; it is rejected
when even that lies above what labelled texts of the language show.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.texts import map_texts, read_table, split_class
from airgrid.operators.joins import broadcast_if_small
from airgrid.sources.sinks import materialize

UNDETERMINED = "und"
# Texts that a language needs for a limit of its own.
LEAST_MEASURED = 20
# Languages whose n-grams share one table; more are kept in several, so that no table has to hold the n-grams of all.
LANGUAGES_AT_ONCE = 50
_STEP = 0x9E3779B97F4A7C15


@functools.lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_codes(text: bytes) -> np.ndarray:
    """Code points of the lower-cased text, with each run of other characters as one space."""
    codes = np.frombuffer(text.decode("utf-8", "replace").lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[codes]
    keep = letter | np.concatenate(([True], letter[:-1]))[: len(letter)]
    codes = np.where(letter, codes, 32)[keep]
    return codes if letter.any() else codes[:0]


def gram_hashes(codes: np.ndarray, order: int) -> list[np.ndarray]:
    """Hashes of the n-grams that end at each position, for n = 0 to ``order``; positions before the text are spaces."""
    padded = np.concatenate((np.full(order, 32, np.uint64), codes.astype(np.uint64)))
    hashes = [np.zeros(len(codes), np.uint64)]
    for back in range(order):
        hashes.append(hashes[-1] + (padded[order - back : len(padded) - back] + np.uint64(1)) * _factor(back))
    return hashes


def _factor(back: int) -> np.uint64:
    """What the character ``back`` places before the last one is multiplied by in a hash."""
    return np.uint64(pow(_STEP, back, 2**64))


@dataclass
class LanguageModel:
    """Sorted hash arrays per order: n-gram log probabilities and, by context, the weight left for shorter contexts."""

    languages: list[str]
    order: int
    grams: list[np.ndarray] = field(default_factory=list)
    log_p: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    log_rest: list[np.ndarray] = field(default_factory=list)
    unseen: float = 0.0

    def _log_p(self, hashes: list[np.ndarray], before: list[np.ndarray], n: int) -> np.ndarray:
        if n == 0:
            return np.full((len(hashes[0]), len(self.languages)), self.unseen, np.float32)
        at = np.minimum(np.searchsorted(self.grams[n], hashes[n]), len(self.grams[n]) - 1)
        out = self.log_p[n][at]
        missing = np.flatnonzero(self.grams[n][at] != hashes[n])
        if len(missing):
            lower = self._log_p([h[missing] for h in hashes], [h[missing] for h in before], n - 1)
            context = before[n - 1][missing]
            at = np.minimum(np.searchsorted(self.contexts[n], context), len(self.contexts[n]) - 1)
            seen = self.contexts[n][at] == context
            out[missing] = lower + np.where(seen[:, None], self.log_rest[n][at], 0)
        return out


@dataclass
class LanguageModels:
    """Models of groups of languages that score a text alike, and per language the limits of rejection."""

    groups: list[LanguageModel]
    limits: np.ndarray | None = None

    @property
    def languages(self) -> list[str]:
        return [x for group in self.groups for x in group.languages]


def cross_entropy(groups: list[LanguageModel], text: bytes) -> tuple[np.ndarray, int]:
    """Nats per character under each language, and the number of characters; (empty, 0) without a letter."""
    codes = letter_codes(text)
    if not len(codes):
        return np.empty(0), 0
    order = groups[0].order
    hashes = gram_hashes(codes, order)
    before = [np.concatenate((start, h[:-1])) for h, start in zip(hashes, _start_hashes(order))]
    return np.concatenate([-g._log_p(hashes, before, order).mean(axis=0, dtype=np.float64) for g in groups]), len(codes)


def _start_hashes(order: int) -> list[np.ndarray]:
    """The hashes of the spaces that stand before a text."""
    return [h[-1:] for h in gram_hashes(np.full(1, 32, np.uint32), order)]


def kneser_ney(table: pa.Table, languages: list[str], order: int, alphabet: int, discount: float = 0.75) -> LanguageModel:
    """Estimate the models from counts of the longest n-grams (columns lang, gram, n).

    ``gram`` holds the code points, last character first.  Shorter n-grams count
    in how many longer ones they end, as Kneser-Ney smoothing asks.  ``alphabet``
    is the number of characters in all languages, also those of other tables.
    """
    model = LanguageModel(languages, order)
    tables: list[dict[str, np.ndarray]] = []
    lang = np.searchsorted(np.array(languages), np.array(table["lang"].to_pylist()))
    codes = np.array(table["gram"].to_pylist(), np.uint64).reshape(-1, order)
    counts = np.array(table["n"].to_pylist(), np.float64)
    levels = {}
    for n in range(order, 0, -1):
        levels[n] = (lang, codes, counts)
        whole = np.column_stack((lang.astype(np.uint64), codes[:, : n - 1]))
        _, first, inverse = np.unique(whole, axis=0, return_index=True, return_inverse=True)
        counts = np.bincount(inverse.ravel(), minlength=len(first)).astype(np.float64)
        lang, codes = lang[first], codes[first][:, : n - 1]
    model.unseen = -np.log(alphabet + 1.0)
    model.grams, model.log_p, model.contexts, model.log_rest = ([np.empty(0)] for _ in range(4))
    width = len(languages)
    for n in range(1, order + 1):
        lang, codes, counts = levels[n]
        factors = np.array([_factor(i) for i in range(n)])
        gram = ((codes + np.uint64(1)) * factors).sum(axis=1, dtype=np.uint64)
        context = ((codes[:, 1:] + np.uint64(1)) * factors[: n - 1]).sum(axis=1, dtype=np.uint64)
        grams, gram_at, gram_of = np.unique(gram, return_index=True, return_inverse=True)
        contexts, context_of = np.unique(context, return_inverse=True)
        total = np.zeros((len(contexts), width))
        kinds = np.zeros((len(contexts), width))
        np.add.at(total, (context_of, lang), counts)
        np.add.at(kinds, (context_of, lang), 1)
        rest = np.where(total > 0, discount * kinds / np.maximum(total, 1e-9), 1.0)
        own = np.zeros((len(grams), width))
        own[gram_of, lang] = np.maximum(counts - discount, 0) / total[context_of, lang]
        if n == 1:
            lower = np.full((len(grams), width), np.exp(model.unseen))
        else:
            lower = np.exp(model._log_p(_prefix_hashes(codes[gram_at], n - 1), _prefix_hashes(codes[gram_at][:, 1:], n - 1), n - 1))
        model.grams.append(grams)
        model.log_p.append(np.log(own + rest[context_of[gram_at]] * lower).astype(np.float32))
        model.contexts.append(contexts)
        model.log_rest.append(np.log(rest).astype(np.float32))
    return model


def _prefix_hashes(codes: np.ndarray, n: int) -> list[np.ndarray]:
    """Hashes of the 0 to ``n`` last characters; ``codes`` holds the last character first."""
    out = [np.zeros(len(codes), np.uint64)]
    for i in range(min(n, codes.shape[1])):
        out.append(out[-1] + (codes[:, i] + np.uint64(1)) * _factor(i))
    return out


def fit_languages(
    labelled: DataFrame, text: str = "text", lang: str = "lang", order: int = 3, texts_per_language: int = 1500
) -> LanguageModels:
    """Learn from about ``texts_per_language`` different whole texts of every label.

    The sample is chosen by a hash of the text, so it doesn't depend on the
    layout of the table, and copies count once.  A fifth of it sets the
    rejection limits; a language with fewer than 20 texts has no limit and is
    learned from all of them.  Without any labelled text the model knows no
    language and everything is undetermined.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).filter("lang is not null and text is not null")
    kinds = rows.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text"), 0.02).alias("kinds"))
    share = F.least(F.lit(1.0), texts_per_language / F.col("kinds"))
    fitted_share = F.when(F.col("kinds") < LEAST_MEASURED, share).otherwise(0.8 * share)
    sizes = materialize(kinds.select("lang", share.alias("share"), fitted_share.alias("fitted_share")), "language-shares")
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003.0
    sample = rows.join(broadcast_if_small(sizes), "lang").withColumn("draw", draw).filter("draw < share").dropDuplicates(["lang", "text"])
    sample = materialize(sample, "language-sample")

    def count(batches):
        for batch in batches:
            parts = []
            for name, content in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                codes = letter_codes(content)
                if len(codes):
                    padded = np.concatenate((np.full(order - 1, 32, np.uint32), codes))
                    grams = np.column_stack([padded[order - 1 - i : len(padded) - i] for i in range(order)])
                    parts.append((name, grams))
            for name in {p[0] for p in parts}:
                grams, n = np.unique(np.concatenate([g for x, g in parts if x == name]), axis=0, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(n)), pa.array(grams.astype(np.int32).tolist(), pa.list_(pa.int32())), pa.array(n)],
                    names=["lang", "gram", "n"],
                )

    as_bytes = F.col("text").cast("binary").alias("text")
    fitted = sample.filter("draw < fitted_share").select("lang", as_bytes)
    counts = fitted.mapInArrow(count, "lang string, gram array<int>, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts = materialize(counts, "language-grams")
    languages = sorted(r["lang"] for r in counts.select("lang").distinct().collect())
    if not languages:
        return LanguageModels([])
    alphabet = counts.select(F.col("gram")[0]).distinct().count()
    models = LanguageModels([])
    for start in range(0, len(languages), LANGUAGES_AT_ONCE):
        group = languages[start : start + LANGUAGES_AT_ONCE]
        table = counts.filter(F.col("lang").between(group[0], group[-1])).toArrow()
        models.groups.append(kneser_ney(table, group, order, alphabet))
    measured = identify(sample.filter("draw >= fitted_share"), models, keep=("lang",)).filter("lang = lang_pred")
    seen = measured.select("lang", "nats", "n_letters").toPandas()
    own = dict(iter(seen.groupby("lang")))
    models.limits = np.array([_limits(own.get(x, seen[:0]), np.log(alphabet + 1.0)) for x in languages])
    return models


def _limits(seen, blind: float) -> tuple[float, float]:
    """(a, b) so that a + b / sqrt(characters) bounds the cross-entropy of the language's texts with room to spare.

    The bound lies beyond both the spread of the labelled texts and the better
    half of the way from their median to ``blind``, what a text costs without
    any knowledge of its language.
    """
    if len(seen) < LEAST_MEASURED:
        return float("inf"), 0.0
    nats, root = seen.nats.to_numpy(), np.sqrt(seen.n_letters.to_numpy())
    middle, spread = np.median(nats), np.quantile(nats[root >= np.median(root)], 0.99)
    a = middle + max(2 * (spread - middle), 0.6 * (blind - middle))
    return float(a), float(2 * max(0.0, np.max((nats - a) * root)) + 2.0)


def identify(docs: DataFrame, model: LanguageModels, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Language of each row's whole text.

    ``score`` is the share of the chosen language when cross-entropies are
    compared over 40 characters.  Texts that are null or have no letter are
    ``und`` with score 0.  ``rejected`` marks those, and texts whose
    cross-entropy no labelled text of the language comes near.
    """
    shared = [docs.sparkSession.sparkContext.broadcast(group) for group in model.groups]
    languages, limits = model.languages, model.limits

    def function():
        groups = [group.value for group in shared]

        def compute(texts: list) -> dict:
            out = {k: [] for k in ("lang_pred", "score", "nats", "n_letters", "rejected")}
            for content in texts:
                nats, n = cross_entropy(groups, content) if content and groups else (None, 0)
                if not n:
                    row = (UNDETERMINED, 0.0, None, 0, True)
                else:
                    best = int(np.argmin(nats))
                    score = 1 / np.exp((nats[best] - nats) * min(n, 40)).sum()
                    limit = np.inf if limits is None else limits[best] @ (1, n**-0.5)
                    row = (languages[best], float(score), float(nats[best]), n, bool(nats[best] > limit))
                for k, v in zip(out, row):
                    out[k].append(v)
            return out

        return compute

    return map_texts(docs, [*keep], text, function, "lang_pred string, score double, nats double, n_letters long, rejected boolean")


def drop_rejected(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``docs`` without the rows whose text is in none of the languages that their labels teach.

    Null texts and texts without a letter are in none and go as well.  Where no
    row has a label there is nothing to judge by, and all rows stay.
    """
    model = fit_languages(docs, text, lang)
    if not model.languages:
        return docs
    # Numbered columns, so that none shares a name with the results.
    names = [f"c{i}" for i in range(len(docs.columns))]
    found = identify(docs.toDF(*names), model, names[docs.columns.index(text)], keep=tuple(names))
    return found.filter("not rejected").select(*names).toDF(*docs.columns)


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", split_class(F.col("doc_id"), 5) == 0)
    model = fit_languages(docs.filter("not held_out"))
    return identify(docs, model, keep=("doc_id", "held_out"))
