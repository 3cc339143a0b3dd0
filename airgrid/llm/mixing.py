"""Mixing sources to target weights by iterative proportional fitting.

Token counts are summed per cell of source, language and topic.  Raking scales
the cells until each marginal has its target share of the tokens; documents are
then sampled with probabilities in proportion to their cell's weight.
"""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.texts import read_table
from airgrid.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from airgrid.sources.sinks import materialize

# What a text is about, by the first pattern that it matches.
TOPICS = {
    "rights": r"[Ll]icen[cs]e|[Cc]opyright|[Rr]ights reserved",
    "contact": r"\w@\w[\w.-]*\.\w|\+\d[\d ()-]{6}",
    "code": r"\w = \"|[{};]\s*\n",
    "table": r" \| \S+ \| ",
}
# Cells that are raked in one process; more are raked as tables.
CELLS_AT_ONCE = 1_000_000
# The share of all tokens that a training mix draws.
TOKEN_BUDGET = 0.9


def topic_of(text: Column, topics: dict[str, str] | None = None) -> Column:
    found = F.lit(None).cast("string")
    for name, pattern in (TOPICS if topics is None else topics).items():
        found = F.coalesce(found, F.when(text.rlike(pattern), F.lit(name)))
    return F.coalesce(found, F.lit("general"))


def rake(
    cells: np.ndarray, targets: list[np.ndarray], places: np.ndarray | None = None, rounds: int = 200, tolerance: float = 1e-9
) -> np.ndarray:
    """Scale token counts until every marginal has its target share; returns the weight of each cell.

    ``places`` holds, per margin, the category of each cell; without it ``cells``
    is a full table with one axis per margin.  Categories without tokens keep
    weight 1 and their target is spread over the others.
    """
    weights = np.ones_like(cells, dtype=np.float64)
    total = cells.sum()
    if not total:
        return weights
    places = np.indices(cells.shape) if places is None else places
    wanted = []
    for place, target in zip(places, targets):
        present = np.bincount(place.ravel(), cells.ravel(), len(target)) > 0
        share = np.where(present, target, 0)
        wanted.append(share / share.sum() if share.sum() else present / present.sum())
    for _ in range(rounds):
        change = 0.0
        for place, share in zip(places, wanted):
            marginal = np.bincount(place.ravel(), (cells * weights).ravel(), len(share)) / total
            factor = np.divide(share, marginal, out=np.ones_like(share), where=marginal > 0)
            change = max(change, np.abs(factor - 1).max())
            weights *= factor[place]
        if change < tolerance:
            break
    return weights


def _rake_tables(cells: DataFrame, shares: list[DataFrame], total: int, rounds: int = 200, tolerance: float = 1e-6) -> DataFrame:
    """``cells`` (m0, m1, ..., n) with their weight, as ``rake`` gives it, by one grouped sum and join per margin and round."""
    names = [c for c in cells.columns if c != "n"]
    few = [share.count() <= DEFAULT_BROADCAST_ROWS for share in shares]
    rated = cells.withColumn("weight", F.lit(1.0))
    for _ in range(rounds if total else 0):
        change = 0.0
        for name, share, small in zip(names, shares, few):
            marginal = rated.groupBy(name).agg((F.sum(F.col("n") * F.col("weight")) / total).alias("marginal"))
            factor = F.when(F.col("marginal") > 0, F.col("share") / F.col("marginal")).otherwise(1.0).alias("factor")
            factors = materialize(marginal.join(share, name).select(name, factor), "mixing-factors")
            change = max(change, factors.agg(F.max(F.abs(F.col("factor") - 1))).first()[0])
            rated = rated.join(F.broadcast(factors) if small else factors, name)
            rated = rated.select(*names, "n", (F.col("weight") * F.col("factor")).alias("weight"))
        rated = materialize(rated, "mixing-rounds")
        if change < tolerance:
            break
    return rated


def _target_shares(cells: DataFrame, name: str, given: dict[str, float] | None, power: float = 0.85) -> DataFrame:
    """Rows (``name``, share) for every category of a margin.

    Without given shares, those of the corpus to a power below 1, which lifts
    small categories.  Shares sum to 1 over the categories that have tokens.
    """
    own = cells.groupBy(name).agg(F.sum("n").cast("double").alias("own"))
    if given:
        wanted = cells.sparkSession.createDataFrame([(k, float(v)) for k, v in given.items()], f"{name} string, wanted double")
        own = own.join(F.broadcast(wanted), name, "left").withColumn("wanted", F.when(F.col("own") > 0, F.coalesce("wanted", F.lit(0.0))).otherwise(0.0))
    else:
        own = own.withColumn("wanted", F.pow("own", F.lit(power)))
    own = materialize(own, "mixing-targets")
    whole, present = own.agg(F.sum("wanted"), F.count_if(F.col("own") > 0)).first()
    even = F.when(F.col("own") > 0, 1.0 / max(present, 1)).otherwise(0.0)
    return own.select(name, (F.col("wanted") / whole if whole else even).alias("share"))


def _categories(margins: dict[str, Column]) -> list[Column]:
    return [F.coalesce(c.cast("string"), F.lit("none")).alias(f"m{i}") for i, c in enumerate(margins.values())]


def _n_tokens(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long").alias("n_tokens")


def fit_mix(
    rows: DataFrame, margins: dict[str, Column], targets: dict[str, dict[str, float]] | None = None, budget: float | None = None
) -> DataFrame:
    """Rake the token counts of ``rows`` (m0, m1, ..., n_tokens) to the targets: m0, m1, ..., weight, probability per cell.

    ``targets`` gives shares per margin and category, and categories that it
    leaves out get none; a margin without any gets the flattened shares of the
    corpus.  ``budget`` is the share of all tokens to draw;
    cells that are too rare for it are kept whole.  Without a budget the shares
    are met exactly, so the rarest cell decides how much is drawn.
    """
    names = [f"m{i}" for i in range(len(margins))]
    cells = materialize(rows.groupBy(*names).agg(F.sum("n_tokens").alias("n")), "mixing-cells")
    n_cells, total = cells.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    shares = [_target_shares(cells, name, (targets or {}).get(margin)) for name, margin in zip(names, margins)]
    if n_cells > CELLS_AT_ONCE:
        weighted = _rake_tables(cells, shares, total)
    else:
        table = cells.toArrow()
        wanted = [share.toArrow() for share in shares]
        places = np.array([pc.index_in(table[name], x[name].combine_chunks()).to_numpy() for name, x in zip(names, wanted)])
        weights = rake(table["n"].to_numpy().astype(np.float64), [x["share"].to_numpy() for x in wanted], places)
        weighted = rows.sparkSession.createDataFrame(table.append_column("weight", [weights]))
    weighted = materialize(weighted, "mixing-weights")
    scale = calibrate(weighted, budget)
    return weighted.select(*names, "weight", F.least(F.lit(1.0), scale * F.col("weight")).alias("probability"))


def _drawn(rows: DataFrame, mix: DataFrame, seed: int) -> DataFrame:
    """``rows`` (key, text_key, m0, ...) with weight, probability and whether the row is drawn."""
    draw = F.pmod(F.xxhash64("__key", "__text_key", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    joined = rows.join(broadcast_if_small(mix), [c for c in mix.columns if c not in ("weight", "probability")], "left")
    return joined.withColumn("drawn", draw < F.col("probability"))


def _keys(key: str, text: str) -> list[Column]:
    return [F.col(key).alias("__key"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("__text_key")]


def default_margins(text: str = "text") -> dict[str, Column]:
    return {"source": F.col("source"), "lang": F.col("lang"), "topic": topic_of(F.col(text))}


def weigh_documents(
    docs: DataFrame, margins: dict[str, Column] | None = None, key: str = "doc_id", text: str = "text", seed: int = 13, **fit
) -> DataFrame:
    """One row per document: key, the margins, n_tokens, weight, probability and drawn.

    The tokens of the drawn documents meet the target shares on average, as far
    as the budget leaves cells that can still grow.  Nulls
    are a category of their own, "none"; a document without words has no tokens
    but the weight of its cell.  The draw depends on key and text alone, so
    repeated rows are drawn together and a rerun draws the same documents.
    """
    margins = margins or default_margins(text)
    rows = materialize(docs.select(*_keys(key, text), *_categories(margins), _n_tokens(F.col(text))), "mixing-rows")
    return _drawn(rows, fit_mix(rows, margins, **fit), seed).select(
        F.col("__key").alias(key), *[F.col(f"m{i}").alias(n) for i, n in enumerate(margins)], "n_tokens", "weight", "probability", "drawn"
    )


def draw_documents(
    docs: DataFrame, margins: dict[str, Column] | None = None, key: str = "doc_id", text: str = "text", seed: int = 13, **fit
) -> DataFrame:
    """The drawn documents with all their columns; the same ones that ``weigh_documents`` marks."""
    margins = margins or default_margins(text)
    rows = materialize(docs.select(*_categories(margins), _n_tokens(F.col(text))), "mixing-rows")
    mix = fit_mix(rows, margins, **fit)
    # Numbered columns, so that none shares a name with the weights.
    own = [F.col(c).alias(f"c{i}") for i, c in enumerate(docs.columns)]
    drawn = _drawn(docs.select(*own, *_keys(key, text), *_categories(margins)), mix, seed).filter("drawn")
    return drawn.select(*[f"c{i}" for i in range(len(own))]).toDF(*docs.columns)


def calibrate(cells: DataFrame, budget: float | None) -> float:
    """The factor from weights to probabilities that draws ``budget`` of all tokens, or the largest that keeps them at 1 at most.

    Each step keeps the cells whole that the last factor lifts to 1 and spreads
    what is left of the budget over the others, until no further cell is full.
    """
    held = cells.filter("n > 0 and weight > 0")
    top = held.agg(F.max("weight")).first()[0]
    if not top:
        return 1.0
    if budget is None:
        return 1 / top
    wanted, scale, full = budget * cells.agg(F.sum("n")).first()[0], 0.0, -1
    while True:
        whole = F.col("weight") * scale >= 1
        n_full, kept, rest = held.agg(
            F.count_if(whole), F.sum(F.when(whole, F.col("n")).otherwise(0)), F.sum(F.when(whole, 0.0).otherwise(F.col("n") * F.col("weight")))
        ).first()
        if n_full == full or not rest:
            return scale
        full, scale = n_full, (wanted - kept) / rest


def mixing_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling weight and draw of every document, for flattened shares of source, language and topic."""
    return weigh_documents(read_table(spark, data_dir, "documents"), budget=TOKEN_BUDGET)
