"""Quality rules whose limits follow the corpus, with DataFrame functions only.

Fixed limits suit one language or source and fail the next: code lists hold more
symbols than novels, and German words are longer than English ones.  So each
measure's quartiles are taken per language and source from quantile sketches, and
a text fails where it lies far outside them.  Sketches merge: a group with few
texts is judged by its language, and a rare language by the whole corpus, without
reading a text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.texts import read_table
from airgrid.operators.joins import broadcast_if_small
from airgrid.sources.sinks import materialize

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
LEAST_TEXTS = 200  # texts that a group needs to have limits of its own
REACH = 3.0  # how many quartile distances a text may lie outside the quartiles
# Per measure, the least quartile distance, which leaves room where nearly all texts agree, and whether low values fail too.
MEASURES = {
    "word_length": (0.5, True),
    "symbols_per_word": (0.05, False),
    "repeated_lines": (0.15, False),
    "repeated_words": (0.1, False),
}
_HIT = "array<struct<gram:bigint,place:int>>"


def _covered(starts: Column, size: int) -> Column:
    """How many words lie in windows of ``size`` words at the given ascending starts."""
    state = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("end"))
    add = lambda s, i: F.struct((s["words"] + i + size - F.greatest(i, s["end"])).alias("words"), (i + size).alias("end"))
    return F.aggregate(starts, state, add, lambda s: s["words"])


def count_features(docs: DataFrame, text: str = "text", size: int = 3) -> DataFrame:
    """``docs`` with a struct column ``counts`` of n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words.

    Words are parted by ASCII white space.  Lines count if they hold a word, and
    repeat if they equal an earlier one.  Repeated words lie in a window of
    ``size`` words that the text holds twice or more.  Null counts as empty.
    """
    rest = docs.columns
    line = F.coalesce(F.col(text), F.lit(""))
    cut = docs.select(
        *rest, F.filter(F.split(line, f"[{SPACES}]+"), lambda w: w != "").alias("__words"),
        F.filter(F.split(line, "\n"), lambda x: x.rlike(f"[^{SPACES}]")).alias("__lines"),
    )
    gram = lambda w, i: F.xxhash64(w, *[F.get("__words", i + k) for k in range(1, size)])
    grams = F.slice(F.transform("__words", gram), 1, F.greatest(F.size("__words") - size + 1, F.lit(0)))
    hashed = cut.select("*", grams.alias("__grams"))
    # Most texts repeat no window; only the others are sorted to find the places.
    repeats = F.size(F.array_distinct("__grams")) < F.size("__grams")
    places = F.when(repeats, F.sort_array(F.transform("__grams", lambda g, i: F.struct(g.alias("gram"), i.alias("place")))))
    placed = hashed.select(*rest, "__words", "__lines", F.coalesce(places, F.array().cast(_HIT)).alias("__places"))
    again = lambda p, i: (F.get("__places", i - 1)["gram"] == p["gram"]) | (F.get("__places", i + 1)["gram"] == p["gram"])
    starts = F.sort_array(F.transform(F.filter("__places", lambda p, i: F.coalesce(again(p, i), F.lit(False))), lambda p: p["place"]))
    long = lambda c: c.cast("long")
    return placed.select(*rest, F.struct(
        long(F.size("__words")).alias("n_words"),
        long(F.length(F.regexp_replace(line, f"[{SPACES}]+", ""))).alias("word_chars"),
        long(F.regexp_count(line, F.lit(f"[{SYMBOLS}]"))).alias("n_symbols"),
        long(F.size("__lines")).alias("n_lines"),
        long(F.size("__lines") - F.size(F.array_distinct("__lines"))).alias("n_dup_lines"),
        _covered(starts, size).alias("n_repeat_words"),
    ).alias("counts"))


def fails_base(counts: Column, least_words: int = LEAST_WORDS) -> Column:
    """Too short to judge, or mostly repetition: such texts fail in every corpus."""
    return (counts["n_words"] < least_words) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])


def _measures(counts: Column) -> dict[str, Column]:
    shares = {
        "word_length": ("word_chars", "n_words"),
        "symbols_per_word": ("n_symbols", "n_words"),
        "repeated_lines": ("n_dup_lines", "n_lines"),
        "repeated_words": ("n_repeat_words", "n_words"),
    }
    return {name: F.try_divide(counts[part], counts[whole]) for name, (part, whole) in shares.items()}


def _limits(sketch: Column, name: str) -> Column:
    """Least and greatest value that pass, from the quartiles in a sketch."""
    least_distance, low_fails = MEASURES[name]
    low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
    reach = REACH * F.greatest(high - low, F.lit(least_distance))
    return F.struct((low - reach if low_fails else F.lit(float("-inf"))).alias("low"), (high + reach).alias("high"))


def learn_limits(counted: DataFrame, groups: tuple[str, ...] = ("lang", "source"), least_texts: int = LEAST_TEXTS) -> DataFrame:
    """Limits of every measure per group, from rows with ``counts``: the group columns and a struct per measure.

    Texts that fail the base rules don't count.  A group with fewer than
    ``least_texts`` others takes the limits of its first column's value, and if
    that has too few as well, those of all texts.  Null is a value like others.
    """
    first = groups[0]
    judged = counted.select(*groups, "counts", *[m.alias(name) for name, m in _measures(F.col("counts")).items()])
    judged = judged.filter(~fails_base(F.col("counts")))
    sketches = [F.kll_sketch_agg_double(name).alias(name) for name in MEASURES]
    merged = [F.kll_merge_agg_double(name).alias(name) for name in MEASURES]
    own = materialize(judged.groupBy(*groups).agg(F.count("*").alias("texts"), *sketches), "quality-sketches")
    wider = own.groupBy(first).agg(F.sum("texts").alias("texts"), *merged)
    whole = wider.agg(F.count("*").alias("groups"), *merged)  # without rows a sketch has no quantiles
    whole = whole.select(*[F.when(F.col("groups") > 0, _limits(F.col(name), name)).alias(name) for name in MEASURES]).first()
    wider = wider.select(F.col(first).alias("__first"), *[F.when(F.col("texts") >= least_texts, _limits(F.col(n), n)).alias(f"__{n}") for n in MEASURES])
    joined = own.join(wider, F.col(first).eqNullSafe(F.col("__first")))

    def chosen(name: str) -> Column:
        limits = F.coalesce(F.when(F.col("texts") >= least_texts, _limits(F.col(name), name)), f"__{name}")
        if whole[name] is None:
            return limits.alias(name)
        return F.coalesce(limits, F.struct(*[F.lit(whole[name][end]).alias(end) for end in ("low", "high")])).alias(name)

    return joined.select(*groups, *[chosen(name) for name in MEASURES])


def judge(counted: DataFrame, limits: DataFrame, groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Add ``base_failed`` and ``failed``, the names of the measures outside their group's limits.

    A group without limits, since all its texts fail the base rules, has none to break.
    """
    limits = limits.select(*[F.col(g).alias(f"__{g}") for g in groups], F.struct(*MEASURES).alias("__limits"))
    same = [F.col(g).eqNullSafe(F.col(f"__{g}")) for g in groups]
    broken = [
        F.when((value < F.col("__limits")[name]["low"]) | (value > F.col("__limits")[name]["high"]), F.lit(name))
        for name, value in _measures(F.col("counts")).items()
    ]
    return counted.join(broadcast_if_small(limits), same, "left").select(
        *counted.columns, fails_base(F.col("counts")).alias("base_failed"), F.array_compact(F.array(*broken)).alias("failed")
    )


def keep_good_texts(docs: DataFrame, text: str = "text", groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """The rows of ``docs`` whose text passes the base rules and its group's limits.

    Null and empty texts fail; repeated rows are judged alike.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), *groups, F.col(text).alias("__text"))
    limits = materialize(learn_limits(count_features(rows.select(*groups, "__text"), "__text"), groups), "quality-limits")
    judged = judge(count_features(rows, "__text"), limits, groups)
    return judged.filter(~F.col("base_failed") & (F.size("failed") == 0)).select("row.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts and the verdict of every document, judged against its own language and source."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "source", "text")
    counted = materialize(count_features(docs).drop("text"), "quality-counts")
    judged = judge(counted, materialize(learn_limits(counted), "quality-limits"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select(
        "doc_id", *[F.col("counts")[c].alias(c) for c in names], "base_failed", (~F.col("base_failed") & (F.size("failed") == 0)).alias("kept"), "failed"
    )
