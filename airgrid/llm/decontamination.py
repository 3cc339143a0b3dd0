"""Benchmark decontamination with DataFrame functions only.

The word windows of the benchmark items form a set that is broadcast.  A window
of 13 words always holds one whole piece when a document is cut into consecutive
pieces of 7 words, so a first pass looks up one piece in seven words instead of
one window per word.  Only documents with such a piece are checked window by
window, which gives the exact hit words and items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.texts import read_table
from airgrid.operators.joins import broadcast_if_small
from airgrid.sources.sinks import materialize

WINDOW = 13
# Words are runs of ASCII letters, digits and characters beyond ASCII.
_OTHER = r"[^0-9A-Za-z\x{80}-\x{10FFFF}]"
_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _line(text: Column) -> Column:
    """The words of a text, one space apart."""
    return F.trim(F.regexp_replace(text, f"{_OTHER}+", " "))


def _words(text: Column) -> Column:
    """The words with A-Z as a-z; an empty array for null and for texts without words."""
    line = _line(F.translate(text, _UPPER, _LOWER))
    return F.when(F.length(line) > 0, F.split(line, " ")).otherwise(F.array().cast("array<string>"))


def _runs(words: Column, size: Column) -> Column:
    """Every run of ``size`` consecutive words as one text, in order."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.array_join(F.slice(words, i, size), " "))


def _row_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def benchmark_windows(benchmark: DataFrame, item: str, text: str, window: int) -> DataFrame:
    """Distinct windows (window, size, items); an item with fewer words than a window is one window."""
    items = benchmark.select(F.col(item).cast("string").alias("item"), _words(F.col(text)).alias("words")).filter("size(words) > 0")
    size = F.least(F.size("words"), F.lit(window))
    return (
        items.select("item", size.alias("size"), F.explode(_runs(F.col("words"), size)).alias("window"))
        .groupBy("window", "size").agg(F.sort_array(F.collect_set("item")).alias("items"))
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
    item_text: str = "text", window: int = WINDOW,
) -> DataFrame:
    """Documents with a benchmark window: key, text_key, n_hit, items and the hit word spans [first, last].

    ``text_key`` is a hash of the text, so rows that repeat a key with other
    texts are judged apart; identical rows give one row.  Null texts and
    documents without words never hit, items without words never match, and an
    empty benchmark gives an empty result.  A null key is kept as a key.
    """
    windows = materialize(benchmark_windows(benchmark, item, item_text, window), "benchmark-windows")
    sizes = sorted(r["size"] for r in windows.select("size").distinct().collect())  # at most ``window`` values
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), _row_key(F.col(text)).alias("text_key"))
    hits = None
    for piece in sorted({(size + 1) // 2 for size in sizes}):
        own = [size for size in sizes if (size + 1) // 2 == piece]
        # Full lower case here: it can only find more, and it is cheaper than replacing A-Z alone.
        pieces = F.regexp_extract_all(F.concat(F.lower(_line(F.col("text"))), F.lit(" ")), F.lit(f"(?:[^ ]++ ){{{piece}}}"), F.lit(0))
        known = (
            windows.filter(F.col("size").isin(own))
            .select(F.explode(_runs(F.split(F.lower("window"), " "), F.lit(piece))).alias("piece"))
            .select(F.concat("piece", F.lit(" ")).alias("piece")).distinct()
        )
        found = (
            rows.select("key", "text_key", F.explode(pieces).alias("piece"))
            .join(broadcast_if_small(known), "piece", "left_semi").select("key", "text_key").distinct()
        )
        hits = found if hits is None else hits.union(found)
    if hits is None:
        hits = rows.select("key", "text_key").limit(0)
    suspects = materialize(hits.distinct(), "contamination-suspects")

    same = lambda a, b: a["key"].eqNullSafe(b["key"]) & (a["text_key"] == b["text_key"])
    checked = rows.join(suspects, same(rows, suspects), "left_semi").select("key", "text_key", _words(F.col("text")).alias("words"))
    places = [
        checked.select("key", "text_key", F.posexplode(_runs(F.col("words"), F.lit(size))).alias("first", "window"))
        .join(broadcast_if_small(windows.filter(F.col("size") == size).drop("size")), "window")
        .select("key", "text_key", "first", (F.col("first") + size - 1).alias("last"), "items")
        for size in sizes
    ]
    if not places:
        empty = "items array<string>, spans array<struct<first:int,last:int>>, n_hit int"
        fields = ", ".join(f"cast(null as {x.split(' ', 1)[1]}) as {x.split(' ', 1)[0]}" for x in empty.split(", "))
        return suspects.selectExpr("key", "text_key", *fields.split(", ")).withColumnRenamed("key", key)
    found = places[0]
    for more in places[1:]:
        found = found.union(more)
    return (
        found.groupBy("key", "text_key")
        .agg(F.array_sort(F.collect_set(F.struct("first", "last"))).alias("places"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
        .select(F.col("key").alias(key), "text_key", F.sort_array("items").alias("items"), _merged(F.col("places")).alias("spans"))
        .withColumn("n_hit", F.aggregate("spans", F.lit(0), lambda n, s: n + s["last"] - s["first"] + 1))
    )


def _merged(places: Column) -> Column:
    """Sorted word spans with overlapping and touching ones joined."""

    def add(spans: Column, place: Column) -> Column:
        last = F.element_at(spans, -1)
        joined = F.struct(last["first"].alias("first"), F.greatest(last["last"], place["last"]).alias("last"))
        touching = (F.size(spans) > 0) & (place["first"] <= F.try_element_at(spans, F.lit(-1))["last"] + 1)
        return F.when(touching, F.concat(F.slice(spans, 1, F.greatest(F.size(spans) - 1, F.lit(0))), F.array(joined))).otherwise(
            F.concat(spans, F.array(place))
        )

    return F.aggregate(places, F.array().cast("array<struct<first:int,last:int>>"), add)


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """A document is contaminated when at least one word in twenty lies in a benchmark window."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def judge_documents(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row per document: n_words, n_hit, items, spans and whether it is contaminated."""
    found = materialize(find_contamination(docs, benchmark, key, text, **options), "contamination")
    counted = docs.select(
        F.col(key), _row_key(F.col(text)).alias("text_key"), F.coalesce(F.regexp_count(F.col(text), F.lit(f"{_WORD}+")), F.lit(0)).cast("long").alias("n_words")
    )
    return counted.join(found, counted[key].eqNullSafe(found[key]) & (counted["text_key"] == found["text_key"]), "left").select(
        counted[key], "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), "spans",
    ).withColumn("contaminated", is_contaminated(F.col("n_hit"), F.col("n_words")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", remove: str = "documents", **options) -> DataFrame:
    """``docs`` without its contaminated documents, or with ``remove="spans"`` with every hit span cut out of the texts."""
    found = materialize(find_contamination(docs, benchmark, key, text, **options), "contamination")
    found = found.select(F.col(key).alias("__key"), F.col("text_key").alias("__text_key"), F.col("spans").alias("__spans"), F.col("n_hit").alias("__n_hit"))
    match = docs[key].eqNullSafe(found["__key"]) & (_row_key(docs[text]) == found["__text_key"])
    if remove == "documents":
        n_words = F.regexp_count(docs[text], F.lit(f"{_WORD}+"))
        return docs.join(found, match & is_contaminated(found["__n_hit"], n_words), "left_anti")
    if remove != "spans":
        raise ValueError("remove must be 'documents' or 'spans'")
    pieces = F.regexp_extract_all(F.col(text), F.lit(f"{_WORD}+{_OTHER}*"), F.lit(0))
    hit = lambda i: F.exists("__spans", lambda s: i.between(s["first"], s["last"]))
    rest = F.concat(F.regexp_extract(F.col(text), f"^{_OTHER}*", 0), F.array_join(F.filter(pieces, lambda _, i: ~hit(i)), ""))
    cut = F.when(F.col("__spans").isNull(), F.col(text)).otherwise(rest)
    joined = docs.join(found, match, "left")
    return joined.withColumn(text, cut).select(*docs.columns)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document the benchmark items cover."""
    judged = judge_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return judged.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )
