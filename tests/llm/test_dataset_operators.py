"""Manifest proofs, corpus-wide quality limits and whitening against plain Python, on small made-up rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from airgrid.llm import manifest, quality_rules, whitening


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root of a list of digests, and each one's siblings from the bottom to the top."""
    siblings, own = [[] for _ in nodes], [*range(len(nodes))]
    while len(nodes) > 1:
        for found, j in zip(siblings, own):
            found += [nodes[k] for k in range(j - j % 3, min(j - j % 3 + 3, len(nodes))) if k != j]
        nodes = [digest("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
        own = [j // 3 for j in own]
    return nodes[0], siblings


GROUPS = {None: 5, "": 1, "a": 81, "b": 82, "é": 250, "z": 3}


@pytest.fixture(scope="module")
def leaves(spark):
    """Groups whose trees end at, just above and between stored levels; the first rows tie in id and one is repeated."""
    rows = [(f"{g}-{max(i, 1)}", g, max(i, 1), digest(f"{g}{i}")) for g, n in GROUPS.items() for i in range(n)]
    rows[0] = rows[1]
    rows.append(("no id", "z", None, digest("none")))
    return spark.createDataFrame(rows, "path string, g string, id long, leaf string")


def test_manifest_matches_a_plain_tree(leaves):
    rows = [tuple(r) for r in leaves.collect()]
    names = sorted(GROUPS, key=lambda g: (g is not None, (g or "").encode()))
    trees = []
    for g in names:
        own = sorted((r for r in rows if r[1] == g), key=lambda r: (r[2] is not None, r[2] or 0, r[3]))
        trees.append((own, *plain_tree([r[3] for r in own])))
    root, above = plain_tree([t[1] for t in trees])
    want = Counter((r, t[1], digest("".join(s + top))) for t, top in zip(trees, above) for r, s in zip(t[0], t[2]))
    made = manifest.build_manifest(leaves, "g", ["id"], "leaf")
    assert made.root() == root
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    own = manifest.fold(F.col("digest"), F.col("path")).alias("own")
    got = manifest.prove(made).select("row.g", "row.id", "digest", "group_root", "root", own, siblings.alias("s")).collect()
    assert all(r["own"] == r["root"] == root for r in got)
    assert Counter((r["g"], r["id"], r["digest"], r["group_root"], digest(r["s"])) for r in got) == Counter(
        {(k[0][1], k[0][2], k[0][3], k[1], k[2]): n for k, n in want.items()}
    )


def test_manifest_doesnt_depend_on_the_split_and_finds_changes(leaves):
    made = manifest.build_manifest(leaves, "g", ["id"], "leaf")
    assert manifest.build_manifest(leaves.repartition(7, "leaf"), "g", ["id"], "leaf").root() == made.root()
    changed = manifest.prove(made).filter(manifest.fold(F.reverse("digest"), F.col("path")) == F.col("root"))
    assert changed.count() == 0


def test_manifest_of_no_rows_and_of_one(leaves):
    empty = manifest.build_manifest(leaves.limit(0), "g", ["id"], "leaf")
    assert empty.root() is None and manifest.prove(empty).count() == 0
    one = manifest.build_manifest(leaves.filter("g = ''"), "g", ["id"], "leaf")
    row = manifest.prove(one).first()
    assert row["digest"] == row["group_root"] == row["root"] == one.root()


def test_row_digest_tells_nulls_and_borders_apart(spark):
    rows = spark.createDataFrame([("a", "bc"), ("ab", "c"), (None, "-"), ("-", None), ("é", "")], "x string, y string")
    got = [r[0] for r in rows.select(manifest.row_digest(F.col("x"), F.col("y"))).collect()]
    assert got == [digest(t) for t in ("1:a2:bc", "2:ab1:c", "-1:-", "1:--", "2:é0:")]


TEXTS = [
    None, "", " \n ", "one", "a b a b a", "x y z x y z x", "line one\nline one\n\nline two\nline one ", "# $ é & <b> |", "w " * 9000,
    "the cat sat on the mat and the cat sat on the rug",
]


def test_counts_match_a_plain_scan(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "id int, text string, words string")
    got = {r["id"]: tuple(r["counts"]) for r in quality_rules.count_features(docs).collect()}
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        grams = [*zip(words, words[1:], words[2:])]
        often = Counter(grams)
        covered = {k + j for k, g in enumerate(grams) if often[g] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        assert got[i] == (len(words), sum(map(len, words)), symbols, len(lines), len(lines) - len(set(lines)), len(covered))


def made_prose(draw: np.random.Generator, length: int, words: int = 80) -> str:
    """Random letters in words of about one length; not a real language."""
    sizes = draw.integers(length - 1, length + 2, words)
    return " ".join("".join(draw.choice([*"abcdefghij"], int(n))) for n in sizes)


def test_limits_follow_language_and_source(spark):
    """Long words are usual in one language and foreign to the other; a small source is judged by its language."""
    draw = np.random.default_rng(3)
    rows = [(lang, source, made_prose(draw, size)) for lang, size in (("de", 9), ("en", 4)) for source, n in (("big", 60), ("small", 5), (None, 4)) for _ in range(n)]
    rows += [("en", "small", made_prose(draw, 9)), ("en", "big", made_prose(draw, 4).replace(" ", "# ", 40)), ("en", None, "too short"), (None, "big", made_prose(draw, 6))]
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    counted = quality_rules.count_features(docs)
    limits = quality_rules.learn_limits(counted, least_texts=40)
    found = {(r["lang"], r["source"]): r for r in limits.collect()}
    assert found["de", "small"]["word_length"] == found["de", None]["word_length"] != found["de", "big"]["word_length"]
    assert found["en", "big"]["word_length"]["high"] < found["de", "big"]["word_length"]["low"] + 3
    judged = quality_rules.judge(counted, limits).filter("base_failed OR size(failed) > 0").collect()
    assert sorted((r["lang"], r["source"] or "", r["base_failed"], *r["failed"]) for r in judged) == [
        ("en", "", True), ("en", "big", False, "symbols_per_word"), ("en", "small", False, "word_length"),
    ]


def test_good_texts_keep_their_columns(spark):
    draw = np.random.default_rng(5)
    rows = [(i, "en", "s", made_prose(draw, 4), 1) for i in range(30)] + [(30, "en", "s", None, 1), (31, None, None, "$ " * 99, 1)]
    docs = spark.createDataFrame(rows, "doc_id int, lang string, source string, text string, counts int")
    kept = quality_rules.keep_good_texts(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {*range(30)}
    assert quality_rules.keep_good_texts(docs.limit(0)).count() == 0


def test_whitening_matches_a_plain_decomposition(spark):
    """With repeated, unusable and odd-sized vectors, a constant entry and one that repeats another."""
    draw = np.random.default_rng(8)
    made = draw.normal(size=(300, 6)) * [1, 3, 0.5, 2, 0, 1]
    made[:, 5] = made[:, 1]
    rows = [(i, [*map(float, v)]) for i, v in enumerate(made)] + [(1000 + i, [*map(float, made[0])]) for i in range(50)]
    odd = [(2000, None), (2001, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (2002, [float("nan")] * 6), (2003, [float("inf")] * 6), (2004, [1.0]), (2005, [])]
    table = spark.createDataFrame(rows + odd, "id int, v array<float>").repartition(5)
    vectors = whitening.whole_number_vectors(table, "id", "v")
    x = np.floor(64 * np.float32(made).astype(float)).astype(np.int64) + 1_000_000
    centred = x - x.sum(axis=0) / len(x)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    values, directions = values[::-1][:4], directions[:, ::-1][:, :4]
    model = whitening.fit_whitening(vectors)
    assert model.count == 300 and len(model.variances) == 4
    np.testing.assert_allclose(model.variances, values, rtol=1e-9)
    np.testing.assert_allclose(np.abs((model.directions * directions.T).sum(axis=1)), 1, atol=1e-12)
    assert whitening.identity_error(vectors, model) < 1e-9
    got = {r["key"]: r for r in whitening.whiten(vectors, model, 2).collect()}
    assert {*got} == {*range(300), *range(1000, 1050)} and got[1000]["whitened"] == got[0]["whitened"]
    want = centred @ directions[:, :2] / np.sqrt(values[:2])
    np.testing.assert_allclose(np.abs([got[i]["whitened"] for i in range(300)]), np.abs(want), atol=1e-9)
    assert [got[i]["deviation"] for i in range(300)] == ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_whitening_of_no_vectors_and_of_equal_ones(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "id int, v array<double>")
    assert whitening.fit_whitening(whitening.whole_number_vectors(table.limit(0), "id", "v")) is None
    vectors = whitening.whole_number_vectors(table, "id", "v")
    model = whitening.fit_whitening(vectors)
    assert model.count == 1 and not len(model.variances) and whitening.identity_error(vectors, model) == 0
    assert [r["whitened"] for r in whitening.whiten(vectors, model, 3).collect()] == [[], []]
