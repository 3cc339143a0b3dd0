"""Corpus operators against brute force on small made-up rows, odd rows included."""

from __future__ import annotations

import hashlib
import math
import os
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from airgrid.llm import decontamination, exact_dedup, html_blocks, html_text, jaccard_join, language, language_model, licenses, mixing, quality, token_counts
from airgrid.llm.components import connected_components
from airgrid.llm.fuse_filter import FuseFilter
from airgrid.llm.html_blocks import cut_blocks

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()
ODD_TEXTS = [None, "", " ", "\n\t", "word", "Éa É", "x " * 30_000, "...", "a b c"]


def made_texts(n: int = 60, seed: int = 4) -> list:
    """Random word sequences with exact and near copies, followed by odd texts; all of it is made up."""
    draw = np.random.default_rng(seed)
    texts = [" ".join(draw.choice(WORDS, int(draw.integers(3, 90)))) for _ in range(n)]
    texts += texts[:8] + [t.replace(" ", "  \n", 1) for t in texts[8:12]]
    for t in texts[:20]:
        words = t.split()
        words[len(words) // 2] = "changed"
        texts.append(" ".join(words))
    return texts + ODD_TEXTS + ODD_TEXTS[:3]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with an extra column whose name the operators use for their own results."""
    rows = [(i, t, "en" if i % 2 else None, "s", "clash") for i, t in enumerate(made_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string").cache()


def test_exact_copies_match_a_plain_grouping(docs):
    texts = made_texts()
    plain = [re.sub("[\x20\x09-\x0d]+", " ", t or "") for t in texts]
    got = {r["doc_id"]: r for r in exact_dedup.deduplicate(docs, F.col("doc_id") % 3 == 0).collect()}
    assert len(got) == len(texts)
    for i, line in enumerate(plain):
        keep = plain.index(line)
        want = (keep, plain.count(line), keep == i, hashlib.sha256(line.encode()).hexdigest())
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"], got[i]["text_sha256"]) == want


def test_exact_copies_of_one_sided_tables(docs):
    for incoming in (F.lit(True), F.lit(False)):
        assert exact_dedup.deduplicate(docs, incoming).filter("kept").count() == len({re.sub(r"[ \t-\r]+", " ", t or "") for t in made_texts()})
    assert exact_dedup.deduplicate(docs.limit(0), F.lit(True)).count() == 0


def test_filters_decide_what_meets_the_snapshot(docs, monkeypatch):
    """A batch dealt to many tasks, and a filter that wrongly rejects: copies of snapshot texts then stay apart."""
    right = {r["doc_id"]: r["keep_id"] for r in exact_dedup.deduplicate(docs, F.col("doc_id") >= 5).collect()}
    monkeypatch.setattr(exact_dedup.screen, "__defaults__", (7,))
    assert {r["doc_id"]: r["keep_id"] for r in exact_dedup.deduplicate(docs, F.col("doc_id") >= 5).collect()} == right
    monkeypatch.setattr(exact_dedup, "screen", lambda groups, snapshot: groups.limit(0))
    wrong = {r["doc_id"]: r["keep_id"] for r in exact_dedup.deduplicate(docs, F.col("doc_id") >= 5).collect()}
    assert right[60] == 0 and wrong[60] == 60 and wrong[0] == 0


@pytest.mark.parametrize("n", [1, 2, 3, 10, 1000, 50_000])
def test_fuse_filter_holds_all_keys_and_few_others(n):
    keys = np.random.default_rng(n).integers(0, 2**63, 2 * n).astype(np.uint64)
    made = FuseFilter.build(keys[:n])
    assert made.may_contain(keys[:n]).all()
    assert made.may_contain(keys[n:]).mean() < 0.02 or n < 100


def linked_groups(texts: list, size: int, percent: int) -> list[int]:
    sets = []
    for t in texts:
        words = (t or "").encode().lower().split()
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
        if all(root[root[i]] == root[i] for i in range(len(root))):
            break
    return root


@pytest.mark.parametrize("rows,shingles", [(4096, 4_000_000), (4, 300)])
def test_similar_documents_match_all_pairs(docs, monkeypatch, rows, shingles):
    """Also with regions so small that pivots and blocks have to cut them."""
    monkeypatch.setattr(jaccard_join, "REGION_ROWS", rows)
    monkeypatch.setattr(jaccard_join, "REGION_SHINGLES", shingles)
    got = {r["doc_id"]: r["component_id"] for r in jaccard_join.link_similar(docs, size=3, percent=80).collect()}
    want = linked_groups(made_texts(), 3, 80)
    assert got == dict(enumerate(want))
    assert len(set(want)) < len(want)


@pytest.mark.parametrize("levels", [0, 1])
def test_regions_left_after_the_last_pivots_are_compared_in_blocks(docs, monkeypatch, levels):
    monkeypatch.setattr(jaccard_join, "REGION_ROWS", 4)
    monkeypatch.setattr(jaccard_join, "PIVOT_LEVELS", levels)
    got = {r["doc_id"]: r["component_id"] for r in jaccard_join.link_similar(docs, size=3, percent=80).collect()}
    assert got == dict(enumerate(linked_groups(made_texts(), 3, 80)))


@pytest.mark.parametrize("shingles", [4_000_000, 20_000])
def test_a_large_family_is_linked_to_its_centre(spark, monkeypatch, shingles):
    """5,000 made-up near copies and 30 other texts that share a passage with them; a pair costs no comparison."""
    monkeypatch.setattr(jaccard_join, "REGION_SHINGLES", shingles)
    monkeypatch.setattr(jaccard_join, "_in_blocks", lambda rows, most: rows.drop("size").filter(F.raise_error(F.lit("compared in blocks")).isNull()))
    passage = [f"w{i}" for i in range(60)]
    texts = [" ".join([*passage, f"copy{i}"]) for i in range(5000)]
    texts += [" ".join([*passage[:20], *(f"v{i}-{j}" for j in range(40))]) for i in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    got = {r["doc_id"]: r["component_id"] for r in jaccard_join.link_similar(docs).collect()}
    assert got == {i: 0 if i < 5000 else i for i in range(5030)}


def test_a_text_without_a_key_links_its_neighbours(spark):
    """The first and last text are too different to link directly."""
    words = [f"w{i}" for i in range(100)]
    texts = [(1, " ".join(words)), (None, " ".join(words[8:] + [f"v{i}" for i in range(8)])), (2, " ".join(words[16:] + [f"v{i}" for i in range(16)]))]
    docs = spark.createDataFrame([*texts, (3, "another text"), (None, "a third one")], "doc_id long, text string")
    got = jaccard_join.link_similar(docs, size=1, percent=80).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in got) == [(0, 0), (0, 1), (1, 1), (2, 1), (3, 3)]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 20)] + [(7, 7)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(31)}, **{100 + i: 100 for i in range(20)}}


def test_contamination_matches_a_window_search(docs, spark):
    texts = made_texts()
    items = {1: " ".join(texts[0].split()[2:18]), 2: "MU, nu!", 3: None, 4: "...", 5: texts[30]}
    benchmark = spark.createDataFrame([*items.items()], "item_id long, text string")
    split = lambda t: re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for i, t in items.items():
        words = split(t)
        for k in range(max(0, len(words) - 12) if len(words) > 12 else len(words) and 1):
            windows.setdefault(tuple(words[k : k + 13]), set()).add(str(i))
    got = {r["doc_id"]: r for r in decontamination.judge_documents(docs, benchmark).collect()}
    for i, t in enumerate(texts):
        words, hit, found = split(t), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if own := windows.get(tuple(words[k : k + size])):
                    hit |= {*range(k, k + size)}
                    found |= own
        assert (got[i]["n_words"], got[i]["n_hit"], got[i]["items"]) == (len(words), len(hit), sorted(found))
        assert got[i]["contaminated"] == (bool(hit) and 20 * len(hit) >= len(words))
    assert decontamination.judge_documents(docs, benchmark.limit(0)).filter("n_hit > 0").count() == 0


def test_contaminated_spans_are_cut(spark):
    docs = spark.createDataFrame([(1, "Alpha beta GAMMA, delta tail"), (2, None), (3, "clean")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "beta gamma delta")], "item_id long, text string")
    cut = decontamination.remove_contaminated(docs, benchmark, remove="spans")
    assert {r["doc_id"]: r["text"] for r in cut.collect()} == {1: "Alpha tail", 2: None, 3: "clean"}
    assert {r["doc_id"] for r in decontamination.remove_contaminated(docs, benchmark).collect()} == {2, 3}


def test_text_probabilities_follow_the_counts(docs):
    texts = made_texts()
    tokens = [(t or "").encode().lower().split() + [b""] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if zlib.crc32(str(i).encode()) % 7 != 2 for w in t)
    total, kinds = sum(counts.values()), len(counts)
    scored = language_model.score_texts(docs, docs.filter("crc32(cast(doc_id as string)) % 7 <> 2")).collect()
    assert len(scored) == len(texts)
    for r in scored:
        own = tokens[r["doc_id"]]
        assert r["n_tokens"] == len(own) and r["n_known"] == sum(counts[w] > 0 for w in own) and r["train_tokens"] == total
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in own))
        assert r["score"] < 0


def test_language_model_learns_word_order():
    pairs = np.full((4, 4), 1.0)
    pairs[0, 1] = pairs[1, 2] = pairs[2, 0] = 500
    log_p = language_model.train(pairs, width=4)
    assert np.allclose((10.0 ** log_p).sum(axis=1), 1, atol=1e-4)
    assert [int(log_p[i].argmax()) for i in range(3)] == [1, 2, 0]


def test_languages_are_told_apart_and_foreign_text_is_rejected(spark):
    """The sentences are made up from typical words of each language."""
    draw = np.random.default_rng(5)
    words = {"de": "der die und nicht ist das ein schön über zwischen auch wieder".split(), "es": "el la que niño de los con para una ciudad también muy".split()}
    rows = [(i, " ".join(draw.choice(words[x], 30)), x) for i, x in enumerate(["de", "es"] * 100)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = [(1, "Nicht über das schön", "de"), (2, "la ciudad de los niño", "es"), (3, "...123", "und"), (4, None, "und"), (5, "漢字仮名交じり文" * 20, None)]
    got = {r["doc_id"]: r for r in language.identify(spark.createDataFrame(tests, "doc_id long, text string, lang string"), model).collect()}
    assert all(got[i]["lang_pred"] == x for i, _, x in tests if x)
    assert [got[i]["rejected"] for i in range(1, 6)] == [False, False, True, True, True]
    unlabelled = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string").limit(0))
    assert unlabelled.languages == []


def test_every_labelled_language_is_learned(spark, monkeypatch):
    """The languages are made up: each has five words of its own from the same letters."""
    draw = np.random.default_rng(6)
    words = {f"x{i:03}": ["".join(draw.choice([*"abcdefghijklmnop"], 6)) for _ in range(5)] for i in range(230)}
    rows = [(i, " ".join(draw.choice(words[x], 12)), x) for i, x in enumerate([*words] * 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").cache()
    found = {}
    for at_once in (1000, 40):
        monkeypatch.setattr(language, "LANGUAGES_AT_ONCE", at_once)
        model = language.fit_languages(docs)
        assert model.languages == sorted(words)
        found[at_once] = language.identify(docs, model).orderBy("doc_id").toPandas()
        assert np.mean(found[at_once].lang_pred == [r[2] for r in rows]) > 0.99
    assert np.allclose(found[1000].nats, found[40].nats) and (found[1000].lang_pred == found[40].lang_pred).all()


def test_rare_and_copied_languages_are_learned_and_unlabelled_tables_stay(spark):
    """Made-up languages: ten with a single text, and ten that hold 300 copies of one."""
    draw = np.random.default_rng(9)
    texts = {f"x{i:02}": " ".join("".join(draw.choice([*"abcdefghijklmnop"], 6)) for _ in range(12)) for i in range(20)}
    rows = [(t, x) for i, (x, t) in enumerate(texts.items()) for _ in range(300 if i % 2 else 1)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = language.fit_languages(docs)
    assert model.languages == sorted(texts)
    found = language.identify(docs.distinct(), model, keep=("lang",)).collect()
    assert len(found) == 20 and all(r["lang"] == r["lang_pred"] and not r["rejected"] for r in found)
    assert language.drop_rejected(docs.withColumn("lang", F.lit(None).cast("string"))).count() == len(rows)


def test_quality_is_learned_and_odd_texts_get_a_score(docs, spark):
    """Labels are made up: shouted texts are bad."""
    rows = [(i, t.upper() + "!!" if i % 3 == 0 else t) for i, t in enumerate(t for t in made_texts(200) if t and len(t) > 30)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = table.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    scores = {r["doc_id"]: r["predicted"] for r in quality.score_quality(table, quality.fit_quality(table.filter("doc_id < 150"), labels.filter("doc_id < 150"))).collect()}
    held = [i for i in scores if i >= 150]
    assert np.mean([scores[i] == (i % 3 != 0) for i in held]) > 0.95
    none = quality.fit_quality(table, labels.limit(0))
    assert all(r["score"] == 0.5 for r in quality.score_quality(docs, none).collect())


def test_raking_meets_all_margins():
    cells = np.random.default_rng(1).integers(1, 100, (3, 4)).astype(float)
    targets = [np.array([0.2, 0.3, 0.5]), np.array([0.1, 0.2, 0.3, 0.4])]
    mixed = cells * mixing.rake(cells, targets) / cells.sum()
    assert np.allclose(mixed.sum(axis=1), targets[0]) and np.allclose(mixed.sum(axis=0), targets[1])


def test_mixing_draws_the_marked_documents(docs):
    marked = {r["doc_id"] for r in mixing.weigh_documents(docs).filter("drawn").collect()}
    drawn = mixing.draw_documents(docs)
    assert drawn.columns == docs.columns and {r["doc_id"] for r in drawn.collect()} == marked
    assert mixing.weigh_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("at_once", [1_000_000, 0])
def test_every_category_has_its_own_target(spark, monkeypatch, at_once):
    """Also when the cells are too many to be raked in one process."""
    monkeypatch.setattr(mixing, "CELLS_AT_ONCE", at_once)
    rows = [(i, "word " * (1 + i % 130), "en" if i % 3 else None, f"s{i % 130}") for i in range(780)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    margins = {"source": F.col("source"), "lang": F.col("lang")}
    marked = mixing.weigh_documents(docs, margins).toPandas()
    assert {*marked["source"]} == {r[3] for r in rows} and {*marked["lang"]} == {"en", "none"}
    mixed = (marked.n_tokens * marked.weight).groupby(marked.source).sum() / marked.n_tokens.sum()
    raised = marked.n_tokens.groupby(marked.source).sum() ** 0.85
    assert np.allclose(mixed, raised / raised.sum(), atol=1e-5)
    few = mixing.weigh_documents(docs, margins, targets={"source": {"s0": 0.5, "s1": 0.5}}).filter("probability > 0").toPandas()
    assert {*few.source} == {"s0", "s1"}
    assert np.allclose((few.n_tokens * few.probability).groupby(few.source).sum() / (few.n_tokens * few.probability).sum(), 0.5, atol=1e-5)


def test_a_rare_cell_does_not_shrink_the_mix(spark, scratch_dir):
    rows = [(i, "word " * 50, "en" if i % 3 else "de", "s" if i % 2 else "t") for i in range(900)] + [(900, "word", "xx", "rare")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    total, drawn, rare = mixing.mixing_weights(spark, scratch_dir).agg(
        F.sum("n_tokens"), F.sum(F.col("n_tokens") * F.col("probability")), F.max(F.when(F.col("source") == "rare", F.col("probability")))
    ).first()
    assert drawn / total == pytest.approx(mixing.TOKEN_BUDGET) and rare == 1
    assert corpus_pipeline.mix_sources(spark, docs, scratch_dir).count() > 0.85 * len(rows)


def test_filters_keep_columns_named_like_their_results(spark):
    """Extra columns have the names that the operators use, and some rows repeat their key."""
    names = "rejected score c0 m0 weight probability drawn keep_id kept text_sha256 component_id digest key items spans n_hit".split()
    texts = made_texts()
    rows = [(i, t, "en", "s", *names) for i, t in enumerate(texts)] + [(0, texts[0], "en", "s", *names), (1, "alone under a used key", "en", "s", *names)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, " + ", ".join(f"{n} string" for n in names))
    benchmark = spark.createDataFrame([(1, texts[3])], "item_id long, text string")
    unique = exact_dedup.drop_copies(docs, F.col("doc_id") % 2 == 0)
    left = [
        language.drop_rejected(docs), unique, jaccard_join.drop_similar(docs), decontamination.remove_contaminated(docs, benchmark),
        decontamination.remove_contaminated(docs, benchmark, remove="spans"), mixing.draw_documents(docs),
    ]
    for kept in left:
        found = kept.collect()
        assert kept.columns == docs.columns and found and all(r[4:] == tuple(names) for r in found)
    plain = [re.sub("[ \t-\r]+", " ", r["text"] or "") for r in unique.collect()]
    assert len(plain) == len({*plain}) == len({re.sub("[ \t-\r]+", " ", r[1] or "") for r in rows})


def test_licence_notices_and_expressions(spark):
    """The notices are made up."""
    texts = ["Released under the MIT-License. mit license", "// SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND Apache-2.0\nx", "SPDX-License-Identifier: MIT OR", None, ""]
    rows = licenses.scan_licenses(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert (rows[0]["n_base"], rows[0]["first_word"], rows[0]["last_word"], rows[0]["base_labels"]) == (2, 3, 5, "mit")
    assert rows[1]["labels"] == "apache-2.0,gpl-2.0-only,mit" and rows[1]["score"] == 1.0 and rows[1]["first_word"] is None
    assert rows[2]["labels"] == "" and rows[2]["expressions"] == ["MIT OR"]
    assert [r["n_words"] for r in rows[3:]] == [0, 0]


@pytest.mark.parametrize("line,expression", [
    ("MIT Copyright 2020 X", "MIT"), ("Apache-2.0 # see NOTICE", "Apache-2.0"), ("(MIT OR ISC) AND BSD-3-Clause */", "(MIT OR ISC) AND BSD-3-Clause"),
    ("MIT) x", "MIT"), ("(MIT", "(MIT"), ("MIT OR", "MIT OR"), ("# MIT", "# MIT"), ("", ""),
])
def test_remarks_behind_a_licence_tag(line, expression):
    assert licenses.leading_expression(line) == expression


@pytest.mark.parametrize("text,postfix", [("a or b and c", "a b c and or"), ("(a or b) and c with d", "a b or c d with and")])
def test_licence_expressions_in_postfix_order(text, postfix):
    assert licenses.to_postfix(text) == postfix.split()


@pytest.mark.parametrize("text", ["", "and a", "a b", "(a", "a)", "a or"])
def test_malformed_licence_expressions_are_refused(text):
    with pytest.raises(ValueError):
        licenses.to_postfix(text)


def test_tokens_add_up_over_sections(docs):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    rows = token_counts.count_section_tokens(docs, vocabulary, rule="share").collect()
    assert len(rows) == len(made_texts())
    assert all(sum(r["section_tokens"]) == pytest.approx(r["n_tokens"]) for r in rows)


def test_crossing_tokens_follow_the_rule():
    first, end, borders = np.array([0, 2, 5]), np.array([2, 5, 6]), np.array([0, 3, 6])
    assert token_counts.attribute(first, end, borders, "start").tolist() == [2, 1]
    assert token_counts.attribute(first, end, borders, "most").tolist() == [1, 2]
    assert token_counts.attribute(first, end, borders, "share") == pytest.approx([4 / 3, 5 / 3])


def test_page_text_without_its_surroundings(spark):
    """The pages are made up."""
    body = "<h1>A title</h1><p>The first paragraph &amp; its words are long enough.<p>Another   one\nfollows here, also long.</p>"
    page = f"<html><body><nav><ul><li><a href=x>Home</a></li></ul></nav><script>'</p>'</script><article>{body}</article><footer>&copy; us</footer>"
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    model = html_text.train([f"{t.capitalize()}." for t in made_texts(300)[:300]])
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(pages, model).collect()}
    assert got == {1: "A title\nThe first paragraph & its words are long enough.\nAnother one follows here, also long.", 2: "", 3: ""}


def test_blocks_of_broken_markup():
    blocks = cut_blocks("a<p>b<b>c<p>d</div>e<!-- <p>no</p> --><td title='>'>f")
    assert [b.text for b in blocks] == ["a", "bc", "d", "e", "f"]


@pytest.mark.parametrize("start", ["<html><head><title>no</title><meta charset=utf-8><body>", "<head><style>no</style><link href=x>", "<head><title>no</title></head>"])
def test_a_head_ends_without_its_end_tag(start):
    blocks = cut_blocks(start + "<p>first<p>second")
    assert [b.text for b in blocks] == ["first", "second"] and all("head" not in b.path for b in blocks)


def test_drawings_hide_only_themselves():
    page = "<p>a<svg class='x'/>b<p>c<svg><text>no</text><foreignObject><p>no</p></foreignObject><path/></svg>d<svg><path/><text>no</text><p>e"
    assert [b.text for b in cut_blocks(page)] == ["ab", "cd", "e"]


@pytest.mark.parametrize("page,texts", [
    ("""<p>one <a href="x"">two</a> three""", ["one two three"]),
    ("""<p title='it's'>two</p><p>three isn't lost</p>""", ["two", "three isn't lost"]),
    ("<p>one<object data=x>", ["one"]), ("<p>one<object data=x><p>two", ["one", "two"]), ("<p>one<object>no</object> two", ["one two"]),
    ("<p>1 < 2 <3 & x<y>z", ["1 < 2 <3 & x", "z"]), ("<p>one</><p>two<!-->three<!-- no --!>four", ["one", "twothreefour"]),
    ("<p>one<script>if (a</b) '<p>no'</script >two", ["onetwo"]), ("one<br/>two<p class=>three<a href='x>four", ["one two", "threefour"]),
    ("<p>one<!doctype html>two<?php no ?>three", ["onetwothree"]), ("<p>one<b title=\"a>b\">two</b", ["onetwo"]),
])
def test_stray_quotes_and_unclosed_tags(page, texts):
    assert [b.text for b in cut_blocks(page)] == texts


@pytest.mark.parametrize("piece", ["<b ", "<", "<!--", "<a b='", "<p>x</p>", "<object>", "<svg><title>", "</", "<a =\"x", "= '"])
def test_long_broken_pages_take_time_in_proportion(piece):
    start = time.process_time()
    cut_blocks(piece * (5_000_000 // len(piece)))
    assert time.process_time() - start < 30


def test_all_words_of_a_block_count():
    """Only the middle of the long blocks differs."""
    one, other = (html_blocks.vectors([html_blocks.Block("a b c d e f g " + middle + " t u v w x y z.", ("p",))]) for middle in ("subscribe now", "river bank"))
    assert not np.allclose(one, other)
