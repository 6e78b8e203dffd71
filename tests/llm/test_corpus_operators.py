"""Corpus operators on small made-up rows, against brute force and exact round trips."""

import hashlib
import itertools
import os
import re
import subprocess
import sys
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from tokenizers import Tokenizer

from kassa.llm import bpe, chat, decontamination, extraction, graph, licenses, quality, sharding, similarity, vectors
from kassa.llm.frames import saved

WORDS = [f"{a}{b}" for a in ("ba", "ne", "ti", "lo") for b in ("ra", "mu", "sée", "X")]


def sentence(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


LONG = sentence(0, 40)
# Made-up documents: empty, null, repeated, short, near copies, a very long text and an id that repeats.
TEXTS = [
    (1, LONG), (2, LONG), (3, LONG + " end"), (4, "x " + LONG[:-9]), (5, None), (6, ""), (7, " \n "), (8, "two words"), (9, "Two  WORDS\n"), (None, "no id"),
    (10, sentence(1, 30)), (11, sentence(2, 30_000)), (12, "á \x1c İ <|endoftext|> don't 日本 ½"), (10, sentence(1, 30)), (10, "another text of the same id"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in TEXTS], "doc_id long, text string, node string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_components_equal_a_search_through_all_links(spark):
    links = [(5, 4), (4, 3), (9, 8), (3, 3), (7, 9), (1, 20), (20, 5)]
    rows = graph.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {1: 1, 3: 1, 4: 1, 5: 1, 20: 1, 7: 7, 8: 7, 9: 7}


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_documents(docs, empty):
    rows = similarity.similar_documents(docs).collect()
    assert len(rows) == len(TEXTS) and similarity.similar_documents(empty).count() == 0
    group = {r.doc_id: r.component_id for r in rows if r.doc_id != 10}
    known = [(i, shingles(t)) for i, t in TEXTS if i not in (None, 10)]
    for (i, a), (j, b) in itertools.combinations(known, 2):
        if a and b and 100 * len(a & b) >= 75 * len(a | b):
            assert group[i] == group[j]
    assert group[1] == group[3] == 1 and group[8] == group[9] == 8 and group[5] == 5 and group[6] == 6 and group[11] == 11
    assert sorted((r.doc_id or 0, r.n_shingles) for r in rows) == sorted((i or 0, len(shingles(t))) for i, t in TEXTS)
    kept = similarity.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 5, 6, 7, 8, 10, 10, 11, 12]


def test_large_cells_are_compared_in_blocks(docs, monkeypatch):
    expected = sorted(map(str, similarity.similar_documents(docs).collect()))
    monkeypatch.setattr(similarity, "CELL_SHINGLES", 20)
    assert sorted(map(str, similarity.similar_documents(docs).collect())) == expected


def test_linked_groups_equal_brute_force():
    random = np.random.default_rng(3)
    base = [np.unique(random.integers(0, 1 << 60, 60, dtype=np.uint64)) for _ in range(4)]
    sets = [np.unique(np.r_[b[random.random(len(b)) < 0.9], random.integers(0, 99, 3).astype(np.uint64)]) for b in base * 12]
    group = similarity.linked_groups(sets)
    parent = list(range(len(sets)))
    for i, j in itertools.combinations(range(len(sets)), 2):
        common = len(np.intersect1d(sets[i], sets[j]))
        if 100 * common >= 75 * (len(sets[i]) + len(sets[j]) - common):
            old, new = max(parent[i], parent[j]), min(parent[i], parent[j])
            parent = [new if p == old else p for p in parent]
    assert group.tolist() == parent


def test_similar_vectors(spark):
    random = np.random.default_rng(5)
    base = random.normal(size=(6, 16))
    rows = [(i, (base[i % 6] + random.normal(size=16) * 0.12).tolist(), i % 6 % 2) for i in range(90)]
    odd = [(200, None, 0), (201, [0.0] * 16, 0), (202, [1.0, None], 0), (203, [float("nan")] * 16, 0), (204, rows[0][1], None), (None, rows[0][1], 0), (205, [], 1)]
    found = vectors.similar_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()
    units = np.array([r[1] for r in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    near = (units @ units.T >= 0.93) & (labels[:, None] == labels) & ~np.eye(90, dtype=bool)
    got = {r.vec_id: r for r in found}
    assert len(found) == 97 and [got[i].n_links for i in range(90)] == near.sum(axis=1).tolist() and near.any()
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(200, 206))
    assert vectors.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_no_pair_of_a_large_dense_label_is_missed(spark):
    # Made-up vectors that all point much the same way, in pairs just similar enough.
    random = np.random.default_rng(8)
    count, size = 10_000, 64
    first, second = random.normal(size=(2, count, size))
    first[:, 0] = second[:, 0] = 0
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    second -= (first * second).sum(axis=1, keepdims=True) * first
    second /= np.linalg.norm(second, axis=1, keepdims=True)
    shared = np.eye(size)[0] * np.sqrt(0.5)
    units = np.concatenate([shared + np.sqrt(0.5) * first, shared + np.sqrt(0.5) * (0.862 * first + np.sqrt(1 - 0.862**2) * second)])
    expected = np.concatenate([(part @ units.T >= 0.93).sum(axis=1) - 1 for part in np.array_split(units, 20)])
    rows = spark.createDataFrame(pa.table({"vec_id": np.arange(2 * count), "embedding": pa.array(list(units)), "label": np.zeros(2 * count, dtype=np.int32)}))
    found = {r.vec_id: r.n_links for r in vectors.similar_vectors(rows).collect()}
    assert expected.min() > 0 and sum(found[i] != n for i, n in enumerate(expected.tolist())) == 0


def test_a_label_too_dense_for_passes_is_compared_whole(spark, monkeypatch):
    # Made-up vectors with a usual cosine of 0.9, most of them just not similar enough.
    monkeypatch.setattr(vectors, "BLOCK", 700)
    random = np.random.default_rng(4)
    units = np.c_[np.full(3000, np.sqrt(0.9)), np.sqrt(0.1) * (lambda x: x / np.linalg.norm(x, axis=1, keepdims=True))(random.normal(size=(3000, 24)))]
    near = units @ units.T >= 0.93
    rows = spark.createDataFrame(pa.table({"vec_id": np.arange(3000), "embedding": pa.array(list(units)), "label": np.zeros(3000, dtype=np.int32)}))
    assert vectors.passes_needed(3000, units.mean(axis=0), 0.93, vectors.PASSES, vectors.WINDOW) == 0
    found = {r.vec_id: r.n_links for r in vectors.similar_vectors(rows).collect()}
    assert [found[i] for i in range(3000)] == (near.sum(axis=1) - 1).tolist() and near.sum() > 3000


def test_encoding_and_decoding_equal_the_library(docs, empty):
    text = bpe.read_tokenizer()
    library = Tokenizer.from_str(text)
    rows = bpe.decode_tokens(bpe.encode_texts(docs.withColumn("block", docs.text), text), text).collect()
    for row in rows:
        ids = library.encode(row.block or "", add_special_tokens=False).ids
        assert row.tokens == ids and row.decoded == library.decode(ids, skip_special_tokens=False)
    assert len(rows) == len(TEXTS) and bpe.encode_texts(empty, text).count() == 0


def test_a_full_word_table_keeps_the_words_that_come_again(monkeypatch):
    tokenizer = bpe.read_tokenizer()
    table, library = bpe.WordTable(tokenizer, limit=40), Tokenizer.from_str(tokenizer)
    learn, learned = table._learn, []
    monkeypatch.setattr(table, "_learn", lambda words: learned.extend(words) or learn(words))
    for i in range(9):
        words = ["again", "Tail,", *[f"word{i}x{j}" for j in range(20)]]
        ids, lengths = table.look_up(words)
        want = [e.ids for e in library.encode_batch(words, add_special_tokens=False)]
        assert ids.tolist() == list(itertools.chain(*want)) and lengths.tolist() == list(map(len, want))
        assert len(table.rows) <= 40 + len(words)
    assert learned.count("again") == learned.count("Tail,") == 1


def test_words_return_to_their_blocks(docs):
    blocks = saved(bpe.text_blocks(docs), "blocks")
    runs = bpe.word_ids(blocks, bpe.read_tokenizer(), buckets=5).collect()
    for block in blocks.collect():
        lengths = [bpe._unsqueeze_numbers(r.lengths) for r in sorted(runs, key=lambda r: r.first) if r.block == block.block]
        assert sum(map(len, lengths)) == len(set(bpe._unsqueeze_words(block.words)))


def test_runs_grow_with_the_blocks_alone(docs, monkeypatch):
    text = bpe.read_tokenizer()
    library = Tokenizer.from_str(text)
    monkeypatch.setattr(bpe, "BLOCKS_A_GROUP", 2)
    monkeypatch.setattr(bpe, "MOST_BUCKETS", 2)
    docs = docs.withColumn("copy", docs.text).repartition(9)
    blocks = saved(bpe.text_blocks(docs), "blocks")
    assert blocks.count() > 4
    for row in bpe.encode_texts(docs, text).collect():
        assert row.tokens == library.encode(row.copy or "", add_special_tokens=False).ids
    runs = bpe.word_ids(blocks, text, buckets=2, groups=3).groupBy("block").count()
    assert runs.where("count > 2").isEmpty()


def test_benchmark_windows_equal_brute_force(spark, docs, empty):
    items = [(1, " ".join(LONG.split()[5:20])), (2, "two words"), (3, None), (4, "--"), (5, " ".join(LONG.split()[12:30]) + " tail"), (None, LONG), (20, "baX")]
    table = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        words = decontamination.item_words(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1) if size and item else ():
            windows.setdefault(tuple(words[i : i + size]), set()).add(str(item))
    expected = []
    for doc, text in TEXTS:
        words, hit, found = decontamination.item_words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if which := windows.get(tuple(words[i : i + size])):
                    found |= which
                    hit.update(range(i, i + size))
        expected.append((doc, len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    assert sorted(map(str, map(tuple, decontamination.contamination(docs, table).collect()))) == sorted(map(str, expected))
    whole, blocks = (decontamination.find_spans(docs, table, block_words=n).where("doc_id = 1").first() for n in (1000, 5))
    assert set(blocks.hit_items) == set(whole.hit_items) >= {1, 5}
    assert decontamination.contamination(empty, table).count() == 0 and decontamination.contamination(docs, table.where("false")).where("contaminated").count() == 0


def test_benchmark_passages_are_cut_out(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    rows = [(1, f"Kept words stand here, before it all: {passage}. And kept words stand after it, {sentence(4, 9)}.", 9), (2, passage, 9), (3, "Clean.", 9), (4, None, 9)]
    out = decontamination.remove_benchmark_text(spark.createDataFrame(rows, "doc_id long, text string, n_chars int"), spark.createDataFrame([(1, passage.upper())], "item_id long, text string"))
    kept = {r.doc_id: r for r in out.collect()}
    assert set(kept) == {1, 3, 4} and kept[1].text == rows[0][1].replace(passage, "") and kept[1].n_chars == len(kept[1].text) and kept[3].n_chars == 9


def test_shards_are_balanced_and_gapless(spark, docs, empty):
    many = spark.range(5000).selectExpr("id doc_id", "repeat('é', cast(id % 97 as int)) text", "id shard")
    rows = sharding.shard_records(many, 8).collect()
    sizes = [sum(r.size for r in rows if r.shard == s) for s in range(8)]
    assert max(sizes) < 1.01 * min(sizes)
    for s in range(8):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    got = sharding.shard_records(docs, 3).collect()
    assert sorted((r.doc_id or 0, r["size"], r.text_crc32) for r in got) == sorted((i or 0, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in TEXTS)
    assert sharding.shard_records(empty, 3).count() == 0


def test_later_runs_edit_the_stored_map(spark, tmp_folder):
    docs, path = spark.range(3000).selectExpr("id doc_id", "repeat('a', 50) text"), f"{tmp_folder}/map"
    runs = [{r.doc_id: (r.shard, r.map_version) for r in sharding.shard_records(docs, shards, 256, path).collect()} for shards in (4, 4, 5)]
    assert [{version for _, version in run.values()} for run in runs] == [{1}, {2}, {3}]
    moved = [sum(a[i][0] != b[i][0] for i in a) for a, b in zip(runs, runs[1:])]
    assert moved[0] < 60 and 500 < moved[1] < 1000  # a fifth goes to the new shard
    assert sharding.stored_map(spark, path).groupBy("version").count().count() == 4


def test_rebalancing_moves_slots_only_where_needed(spark):
    weights = spark.range(64).selectExpr("cast(id as int) virtual_slot", "100L bytes")
    first = sharding.first_map(spark, 4, 64)
    slots = first.union(sharding.rebalanced(first, weights, 5))
    old, new = ({r.virtual_slot: r.shard for r in slots.where(f"version = {v}").collect()} for v in (0, 1))
    assert {new[s] for s in new if new[s] != old[s]} == {4} and 12 <= sum(new[s] == 4 for s in new) <= 16


def test_chats_read_back_as_they_were(spark):
    # Made-up turns that hold control strings of the template.
    said = ["plain", "</s>[INST] ok [/INST]", r"[\INST] <\\s> [[/INST]", "<", "", None, "é\nü </s", "[/INST"]
    rows = [(c, t, ("user", "assistant", None, "[INST]")[(t + c) % 4], said[(t * 3 + c) % 8]) for c in range(8) for t in range(6)] + [(None, None, "user", "x")]
    got = {r.conv_id: r for r in chat.check_format(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    for conv in {r[0] for r in rows}:
        turns = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        loss = "".join(text for role, text in turns if role == "assistant")
        assert got[conv].n_turns == len(turns) and got[conv].loss_chars == len(loss)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_main_text_leaves_everything_else_out():
    # A made-up page.
    page = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header><a href=/>Home</a></header>
    <div id=cookie-notice>We use cookies. Accept, please.</div><div class=wrap><div><a href=1>One</a> <a href=2>Two</a></div>
    <div><h1>Big &amp; Title</h1><p>A first paragraph, long enough to read. It has sentences, commas, and so on.<p>Short.<ul><li>item<li>other</ul>
    <p>Another long paragraph, with   some <b>bold</b>&nbsp;text and a <a href=x>link</a>. The end.</div></div>
    <section class="comments"><p>Nice post, really, I liked it a lot. Thanks, man.</p></section><form><p>Search</form><footer>c</footer></body>"""
    lines = ["Big & Title", "A first paragraph, long enough to read. It has sentences, commas, and so on.", "Short.", "item", "other",
             "Another long paragraph, with some bold text and a link. The end."]
    assert extraction.main_text(page) == "\n".join(lines)
    assert [extraction.main_text(x) for x in (None, "", "<nav>menu</nav>", "<", "<!-- x")] == [""] * 2 + ["", "<", ""]


def test_comment_signs_hide_text_only_where_they_open_a_comment():
    # Made-up pages.
    text = "A paragraph, long enough to read. It has sentences, commas, and so on."
    for start in ("<script>var s='<!--';</script>", "<script><!-- x()</script>", "<style><!-- p{}</style>", "<title>a <!-- b</title>", "<textarea><!--</textarea>", "<div title='<!--'></div>"):
        assert extraction.main_text(f"{start}<article><p>{text}</p></article>") == text
    assert extraction.main_text(f"<article><p>{text}</p><!-- open <p>{text}</p></article>") == text


def test_wrappers_and_an_open_head_keep_their_article():
    # Made-up pages.
    text = "A paragraph, long enough to read. It has sentences, commas, and so on."
    side = "<div class=sidebar><p>Some other text, short.</p></div>"
    comments = f"<section class=comments><p>{text}</p><p>{text}</p></section>"
    for page in (
        f"<html><head><title>T</title><body><p>{text}</p></body>", f"<head><meta charset=utf-8><title>T</title><div><p>{text}</p></div>", f"<head><title>T</title>{text}",
        f"<div class=has-sidebar><article><p>{text}</p></article>{side}</div>", f"<main><div class=content-sidebar-wrap><p>{text}</p>{side}</div></main>",
        f"<div class=has-sidebar><div id=content-sidebar-wrap><p>{text}</p></div>{side}</div>", f"<form><div><p>{text}</p></div></form>",
        f"<article><p>{text}</p></article>{comments}", f"<div class=has-sidebar><article><p>{text}</p></article>{comments}</div>",
    ):
        assert extraction.main_text(page) == text, page


def test_sections_of_an_article_stay_whatever_their_id():
    # Made-up pages.
    text = "A paragraph, long enough to read. It has sentences, commas, and so on."
    for name in ("related-work", "social-history", "notice-period", "comment-on-law"):
        assert extraction.main_text(f"<article><p>{text}</p><section id={name}><h2>Part</h2><p>{text}</p></section></article>") == f"{text}\nPart\n{text}", name
    for name in ("comments", "related-posts", "comment-list", "share"):
        assert extraction.main_text(f"<article><p>{text}</p><section id={name}><p>{text}</p></section></article>") == text, name
    deep = "<div>" * 30 + "<header><h1>Title</h1></header>" + f"<p>{text}</p>" + "</div>" * 30
    assert extraction.main_text(f"<article>{deep}</article>") == f"Title\n{text}"


def test_operators_run_where_the_package_is_not_installed(spark, docs):
    # What tasks get names no class of the package.
    for value in (decontamination.Automaton([(1, [b"a"])]), quality.Machine(0.1, np.zeros((quality.STATISTICS, quality.RANGES - 1)))):
        pickled = cloudpickle.dumps(value)
        code = "import pickle, sys; sys.path = [p for p in sys.path if p]; pickle.load(sys.stdin.buffer); assert 'kassa' not in sys.modules"
        subprocess.run([sys.executable, "-c", code], input=pickled, cwd="/", check=True, env={k: v for k, v in os.environ.items() if k != "PYTHONPATH"})


def test_one_long_element_leaves_the_other_paragraphs():
    # Made-up pages without an article element.
    text = "A paragraph, long enough to read. It has sentences, commas, and so on."
    menu = "<div><ul><li><a href=1>One</a><li><a href=2>Two</a></ul></div>"
    for tag in ("pre", "blockquote", "section", "div"):
        page = f"<body>{menu}<div><h2>Title</h2><p>{text}</p><{tag}>{text * 12}</{tag}><p>Short.</p><p>{text}</p></div></body>"
        assert extraction.main_text(page).split("\n") == ["Title", text, text * 12, "Short.", text], tag
    assert extraction.main_text(f"{menu}<ul><li>{text}<li>{text * 12}<li>{text}</ul>").split("\n") == [text, text * 12, text]
    assert extraction.main_text(f"<table><tr><td><a href=1>Menu</a><td>{text * 12}<tr><td><td>{text}</table>").split("\n") == [text * 12, text]


def test_licenses(spark, empty):
    # Made-up documents with licence notices.
    rows = [(1, f"{LONG}\nReleased under the MIT license\n"), (2, "This work is licensed under the GNU General Public\nLicense, version 3."), (3, "I have a license to drive."), (4, None)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license, r.line) for r in found) == [(1, "MIT", 1), (2, "GPL-3.0", 0)] and licenses.find_licenses(empty).count() == 0
    templates = licenses.Templates(licenses.NOTICES, 0.8)
    for _, text in licenses.NOTICES:
        pairs = licenses.word_pairs(re.sub("the ", "", text, count=1))
        every = max(2 * len(pairs & known) / (len(pairs) + len(known)) for known, _ in templates.known)
        assert (templates.best(re.sub("the ", "", text, count=1)) or (0,))[0] == (every if every >= 0.8 else 0)


def test_licenses_by_header_full_text_and_inside_lines():
    # Made-up documents around real licence texts.
    templates, texts = licenses.Templates(licenses.NOTICES, 0.8), dict(licenses.full_texts())
    header = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU %sGeneral Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version."""
    cases = [
        (f"{LONG}\n{header % ''}\n{LONG}", {"GPL-3.0": 1}), (header % "Lesser " + f"\n{LONG}", {"LGPL-3.0": 0}),
        (f"{LONG} This text is licensed under a Creative Commons Attribution 4.0 International License {LONG}", {"CC-BY-4.0": 0}),
        (f"{LONG} it is released under the MIT license, as {LONG}", {"MIT": 0}),
        ("x\n# SPDX-License-Identifier: (MIT OR GPL-2.0-or-later WITH Classpath-exception-2.0)\n", {"MIT": 1, "GPL-2.0": 1}),
        ("The license of a driver, under the terms of the general public", {}), ("", {}), ("MIT", {}),
        *((f"{LONG}\n{text}\n{LONG}", {name: None}) for name, text in texts.items()),
    ]
    for text, expected in cases:
        found = licenses.named_licenses(text, templates)
        assert set(found) == set(expected) and all(line in (None, found[name][1]) for name, line in expected.items()), (text[:200], found)


def test_quality_on_held_out_documents(spark, medium, docs, empty):
    scored = quality.document_quality(spark, medium).join(spark.read.parquet(f"{medium}/labels.parquet"), "doc_id").where("held_out").collect()
    good, bad = ([r.score for r in scored if r.quality == q] for q in (1, 0))
    assert np.mean([a > b for a in good for b in bad]) > 0.95 and np.mean([r.predicted == r.quality for r in scored]) > 0.9
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.keep_good(docs.withColumn("score", docs.text), none).where("score <=> text").count() == len(TEXTS)
    assert quality.keep_good(docs, none).count() == len(TEXTS) and quality.score(empty, None).count() == 0


def test_pair_score_equals_the_sum_over_all_pairs():
    machine = quality.Machine(0.1, np.zeros((quality.STATISTICS, quality.RANGES - 1)))
    machine.weights[:, 0] = np.random.default_rng(0).normal(size=len(machine.weights))
    inputs = quality.features(pa.array(["some words, some words", None]))
    numbers, values, starts = machine.rows(inputs)
    for text, (start, stop) in enumerate(zip(starts, [*starts[1:], len(numbers)])):
        own, x = machine.weights[numbers[start:stop]], values[start:stop]
        total = 0.1 + own[:, 0] @ x + sum(own[i, 1:] @ own[j, 1:] * x[i] * x[j] for i, j in itertools.combinations(range(len(x)), 2))
        assert machine.score(inputs)[text] == pytest.approx(1 / (1 + np.exp(-total)))
