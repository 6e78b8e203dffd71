"""Repeated passages, repeating runs and ranked search on small made-up rows, against brute force."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from kassa.llm import periods, repeats, search

random = np.random.default_rng(11)
VOCABULARY = [f"{a}{b}" for a in ("ba", "ne", "ti", "lo", "Ré") for b in ("ra", "mu", "sée", "X", "n-1")]


def prose(n, words=VOCABULARY):
    return " ".join(random.choice(words, n))


PASSAGE, LINE = prose(60), prose(25)
# Made-up documents: copies, shared passages and lines, a loop, null, empty, short, long, ids that repeat or are missing.
TEXTS = [
    (1, f"{prose(30)} {PASSAGE} {prose(30)}"), (2, PASSAGE), (3, f"{LINE}\n" * 8 + prose(15)), (4, f"{prose(9)}\t{LINE} {prose(9)}"), (5, None), (6, ""), (7, " \n "),
    (8, " ".join(PASSAGE.split()[:19])), (9, " ".join(PASSAGE.split()[7:27])), (10, "a " * 90), (11, prose(6000)), (12, prose(40)), (12, PASSAGE), (None, f"x {PASSAGE}"), (None, None),
    (13, "a b c " * 30 + "a b d " * 30), *((i, f"{LINE} {prose(5)} {LINE}") for i in range(20, 40)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, n, "y") for n, (i, t) in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, tokens int, n_words string").repartition(4)


def without_repeats(size=20):
    seen, out = set(), {}
    for n, (_, text) in sorted(enumerate(TEXTS), key=lambda x: (x[1][0] is None, x[1][0])):
        words = (text or "").split()
        removed = set()
        for i in range(len(words) - size + 1):
            run = tuple(words[i : i + size])
            if run in seen:
                removed.update(range(i, i + size))
            seen.add(run)
        out[n] = " ".join(w for i, w in enumerate(words) if i not in removed), len(words), len(removed)
    return out


@pytest.mark.parametrize("group", [repeats.GROUP, 3])
def test_repeats_equal_brute_force(docs, monkeypatch, group):
    monkeypatch.setattr(repeats, "GROUP", group)  # 3: the suffixes of a prefix come in turns
    out = repeats.remove_repeats(docs)
    assert out.columns == ["doc_id", "tokens", "text", "n_words", "n_removed"]
    got, expected = {r.tokens: (r.text, r.n_words, r.n_removed) for r in out.collect()}, without_repeats()
    same_id = [n for n, (i, _) in enumerate(TEXTS) if i in (12, None)]  # these come in any fixed order
    assert {n: x for n, x in got.items() if n not in same_id} == {n: x for n, x in expected.items() if n not in same_id}
    assert sum(got[n][2] for n in same_id) == sum(expected[n][2] for n in same_id)


def test_no_documents_have_no_repeats(docs):
    assert repeats.remove_repeats(docs.where("false")).count() == 0 and repeats.remove_repeats(docs.where("text is null")).count() == 2


def runs_by_trying_all(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same, start = [a == b for a, b in zip(words, words[period:])] + [False], 0
        for i, equal in enumerate(same):
            if not equal:
                if i + period - start >= max(12, 2 * period):
                    found.setdefault((start, i + period - start), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_trying_all_periods():
    for _ in range(150):
        texts = []
        for _ in range(random.integers(1, 6)):
            words = random.integers(0, random.choice([1, 2, 3, 40]), random.integers(0, 100))
            if len(words):
                start, period = random.integers(len(words)), random.integers(1, 2 + len(words) // 2)
                words[start:] = words[start + np.arange(len(words) - start) % min(period, len(words) - start)]
                words[random.integers(len(words), size=random.integers(3))] = 0
            texts.append(words)
        bounds = np.r_[0, np.cumsum([len(t) for t in texts])]
        symbols = np.concatenate([t + 100 * i for i, t in enumerate(texts)])
        found = periods.find_periods(symbols, np.repeat(bounds[1:], np.diff(bounds)))
        assert found.tolist() == [[start + at, length, p] for at, t in zip(bounds.tolist(), texts) for start, length, p in runs_by_trying_all(t.tolist())]


def test_runs_of_documents(docs):
    out = {r.tokens: r for r in periods.find_runs(docs.withColumnRenamed("n_words", "runs")).collect()}
    assert len(out) == len(TEXTS)
    for n, (_, text) in enumerate(TEXTS):
        words = (text or "").split()
        if len(words) > 3000:
            continue
        runs = runs_by_trying_all(words)
        again = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in out[n].runs] == runs and out[n].collapsed == " ".join(w for i, w in enumerate(words) if i not in again)
    summary = {r.doc_id: r for r in periods.summarize_runs(docs).collect()}
    assert (summary[10].n_runs, summary[10].start, summary[10].length, summary[10].period, summary[10].exponent_milli) == (1, 0, 90, 1, 90_000)
    assert summary[5].n_runs == 0 and summary[5].length is None and summary[5].runs_sha256 == summary[6].collapsed_sha256
    assert periods.find_runs(docs.where("false")).count() == 0


def terms(text):
    letters = "".join(c.lower() if c.isascii() else c for c in text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", letters))


@pytest.mark.parametrize("pack,visited", [(search.PACK_TERMS, search.VISITED), (20, 4)])
def test_ranks_equal_scoring_everything(spark, docs, monkeypatch, pack, visited):
    monkeypatch.setattr(search, "PACK_TERMS", pack)
    monkeypatch.setattr(search, "VISITED", visited)
    queries = [("p", PASSAGE), ("l", f"{LINE} {LINE} a"), ("one", "RÉSÉE, bara; n"), ("none", "zzz"), ("null", None), ("p", "b d"), (None, prose(9))]
    held = [(i, terms(t)) for i, t in TEXTS]
    n, total = sum(bool(t) for _, t in held), sum(t.total() for _, t in held)
    expected = []
    for name, text in queries:
        scores = []
        for doc, counts in held:
            portion, score = 25 + 75 * counts.total() * n // total, 0
            for term, repeats_ in terms(text).items():
                if counts[term]:
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in t for _, t in held) + 1)))
                    score += repeats_ * weight * (10**9 * counts[term] // (1000 * counts[term] + 8 * portion))
            if score:
                scores.append((-score, doc is None, doc))
        expected += [(name, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:5], 1)]
    found = search.rank_documents(docs, spark.createDataFrame(queries, "name string, text string"), k=5)
    assert Counter(map(tuple, found.collect())) == Counter(expected)


def test_search_without_documents_or_queries(spark, docs):
    queries = spark.createDataFrame([("a", "bara")], "name string, text string")
    assert search.rank_documents(docs.where("false"), queries).count() == 0 == search.rank_documents(docs, queries.where("false")).count()
