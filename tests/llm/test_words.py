"""Ranked search and spelling variants against brute force."""

from __future__ import annotations

import collections
import math
import re
from zlib import crc32

import numpy as np
import pytest

from blotter.llm import ranked_search, spelling

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})


def _best(items, texts, k=10):
    docs = [(i, TERM.findall((t or "").translate(LOWER))) for i, t in texts]
    n, total = sum(bool(d) for _, d in docs), sum(len(d) for _, d in docs)
    held = collections.Counter(w for _, d in docs for w in set(d))
    rows = []
    for item, text in items:
        scores = []
        for i, d in docs:
            often, m = collections.Counter(d), 25 + 75 * len(d) * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) *
                        (10 ** 9 * often[w] // (1000 * often[w] + 8 * m))
                        for w in TERM.findall((text or "").translate(LOWER)) if often[w])
            if score:
                scores.append((-score, i))
        rows += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k])]
    return rows


@pytest.mark.parametrize("sizes", [(2048, 256), (3, 2)])
def test_ranks_equal_brute_force(spark, docs, no_docs, texts, monkeypatch, sizes):
    monkeypatch.setattr(ranked_search, "PASS_ITEMS", sizes[0])
    monkeypatch.setattr(ranked_search, "TILE_ITEMS", sizes[1])
    items = [(1, texts[0][1][:300]), (2, "ONE two two"), (3, None), (4, ""), (5, "日本語 añ"), (6, "absent"),
             (7, "two " * 90_000), (8, texts[9][1])]
    table = spark.createDataFrame([(i, t, "x", "y") for i, t in [*items, items[1]]],
                                  "item_id int, text string, doc string, score string")
    got = ranked_search.rank_documents(table, docs)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == _best(items, texts)
    assert ranked_search.rank_documents(table, no_docs).count() == 0
    assert ranked_search.rank_documents(table.limit(0), docs).count() == 0


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def test_near_words_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    words = {"".join(draw.choice(list("abcé"), draw.integers(5, 8))) for _ in range(500)}
    counts = {w: int(draw.integers(3, 60)) for w in sorted(words)}
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {r["word"]: r for r in spelling.spelling_groups(table).collect()}
    assert len(got) == len(counts)
    for w, r in got.items():
        root = w
        while form[root]:
            root = form[root]
        assert (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) == (
            form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    assert spelling.spelling_groups(table.limit(0)).count() == 0


def test_postings_are_never_broadcast(spark, capsys):
    words = spark.createDataFrame([("river", 9), ("rivers", 4)], "word string, n long")
    spelling.near_words(words).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_words_are_counted_over_whole_texts(docs, texts, no_docs):
    want = collections.Counter()
    for i, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = run.translate(LOWER)
            mark = crc32(f"{i}:{word}".encode())
            want[word if mark % 97 else word[:mark % len(word)] + word[mark % len(word) + 1:]] += 1
    got = dict(spelling.count_words(docs, damage=True).collect())
    assert got == {w: n for w, n in want.items() if n >= 3 and len(w) >= 5}
    assert any(w not in "riverstonewindow" for w in got) and spelling.count_words(no_docs).count() == 0
