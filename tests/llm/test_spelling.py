"""Spelling variants against a comparison of all pairs. The words are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pointgrid.llm import spelling


def edits(a: str, b: str) -> int:
    """Levenshtein distance."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def made_up(seed: int, count: int) -> list[str]:
    r = random.Random(seed)
    words = {"".join(r.choice("abé😀z") for _ in range(r.randrange(1, 8))) for _ in range(count)}
    return sorted(words | {"a" * 300, "a" * 301, "a" * 150 + "b" + "a" * 149})


def test_one_edit_apart():
    words = made_up(1, 120)
    for a in words:
        for b in words:
            if len(a) + len(b) < 100:
                assert spelling.one_edit_apart(a, b) == (edits(a, b) == 1), (a, b)
    assert spelling.one_edit_apart("a" * 300, "a" * 301)


@pytest.mark.parametrize("front", [spelling.FRONT, 5])
def test_trie_join_finds_each_pair_once(monkeypatch, front):
    monkeypatch.setattr(spelling, "FRONT", front)
    words = made_up(2, 250)
    random.Random(3).shuffle(words)
    pairs = {(a, b) for a in words for b in words if a < b and abs(len(a) - len(b)) < 2 and spelling.one_edit_apart(a, b)}
    found = [tuple(sorted((words[i], words[j]))) for x, y in spelling.near_pairs(words) for i, j in zip(x, y)]
    assert len(found) == len(set(found)) and set(found) == pairs
    side = np.array([len(w) % 2 for w in words])
    across = [tuple(sorted((words[i], words[j]))) for x, y in spelling.near_pairs(words, side) for i, j in zip(x, y)]
    assert sorted(across) == sorted(p for p in pairs if (len(p[0]) - len(p[1])) % 2)


@pytest.mark.parametrize("crowd", [spelling.CROWD, 20])
def test_variants_equal_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(spelling, "CROWD", crowd)
    r = random.Random(4)
    n = {w: r.choice([3, 3, 4, 8, 20, 100, 1000]) for w in made_up(5, 300)}
    forms = {}
    for w in n:
        near = sorted((x for x in n if abs(len(x) - len(w)) < 2 and spelling.one_edit_apart(w, x)), key=lambda x: (-n[x], x))
        forms[w] = (len(near), near[0] if near and n[near[0]] >= 2 * n[w] else None)

    def root(w: str) -> str:
        return root(forms[w][1]) if forms[w][1] else w

    got = spelling.spelling_variants(spark.createDataFrame(list(n.items()), "word string, n long")).collect()
    assert len(got) == len(n)
    for x in got:
        count, form = forms[x["word"]]
        assert (x["n"], x["n_near"], x["form"], x["form_n"], x["root"]) == (n[x["word"]], count, form, n.get(form), root(x["word"]))


def test_words_are_counted_over_all_texts(spark):
    rows = [(1, "Colour colour, COLOUR! colors", "x"), (2, None, "x"), (3, "", "x"), (3, "colors Élan élan colors", "x"), (None, "Élans tiny tiny tiny", "x"),
            (4, "quite " * 30000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    assert {r["word"]: r["n"] for r in spelling.count_words(docs).collect()} == {"colour": 3, "colors": 3, "quite": 30000}
    assert spelling.spelling_variants(spelling.count_words(docs.limit(0))).count() == 0
