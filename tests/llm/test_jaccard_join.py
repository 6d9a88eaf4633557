"""Similar documents against a comparison of all pairs of shingle sets."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pointgrid.llm import jaccard_join
from pointgrid.session import materialize

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text: str | None, size: int = 5) -> frozenset:
    words = (text or "").translate(LOWER).encode().split()
    return frozenset(tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))) if words else frozenset()


def expected(rows: list[tuple], percent: int = 80) -> list[tuple]:
    """(doc_id, n_shingles, component_id) of each row, from all pairs of rows."""
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                group = [group[j] if g == group[i] else g for g in group]
    ids = [min((d for (d, _), g in zip(rows, group) if g == k and d is not None), default=None) for k in group]
    return [(d, len(s), d if not s else least) for (d, _), s, least in zip(rows, sets, ids)]


def varied(seed: int) -> list[tuple]:
    """Families of texts with more or fewer changed words, texts with one passage in common, and odd ones."""
    r = random.Random(seed)

    def word() -> str:
        return "".join(r.choice("abcdeéß") for _ in range(4))

    texts = [None, "", " \n", "one", "One", "one two", "a b c d e f g h", "a b c d e f g h i", "A B c d e f g x", "\x1cone"]
    passage = [word() for _ in range(30)]
    for n in (12, 60, 300, 2500):
        for _ in range(3):
            original = [word() for _ in range(n)]
            for _ in range(6):
                copy = list(original)
                for _ in range(r.randrange(1 + n // 40)):
                    copy[r.randrange(n)] = word()
                texts.append(" ".join(copy[r.randrange(1 + n // 12):]))
    texts += [" ".join([*passage, *(word() for _ in range(r.randrange(5, 40)))]) for _ in range(25)]
    texts += texts[20:24]
    ids = [*range(len(texts) - 2), None, None]
    r.shuffle(ids)
    return [*zip(ids, texts), (ids[3], texts[3])]


@pytest.mark.parametrize("common", [jaccard_join.COMMON, 4])
def test_links_equal_all_pairs(spark, monkeypatch, common):
    monkeypatch.setattr(jaccard_join, "COMMON", common)
    rows = varied(common)
    docs = spark.createDataFrame([(*x, 1, 2, "c") for x in rows], "doc_id long, text string, n long, set_id int, component_id string")
    got = [tuple(r) for r in jaccard_join.similar_documents(docs).collect()]
    assert sorted(got, key=str) == sorted(expected(rows), key=str)


def test_signatures_never_overstate_the_difference():
    r = np.random.default_rng(1)
    for n in (1, 50, 5000):
        x = np.unique(r.integers(-2 ** 63, 2 ** 63 - 1, n))
        y = np.unique(np.concatenate([x[n // 5:], r.integers(-2 ** 63, 2 ** 63 - 1, n // 7)]))
        differing = np.bitwise_count((jaccard_join.signature(x) ^ jaccard_join.signature(y)).view(np.uint64)).sum()
        assert differing <= len(np.setxor1d(x, y))


def test_wide_signatures_never_overstate_the_difference():
    r = np.random.default_rng(2)
    for n in (1, 50, 1100, 5000):
        x = np.unique(r.integers(-2 ** 63, 2 ** 63 - 1, n))
        y = np.unique(np.concatenate([x[n // 5:], r.integers(-2 ** 63, 2 ** 63 - 1, n // 7)]))
        wide = [jaccard_join.wide_signature(s) for s in (x, y)]
        assert all(64 * len(w) >= len(s) for w, s in zip(wide, (x, y)))
        assert jaccard_join.differing_bits(*wide) == jaccard_join.differing_bits(*wide[::-1]) <= len(np.setxor1d(x, y))


def test_shingles_of_large_sets_are_fetched_only_for_similar_ones(spark):
    r = np.random.default_rng(3)
    first = np.unique(r.integers(-2 ** 63, 2 ** 63 - 1, 9000))
    shingles = [np.sort(np.concatenate([first[k:], r.integers(-2 ** 63, 2 ** 63 - 1, k)])) for k in (0, 300, 4500)]
    sets = spark.createDataFrame(
        [(k, len(s), jaccard_join.signature(s).tolist(), jaccard_join.wide_signature(s).tolist()) for k, s in enumerate(shingles)],
        "set_id long, n long, bits array<long>, wide array<long>")
    fetched = []

    def shingles_of(ids):
        fetched.extend(sorted(i["set_id"] for i in ids.collect()))
        return materialize(spark.createDataFrame([(k, shingles[k].tolist()) for k in fetched], "set_id long, shingles array<long>"))

    pairs = spark.createDataFrame([(0, 1), (0, 2), (1, 2)], "a long, b long")
    assert [tuple(p) for p in jaccard_join.similar(pairs, sets, shingles_of, 80).collect()] == [(0, 1)]
    assert fetched == [0, 1]


def test_no_documents(spark):
    assert jaccard_join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
