"""Spelling variants: for each word of a corpus, the more frequent word that is one character away.

Two words with one character inserted, deleted or replaced have almost the same letters: one has
at most one letter too many, and at most one too few. So the words are arranged in a trie, not by
their letters in order, but by how often each letter group occurs in them. The trie is joined with
itself, depth first: a pair of nodes may spend a surplus of one and a deficit of one on the way
down, and is dropped beyond that. Pairs of words that arrive at the leaves are compared in full.

The words are dealt out to Spark groups by their counts of a few coarse letter groups; each pair
of neighbouring counts is one group. The coarse groups become more as long as one is crowded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointgrid.session import discard, materialize

LETTER = "[A-Za-zÀ-ÿ]"
MIN_CHARS = 5
MIN_TIMES = 3
#: A word's form must be this many times as frequent.
TIMES_AS_FREQUENT = 2

#: Letters by falling frequency in English; neighbours go to different coarse groups.
BY_FREQUENCY = "etaoinshrdlcumwfgypbvkjxqz"
#: The letters a to z have a group each; other characters share the rest by code point.
GROUPS = 32
#: Words with the same coarse counts that may go to one task, and the most coarse groups.
CROWD = 1 << 17
MOST_COARSE = 7
#: Pairs of nodes that are followed at once.
FRONT = 1 << 18


def count_words(docs: DataFrame, min_chars: int = MIN_CHARS, min_times: int = MIN_TIMES) -> DataFrame:
    """The words of all texts with A-Z lower-cased, and how often each occurs: (word, n).

    Words are the longest runs of Latin letters. A null or empty text has none.
    """
    low = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    long_runs = F.regexp_extract_all(low, F.lit(f"{LETTER}{{{min_chars},}}"), F.lit(0))
    return (docs.select(F.explode(long_runs).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_times))


def letter_counts(words: list[str]) -> np.ndarray:
    """How often each word has each letter group, one row per word; counts above 255 become 255."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    group = np.where((points >= 97) & (points < 123), points - 97, 26 + points % (GROUPS - 26))
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    counts = np.bincount(row * GROUPS + group, minlength=len(words) * GROUPS)
    return np.minimum(counts, 255).astype(np.uint8).reshape(-1, GROUPS)


def one_edit_apart(a: str, b: str) -> bool:
    """Whether exactly one character inserted, deleted or replaced turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same, end = 0, len(a) + 1
    while end - same > 1:  # a[:same] == b[:same]; the first difference lies before `end`
        middle = (same + end) // 2
        if a[same:middle] == b[same:middle]:
            same = middle
        else:
            end = middle
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def children(first: np.ndarray, last: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges of words, the range of nodes of the next level (whose first words are `starts`)."""
    return np.searchsorted(starts, first), np.searchsorted(starts, last)


def near_pairs(words: list[str], side: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Arrays of indexes (i, j) of all words one edit apart, each pair once.

    side: if given, only pairs of words with different values in it.
    """
    counts = letter_counts(words)
    order = np.argsort(counts.view(f"S{GROUPS}").ravel(), kind="stable")
    counts = counts[order].astype(np.int16)
    # the trie: a node is a range of words with equal counts up to its level, known by its first word
    new = np.zeros(len(words), bool)
    new[:1] = True
    levels = []
    for g in range(GROUPS):
        new[1:] |= counts[1:, g] != counts[:-1, g]
        levels.append(np.flatnonzero(new))
    stack = [(0, np.array([[0, len(words), 0, len(words), 0, 0]]))]
    while stack:
        level, pairs = stack.pop()
        if len(pairs) > FRONT:
            stack += [(level, pairs[at:at + FRONT]) for at in range(0, len(pairs), FRONT)]
            continue
        a, a_end, b, b_end, surplus, deficit = pairs.T
        done = ((a_end - a == 1) & (b_end - b == 1)) if level < GROUPS else np.ones(len(pairs), bool)
        i, j = cross(a[done], a_end[done], b[done], b_end[done])
        keep = i < j
        i, j = order[i[keep]], order[j[keep]]
        if side is not None:
            keep = side[i] != side[j]
            i, j = i[keep], j[keep]
        near = np.fromiter((one_edit_apart(words[x], words[y]) for x, y in zip(i, j)), bool, len(i))
        if near.any():
            yield i[near], j[near]
        if done.all():
            continue
        a, a_end, b, b_end, surplus, deficit = pairs[~done].T
        starts = levels[level]
        ends = np.append(starts[1:], len(words))
        node_a, node_b, pair = cross(*children(a, a_end, starts), *children(b, b_end, starts), with_pair=True)
        more = counts[starts[node_b], level] - counts[starts[node_a], level]
        surplus, deficit = surplus[pair] + np.maximum(more, 0), deficit[pair] + np.maximum(-more, 0)
        live = (surplus <= 1) & (deficit <= 1) & (node_a <= node_b)
        node_a, node_b = node_a[live], node_b[live]
        if len(node_a):
            stack.append((level + 1, np.stack([starts[node_a], ends[node_a], starts[node_b], ends[node_b],
                                               surplus[live], deficit[live]], axis=1)))


def cross(a: np.ndarray, a_end: np.ndarray, b: np.ndarray, b_end: np.ndarray, with_pair: bool = False) -> tuple:
    """All (i, j) with i in a range [a, a_end) and j in the range [b, b_end) beside it."""
    wide = b_end - b
    size = (a_end - a) * wide
    pair = np.repeat(np.arange(len(a)), size)
    at = np.arange(len(pair)) - np.repeat(np.cumsum(size) - size, size)
    found = a[pair] + at // wide[pair], b[pair] + at % wide[pair]
    return (*found, pair) if with_pair else found


def coarse_node(k: int) -> Column:
    """A word's counts of `k` coarse letter groups, eight bits each. Counts above 200 become 200."""
    node = F.lit(0).cast("long")
    for g in range(k):
        count = F.length("word") - F.length(F.translate("word", BY_FREQUENCY[g::k], ""))
        node = node + F.shiftleft(F.least(count, F.lit(200)).cast("long") + 1, 8 * g)
    return node


def near_words(counted: DataFrame) -> DataFrame:
    """For each word with another one edit away: (word, n_near, form, form_n).

    counted: (word, n), each word once. n_near: how many there are; form: the most frequent of
    them, of equally frequent ones the first in code-point order; form_n: how often it occurs.
    """
    k = 2
    while k < MOST_COARSE and (counted.groupBy(coarse_node(k)).count().agg(F.max("count")).first()[0] or 0) > CROWD:
        k += 1
    units = [1 << (8 * g) for g in range(k)]
    # the other word may have one letter more, one less, or both; the pair of nodes is the same seen from there
    steps = [0, *units, *[-u for u in units], *[u - v for u in units for v in units if u != v]]
    node = coarse_node(k)
    dealt = (counted.select("word", "n", node.alias("node"), F.explode(F.array(*[F.lit(s).cast("long") for s in steps])).alias("step"))
             .select("word", "n", "node", F.least("node", F.col("node") + F.col("step")).alias("low"),
                     F.greatest("node", F.col("node") + F.col("step")).alias("high")))

    def search(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        side = None if key[0] == key[1] else group["node"].to_numpy()
        columns = ["word", "n_near", "form", "form_n"]
        if side is not None and (side == side[0]).all():
            return pd.DataFrame([], columns=columns)
        words, n = group["word"].tolist(), group["n"].to_numpy()
        found = list(near_pairs(words, side))
        if not found:
            return pd.DataFrame([], columns=columns)
        i, j = (np.concatenate(x) for x in zip(*found))
        links = pd.DataFrame({"at": np.concatenate([i, j]), "near": np.concatenate([j, i])})
        links["form_n"], links["form"] = n[links["near"]], [words[x] for x in links["near"]]
        links = links.sort_values(["at", "form_n", "form"], ascending=[True, False, True])
        best = links.groupby("at").agg(n_near=("near", "size"), form=("form", "first"), form_n=("form_n", "first")).reset_index()
        best["word"] = [words[x] for x in best["at"]]
        return best[columns]

    parts = dealt.groupBy("low", "high").applyInPandas(search, "word string, n_near long, form string, form_n long")
    return (parts.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
            .select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n")))


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for each row (word, form): the last word reached by going from form to form.

    A form is more frequent than its word, so this ends. Each pass doubles the steps taken.
    """
    now = materialize(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = now.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        then = materialize(now.join(further, F.col("root") == F.col("_word"), "left")
                           .select("word", F.coalesce("_root", "root").alias("root"), F.col("_root").isNotNull().alias("moved")), "spelling-roots")
        discard(now)
        now = then
        if not now.where("moved").take(1):
            return now.drop("moved")


def spelling_variants(counted: DataFrame) -> DataFrame:
    """Each word with its more frequent form: word, n, n_near, form, form_n, root.

    counted: (word, n) as from `count_words`; each word once, neither value null. form and form_n
    are null if no near word is at least twice as frequent. root: the word itself without a form.
    """
    counted = materialize(counted.select("word", "n"), "words")
    near = counted.join(near_words(counted), "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form", "form_n")
    good = F.col("form_n") >= TIMES_AS_FREQUENT * F.col("n")
    formed = materialize(near.select("word", "n", "n_near", F.when(good, F.col("form")).alias("form"), F.when(good, F.col("form_n")).alias("form_n")),
                         "word-forms")
    roots = follow_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
