"""Finding benchmark items in documents, also with a few characters changed.

An item of which at most e characters were inserted, deleted or replaced still has, of any
e + 1 pieces, one intact. So each item is cut into that many pieces; one pass of an
Aho-Corasick automaton over a document finds all intact pieces, and around each the whole item
is compared by Myers's bit-parallel edit distance. Texts are compared in lower case with each
run of white space as one space.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointgrid.llm.rows import packed, unpacked

#: One edit is allowed per so many characters of an item, so its pieces are about as long.
CHARS_PER_EDIT = 25
#: Shorter items are found only unchanged and as whole words: with edits, they would match common phrases.
EXACT_BELOW = 50
#: Characters of items that are sent to the executors at once; a larger set goes in several passes.
BLOCK_CHARS = 20_000_000


def normalise(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """`item` cut into budget + 1 pieces of nearly equal length, each with its offset."""
    cuts = [len(item) * k // (budget + 1) for k in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def least_distance(pattern: str, text: str) -> int:
    """The edit distance of `pattern` to the part of `text` that is nearest to it."""
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, score = full, 0, len(pattern)
    best = score
    for c in text:
        match = masks.get(c, 0)
        level = (((match & up) + up) ^ up) | match | down
        more, less = down | (full & ~(level | up)), up & level
        score += bool(more & top) - bool(less & top)
        best = min(best, score)
        more, less = more << 1 & full, less << 1 & full
        up, down = less | (full & ~((match | down) | more)), more & (match | down)
    return best


def whole_words(text: str, a: int, b: int) -> bool:
    """Whether text[a:b] neither begins nor ends inside a word."""
    inside = lambda k: 0 < k < len(text) and text[k - 1].isalnum() and text[k].isalnum()
    return not inside(a) and not inside(b)


@lru_cache(maxsize=2)
def automaton(items: tuple[tuple[int, str], ...], chars_per_edit: int, exact_below: int) -> ahocorasick.Automaton:
    """All pieces of the items, each with its places: item number, offset in the item."""
    places: dict[str, list[tuple[int, int]]] = {}
    for n, (_, item) in enumerate(items):
        for at, piece in pieces(item, len(item) // chars_per_edit if len(item) >= exact_below else 0):
            places.setdefault(piece, []).append((n, at))
    found = ahocorasick.Automaton()
    for piece, where in places.items():
        found.add_word(piece, (len(piece), where))
    found.make_automaton()
    return found


def leaked_items(text: str | None, items: tuple[tuple[int, str], ...], chars_per_edit: int,
                 exact_below: int = EXACT_BELOW) -> list[tuple[int, int]]:
    """(item id, edits) of each item that `text` contains within its error budget."""
    text = normalise(text)
    starts: dict[int, set[int]] = {}
    for end, (length, where) in automaton(items, chars_per_edit, exact_below).iter(text):
        for n, at in where:
            starts.setdefault(n, set()).add(end + 1 - length - at)
    out = []
    for n, found in sorted(starts.items()):
        item_id, item = items[n]
        if len(item) < exact_below:
            if any(whole_words(text, start, start + len(item)) for start in found):
                out.append((item_id, 0))
            continue
        budget, least, end = len(item) // chars_per_edit, len(item), 0
        spans: list[list[int]] = []  # parts of the text to compare, without overlaps
        for start in sorted(found):
            a, end = max(0, start - budget), start + len(item) + budget
            if spans and a <= spans[-1][1]:
                spans[-1][1] = end
            else:
                spans.append([a, end])
        for a, b in spans:
            least = min(least, least_distance(item, text[a:b]))
        if least <= budget:
            out.append((item_id, least))
    return out


def benchmark_blocks(benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> list[DataFrame]:
    """The normalised items (item_ids, text) in parts of about `block_chars` characters.

    Null and empty items are left out; equal ones are one row with all their ids.
    """
    clean = F.udf(normalise, "string")
    items = (benchmark.select("item_id", clean("text").alias("text")).where(F.length("text") > 0)
             .groupBy("text").agg(F.collect_set(F.struct("item_id")).alias("item_ids")))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // block_chars)
    return [items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k) for k in range(blocks)]


def with_leaks(docs: DataFrame, benchmark: DataFrame, chars_per_edit: int = CHARS_PER_EDIT,
               exact_below: int = EXACT_BELOW, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """`docs` with `leaks`: an array of (item_id, edits), one entry per benchmark item in the text.

    A document passes each block of items in turn, so the benchmark may be of any size. An item
    longer than a document isn't in it; a null text holds none. A column named leaks is replaced.
    """
    kind = "array<struct<item_id: bigint, edits: int>>"

    def finder(block: DataFrame):
        # each text is searched once, under its number
        rows = sorted(block.collect(), key=lambda r: r.text)
        send = docs.sparkSession.sparkContext.broadcast
        items = send(tuple((n, r.text) for n, r in enumerate(rows)))
        ids = send([[x.item_id for x in r.item_ids] for r in rows])

        def leaks(text: pd.Series) -> pd.Series:
            return pd.Series([[(i, edits) for n, edits in leaked_items(t, items.value, chars_per_edit, exact_below) for i in ids.value[n]]
                              for t in text], dtype=object)

        return F.pandas_udf(leaks, kind)

    found = [finder(block)("text") for block in benchmark_blocks(benchmark, block_chars)]
    return docs.withColumn("leaks", F.concat(F.array().cast(kind), *found))


def leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row (doc_id, item_id, edits) for each benchmark item found in a document."""
    return (with_leaks(docs.select("doc_id", "text"), benchmark)
            .select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` that contain no benchmark item, columns as given."""
    return unpacked(with_leaks(packed(docs, "text"), benchmark).where(F.size("leaks") == 0))
