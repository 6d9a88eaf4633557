"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

A fingerprint has a bit set where over half of the hashes of a text's shingles have it. Equal
fingerprints are joined by grouping. For the others, the distinct fingerprints are seen as a
binary trie, which is joined with itself: pairs of nodes are followed down together, counting
the bits in which their paths differ, and dropped once these exceed the budget. The pairs of
nodes at a first depth are dealt out as Spark groups; within a group numpy follows all live
pairs of a level at once. A group returns a spanning forest of its links, not all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointgrid.llm.components import components
from pointgrid.llm.rows import bind, packed, unpacked, words
from pointgrid.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
#: Fingerprints below one node of the first depth, on average.
SUBTRIE = 1 << 18
#: Node pairs followed at once; a group's memory stays near 60 levels of this many at worst.
FRONT = 1 << 16


def shingle_hashes(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """XXH64 (seed 42) of each run of `size` words, A-Z lower-cased, joined by spaces.

    A text with fewer words gives one hash of all of them; without words, or null, none.
    """
    low = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def hashes(w: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.size(w) - (size - 1)),
                           lambda i: F.xxhash64(F.concat_ws(" ", *[F.get(w, i + k - 1) for k in range(size)])))
        return (F.when(F.size(w) >= size, runs).when(F.size(w) > 0, F.array(F.xxhash64(F.array_join(w, " "))))
                .otherwise(F.array().cast("array<bigint>")))

    return bind(words(low), hashes)


def majority(hashes: np.ndarray) -> int:
    """The bits that over half of the hashes have set; 0 without hashes."""
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].astype(">i8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """One row (doc_id, text_hash, fingerprint) per row of `docs`, all longs."""
    def count_bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"].astype("Int64"), "text_hash": b["text_hash"],
                                "fingerprint": [majority(x) for x in b["hashes"]]})

    return (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), shingle_hashes(F.col("text"), size).alias("hashes"))
            .mapInPandas(count_bits, "doc_id long, text_hash long, fingerprint long"))


class Forest:
    """Disjoint sets over 0..n-1 with the least member as root, joined many links at a time."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.root[a], self.root[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up


def join_subtries(values: np.ndarray, middle: int, bit: int, differing: int, max_bits: int) -> np.ndarray:
    """The root (an index) of each of the distinct unsigned `values` under links of up to `max_bits` bits.

    values[:middle] and values[middle:] are two subtries, each sorted, whose paths so far differ
    in `differing` bits; with middle 0, one subtrie is joined with itself. bit: the next one.
    """
    forest = Forest(len(values))
    n = len(values)
    first = (0, middle, middle, n) if middle else (0, n, 0, n)
    stack = [(bit, np.array([[*first, differing]], dtype=np.int64))]
    while stack:
        bit, pairs = stack.pop()
        if len(pairs) > FRONT:
            stack += [(bit, pairs[at:at + FRONT]) for at in range(0, len(pairs), FRONT)]
            continue
        a, a_end, b, b_end, d = pairs.T
        # a node with one fingerprint below it has no more branches: compare what is left at once
        single = (a_end - a == 1) & (b_end - b == 1)
        near = single & (a != b)
        near[near] = np.bitwise_count(values[a[near]] ^ values[b[near]]) <= max_bits
        forest.join(a[near], b[near])
        if bit < 0 or single.all():
            continue
        a, a_end, b, b_end, d = pairs[~single].T

        def split(start: np.ndarray, end: np.ndarray) -> np.ndarray:
            """Where, in each range of one common path, the values with the next bit set begin."""
            one = np.uint64(1) << np.uint64(bit)
            bound = (values[start] & ~(one | (one - np.uint64(1)))) | one
            lo, hi = start.copy(), end.copy()
            while (open_ := lo < hi).any():
                mid = (lo + hi) // 2
                low = open_ & (values[np.minimum(mid, n - 1)] < bound)
                lo, hi = np.where(low, mid + 1, lo), np.where(open_ & ~low, mid, hi)
            return lo

        a_mid, b_mid, same = split(a, a_end), split(b, b_end), a == b
        children = [np.stack(x, axis=1)[keep] for x, keep in (
            ((a, a_mid, b, b_mid, d), slice(None)), ((a_mid, a_end, b_mid, b_end, d), slice(None)),
            ((a, a_mid, b_mid, b_end, d + 1), slice(None)), ((a_mid, a_end, b, b_mid, d + 1), ~same))]
        pairs = np.concatenate(children)
        stack.append((bit - 1, pairs[(pairs[:, 0] < pairs[:, 1]) & (pairs[:, 2] < pairs[:, 3]) & (pairs[:, 4] <= max_bits)]))
    return forest.root


def link_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """One row (fingerprint, root) per fingerprint that has another within `max_bits` bits, directly or over others.

    distinct: the long column `fingerprint`, each value once. root: the same for all that are linked.
    """
    depth = max(6, math.ceil(math.log2(max(1, distinct.count()) / SUBTRIE)))
    flips = [sum(1 << x for x in c) for k in range(max_bits + 1) for c in combinations(range(depth), k)]
    node = F.shiftrightunsigned("fingerprint", 64 - depth)
    other = node.bitwiseXOR(F.col("flip"))
    dealt = (distinct.withColumn("flip", F.explode(F.array(*[F.lit(x).cast("long") for x in flips])))
             .select("fingerprint", F.least(node, other).alias("low"), F.greatest(node, other).alias("high")))

    def link(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        low, high = (int(x) for x in key)
        values = np.sort(group["fingerprint"].to_numpy().view(np.uint64))
        middle = 0 if low == high else int(np.searchsorted(values, np.uint64(high << (64 - depth))))
        if low != high and middle in (0, len(values)):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        root = join_subtries(values, middle, 63 - depth, (low ^ high).bit_count(), max_bits)
        at = np.flatnonzero(root != np.arange(len(values)))
        return pd.DataFrame({"a": values[at].view(np.int64), "b": values[root[at]].view(np.int64)})

    links = dealt.groupBy("low", "high").applyInPandas(link, "a long, b long")
    return components(links).select(F.col("node").alias("fingerprint"), "root")


def group_fingerprints(docs: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """One row (fingerprint, component_id) per fingerprint of `docs`: the least doc_id that it reaches."""
    each = materialize(docs.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "fingerprints")
    roots = link_fingerprints(each.select("fingerprint"), max_bits).withColumnRenamed("fingerprint", "_f")
    rooted = (each.join(roots, F.col("fingerprint") == F.col("_f"), "left")
              .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"), F.col("root").isNotNull().alias("linked")))
    rooted = materialize(rooted, "rooted")
    ids = rooted.where("linked or fingerprint = root").groupBy(F.col("root").alias("_root")).agg(F.min("least").alias("component_id"))
    return rooted.join(ids, F.col("root") == F.col("_root")).select("fingerprint", "component_id")


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row (doc_id, text_hash, fingerprint, component_id) per row of `docs`, fingerprint as a long.

    component_id: the smallest doc_id reachable over links, the row's own included; null only if
    all ids of the component are null. Texts without words, null ones too, have the fingerprint 0.
    """
    rows = materialize(fingerprints(docs, size), "simhash")
    groups = group_fingerprints(rows, max_bits).withColumnRenamed("fingerprint", "_f")
    return rows.join(groups, F.col("fingerprint") == F.col("_f")).drop("_f")


def keep_one_of_each(docs: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """`docs` with one row of each group of near duplicates: that with the least doc_id.

    Among rows of that id the text with the least hash stays, once. Columns are as given.
    """
    found = near_duplicates(docs, size, max_bits)
    kept = (found.groupBy("component_id").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
            .select(F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash")))
    rows = packed(docs, F.col("doc_id"), F.xxhash64("text").alias("text_hash"))
    return unpacked(rows.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left_semi")
                    .dropDuplicates(["doc_id", "text_hash"]))
