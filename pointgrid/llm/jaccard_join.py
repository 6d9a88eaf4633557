"""Documents that share most of their word shingles, found exactly.

Two texts are linked if the Jaccard similarity of their sets of shingles reaches a threshold. The
search narrows down step by step, and no step loses a link:

1. Put all shingles in one order. Then two similar sets share one of the first few of each (a
   fifth of the set, and one more, for a threshold of 0.8). Sets without such a shared shingle are done.
2. The order is by hash, but shingles that very many texts have come last, so that a passage that
   everybody quotes doesn't bring its readers together.
3. Sets meet in tiles: those with one of these shingles in common whose sizes lie in one band or in
   neighbouring bands.
4. Every set is first compared with the most central member of its tiles. That settles the large groups
   of copies, so that only pairs of tile members which aren't linked yet, even over others, remain.
5. A pair is compared by bitmaps: each shingle flips one bit, so the bits that differ are at most
   as many as the shingles that differ. Small bitmaps come first, then, for large sets, others with
   a bit or more for each shingle. What passes is decided by intersecting the sorted sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointgrid.llm.components import components
from pointgrid.session import discard, materialize

SHINGLE_WORDS = 5
PERCENT = 80
#: Bits of a small signature, as longs of 64.
SIGNATURE = 16
#: Texts with a shingle from which it counts as common, and the most common shingles sent to all tasks (8 MB).
COMMON = 200
MOST_COMMON = 1 << 20

#: Bytes of the bitmap that marks texts, a power of two.
SIEVE_BYTES = 1 << 23

_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: Iterable[str | None], size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of `size` words, A-Z lower-cased, as longs.

    A text with fewer words gives one hash of all of them; without words, or None, it gives none.
    """
    texts = iter(texts)
    while some := list(islice(texts, 256)):
        words = [(t or "").encode(errors="surrogatepass").lower().split() for t in some]
        each = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(words)), np.uint64)
        runs, at = mix_runs(each, size), 0
        for w in words:
            found = runs[at:at + len(w) - size + 1] if len(w) >= size else mix_runs(each[at:at + len(w)], len(w))
            at += len(w)
            found = np.sort(found)
            yield found[np.append(found[:1] == found[:1], found[1:] != found[:-1])]


def mix_runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of `size` word hashes; none if there are fewer, or if size is 0."""
    runs = len(words) - size + 1
    if runs < 1 or not size:
        return np.zeros(0, np.int64)
    mixed = np.full(runs, size, np.uint64)
    for k in range(size):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _MIX + words[k:k + runs]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _MIX
    return (mixed ^ (mixed >> np.uint64(29))).view(np.int64)


def set_hash(shingles: np.ndarray) -> np.int64:
    return np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).view(np.int64)


def first_shingles(shingles: np.ndarray, percent: int, common: np.ndarray | None = None) -> np.ndarray:
    """The shingles of which a similar set must have one: the first in the order, as many as may be missing and one more."""
    if common is not None and len(common):
        last = common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] == shingles
        shingles = np.concatenate([shingles[~last], shingles[last]])
    return shingles[:len(shingles) + 1 - -(-percent * len(shingles) // 100)] if len(shingles) else shingles


def signature(shingles: np.ndarray, longs: int = SIGNATURE) -> np.ndarray:
    """A bitmap in which each shingle has flipped the bit that its hash names; `longs` is a power of two."""
    flips = np.bincount(shingles & (64 * longs - 1), minlength=64 * longs) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.int64)


def wide_signature(shingles: np.ndarray) -> np.ndarray:
    """A signature with at least as many bits as there are shingles; in a smaller one, most flips of a large set cancel out."""
    return signature(shingles, max(SIGNATURE, 1 << (max(len(shingles) - 1, 0) // 64).bit_length()))


def differing_bits(x: np.ndarray, y: np.ndarray) -> int:
    """Bits that differ between two signatures, the wider one folded to the width of the other."""
    while len(x) != len(y):
        x, y = sorted((x, y), key=len)
        y = y[:len(y) // 2] ^ y[len(y) // 2:]
    return int(np.bitwise_count((x ^ y).view(np.uint64)).sum())


def text_key() -> Column:
    """Tells the rows of documents apart, but for repeated ones."""
    return F.xxhash64("doc_id", "text").alias("text_key")


def measure_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """A row per document: doc_id, text_key, n_shingles, set_id (a hash of the set) and its first shingles by hash."""
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            sets = list(shingle_sets(b["text"], size))
            yield pd.DataFrame({"doc_id": b["doc_id"].astype("Int64"), "text_key": b["text_key"], "n_shingles": [len(s) for s in sets],
                                "set_id": [set_hash(s) for s in sets],
                                "first": [first_shingles(s, percent) for s in sets]})

    return (docs.select("doc_id", text_key(), "text")
            .mapInPandas(measure, "doc_id long, text_key long, n_shingles long, set_id long, first array<long>"))


def shared_shingles(first: DataFrame) -> DataFrame:
    """(shingle, texts) for the shingles in more than one row of `first`, which lists those of each set once."""
    return materialize(first.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1"), "shared-shingles")


def mark(keys: DataFrame) -> Broadcast:
    """A bitmap of 8 MB, whatever the number of `keys` (one long column), in which they are marked.

    It tells a task which texts or shingles it can skip, so that they needn't be shuffled to be picked. A few
    others get through; they do no harm.
    """
    bit = (F.col(keys.columns[0]).bitwiseAND(F.lit(8 * SIEVE_BYTES - 1)) + 1).alias("bit")
    rows = (keys.select(bit).groupBy(F.bitmap_bucket_number("bit").alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect())
    marks = np.zeros(SIEVE_BYTES, np.uint8)
    for r in rows:
        marks[(r["part"] - 1) * len(r["bits"]):r["part"] * len(r["bits"])] = np.frombuffer(r["bits"], np.uint8)
    return keys.sparkSession.sparkContext.broadcast(marks)


def marked(keys: np.ndarray, marks: np.ndarray) -> np.ndarray:
    bit = keys & (8 * SIEVE_BYTES - 1)
    return (marks[bit >> 3] >> (bit & 7) & 1).astype(bool)


def with_marked_shingles(sets: DataFrame, marks: Broadcast) -> DataFrame:
    """The sets with a marked shingle in `first`, which keeps only those: the others needn't be shuffled."""
    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            kept = [f[marked(f, marks.value)] for f in b["first"]]
            yield b.assign(first=kept)[[len(f) > 0 for f in kept]]

    return sets.mapInPandas(pick, sets.schema)


def sets_of_marked(docs: DataFrame, marks: Broadcast, size: int, describe: Callable[[list[np.ndarray]], dict], columns: str) -> DataFrame:
    """set_id and what `describe` makes of the shingle sets of the marked texts."""
    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            sets = list(shingle_sets(b["text"][marked(b["text_key"].to_numpy(), marks.value)], size))
            if sets:
                yield pd.DataFrame({"set_id": [set_hash(s) for s in sets], **describe(sets)})

    return docs.select(text_key(), "text").mapInPandas(pick, f"set_id long, {columns}")


def suspect_sets(docs: DataFrame, measured: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The sets that share one of their first shingles with another: set_id, n, bits, wide, first.

    texts: (set_id, text_key) with one text for each set. Here common shingles come last in the
    order, so `first` holds them only where little else is left.
    """
    first = measured.join(texts.select("text_key"), "text_key", "left_semi").select("set_id", "first")
    counts = shared_shingles(first.select(F.explode("first").alias("shingle")))
    total = counts.agg(F.sum("texts")).first()[0] or 0
    # at most total / bound shingles can be that frequent
    bound = max(COMMON, total // MOST_COMMON + 1)
    common = docs.sparkSession.sparkContext.broadcast(
        np.sort(counts.where(F.col("texts") >= bound).select("shingle").toPandas()["shingle"].to_numpy(np.int64)))
    suspects = with_marked_shingles(first, mark(counts.select("shingle"))).select("set_id")

    def describe(sets: list[np.ndarray]) -> dict:
        return {"n": [len(s) for s in sets], "bits": [signature(s) for s in sets], "wide": [wide_signature(s) for s in sets],
                "first": [first_shingles(s, percent, common.value) for s in sets]}

    marks = mark(texts.join(suspects, "set_id", "left_semi").select("text_key"))
    discard(counts)
    return sets_of_marked(docs, marks, size, describe, "n long, bits array<long>, wide array<long>, first array<long>")


def similar(pairs: DataFrame, sets: DataFrame, shingles_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Those of the pairs (a, b) of set_ids whose sets are similar enough, as a written table.

    shingles_of: writes (set_id, shingles) for a table of set_ids. That table is larger than the
    texts, so it goes as soon as the pairs are decided.
    """
    bits = sets.select("set_id", "n", *[F.get("bits", F.lit(k)).alias(f"w{k}") for k in range(SIGNATURE)])
    left = bits.select(*[F.col(c).alias(f"a_{c}") for c in bits.columns])
    right = bits.select(*[F.col(c).alias(f"b_{c}") for c in bits.columns])
    differing = sum(F.bit_count(F.col(f"a_w{k}").bitwiseXOR(F.col(f"b_w{k}"))) for k in range(SIGNATURE))
    total = F.col("a_n") + F.col("b_n")
    # of `total` shingles in both sets, `common` are in each: common / (total - common) >= percent / 100
    needed = F.ceil(percent * total / (100 + percent))
    close = (pairs.join(left, F.col("a") == F.col("a_set_id")).join(right, F.col("b") == F.col("b_set_id"))
             .where(F.floor((total - differing) / 2) >= needed).select("a", "b", (total - 2 * needed).alias("most")))
    wide = (close.join(sets.select(F.col("set_id").alias("a"), F.col("wide").alias("x")), "a")
            .join(sets.select(F.col("set_id").alias("b"), F.col("wide").alias("y")), "b"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for p in batches:
            yield p.loc[[differing_bits(x, y) <= most for x, y, most in zip(p["x"], p["y"], p["most"])], ["a", "b"]]

    passed = materialize(wide.select("a", "b", "most", "x", "y").mapInPandas(compare, "a long, b long"), "bitmap-pairs")
    arrays = shingles_of(passed.select(F.explode(F.array("a", "b")).alias("set_id")).distinct())
    both = (passed.join(arrays.select(F.col("set_id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(arrays.select(F.col("set_id").alias("b"), F.col("shingles").alias("y")), "b"))

    def intersect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for p in batches:
            keep = []
            for x, y in zip(p["x"], p["y"]):
                common = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield p.loc[keep, ["a", "b"]]

    found = materialize(both.select("a", "b", "x", "y").mapInPandas(intersect, "a long, b long"), "links")
    discard(passed)
    discard(arrays)
    return found


def link_sets(sets: DataFrame, shingles_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """(node, root) for each set with a similar one; root is the same for all that are linked, also over others."""
    band = F.floor(F.log(F.col("n")) / F.log(F.lit(100 / percent))).cast("int")
    # sizes of similar sets differ by that factor at most, so each pair meets in the band of the larger one or the next
    tile = ["shingle", "band"]
    counts = shared_shingles(sets.select(F.explode("first").alias("shingle")))
    placed = with_marked_shingles(sets.select("set_id", "n", "first"), mark(counts.select("shingle")))
    placed = placed.select("set_id", "n", F.explode("first").alias("shingle")).join(counts.drop("texts"), "shingle").withColumn("band", F.explode(F.array(band, band + 1)))
    shared = (placed.groupBy(*tile).agg(F.count(F.lit(1)).alias("members"), F.min("set_id").alias("a"), F.max("set_id").alias("b"))
              .where("a <> b").drop("a", "b"))
    members = materialize(placed.join(shared, tile), "tiles")
    discard(counts)
    # what copies have in common is mostly from their original: it has the most company in its tiles
    company = members.groupBy("set_id").agg((F.sum("members") / F.max("n")).alias("company"))
    centres = members.join(company, "set_id").groupBy(*tile).agg(F.max(F.struct("company", "set_id")).alias("centre"))
    rays = (members.join(centres, tile).where("centre.set_id <> set_id").groupBy("set_id").agg(F.max("centre").alias("centre"))
            .select(F.least("centre.set_id", "set_id").alias("a"), F.greatest("centre.set_id", "set_id").alias("b")).distinct())
    rays = materialize(rays, "rays")
    links = similar(rays, sets, shingles_of, percent)
    groups = components(links).withColumnRenamed("node", "set_id")
    grouped = materialize(members.join(groups, "set_id", "left").select(*tile, "set_id", "n", F.coalesce("root", "set_id").alias("root")), "tiles")
    discard(members)
    # in a tile, the largest group needn't be compared with itself
    parts = grouped.groupBy(*tile, "root").agg(F.count(F.lit(1)).alias("size"))
    apart = parts.groupBy(*tile).agg(F.max_by("root", "size").alias("largest"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    rest = grouped.join(apart.drop("groups"), tile)
    one = rest.where("root <> largest").select(*tile, F.col("set_id").alias("x"), F.col("n").alias("x_n"), F.col("root").alias("x_root"))
    other = rest.select(*tile, F.col("set_id").alias("y"), F.col("n").alias("y_n"), F.col("root").alias("y_root"), "largest")
    pairs = (one.join(other, tile).where("x_root <> y_root and (y_root = largest or x < y)")
             .where((100 * F.least("x_n", "y_n") >= percent * F.greatest("x_n", "y_n")))
             .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct().join(rays, ["a", "b"], "left_anti"))
    pairs = materialize(pairs, "pairs")
    discard(grouped)
    discard(rays)
    more = similar(pairs, sets, shingles_of, percent)
    discard(pairs)
    return components(links.unionByName(more))


def similar_documents(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row (doc_id, n_shingles, component_id) per row of `docs` (doc_id, text).

    component_id: the smallest doc_id reachable over links, the row's own included. Texts without
    words, null ones too, have no shingles and no links. Texts with equal sets are linked. An id
    may be null; it never is a component_id unless all ids of the component are null.
    """
    measured = materialize(measure_sets(docs, size, percent), "shingle-sets")
    worded = measured.where("n_shingles > 0")
    texts = materialize(worded.groupBy("set_id").agg(F.min("text_key").alias("text_key")), "distinct-sets")
    sets = materialize(suspect_sets(docs, worded, texts, size, percent), "suspect-sets")
    rows = materialize(measured.select("doc_id", "n_shingles", "set_id"), "measured-rows")
    discard(measured)

    def shingles_of(ids: DataFrame) -> DataFrame:
        marks = mark(texts.join(ids, "set_id", "left_semi").select("text_key"))
        return materialize(sets_of_marked(docs, marks, size, lambda found: {"shingles": found}, "shingles array<long>"), "shingles")

    roots = link_sets(sets, shingles_of, percent).withColumnRenamed("node", "_set")
    rooted = materialize(rows.join(roots, F.col("set_id") == F.col("_set"), "left")
                         .select("doc_id", "n_shingles", F.coalesce("root", "set_id").alias("root")), "rooted")
    least = rooted.where("n_shingles > 0").groupBy(F.col("root").alias("_root")).agg(F.min("doc_id").alias("least"))
    return (rooted.join(least, (F.col("root") == F.col("_root")) & (F.col("n_shingles") > 0), "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id")))
